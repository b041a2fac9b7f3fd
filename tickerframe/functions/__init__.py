"""Column-level helpers: line classification, parsing and date keys."""
