"""Readers and writers: the input tables, raw quote files and per-ticker CSV files."""
