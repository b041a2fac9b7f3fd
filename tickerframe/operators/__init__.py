"""DataFrame-to-DataFrame operators over quote lines, runs, lists and studies."""
