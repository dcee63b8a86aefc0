"""DataFrame-to-DataFrame operators: change-data capture, rollups, checks, sketches."""
