"""I/O for market tables, landed files, stage outputs, persisted state and scratch tables."""
