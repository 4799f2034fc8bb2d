"""Tables maintained incrementally by streaming jobs."""
