"""Models fitted to factors and returns."""
