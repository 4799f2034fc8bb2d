"""Factor diagnostics and market risk analytics."""
