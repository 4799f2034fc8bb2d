"""Data quality and completeness reports."""
