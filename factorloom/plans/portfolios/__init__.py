"""Accounting and reporting for externally constructed portfolios."""
