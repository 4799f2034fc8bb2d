"""Stored history of bars, ratios and factors."""
