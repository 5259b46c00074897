"""Geospatial demand analysis."""
