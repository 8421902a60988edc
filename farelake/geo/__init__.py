"""Geospatial trip analysis: zones, grid cells, routes and the travel network."""
