"""Shared column expressions: timestamps, exact decimal arithmetic, spatial grids and casts."""
