"""Reports, listings and statistics over cleaned trips."""
