"""Readers and writers for trip files, code lists, stored tables and scratch space."""
