"""DataFrame functions for the star schema: cleaning rules, dimensions, fact table and data tests."""
