"""Data quality audits for source files, staged trips and incremental loads."""
