"""Data quality checks for files, postings, versions and balances."""
