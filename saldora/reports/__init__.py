"""Accounting reports by ledger and by account."""
