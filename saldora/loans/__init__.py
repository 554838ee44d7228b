"""Loan book and repayment holiday analytics."""
