"""Saldora: a bank ledger data warehouse on Apache Spark.

It loads CSV extracts, builds turnover, balance and loan marts, runs the month-end close with
Form 101, and validates and analyses the results. See the README for an overview of the packages.
"""

__version__ = "0.1.0"
