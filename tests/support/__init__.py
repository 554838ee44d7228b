"""Helpers for building test inputs and independently computing expected results."""
