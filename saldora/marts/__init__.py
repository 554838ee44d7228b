"""Data mart business logic, implemented as DataFrame transformations."""
