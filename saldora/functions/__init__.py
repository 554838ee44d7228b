"""Column expressions and small value types shared by all jobs."""
