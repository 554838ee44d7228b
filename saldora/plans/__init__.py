"""Batch jobs that read and write warehouse tables, with audit logging.

Functions named ``stage_*`` write their output and return it as staged changes, so that a calling
job can publish them together with its own progress. All other jobs publish their own changes.
"""
