"""Cleaned version history of the account dimension."""

from pyspark.sql import DataFrame

from saldora.operators.intervals import flatten_versions
from saldora.operators.temporal import with_validity
from saldora.tables import ACCOUNT_HISTORY

ACCOUNT_STATE_COLUMNS = ("account_number", "char_type", "currency_rk", "currency_code")


def clean_history(accounts: DataFrame) -> DataFrame:
    """Resolve overlapping versions by latest start date and merge identical adjacent versions."""
    versions = flatten_versions(
        with_validity(accounts), "account_rk", ACCOUNT_STATE_COLUMNS
    )
    column_mapping = {
        "valid_from": "data_actual_date",
        "valid_to": "data_actual_end_date",
    }
    return ACCOUNT_HISTORY.conform(versions.withColumnsRenamed(column_mapping))
