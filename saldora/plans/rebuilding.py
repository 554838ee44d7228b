"""Full-refresh jobs, including those that rebuild a table from its own contents.

New data is published only after it is fully staged, so an interrupted job loses no rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from saldora import tables
from saldora.loans.deals import count_copies, flag_conflicts
from saldora.marts.account_history import clean_history
from saldora.marts.daily_balances import (
    build_mart_with_counts,
    daily_balance_mart,
    fix_openings,
)
from saldora.marts.loan_holidays import loan_holiday_mart
from saldora.plans.audit import publish_with_change_list
from saldora.plans.loading import load_feeds
from saldora.schema import Table
from saldora.session import checkpoint
from saldora.sources.feeds import CURRENCY_NAMES, LOAN_FEEDS
from saldora.sources.warehouse import Warehouse

LOAN_TABLES = (tables.DEALS, tables.HOLIDAYS, tables.PRODUCTS)
DAILY_BALANCE_TABLES = (tables.RAW_ACCOUNTS, tables.RAW_BALANCES, tables.CURRENCY_NAMES)


def rebuild_table(
    warehouse: Warehouse,
    target: Table,
    transform: Callable[..., DataFrame],
    *sources: Table
) -> None:
    """Overwrite ``target`` with ``transform`` applied to ``sources``, which may include it."""
    df = transform(*map(warehouse.read, sources))
    warehouse.publish(warehouse.stage_replace(target, df))


def build_loan_holiday_mart(warehouse: Warehouse) -> None:
    """Write each deal version with its repayment holiday and product name."""
    rebuild_table(warehouse, tables.LOAN_HOLIDAY_MART, loan_holiday_mart, *LOAN_TABLES)


def reload_loan_holiday_mart(warehouse: Warehouse, lines: DataFrame) -> None:
    """Load pending deal and product files, then rebuild the mart from the updated sources."""
    load_feeds(warehouse, lines, LOAN_FEEDS)
    build_loan_holiday_mart(warehouse)


def build_daily_balance_mart(warehouse: Warehouse) -> None:
    """Write each raw account with its currency name and daily opening and closing balances."""
    rebuild_table(
        warehouse, tables.DAILY_BALANCE_MART, daily_balance_mart, *DAILY_BALANCE_TABLES
    )


def repair_daily_balance_mart(warehouse: Warehouse) -> None:
    """Rewrite the stored mart so that opening balances match the previous closing balances."""
    rebuild_table(
        warehouse, tables.DAILY_BALANCE_MART, fix_openings, tables.DAILY_BALANCE_MART
    )


def reload_currency_dictionary(warehouse: Warehouse, lines: DataFrame) -> None:
    """Refresh the currency lookup from files, then rebuild and repair the daily balance mart."""

    def build_repaired_mart(*sources: DataFrame) -> DataFrame:
        return fix_openings(*build_mart_with_counts(*sources))

    load_feeds(warehouse, lines, [CURRENCY_NAMES])
    rebuild_table(
        warehouse, tables.DAILY_BALANCE_MART, build_repaired_mart, *DAILY_BALANCE_TABLES
    )


def build_account_history(warehouse: Warehouse) -> None:
    """Write the cleaned account history to its own table, as loads keep updating the dimension."""
    rebuild_table(warehouse, tables.ACCOUNT_HISTORY, clean_history, tables.ACCOUNTS)


def deduplicate_deals(warehouse: Warehouse) -> DataFrame:
    """Drop exact duplicate deals and return the rest with occurrence counts and conflict flags.

    Rows that had duplicates are also saved to an audit table, since a rerun cannot identify them.
    """
    deduplicated = checkpoint(count_copies(warehouse.read(tables.DEALS)))
    staged_write = warehouse.stage_replace(tables.DEALS, deduplicated)
    publish_with_change_list(
        warehouse,
        [staged_write],
        tables.MERGED_DEALS,
        deduplicated.filter("copies > 1"),
    )
    return flag_conflicts(deduplicated)
