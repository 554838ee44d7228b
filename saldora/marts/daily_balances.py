"""Daily opening and closing balances from the raw layer, with fixes for day-to-day mismatches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, date_sub, expr, last, lead

from saldora.functions.periods import explode_date_range
from saldora.operators.merge import get_max_row_per_key
from saldora.operators.ordering import ascending, with_adjacent_values, with_row_number
from saldora.operators.skew import (
    KeyCounts,
    broadcast_or_salted_join,
    join_with_key_counts,
)
from saldora.tables import DAILY_BALANCE_MART

UNKNOWN_CURRENCY = "-1"

# Order each account's rows by date. The other columns are only deterministic tie-breakers.
ROW_ORDER = (
    "effective_date",
    "account_out_sum",
    "currency_name",
    "department_rk",
    "account_in_sum",
)


def daily_balance_mart(
    accounts: DataFrame, balances: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Left join accounts to their daily balances and currency names.

    Currency validity dates are ignored, so a code with several versions yields one row per version.
    """
    return build_mart_with_counts(accounts, balances, currencies)[0]


def build_mart_with_counts(
    accounts: DataFrame, balances: DataFrame, currencies: DataFrame
) -> tuple[DataFrame, KeyCounts]:
    """Return ``daily_balance_mart`` and its account key counts, for reuse by the balance fixes."""
    joined, counts = join_with_key_counts(accounts, balances, ["account_rk"], "left")
    currency_names = currencies.select("currency_cd", "currency_name")
    enriched = broadcast_or_salted_join(joined, currency_names, ["currency_cd"], "left")
    return (
        DAILY_BALANCE_MART.conform(
            enriched.fillna({"currency_name": UNKNOWN_CURRENCY})
        ),
        counts,
    )


def fix_openings(mart: DataFrame, counts: KeyCounts | None = None) -> DataFrame:
    """Set each opening balance to the closing balance of the account's previous row."""
    return _correct_from_adjacent_row(
        mart, counts, "account_in_sum", "account_out_sum", step=-1
    )


def fix_closing_balances(mart: DataFrame, counts: KeyCounts | None = None) -> DataFrame:
    """Set each closing balance to the opening balance of the account's next row."""
    return _correct_from_adjacent_row(
        mart, counts, "account_out_sum", "account_in_sum", step=1
    )


def with_row_numbers(mart: DataFrame) -> DataFrame:
    """Add a global ``row_no`` ordered by account and date."""
    numbered = with_row_number(mart, ascending(["account_rk", *ROW_ORDER]), "row_no")
    return numbered.select("row_no", *mart.columns)


def deduplicate_daily_balances(balances: DataFrame) -> DataFrame:
    """Keep one row per account and day, by highest closing and then highest opening balance."""
    key = ["account_rk", "effective_date"]
    return get_max_row_per_key(
        balances.dropna(subset=key), key, ["account_out_sum", "account_in_sum"]
    )


def forward_fill_missing_days(balances: DataFrame) -> DataFrame:
    """Fill each account's date gaps, using the last known closing balance for both balances."""
    window = Window.partitionBy("account_rk").orderBy("effective_date")
    fill_end_date = coalesce(
        date_sub(lead("effective_date").over(window), 1), "effective_date"
    )
    last_closing = last("account_out_sum", ignorenulls=True).over(window)
    return (
        deduplicate_daily_balances(balances)
        .withColumns({"until": fill_end_date, "carried": last_closing})
        .withColumn("day", explode_date_range("effective_date", "until"))
        .withColumn("is_filled", expr("day > effective_date"))
        .selectExpr(
            "account_rk",
            "day as effective_date",
            "if(is_filled, carried, account_in_sum) as account_in_sum",
            "if(is_filled, carried, account_out_sum) as account_out_sum",
            "is_filled",
        )
    )


def _correct_from_adjacent_row(
    mart: DataFrame,
    counts: KeyCounts | None,
    target_col: str,
    source_col: str,
    step: int,
) -> DataFrame:
    """Copy the adjacent row's value, even across date gaps, unless either value is null."""
    order_by = ascending(ROW_ORDER)
    paired = with_adjacent_values(
        mart, "account_rk", order_by, step, {"trusted": source_col}, counts=counts
    )
    corrected = expr(f"if({target_col} is null, null, coalesce(trusted, {target_col}))")
    return paired.withColumn(target_col, corrected).drop("trusted")
