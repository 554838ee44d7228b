"""Daily closing balances per account, in the account currency and in roubles.

Each balance is the previous calendar day's balance plus the day's signed turnover. An account has
a balance on every day covered by a version with a known type, end date included. After a gap, the
balance restarts from 0. Rouble balances accumulate rouble turnover and are never revalued.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    date_sub,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
)

from saldora.functions.accounts import ACTIVE, PASSIVE, has_known_type, signed_movement
from saldora.functions.money import rate_or_one, to_roubles
from saldora.functions.periods import Period, explode_date_range
from saldora.marts.dimensions import get_all_daily_rates, with_rates
from saldora.operators.merge import union_all
from saldora.operators.temporal import (
    filter_valid_on,
    join_latest_valid_version,
    filter_overlapping_period,
    with_validity,
)
from saldora.session import get_target_bytes_per_task
from saldora.tables import BALANCES

# Maps each balance column to its debit and credit turnover columns.
TURNOVER_COLUMNS_BY_BALANCE = {
    "balance_out": ("debet_amount", "credit_amount"),
    "balance_out_rub": ("debet_amount_rub", "credit_amount_rub"),
}

# Uncompressed size of a mart row: a date, a key and two 23-digit amounts.
ROW_BYTES = 4 + 8 + 2 * 10


def seed_balances(snapshots: DataFrame, rates: DataFrame, day: date) -> DataFrame:
    """Build mart rows from the snapshot for ``day``.

    Balances are converted to roubles using the snapshot's currency. A missing rate defaults to 1.
    """
    period = Period.day(day)
    return BALANCES.conform(
        with_rates(
            snapshots.filter(period.contains("on_date")),
            get_all_daily_rates(rates, period.months),
        )
        .withColumn("rate", rate_or_one())
        .withColumn("balance_out_rub", to_roubles("balance_out"))
    )


def next_day_balances(
    accounts: DataFrame, balances: DataFrame, turnover: DataFrame, day: date
) -> DataFrame:
    """Roll the mart forward to ``day``. Conflicting inputs for an account each produce a row."""
    period = Period.day(day)
    previous_balances = balances.filter(
        Period.day(period.eve).contains("on_date")
    ).drop("on_date")
    day_turnover = turnover.filter(period.contains("on_date")).drop("on_date")
    closing_balances = {
        balance: expr(f"coalesce({balance}, 0)") + signed_movement(*turnover_columns)
        for balance, turnover_columns in TURNOVER_COLUMNS_BY_BALANCE.items()
    }
    return BALANCES.conform(
        filter_valid_on(_filter_known_type_versions(accounts), day)
        .select("account_rk", "char_type")
        .distinct()
        .join(previous_balances, "account_rk", "left")
        .join(day_turnover, "account_rk", "left")
        .withColumns({"on_date": lit(day), **closing_balances})
    )


def compute_balance_spans(
    accounts: DataFrame,
    opening_balances: DataFrame,
    turnover: DataFrame,
    period: Period,
) -> DataFrame:
    """Compute balances for a whole period at once, as date spans with a constant balance.

    A balance changes only when the account has turnover or a version starts, so only those days
    are shuffled and summed. ``opening_balances`` holds the mart rows for the day before the period.
    The result has ``account_rk``, ``first_day``, ``last_day``, both balances and ``ambiguity``,
    which is null unless the account's inputs allow more than one balance. See ``daily_balances``
    and ``find_ambiguous_accounts``.
    """
    account_window = Window.partitionBy("account_rk")
    date_window = account_window.orderBy("first_day")
    run_window = Window.partitionBy("account_rk", "run").orderBy("first_day")
    is_after_gap = lag("open_until").over(date_window) < date_sub("first_day", 1)
    ambiguity = expr("""case when opening_rows > 1 then 'several_openings'
                when turnover_rows > 1 then 'several_turnover_rows'
                when active_until >= first_day and passive_until >= first_day then 'both_types'
           end""")
    char_type = expr(f"""case when active_until >= first_day then '{ACTIVE}'
                 when passive_until >= first_day then '{PASSIVE}' end""")
    # The day before the period has no account type, so its movement is null and the opening
    # balance is summed instead.
    running_balances = {
        name: F.sum(coalesce(signed_movement(debit=name, credit="0"), name)).over(
            run_window
        )
        for name in TURNOVER_COLUMNS_BY_BALANCE
    }
    return (
        _build_balance_events(accounts, opening_balances, turnover, period)
        .withColumns(
            {
                end: F.max(end).over(date_window)
                for end in ("active_until", "passive_until")
            }
        )
        .withColumn(
            "open_until", greatest("active_until", "passive_until", lit(period.eve))
        )
        .withColumns(
            {
                "char_type": char_type,
                "run": count_if(is_after_gap).over(date_window),
                "last_day": least(
                    "open_until", date_sub(lead("first_day").over(date_window), 1)
                ),
                "ambiguity": F.max(ambiguity).over(account_window),
            }
        )
        .filter(
            f"first_day = date'{period.eve}' or char_type is not null or ambiguity is not null"
        )
        .withColumns(running_balances)
        .selectExpr(
            "account_rk",
            "first_day",
            "last_day",
            *TURNOVER_COLUMNS_BY_BALANCE,
            "ambiguity",
        )
    )


def repartition_by_week(spans: DataFrame, period: Period) -> DataFrame:
    """Split checkpointed ``spans`` by week and repartition so each task holds part of one week.

    Their ``daily_balances`` can then be written without another shuffle, so an unchanged balance is
    shuffled once per week instead of once per day. Partitions are sized by the resulting daily
    rows, whereas Spark would size them by spans. Weeks are counted from the start of ``period``.
    """
    start = f"date'{period.first}'"
    end = f"date'{period.last}'"

    def week_index_sql(date_column: str) -> str:
        return f"int(datediff({date_column}, {start}) div 7)"

    def clip_to_range(lower_bound: str, upper_bound: str) -> dict[str, Column]:
        return {
            "first_day": expr(f"greatest(first_day, {lower_bound})"),
            "last_day": expr(f"least(last_day, {upper_bound})"),
        }

    exploded_weeks = expr(
        f"explode(sequence({week_index_sql('first_day')}, {week_index_sql('last_day')}))"
    )
    weekly_spans = (
        spans.withColumns(clip_to_range(start, end))
        .filter("ambiguity is null and first_day <= last_day")
        .withColumn("week", exploded_weeks)
        .withColumns(
            clip_to_range(
                f"date_add({start}, 7 * week)", f"date_add({start}, 7 * week + 6)"
            )
        )
    )
    daily_row_count = expr("sum(datediff(last_day, first_day) + 1)")
    bytes_by_week = {
        week: count * ROW_BYTES
        for week, count in weekly_spans.groupBy("week").agg(daily_row_count).collect()
    }
    bytes_per_task = get_target_bytes_per_task(
        spans.sparkSession, sum(bytes_by_week.values())
    )
    partitions_per_week = math.ceil(
        max(bytes_by_week.values(), default=1) / bytes_per_task
    )
    partition_id = expr(
        f"{week_index_sql('first_day')} * {partitions_per_week} + pmod(hash(account_rk), {partitions_per_week})"
    )
    return weekly_spans.drop("week").repartitionById(
        (max(bytes_by_week, default=0) + 1) * partitions_per_week, partition_id
    )


def daily_balances(spans: DataFrame) -> DataFrame:
    """Explode the output of ``compute_balance_spans`` into daily mart rows.

    Includes the day before the period. Ambiguous accounts are excluded entirely.
    """
    valid_spans = spans.filter("ambiguity is null")
    return BALANCES.conform(
        valid_spans.withColumn("on_date", explode_date_range("first_day", "last_day"))
    )


def carry_forward_rejections(spans: DataFrame, rejected: DataFrame) -> DataFrame:
    """Replace the spans of accounts ``rejected`` in the previous period with rejection rows."""
    prior_rejections = rejected.selectExpr("account_rk", "reason as ambiguity")
    return union_all(
        [spans.join(prior_rejections, "account_rk", "left_anti"), prior_rejections]
    )


def find_ambiguous_accounts(spans: DataFrame, period: Period) -> DataFrame:
    """Return the accounts excluded by ``daily_balances``, each with one ``reason``."""
    rejected = spans.filter("ambiguity is not null").selectExpr(
        f"date'{period.first}' as from_date",
        "account_rk",
        "ambiguity as reason",
        "first_day is null as carried_forward",
    )
    return rejected.distinct()


def with_account_version(
    balances: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Join each balance in ``period`` to the latest valid account version with a known type."""
    versions = filter_overlapping_period(_filter_known_type_versions(accounts), period)
    period_balances = balances.filter(period.contains("on_date"))
    return join_latest_valid_version(
        period_balances, versions, "account_rk", "on_date", "inner"
    )


def _filter_known_type_versions(accounts: DataFrame) -> DataFrame:
    """Add validity columns and keep versions with a known type, as only those have a balance."""
    return with_validity(accounts.filter(has_known_type()))


def _build_balance_events(
    accounts: DataFrame,
    opening_balances: DataFrame,
    turnover: DataFrame,
    period: Period,
) -> DataFrame:
    """Return one row per account and day with an opening balance, a version start or turnover.

    The two balance columns hold the opening balance on the day before the period, and debit minus
    credit on other days. Nearly all account-days have a single row, so a groupBy would add a
    shuffle without reducing the data. Rows are merged with a per-account window ordered by day
    instead, which the running balances need anyway.
    """
    clipped_end = f"least(valid_to, date'{period.last}')"
    version_events = (
        filter_overlapping_period(_filter_known_type_versions(accounts), period)
        .filter("valid_from <= valid_to")
        .selectExpr(
            "account_rk",
            f"greatest(valid_from, date'{period.first}') as on_date",
            f"if(char_type = '{ACTIVE}', {clipped_end}, null) as active_until",
            f"if(char_type = '{PASSIVE}', {clipped_end}, null) as passive_until",
        )
    )
    opening_day = Period.day(period.eve)
    opening_events = opening_balances.filter(
        opening_day.contains("on_date")
    ).selectExpr("*", "1 as seeded")
    turnover_events = turnover.filter(period.contains("on_date")).selectExpr(
        "account_rk",
        "on_date",
        *(
            f"{debit} - {credit} as {name}"
            for name, (debit, credit) in TURNOVER_COLUMNS_BY_BALANCE.items()
        ),
        "1 as moved",
    )
    value_columns = ("active_until", "passive_until", *TURNOVER_COLUMNS_BY_BALANCE)
    date_window = Window.partitionBy("account_rk").orderBy("first_day")
    same_day_window = date_window.rangeBetween(Window.currentRow, Window.currentRow)
    return (
        union_all([version_events, opening_events, turnover_events])
        .withColumnRenamed("on_date", "first_day")
        .select(
            "account_rk",
            "first_day",
            F.count("seeded").over(same_day_window).alias("opening_rows"),
            F.count("moved").over(same_day_window).alias("turnover_rows"),
            *(F.max(name).over(same_day_window).alias(name) for name in value_columns),
            lag("first_day").over(date_window).alias("previous_day"),
        )
        .filter("previous_day is distinct from first_day")
        .drop("previous_day")
    )
