"""Reconciled trial balances by account, ledger, chart of accounts level and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, trunc

from saldora.functions.accounts import (
    has_known_type,
    is_rouble,
    extract_ledger_account,
    signed_movement,
)
from saldora.functions.money import money, rate_or_one, to_roubles, total
from saldora.functions.periods import Period
from saldora.marts.balances import with_account_version
from saldora.marts.dimensions import (
    get_latest_ledgers,
    get_effective_daily_rates,
    with_rates,
)
from saldora.marts.form101 import sums_by_currency_class
from saldora.operators.merge import get_max_row_per_key, union_all
from saldora.operators.temporal import filter_overlapping_period, with_validity
from saldora.tables import FORM101, FORM101_MEASURES

TRIAL_BALANCE_MEASURES = ("opening_rub", "debet_rub", "credit_rub", "closing_rub")
CHART_LEVELS = ("chapter", "section_number", "ledger1_account", "ledger_account")


def build_trial_balance(
    snapshots: DataFrame,
    movements: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    period: Period,
) -> DataFrame:
    """Return one row per account with opening, debit, credit and closing amounts in roubles.

    Attributes come from the account's latest version in the period, and the account is excluded if
    that version has no known type. Opening balances come from the snapshot for the day before the
    period. ``movements`` is the output of ``build_all_movements``.
    """
    prior_day = Period.day(period.eve)
    opening_balances = (
        with_rates(
            snapshots.filter(prior_day.contains("on_date")),
            get_effective_daily_rates(rates, prior_day.months),
        )
        .withColumn("rate", rate_or_one())
        .select("account_rk", to_roubles("balance_out").alias("opening_rub"))
    )
    period_movements = movements.filter(period.contains("on_date")).selectExpr(
        "account_rk", "debet_amount_rub as debet_rub", "credit_amount_rub as credit_rub"
    )
    input_measures = TRIAL_BALANCE_MEASURES[:-1]
    aggregations = [total(measure).alias(measure) for measure in input_measures]
    amounts = (
        union_all([opening_balances, period_movements])
        .groupBy("account_rk")
        .agg(*aggregations)
    )
    versions = filter_overlapping_period(with_validity(accounts), period).select(
        "account_rk",
        "valid_from",
        extract_ledger_account().alias("ledger_account"),
        "char_type",
        "currency_code",
    )
    return (
        get_max_row_per_key(versions, ["account_rk"], ["valid_from"])
        .filter(has_known_type())
        .join(amounts, "account_rk", "left")
        .withColumns(
            {measure: money(f"coalesce({measure}, 0)") for measure in input_measures}
        )
        .withColumn("movement", signed_movement("debet_rub", "credit_rub"))
        .withColumn("closing_rub", money("opening_rub + movement"))
        .drop("valid_from", "movement")
    )


def build_corrected_form101(
    trial_balance: DataFrame, ledgers: DataFrame, period: Period
) -> DataFrame:
    """Build Form 101 from ``build_trial_balance`` rows, with no double counting or missing keys."""
    aggregations = map(sums_by_currency_class, TRIAL_BALANCE_MEASURES, FORM101_MEASURES)
    return FORM101.conform(
        trial_balance.withColumn("in_roubles", is_rouble())
        .groupBy("ledger_account", col("char_type").alias("characteristic"))
        .agg(
            *(column for measure_columns in aggregations for column in measure_columns)
        )
        .join(get_latest_ledgers(ledgers, "chapter"), "ledger_account")
        .withColumns({"from_date": lit(period.first), "to_date": lit(period.last)})
    )


def compare_form101(standard: DataFrame, corrected: DataFrame) -> DataFrame:
    """Return the ledger totals that differ between the standard and corrected reports.

    ``standard`` must be built with ``merge_keys`` so that every row belongs to a ledger. Its
    turnover and closing balance repeat on each row of a ledger and are counted only once here.
    """

    def aggregate_ledger_totals(
        report: DataFrame, value_column: str, repeated_measures: Sequence[str] = ()
    ) -> DataFrame:
        ledger_totals = report.groupBy("ledger_account").agg(
            *(
                money(
                    f"{'max' if measure in repeated_measures else 'sum'}({measure}_total)"
                ).alias(measure)
                for measure in FORM101_MEASURES
            )
        )
        return ledger_totals.unpivot(
            "ledger_account", list(FORM101_MEASURES), "measure", value_column
        )

    return (
        aggregate_ledger_totals(
            standard, "reported_rub", repeated_measures=FORM101_MEASURES[1:]
        )
        .join(
            aggregate_ledger_totals(corrected, "corrected_rub"),
            ["ledger_account", "measure"],
            "full",
        )
        .fillna(0)
        .withColumn("difference_rub", money("reported_rub - corrected_rub"))
        .filter("difference_rub != 0")
    )


def roll_up_chart_of_accounts(
    trial_balance: DataFrame, ledgers: DataFrame
) -> DataFrame:
    """Sum ``build_trial_balance`` rows by account type at every level of the chart of accounts.

    ``depth`` is the number of levels a row is grouped by, with 0 for the grand total. It
    distinguishes a subtotal from a group whose key is null.
    """
    aggregations = [total(measure).alias(measure) for measure in TRIAL_BALANCE_MEASURES]
    grouping_sets = [
        ["char_type", *CHART_LEVELS[:depth]] for depth in range(len(CHART_LEVELS) + 1)
    ]
    return (
        trial_balance.groupBy("ledger_account", "char_type")
        .agg(expr("count(*) as accounts"), *aggregations)
        .join(get_latest_ledgers(ledgers, *CHART_LEVELS[:-1]), "ledger_account")
        .groupingSets(grouping_sets, "char_type", *CHART_LEVELS)
        .agg(
            expr(f"{len(CHART_LEVELS)} - bit_count(grouping_id()) as depth"),
            expr("sum(accounts) as accounts"),
            *aggregations,
        )
        .select(
            "depth", "char_type", *CHART_LEVELS, "accounts", *TRIAL_BALANCE_MEASURES
        )
    )


def compute_daily_ledger_balances(
    balances: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Sum balances by day, ledger and account type, with the month-to-date average daily balance.

    ``period`` must start on the first of a month. Missing days count as 0 in the average.
    """
    month_window = Window.partitionBy(
        "ledger_account", "char_type", trunc("on_date", "month")
    )
    return (
        with_account_version(balances, accounts, period)
        .groupBy(
            "on_date", extract_ledger_account().alias("ledger_account"), "char_type"
        )
        .agg(
            expr("count(*) as accounts"), total("balance_out_rub").alias("balance_rub")
        )
        .withColumn(
            "so_far", F.sum("balance_rub").over(month_window.orderBy("on_date"))
        )
        # A decimal(2, 0) divisor keeps 11 decimal places in the quotient before rounding.
        .withColumn(
            "average_balance_rub", money("so_far / cast(day(on_date) as decimal(2, 0))")
        )
        .drop("so_far")
    )
