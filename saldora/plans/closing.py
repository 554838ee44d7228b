"""Jobs that populate the turnover mart, the balance mart and Form 101, and run month-end close.

Each job overwrites only the requested days or months, even if the result is empty, and logs each
non-empty one. Mart writes are idempotent.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, coalesce, col, lit, when

from saldora.functions.periods import Period, distinct_month_starts
from saldora.marts import balances
from saldora.marts.form101 import boundary_days, form101
from saldora.marts.turnover import aggregate_daily_amounts, build_standard_turnover
from saldora.plans.audit import stage_days_with_log
from saldora.plans.balance_history import BalanceHistory, stage_starts
from saldora.plans.steps import Step, run_steps
from saldora.session import checkpoint, run_concurrently
from saldora.sources.warehouse import StagedChange, Warehouse
from saldora.tables import (
    ACCOUNTS,
    BALANCES,
    FORM101,
    LEDGERS,
    POSTINGS,
    PROCEDURE_LOG,
    RATES,
    REJECTED_ACCOUNTS,
    SNAPSHOTS,
    TURNOVER,
)

MART_SOURCES = (POSTINGS, SNAPSHOTS, ACCOUNTS, RATES, LEDGERS)

# Job names written to the procedure log. Monitoring depends on these values.
TURNOVER_PROCEDURE = "ds.fill_account_turnover_f"
SEED_PROCEDURE = "ds.fill_account_balance_{day:%Y_%m_%d}_f"
BALANCE_PROCEDURE = "ds.fill_account_balance_f"
FORM101_PROCEDURE = "dm.fill_f101_round_f"


def fill_turnover(
    warehouse: Warehouse, first: date, last: date | None = None, **rules: bool
) -> None:
    """Populate the turnover mart for one day or a date range.

    Pass ``require_both_sides=False`` or ``end_inclusive=True`` to relax the default rules.
    """
    warehouse.publish(
        *stage_turnover(warehouse, Period(first, last or first).days, **rules)
    )


def seed_balances(warehouse: Warehouse, day: date) -> None:
    """Seed the balance mart from the core system's snapshot for ``day``."""
    procedure_name = lit(SEED_PROCEDURE.format(day=day))
    mart_changes, start_change = run_concurrently(
        warehouse.spark,
        lambda: stage_days_with_log(
            warehouse,
            BALANCES,
            build_seed_balances(warehouse, day),
            [day],
            procedure_name,
        ),
        lambda: stage_starts(warehouse, Period.day(day), {day: True}),
    )
    warehouse.publish(*mart_changes, start_change)


def fill_balance_day(warehouse: Warehouse, day: date) -> None:
    """Roll the previous day's stored balances forward using the stored turnover for ``day``."""
    balances_df = balances.next_day_balances(
        warehouse.read(ACCOUNTS),
        warehouse.read(BALANCES, [Period.day(day).eve]),
        warehouse.read(TURNOVER, [day]),
        day,
    )
    warehouse.publish(
        *stage_days_with_log(
            warehouse, BALANCES, balances_df, [day], lit(BALANCE_PROCEDURE)
        )
    )


def fill_balances(
    warehouse: Warehouse, first: date, last: date, *, from_snapshot: bool = False
) -> None:
    """Populate the balance mart for a period from the preceding day's balances or snapshot."""
    warehouse.publish(
        *stage_balances(warehouse, Period(first, last), from_snapshot=from_snapshot)
    )


def fill_form101(
    warehouse: Warehouse, report_date: date, *, merge_keys: bool = False
) -> None:
    """Build Form 101 from the stored marts for the month before ``report_date``."""
    month = Period.month_before(report_date)
    warehouse.publish(
        *stage_form101(warehouse, month, lit(report_date), merge_keys=merge_keys)
    )


def close_month(warehouse: Warehouse, month: date) -> None:
    """Truncate the marts and the procedure log, then rebuild one month from its opening snapshot."""
    period = Period.month(month)
    tables_to_truncate = (TURNOVER, BALANCES, REJECTED_ACCOUNTS, FORM101, PROCEDURE_LOG)
    steps = [lambda: [warehouse.stage_truncate(table) for table in tables_to_truncate]]
    steps += build_closing_steps(warehouse, period, from_snapshot=True)
    run_steps(warehouse, f"close {period}", steps, MART_SOURCES)


def continue_month(warehouse: Warehouse, month: date) -> None:
    """Add a month to the turnover and balance marts, starting from the prior closing balances."""
    period = Period.month(month)
    *steps, _ = build_closing_steps(warehouse, period, from_snapshot=False)
    run_steps(warehouse, f"continue {period}", steps, MART_SOURCES)


def backfill(
    warehouse: Warehouse,
    first_month: date,
    last_month: date,
    *,
    from_snapshot: bool = False,
) -> None:
    """Backfill marts and reports for a range of months in one run, leaving other months unchanged."""
    period = Period(first_month, last_month).whole_months()
    steps = build_closing_steps(warehouse, period, from_snapshot=from_snapshot)
    run_steps(
        warehouse,
        f"backfill {period}",
        steps,
        MART_SOURCES,
        from_snapshot=from_snapshot,
    )


def build_closing_steps(
    warehouse: Warehouse, period: Period, *, from_snapshot: bool
) -> list[Step]:
    """Return the turnover, balance and report steps; each reads the prior step's published output."""
    return [
        lambda: stage_turnover(warehouse, period.days),
        lambda: stage_balances(warehouse, period, from_snapshot=from_snapshot),
        lambda: stage_form101(warehouse, period, log_date=add_months("day", 1)),
    ]


def stage_turnover(
    warehouse: Warehouse,
    days: Sequence[date],
    posting_filter: Column | None = None,
    **rules: bool,
) -> list[StagedChange]:
    """Stage turnover for any set of days, optionally restricting postings with ``posting_filter``."""
    postings = warehouse.read(POSTINGS, days)
    daily_amounts = aggregate_daily_amounts(
        postings if posting_filter is None else postings.filter(posting_filter)
    )
    turnover = build_standard_turnover(
        daily_amounts,
        warehouse.read(ACCOUNTS),
        warehouse.read(RATES),
        distinct_month_starts(days),
        **rules,
    )
    return stage_days_with_log(
        warehouse, TURNOVER, turnover, days, lit(TURNOVER_PROCEDURE)
    )


def stage_balances(
    warehouse: Warehouse, period: Period, *, from_snapshot: bool
) -> list[StagedChange]:
    """Stage daily balances for ``period``, along with the accounts rejected as ambiguous.

    By default, start from the closing balances of the day before the period, leave that day
    unchanged and carry earlier rejections forward. With ``from_snapshot``, or if that day is a seed
    date, restart from the core system's snapshot and overwrite that day without rejected accounts.
    """
    if period.is_empty:
        return []
    history = BalanceHistory(warehouse)
    use_snapshot = from_snapshot or period.eve in history.seeds
    write_period = Period(period.eve, period.last) if use_snapshot else period
    opening_balances = (
        build_seed_balances(warehouse, period.eve)
        if use_snapshot
        else warehouse.read(BALANCES, [period.eve])
    )
    turnover = warehouse.read(TURNOVER, period.days)
    spans = balances.compute_balance_spans(
        warehouse.read(ACCOUNTS), opening_balances, turnover, period
    )
    if (
        not use_snapshot
        and (prior_rejections := history.rejected_before(period)) is not None
    ):
        spans = balances.carry_forward_rejections(spans, prior_rejections)
    spans = checkpoint(spans)
    balances_df = balances.daily_balances(
        balances.repartition_by_week(spans, write_period)
    )
    procedure_name = balance_procedure_name([period.eve])
    mart_changes, *other_changes = run_concurrently(
        warehouse.spark,
        lambda: stage_days_with_log(
            warehouse,
            BALANCES,
            balances_df,
            write_period.days,
            procedure_name,
            arranged=True,
        ),
        lambda: warehouse.stage_replace(
            REJECTED_ACCOUNTS,
            balances.find_ambiguous_accounts(spans, period),
            period.days,
        ),
        lambda: stage_starts(
            warehouse, write_period, {write_period.first: True, period.first: False}
        ),
    )
    return [*mart_changes, *other_changes]


def balance_procedure_name(seed_dates: Iterable[date]) -> Column:
    """Build an expression for the procedure name logged for each ``day`` of the balance mart."""
    seed_cases = (
        when(col("day") == day, SEED_PROCEDURE.format(day=day)) for day in seed_dates
    )
    return coalesce(*seed_cases, lit(BALANCE_PROCEDURE))


def stage_form101(
    warehouse: Warehouse, period: Period, log_date: Column, *, merge_keys: bool = False
) -> list[StagedChange]:
    """Stage Form 101 for each month in ``period``. In ``log_date``, ``day`` is the month start."""
    if period.is_empty:
        return []
    report = form101(
        warehouse.read(ACCOUNTS),
        warehouse.read(LEDGERS),
        warehouse.read(BALANCES, boundary_days(period)),
        warehouse.read(TURNOVER, period.days),
        period,
        merge_keys=merge_keys,
    )
    procedure_name = lit(FORM101_PROCEDURE)
    return stage_days_with_log(
        warehouse, FORM101, report, period.months, procedure_name, log_date
    )


def build_seed_balances(warehouse: Warehouse, day: date) -> DataFrame:
    """Convert the core system's snapshot for ``day`` into balance mart rows."""
    return balances.seed_balances(
        warehouse.read(SNAPSHOTS, [day]), warehouse.read(RATES), day
    )
