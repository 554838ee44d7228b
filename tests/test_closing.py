"""Tests for the data mart jobs, using a sample month with hand-calculated results."""

from datetime import date, timedelta

import pytest

from saldora import tables
from saldora.plans import closing
from saldora.plans.audit import read_procedure_log
from tests.support import worked_month
from tests.support.compare import assert_same_rows
from tests.support.rows import jan, store
from tests.support.running import SimulatedCrash, CrashBeforePublishWarehouse
from tests.support.worked_month import (
    MONTH,
    NULL_AMOUNTS,
    EXPECTED_REPORT,
    EXPECTED_TURNOVER,
    YEAR_END,
    account,
    posting,
)


@pytest.fixture
def bank(warehouse):
    store(warehouse, worked_month.SOURCES)
    return warehouse


def test_month_close_recovers_from_crash_at_each_step(bank):
    closing.fill_turnover(bank, jan(9))
    for _ in range(3):
        with pytest.raises(SimulatedCrash):
            closing.close_month(
                CrashBeforePublishWarehouse(bank, publications=1), jan(1)
            )
    closing.close_month(CrashBeforePublishWarehouse(bank, publications=1), jan(1))

    assert_same_rows(bank.read(tables.TURNOVER), EXPECTED_TURNOVER)
    assert_same_rows(
        bank.read(tables.BALANCES, [jan(31)]).drop("on_date"),
        [(1, 1070, 1070), (2, 16, 653), (3, 570, 570), (4, 150, 150)],
    )
    assert_same_rows(bank.read(tables.FORM101), EXPECTED_REPORT)
    log = read_procedure_log(bank).collect()
    assert [(row.proc_name, row.on_date, row.row_count) for row in reversed(log)] == [
        *(
            ("ds.fill_account_turnover_f", jan(day), n)
            for day, n in ((9, 2), (11, 2), (31, 1))
        ),
        ("ds.fill_account_balance_2017_12_31_f", YEAR_END, 3),
        *(("ds.fill_account_balance_f", jan(day), 4) for day in range(1, 32)),
        ("dm.fill_f101_round_f", date(2018, 2, 1), 4),
    ]
    assert [row.recency for row in log] == list(range(1, 37))
    assert all(
        row.duration == row.end_time - row.start_time > timedelta(0) for row in log
    )


def test_rerun_clears_newly_empty_partitions_and_preserves_others(bank):
    closing.fill_turnover(bank, jan(1), jan(31))
    store(bank, {tables.POSTINGS: []})
    closing.fill_turnover(bank, jan(9))
    assert_same_rows(bank.read(tables.TURNOVER), EXPECTED_TURNOVER[2:])
    assert bank.read(tables.PROCEDURE_LOG).count() == 3


def test_reversed_date_range_is_noop(bank):
    closing.fill_turnover(bank, jan(31), jan(1))
    closing.fill_balances(bank, jan(31), jan(1), from_snapshot=True)
    closing.backfill(bank, date(2018, 3, 1), jan(1))
    for table in (
        tables.TURNOVER,
        tables.BALANCES,
        tables.FORM101,
        tables.PROCEDURE_LOG,
    ):
        assert bank.folders(table) == []


def test_period_balances_match_daily_roll_forward(bank):
    account_versions = [
        account(1, 40101, "А", last=jan(1)),
        account(1, 40101, "П", first=jan(2)),
        account(2, 40101, "А", 35, "840", last=jan(1)),
        account(2, 40101, "А", 35, "840", first=jan(3)),
    ]
    postings = [
        posting(jan(d), a, 3 - a, 5 * d + a, 7 * d * a)
        for d in (1, 2, 3)
        for a in (1, 2)
    ]
    store(bank, {tables.ACCOUNTS: account_versions, tables.POSTINGS: postings})
    closing.fill_turnover(bank, jan(1), jan(3))
    closing.seed_balances(bank, YEAR_END)
    for day in (1, 2, 3):
        closing.fill_balance_day(bank, jan(day))
    daily_balances = bank.read(tables.BALANCES).collect()

    closing.fill_balances(bank, jan(1), jan(3), from_snapshot=True)
    assert_same_rows(bank.read(tables.BALANCES), daily_balances)
    closing.fill_balances(bank, jan(2), jan(3))
    assert_same_rows(bank.read(tables.BALANCES), daily_balances)


def test_form101_overwrites_only_target_month_and_can_merge_keys(bank):
    december_row = (date(2017, 12, 1), YEAR_END, "А", "40101", "А", *[1] * 12)
    store(bank, {tables.FORM101: [december_row]})
    closing.backfill(bank, jan(1), jan(1), from_snapshot=True)
    closing.fill_form101(bank, date(2018, 2, 15), merge_keys=True)

    merged_row = (
        *MONTH,
        "А",
        "40303",
        "П",
        *NULL_AMOUNTS,
        *(50, 0, 50),
        *(200, 0, 200),
        150,
        0,
        150,
    )
    assert_same_rows(
        bank.read(tables.FORM101), [december_row, *EXPECTED_REPORT[:2], merged_row]
    )
    assert read_procedure_log(bank).first().on_date == date(2018, 2, 15)


def test_next_month_opens_with_stored_closing_balance(bank):
    february = date(2018, 2, 1)
    postings = [posting(day, 1, 1, 5, 7) for day in (jan(31), february)]
    full_year_account = account(1, 40101, "А", last=date(2018, 12, 31))
    store(bank, {tables.ACCOUNTS: [full_year_account], tables.POSTINGS: postings})
    closing.close_month(bank, jan(1))
    closing.backfill(bank, february, february)
    assert_same_rows(
        bank.read(tables.FORM101).select(
            "from_date", "balance_in_total", "balance_out_total"
        ),
        [(jan(1), 1000, 1002), (february, 1002, 1004)],
    )


@pytest.fixture
def ambiguous_bank(bank):
    """Return a warehouse with ambiguous account data.

    Account 2 has two opening balances, account 3 has duplicate turnover rows in January,
    and account 4 has both account types in February.
    """
    full_year_kwargs = {"last": date(2018, 12, 31)}
    account_versions = [
        account(n, 40101, "А", **full_year_kwargs) for n in (1, 2, 3, 4)
    ]
    account_versions += [account(3, 40101, "А", first=jan(2), last=jan(20))]
    account_versions += [
        account(4, 40101, "П", first=date(2018, 2, 9), **full_year_kwargs)
    ]
    rates = [("2017-12-01", None, 35, 50), ("2017-12-02", jan(2), 35, 60)]
    store(bank, {tables.ACCOUNTS: account_versions, tables.RATES: rates})
    return bank


def test_seed_and_roll_forward_match_month_close(ambiguous_bank):
    bank = ambiguous_bank
    marts = (tables.BALANCES, tables.REJECTED_ACCOUNTS, tables.FORM101)
    closing.fill_turnover(bank, *MONTH)
    closing.seed_balances(bank, YEAR_END)
    for _ in range(2):
        closing.fill_balances(bank, *MONTH)
    closing.fill_form101(bank, date(2018, 2, 1))
    stepwise_results = [bank.read(table).collect() for table in marts]

    closing.close_month(bank, jan(1))
    assert {row.account_rk for row in stepwise_results[0]} == {1, 4}
    for table, rows in zip(marts, stepwise_results):
        assert_same_rows(bank.read(table), rows)


def test_continue_month_excludes_rejected_accounts_and_preserves_prior_month(
    ambiguous_bank,
):
    bank, february = ambiguous_bank, date(2018, 2, 1)
    closing.close_month(bank, jan(1))
    january_partitions = bank.folders(tables.BALANCES)
    for _ in range(2):
        closing.continue_month(bank, february)

    assert (
        bank.folders(tables.BALANCES)[: len(january_partitions)] == january_partitions
    )
    assert_same_rows(
        bank.read(tables.BALANCES).groupBy("account_rk").count(), [(1, 60), (4, 31)]
    )
    assert_same_rows(
        bank.read(tables.REJECTED_ACCOUNTS, [february]).drop("from_date"),
        [
            (2, "several_openings", True),
            (3, "several_turnover_rows", True),
            (4, "both_types", False),
        ],
    )


def test_month_close_resumed_after_new_postings_matches_fresh_run(bank):
    store(bank, {tables.POSTINGS: worked_month.SOURCES[tables.POSTINGS][2:]})
    with pytest.raises(SimulatedCrash):
        closing.close_month(CrashBeforePublishWarehouse(bank, publications=2), jan(1))
    store(bank, {tables.POSTINGS: worked_month.SOURCES[tables.POSTINGS]})
    closing.close_month(bank, jan(1))
    assert_same_rows(bank.read(tables.TURNOVER), EXPECTED_TURNOVER)
    assert_same_rows(bank.read(tables.FORM101), EXPECTED_REPORT)
