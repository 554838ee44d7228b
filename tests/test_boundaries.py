"""Boundary tests for checks and reports, using synthetic data and hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from saldora import tables
from saldora.functions.periods import Period
from tests.support.compare import assert_same_rows
from tests.support.rows import jan, write_dataset
from tests.support.running import QUERIES
from tests.support.worked_month import YEAR_END, account, ledger, posting

TINY = Decimal("0.00000001")


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, table_rows: dict, *dates):
        data_dir = write_dataset(
            tmp_path, dict.fromkeys(tables.SOURCE_TABLES, ()) | table_rows
        )
        return QUERIES[name](spark, data_dir, *dates)

    return run_query


def payment(day: date, payer: int, payee: int, amount=1):
    return posting(day, payee, payer, amount, amount)


def test_reversal_requires_swapped_amounts_within_seven_days(run):
    postings = [
        *[posting(jan(1), 1, 2, 10, 20)] * 2,
        *(posting(jan(day), 2, 1, 20, 10) for day in (8, 9)),
        posting(jan(2), 2, 1, 10, 20),
        *(
            payment(jan(5), *accounts, 5)
            for accounts in ((3, 4), (4, 3), (5, 5), (5, 5))
        ),
        *(payment(jan(5), *accounts, 0) for accounts in ((6, 7), (7, 6))),
    ]
    assert_same_rows(
        run("posting_reversals", {tables.POSTINGS: postings}),
        [
            (jan(8), 2, 1, 20, 10, jan(1), 2),
            (jan(5), 3, 4, 5, 5, jan(5), 1),
            (jan(5), 4, 3, 5, 5, jan(5), 1),
        ],
    )


def test_funds_trace_follows_up_to_five_hops_in_date_order(run):
    chain = [payment(jan(5), n, n + 1) for n in range(6)]
    other_payments = [
        payment(jan(9), 0, 3),
        payment(jan(4), 1, 7),
        payment(jan(6), 1, 8, 0),
    ]
    table_rows = {
        tables.POSTINGS: [*chain, *other_payments, payment(jan(6), 2, 0)],
        tables.ACCOUNTS: [account(n, 40101, "А") for n in range(1, 9)],
    }
    hops = {1: 1, 2: 2, 3: 1, 4: 4, 5: 5}
    assert_same_rows(
        run("funds_trace", table_rows), [(*pair, jan(5)) for pair in hops.items()]
    )


def test_reconciliation_uses_postings_after_previous_snapshot_through_snapshot_date(
    run,
):
    balances = {1: 103, 2: 97 + TINY, 3: 103}
    table_rows = {
        tables.ACCOUNTS: [
            account(1, 40101, "А", last=jan(2)),
            account(2, 40101, "П", first=jan(10)),
            account(3, 40101, "А", first=jan(11)),
        ],
        tables.SNAPSHOTS: [(jan(5), n, 34, 100) for n in balances]
        + [(jan(10), n, 34, balance) for n, balance in balances.items()],
        tables.POSTINGS: [
            posting(jan(day), n, n, 7, day) for n in balances for day in (5, 10, 11)
        ],
    }
    assert_same_rows(
        run("snapshot_reconciliation", table_rows),
        [
            (jan(10), 1, jan(5), 103, 0, "ok"),
            (jan(10), 2, jan(5), 97, TINY, "break"),
            (jan(10), 3, jan(5), None, None, "unchecked"),
        ],
    )


def test_rollup_distinguishes_null_chapter_from_subtotal(run):
    ledger_accounts = {1: 40101, 2: 40202, 4: 99999}
    table_rows = {
        tables.ACCOUNTS: [
            account(n, number, "А") for n, number in ledger_accounts.items()
        ],
        tables.SNAPSHOTS: [(YEAR_END, n, 34, 10 * n) for n in ledger_accounts],
        tables.LEDGERS: [
            ledger(40101, "Б") | {"start_date": "2001-01-01"},
            ledger(40101),
            ledger(40202, None),
        ],
    }
    rollup_df = run("ledger_rollup", table_rows)
    assert_same_rows(
        rollup_df.select(
            "depth", "chapter", "ledger_account", "accounts", "opening_rub"
        ),
        [
            (0, None, None, 2, 30),
            *((depth, "А", None, 1, 10) for depth in (1, 2, 3)),
            *((depth, None, None, 1, 20) for depth in (1, 2, 3)),
            (4, "А", "40101", 1, 10),
            (4, None, "40202", 1, 20),
        ],
    )


def test_fx_revaluation_uses_latest_rate_regardless_of_age(run):
    table_rows = {
        tables.ACCOUNTS: [
            account(1, 40101, "А", 35, "840"),
            account(2, 40101, "П", 35, "840", last=jan(2)),
            account(3, 40101, "А", 44, "978", last=jan(1)),
            account(4, 40101, "А", code="810"),
        ],
        tables.SNAPSHOTS: [
            (YEAR_END, 1, 35, 10),
            (YEAR_END, 2, 35, 4),
            (YEAR_END, 3, 44, 7),
        ],
        tables.RATES: [
            (YEAR_END, jan(1), 35, 50),
            (jan(2), jan(3), 35, 52),
            (jan(3), None, 35),
        ],
    }
    assert_same_rows(
        run("fx_revaluation", table_rows, Period(jan(1), jan(3))),
        [
            (jan(1), 35, 6, 300, 50, 0),
            (jan(2), 35, 6, 300, 52, 12),
            (jan(3), 35, 10, 500, 52, 20),
            (jan(1), 44, 7, 7, None, None),
        ],
    )


def test_spike_requires_over_5x_mean_and_five_active_days_in_28_day_window(run):
    cases = {1: (28, 50 + TINY), 2: (28, 50), 3: (29, 1000)}
    postings = [payment(jan(30), n, 0, amount) for n, (_, amount) in cases.items()]
    postings += [
        payment(jan(30) - timedelta(days_ago), n, 0, 10)
        for n, (max_days_ago, _) in cases.items()
        for days_ago in (1, 2, 3, 4, max_days_ago)
    ]
    spikes_df = run("turnover_spikes", {tables.POSTINGS: postings})
    assert_same_rows(spikes_df, [(1, jan(30), 50 + TINY, 5, 50)])


def test_deal_and_loan_holiday_date_ranges_are_inclusive(run):
    def make_version(deal_rk, start, end, **fields) -> dict:
        return {
            "deal_rk": deal_rk,
            "effective_from_date": start,
            "effective_to_date": end,
            **fields,
        }

    def make_holiday(deal_rk, actual_finish) -> dict:
        dates = {"start": jan(1), "finish": jan(31), "fact_finish": actual_finish}
        return make_version(
            deal_rk,
            jan(1),
            None,
            **{f"loan_holiday_{k}_date": d for k, d in dates.items()},
        )

    table_rows = {
        tables.DEALS: [
            make_version(1, jan(10), jan(10), deal_sum=5, product_rk=7),
            make_version(1, jan(9), None, deal_sum=900),
            *(
                make_version(2, jan(1), None, deal_sum=amount, product_rk=8)
                for amount in (None, -1)
            ),
            *(
                make_version(3, *days)
                for days in ((jan(1), jan(9)), (jan(11), None), (None, None))
            ),
        ],
        tables.HOLIDAYS: [make_holiday(1, jan(10)), make_holiday(2, jan(9))],
        tables.PRODUCTS: [(7, "car", jan(1), jan(10)), (8, "house", jan(1), jan(9))],
    }
    assert_same_rows(
        run("loan_book_as_of", table_rows, jan(10)).drop("department_rk", "client_rk"),
        [(1, jan(10), 5, 7, "car", True), (2, jan(1), -1, 8, None, False)],
    )
