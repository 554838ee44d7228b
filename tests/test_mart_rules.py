"""Edge cases in the mart business rules, each covered by a minimal example."""

from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException

from saldora import tables
from saldora.functions.money import plain_decimal, to_roubles
from saldora.functions.periods import Period
from saldora.marts import balances
from saldora.marts.daily_balances import fix_closing_balances, fix_openings
from saldora.marts.loan_holidays import loan_holiday_mart
from saldora.marts.turnover import aggregate_daily_amounts, build_standard_turnover
from tests.support.compare import assert_same_rows
from tests.support.rows import create_dataframe, jan
from tests.support.worked_month import YEAR_END, account, posting

FIVE_DAYS = Period(jan(1), jan(5))


def spans(spark, versions, opening=((YEAR_END, 1, 100, 100),), turnover=()):
    return balances.compute_balance_spans(
        create_dataframe(spark, tables.ACCOUNTS, versions),
        create_dataframe(spark, tables.BALANCES, opening),
        create_dataframe(spark, tables.TURNOVER, turnover),
        FIVE_DAYS,
    )


def test_balance_resets_to_zero_after_validity_gap(spark):
    versions = [
        account(1, 40101, "А", last=jan(2)),
        account(1, 40101, "А", first=jan(4)),
    ]
    balances_df = balances.daily_balances(spans(spark, versions)).select(
        "on_date", "balance_out"
    )
    assert_same_rows(
        balances_df,
        [(YEAR_END, 100), (jan(1), 100), (jan(2), 100), (jan(4), 0), (jan(5), 0)],
    )


def test_latin_letter_is_not_a_valid_account_type(spark):
    balances_df = balances.daily_balances(spans(spark, [account(1, 40101, "A")]))
    assert_same_rows(balances_df, [(YEAR_END, 1, 100, 100)])


def test_ambiguous_accounts_are_reported_and_excluded_from_balances(spark):
    versions = [
        *(account(rk, 40101, "А") for rk in (1, 2, 3)),
        account(3, 40101, "П", first=jan(5)),
    ]
    spans_df = spans(
        spark, versions, [(YEAR_END, 1, 1, 1)] * 2, [(jan(2), 2, 1, 1, 1, 1)] * 2
    )
    assert balances.daily_balances(spans_df).isEmpty()
    assert_same_rows(
        balances.find_ambiguous_accounts(spans_df, FIVE_DAYS).drop("from_date"),
        [
            (1, "several_openings", False),
            (2, "several_turnover_rows", False),
            (3, "both_types", False),
        ],
    )


def test_same_day_account_events_produce_one_span(spark):
    null_key_row = (jan(1), jan(5), None, None, "П")
    versions = [
        account(1, 40101, "А", last=jan(2)),
        *[account(1, 40101, "А"), null_key_row] * 2,
    ]
    opening = [(YEAR_END, 1, 100, None), (YEAR_END, None, 7, 7)]
    turnover = [(jan(1), 1, 1, 1, 5, 5), (jan(3), 1), (jan(1), None, 3, None, 1, 1)]
    assert_same_rows(
        spans(spark, versions, opening, turnover),
        [
            (1, YEAR_END, YEAR_END, 100, None, None),
            (1, jan(1), jan(2), 104, 4, None),
            (1, jan(3), jan(5), 104, 4, None),
            (None, YEAR_END, YEAR_END, 7, 7, None),
            (None, jan(1), jan(5), 9, 7, None),
        ],
    )


@pytest.mark.parametrize(
    "first", [YEAR_END, jan(1)], ids=["with the eve", "without it"]
)
def test_repartition_by_week_preserves_balances(spark, first):
    versions = [
        *[account(1, 40101, "А", last=jan(7))] * 2,
        account(1, 40101, "А", first=jan(14)),
        account(2, 40101, "П", first=jan(9), last=jan(3)),
        account(3, 40101, "А"),
        (jan(1), jan(31), None, None, "П"),
    ]
    opening = [
        (YEAR_END, 1, 5, 5),
        (YEAR_END, 2),
        (YEAR_END, None, 7),
        *[(YEAR_END, 3, 1, 1)] * 2,
    ]
    turnover = [(jan(day), 1, day, day, 1, None) for day in (6, 7, 8, 21, 22, 31)]
    spans_df = balances.compute_balance_spans(
        create_dataframe(spark, tables.ACCOUNTS, versions),
        create_dataframe(spark, tables.BALANCES, opening),
        create_dataframe(spark, tables.TURNOVER, turnover),
        Period.month(jan(1)),
    )
    output_period = Period(first, jan(31))
    assert_same_rows(
        balances.daily_balances(balances.repartition_by_week(spans_df, output_period)),
        balances.daily_balances(spans_df).filter(output_period.contains("on_date")),
    )
    assert balances.repartition_by_week(spans_df.limit(0), output_period).isEmpty()


def test_overlapping_rates_duplicate_turnover_and_missing_rate_defaults_to_one(spark):
    postings = [posting(jan(day), 1, 1, 10, 10) for day in (1, 3)]
    turnover_df = build_standard_turnover(
        aggregate_daily_amounts(create_dataframe(spark, tables.POSTINGS, postings)),
        create_dataframe(spark, tables.ACCOUNTS, [account(1, 40101, "А", 35, "840")]),
        create_dataframe(
            spark, tables.RATES, [(jan(2), None, 35, 50), (jan(3), None, 35, 60)]
        ),
        FIVE_DAYS.months,
    )
    expected = [(jan(1), 10), (jan(3), 500), (jan(3), 600)]
    assert_same_rows(turnover_df.select("on_date", "credit_amount_rub"), expected)


def test_deal_without_matching_holiday_has_null_effective_dates(spark):
    deal = {
        "deal_rk": 1,
        "product_rk": 7,
        "effective_from_date": jan(1),
        "effective_to_date": jan(9),
    }
    mart_df = loan_holiday_mart(
        create_dataframe(spark, tables.DEALS, [deal]),
        create_dataframe(
            spark, tables.HOLIDAYS, [{"deal_rk": 1, "effective_from_date": jan(2)}]
        ),
        create_dataframe(spark, tables.PRODUCTS, [(7, "car", jan(1))]),
    )
    actual_df = mart_df.select(
        "deal_rk", "effective_from_date", "effective_to_date", "product_name"
    )
    assert_same_rows(actual_df, [(1, None, None, "car")])


def test_balance_corrections_apply_across_date_gaps_but_not_nulls(spark):
    balances_by_day = {
        1: (10, 20),
        2: (25, 30),
        3: (None, None),
        4: (40, 50),
        9: (55, 60),
    }
    rows = [
        (1, "RUB", 1, jan(day), *amounts) for day, amounts in balances_by_day.items()
    ]
    mart_df = create_dataframe(spark, tables.DAILY_BALANCE_MART, rows)
    openings = [
        row.account_in_sum
        for row in fix_openings(mart_df).sort("effective_date").collect()
    ]
    closings = [
        row.account_out_sum
        for row in fix_closing_balances(mart_df).sort("effective_date").collect()
    ]
    assert openings == [10, 20, None, 40, 50]
    assert closings == [25, 30, None, 55, 60]


def test_to_roubles_keeps_precision_and_rounds_half_away_from_zero(spark):
    cases = [
        ("0.00000001", "0.5"),
        ("-0.00000001", "0.5"),
        ("99999999999999.99999999", "1.00000001"),
    ]
    row = (
        spark.range(1)
        .select(*(to_roubles(amount, rate) for amount, rate in cases))
        .first()
    )
    assert list(row) == [
        Decimal("1e-8"),
        Decimal("-1e-8"),
        Decimal("100000000999999.99999999"),
    ]


def test_to_roubles_raises_on_decimal_overflow(spark):
    with pytest.raises(ArithmeticException):
        spark.range(1).select(to_roubles("999999999999999", "2")).collect()


def test_plain_decimal_omits_exponent_and_trailing_zeros(spark):
    amounts = ["0", "1000", "-1200.50", "0.00000001", "null"]
    row = spark.range(1).select(*map(plain_decimal, amounts)).first()
    assert list(row) == ["0", "1000", "-1200.5", "0.00000001", None]
