"""Test graphs against brute force, sketches against exact results, and models on held-out data."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from saldora import tables
from saldora.analytics.anomalies import score_postings
from saldora.analytics.estimates import (
    estimate_active_accounts,
    find_heavy_hitter_accounts,
)
from saldora.analytics.forecast import forecast_ledger_activity
from saldora.analytics.queries import FORECAST_TRAINING
from saldora.analytics.segments import segment_accounts
from saldora.loans.propensity import score_holiday_propensity
from saldora.sources.datasets import read_tables
from tests.support.compare import assert_same_rows, run_sql, to_tuples
from tests.support.rows import create_dataframe, jan
from tests.support.worked_month import account, posting

PAYMENTS_SQL = "SELECT debet_account_rk, credit_account_rk FROM ft_posting_f"
POSTING_LEGS_SQL = """(
    SELECT oper_date, credit_account_rk AS account_rk, debet_account_rk AS other,
           credit_amount AS amount
    FROM ft_posting_f
    UNION ALL
    SELECT oper_date, debet_account_rk, credit_account_rk, debet_amount FROM ft_posting_f
)"""
CUTOFF_DATE = date(2017, 7, 1)


def area_under_curve(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


@pytest.mark.query("account_groups")
def test_account_groups_are_connected_components_of_mutual_payments(result, data_dir):
    payments = set(to_tuples(run_sql(data_dir, PAYMENTS_SQL)))
    groups = {node: {node} for edge in payments for node in edge}
    for payer, payee in payments:
        if (payee, payer) in payments and groups[payer] is not groups[payee]:
            merged = groups[payer] | groups[payee]
            groups.update(dict.fromkeys(merged, merged))
    assert_same_rows(
        result, [(node, min(group), len(group)) for node, group in groups.items()]
    )


@pytest.mark.query("account_flow_rank")
def test_flow_rank_matches_reference_pagerank(result, data_dir):
    payments = [
        edge
        for edge in to_tuples(run_sql(data_dir, PAYMENTS_SQL))
        if edge[0] != edge[1]
    ]
    out_degree = Counter(payer for payer, _ in payments)
    nodes = {node for edge in payments for node in edge}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for payer, payee in payments:
            contributions[payee] += scores[payer] / out_degree[payer]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * mass
            for node, mass in contributions.items()
        }
    assert_same_rows(result, scores.items())


@pytest.mark.query("approx_active_accounts")
def test_active_account_estimates_are_close_to_exact_counts(result, data_dir):
    accounts_by_day = defaultdict(set)
    for day, account_rk in to_tuples(
        run_sql(data_dir, f"SELECT oper_date, account_rk FROM {POSTING_LEGS_SQL}")
    ):
        accounts_by_day[day].add(account_rk)
    assert sorted(result["oper_date"].to_pylist()) == sorted(accounts_by_day)
    for day, daily_count, rolling_count in to_tuples(result):
        window_accounts = set().union(
            *(accounts_by_day[day - timedelta(n)] for n in range(30))
        )
        assert (daily_count, rolling_count) == pytest.approx(
            (len(accounts_by_day[day]), len(window_accounts)), rel=0.05, abs=2
        )


@pytest.mark.query("approx_amount_quantiles")
def test_amount_quantiles_are_within_rank_error_bounds(result, data_dir):
    amounts_sql = """
        SELECT date_trunc('month', oper_date)::DATE, currency_rk, list_sort(list(debet_amount))
        FROM ft_posting_f
        ASOF JOIN md_account_d ON account_rk = debet_account_rk AND data_actual_date <= oper_date
        WHERE debet_amount IS NOT NULL GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in to_tuples(run_sql(data_dir, amounts_sql))}
    assert_same_rows(
        [row[:3] for row in to_tuples(result)],
        [(*g, len(a)) for g, a in groups.items()],
    )
    for month, currency, count, *estimates in to_tuples(result):
        amounts = groups[month, currency]
        assert estimates == sorted(estimates) and set(estimates) <= set(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert bisect_right(amounts, estimate) >= (quantile - 0.005) * count
            assert bisect_left(amounts, estimate) <= (quantile + 0.005) * count


@pytest.mark.query("approx_busy_accounts")
def test_heavy_hitter_counts_are_within_error_bounds(result, data_dir):
    leg_counts = Counter(
        node for edge in to_tuples(run_sql(data_dir, PAYMENTS_SQL)) for node in edge
    )
    estimates = dict(to_tuples(result))
    max_error = leg_counts.total() * 0.0005
    assert estimates.keys() >= {
        node for node, count in leg_counts.items() if count >= 2 * max_error
    }
    assert all(
        leg_counts[n] >= max_error and abs(leg_counts[n] - count) <= max_error
        for n, count in estimates.items()
    )


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    postings_df = spark.range(0, 400_000, 1, 4).selectExpr(
        "date'2018-01-01' as oper_date",
        "if(id % 500 = 0, -1, if(id % 1001 = 0, -2, id)) as credit_account_rk",
        "id as debet_account_rk",
        "1 as credit_amount",
        "1 as debet_amount",
    )
    assert dict(find_heavy_hitter_accounts(postings_df).collect()) == {
        -1: pytest.approx(800, abs=400)
    }
    assert estimate_active_accounts(postings_df).first().accounts_day == pytest.approx(
        400_000, rel=0.05
    )


@pytest.mark.query("account_segments")
def test_segments_beat_baseline_inertia_and_match_nearest_centroids(result, data_dir):
    features_sql = f"""
        SELECT account_rk, count(*) AS legs, count(DISTINCT other) FILTER (other <> account_rk),
               coalesce(avg(abs(amount)), 0)
        FROM {POSTING_LEGS_SQL} GROUP BY ALL ORDER BY legs, account_rk"""
    accounts = to_tuples(run_sql(data_dir, features_sql))
    assert_same_rows(
        [row[:3] for row in to_tuples(result)], [row[:3] for row in accounts]
    )
    features = np.log1p([row[1:] for row in accounts])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segment_by_account = {row[0]: row[3] for row in to_tuples(result)}
    segments = np.array([segment_by_account[row[0]] for row in accounts])
    clusters = [features[segments == segment] for segment in range(4)]

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    distances = [
        ((features - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters
    ]
    assert compute_inertia(clusters) <= 0.9 * compute_inertia(
        np.array_split(features, 4)
    )
    assert (np.argmin(distances, axis=0) == segments).mean() >= 0.95


def test_accounts_with_identical_features_form_one_segment(spark):
    postings_df = create_dataframe(
        spark, tables.POSTINGS, [posting(jan(1), 1, 2, 5, 5)]
    )
    assert_same_rows(segment_accounts(postings_df), [(1, 1, 1, 0), (2, 1, 1, 0)])


@pytest.mark.query("ledger_activity_forecast")
def test_forecast_covers_horizon_and_beats_mean_baseline(result, data_dir):
    daily_counts_sql = """
        SELECT ledger, oper_date, count(*) FROM ft_posting_f
        JOIN (SELECT account_rk, left(arg_max(account_number, data_actual_date), 5) AS ledger
              FROM md_account_d GROUP BY ALL) ON account_rk = debet_account_rk
        GROUP BY ALL"""
    counts = Counter(
        {row[:2]: row[2] for row in to_tuples(run_sql(data_dir, daily_counts_sql))}
    )
    train_days = FORECAST_TRAINING.days
    train_totals = {
        ledger: sum(counts[ledger, d] for d in train_days)
        for ledger, day in counts
        if day in train_days
    }
    horizon = [train_days[-1] + timedelta(n) for n in range(1, 15)]
    rows = to_tuples(result)
    expected = [
        (ledger, day, counts[ledger, day]) for ledger in train_totals for day in horizon
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row[3] < float("inf") for row in rows)
    if sum(train_totals.values()) >= 10_000:
        baseline_error = sum(
            abs(actual - train_totals[ledger] / len(train_days))
            for ledger, _, actual, _ in rows
        )
        assert (
            sum(abs(actual - forecast) for *_, actual, forecast in rows)
            <= 0.9 * baseline_error
        )


def test_forecast_does_not_leak_future_data(spark, awkward_dir):
    postings_df, accounts_df = read_tables(
        spark, awkward_dir, tables.POSTINGS, tables.ACCOUNTS
    )
    with_future_df, without_future_df = (
        forecast_ledger_activity(df, accounts_df, FORECAST_TRAINING).drop(
            "actual_postings"
        )
        for df in (
            postings_df,
            postings_df.filter(FORECAST_TRAINING.contains("oper_date")),
        )
    )
    assert_same_rows(with_future_df, without_future_df)


@pytest.mark.query("holiday_propensity")
def test_propensity_auc_beats_deal_type_baseline(result, data_dir):
    deals_sql = """
        SELECT deal_rk, deal_rk IN (SELECT deal_rk FROM rd_loan_holiday WHERE deal_rk IS NOT NULL),
               min(deal_type_cd), min(deal_start_date) AS began
        FROM rd_deal_info WHERE deal_rk IS NOT NULL GROUP BY deal_rk HAVING began IS NOT NULL"""
    deals = to_tuples(run_sql(data_dir, deals_sql))
    train, holdout = (
        [d for d in deals if (d[3] < CUTOFF_DATE) == is_train]
        for is_train in (True, False)
    )
    assert_same_rows(
        [row[:2] for row in to_tuples(result)], [deal[:2] for deal in holdout]
    )
    scores = {deal_rk: score for deal_rk, _, score in to_tuples(result)}
    assert all(0 <= score <= 1 for score in scores.values())

    labels = [deal[1] for deal in holdout]
    if min(labels.count(True), labels.count(False)) >= 50:
        peer_groups = [
            [d for d in train if deal[2] and d[2] == deal[2]] or train
            for deal in holdout
        ]
        baseline_auc = area_under_curve(
            [np.mean([d[1] for d in group]) for group in peer_groups], labels
        )
        assert (
            area_under_curve([scores[deal[0]] for deal in holdout], labels)
            >= baseline_auc + 0.02
        )


def test_propensity_does_not_leak_holdout_labels(spark, sample_dir):
    deals_df, holidays_df = read_tables(
        spark, sample_dir, tables.DEALS, tables.HOLIDAYS
    )
    train_holidays_df = holidays_df.join(
        deals_df.filter(deals_df.deal_start_date < CUTOFF_DATE), "deal_rk", "left_semi"
    )
    all_label_scores, train_label_scores = (
        dict(
            score_holiday_propensity(deals_df, df, CUTOFF_DATE)
            .drop("took_holiday")
            .collect()
        )
        for df in (holidays_df, train_holidays_df)
    )
    assert all_label_scores == pytest.approx(train_label_scores, abs=1e-9)


@pytest.mark.query("posting_anomaly_scores")
def test_every_posting_gets_a_finite_score(result, data_dir):
    postings = run_sql(data_dir, "SELECT * EXCLUDE (loaded_at) FROM ft_posting_f")
    assert_same_rows(result.select(tables.POSTING_VALUE_COLUMNS), postings)
    assert all(0 <= score < float("inf") for score in result["score"].to_pylist())


def test_injected_anomalies_get_highest_scores(spark):
    rng = random.Random(0)
    workdays = [jan(day) for day in range(1, 29) if jan(day).weekday() < 5]
    normal_postings = [
        posting(day, payee, payer, 1, round(10**payer * rng.uniform(0.8, 1.2), 2))
        for payer in (1, 2, 3)
        for payee in (8, 9)
        for day in workdays * 2
    ]
    anomalies = [
        posting(jan(2), 8, 1, 1, 5_000_000),
        posting(jan(2), 77, 2, 1, 100),
        posting(jan(7), 8, 3, 1, 1000),
    ]
    scored_df = score_postings(
        create_dataframe(spark, tables.POSTINGS, normal_postings + anomalies),
        create_dataframe(
            spark, tables.ACCOUNTS, [account(1, 40101, "А"), account(2, 40101, "А")]
        ),
    )
    top_scored_df = (
        scored_df.sort("score", ascending=False)
        .limit(3)
        .select("debet_account_rk", "main_reason")
    )
    assert_same_rows(
        top_scored_df, [(1, "amount"), (2, "counterparty"), (3, "weekday")]
    )
