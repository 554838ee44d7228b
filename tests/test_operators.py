"""Compare the generic operators with brute-force results on inputs skewed by one hot key."""

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import expr

from saldora.operators.graph import connected_components
from saldora.operators.intervals import flatten_versions
from saldora.operators.ordering import (
    ascending,
    systematic_sample,
    with_adjacent_values,
    with_row_number,
)
from saldora.operators.skew import SALT_COLUMN, KeySalting, repeat_rows, salted_join
from saldora.schema import MONEY, Field, Table
from tests.support.compare import assert_same_rows
from tests.support.rows import create_dataframe
from tests.support.running import largest_task_share, settings

PAIRS = Table("pairs", (Field("key", "bigint"), Field("value", MONEY)))
EDGES = Table("edges", (Field("source", "bigint"), Field("target", "bigint")))
VERSIONS = Table(
    "versions",
    (
        Field("key", "int"),
        Field("valid_from", "date"),
        Field("valid_to", "date"),
        Field("x", "int"),
    ),
)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def generate_skewed_pairs(count=600):
    choice = random.Random(0).choice
    return [
        (choice([1, 1, None, n % 40]), choice([5, 5, None, n % 17 + 1]))
        for n in range(count)
    ]


def nulls_last(row):
    return [(value is None, value) for value in row]


def test_row_numbers_follow_global_order_across_partitions(spark):
    pairs = generate_skewed_pairs()
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = with_row_number(
            create_dataframe(spark, PAIRS, pairs), ascending(PAIRS.columns), "number"
        )
    expected = [
        (*pair, n) for n, pair in enumerate(sorted(pairs, key=nulls_last), start=1)
    ]
    assert_same_rows(numbered_df, expected)


def test_row_numbering_distributes_duplicates_across_tasks(spark):
    duplicates_df = spark.range(0, 4000, 1, 8).select(expr("id div 4000 as key"))
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = with_row_number(duplicates_df, ascending(["key"]), "number")
    assert sorted(row.number for row in numbered_df.collect()) == list(range(1, 4001))
    assert largest_task_share(numbered_df) <= 0.25


@pytest.mark.parametrize("step", [-1, 1])
@pytest.mark.parametrize("rows_per_window", [50, 1000], ids=["split", "plain"])
def test_adjacent_values_match_with_and_without_key_splitting(
    spark, step, rows_per_window
):
    pairs = sorted(generate_skewed_pairs(), key=nulls_last)
    value_by_position = {(key, i): value for i, (key, value) in enumerate(pairs)}
    expected = [
        (k, v, value_by_position.get((k, i + step))) for i, (k, v) in enumerate(pairs)
    ]
    with settings(spark, NO_COALESCE_CONF):
        df = create_dataframe(spark, PAIRS, generate_skewed_pairs())
        actual_df = with_adjacent_values(
            df, "key", ascending(["value"]), step, {"next": "value"}, rows_per_window
        )
        assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("marks", [3, 1000])
def test_systematic_sample_returns_exact_hit_counts(spark, marks):
    pairs = [
        (key, Decimal(value or "999999.00000001"))
        for key, value in generate_skewed_pairs(2000)
    ]
    pairs.sort(key=nulls_last)
    cum_sums = list(accumulate(value for _, value in pairs))
    hit_counts = [
        end * marks // cum_sums[-1] - (end - v) * marks // cum_sums[-1]
        for (_, v), end in zip(pairs, cum_sums)
    ]
    with settings(spark, NO_COALESCE_CONF):
        sample_df = systematic_sample(
            create_dataframe(spark, PAIRS, pairs),
            ascending(PAIRS.columns),
            "value",
            marks,
        )
        assert_same_rows(
            sample_df, [(*pair, n) for pair, n in zip(pairs, hit_counts) if n]
        )


def test_salting_splits_only_hot_keys_and_preserves_join_result(spark):
    df = spark.range(0, 3000, 1, 8).selectExpr("if(id % 3 = 0, -1, id) as key", "id")
    salted_rows = (
        KeySalting.measure(df, ["key"]).scatter(df, ["key"], by=["id"]).collect()
    )
    assert (
        max(Counter((row.key, row[SALT_COLUMN]) for row in salted_rows).values())
        < 3000 / 16
    )
    assert {row[SALT_COLUMN] for row in salted_rows if row.key != -1} == {0}

    lookup_df = spark.range(-1, 100).selectExpr("id as key", "-id as value")
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], "left"), df.join(lookup_df, "key", "left")
    )


def test_repeat_rows_distributes_large_counts_across_tasks(spark):
    counts_df = spark.sql(
        "select * from values ('a', 1L), ('b', 100L), ('c', 5001L) as t(name, n)"
    )
    with settings(spark, NO_COALESCE_CONF):
        repeated_df = repeat_rows(counts_df, "n", per_task=100)
        assert Counter(row.name for row in repeated_df.collect()) == {
            "a": 1,
            "b": 100,
            "c": 5001,
        }
        assert largest_task_share(repeated_df) < 0.3


def test_flatten_versions_matches_day_by_day_reference(spark):
    rng = random.Random(0)
    days = [date(1969, 11, 1) + timedelta(days=n) for n in range(200)]
    versions = [
        (
            key,
            start,
            start + timedelta(rng.choice([-2, 0, 1, 3, 9, 60])),
            rng.choice([1, 2, None]),
        )
        for key in range(12)
        for start in sorted(rng.sample(days[:130], 4 * key + 1))
    ]
    daily_states = {
        (k, day): [x]
        for k, start, end, x in versions
        for day in days
        if start <= day <= end
    }
    expected = []
    for key in range(12):
        for state, span_days in groupby(days, lambda day: daily_states.get((key, day))):
            span_days = list(span_days)
            expected += [(key, span_days[0], span_days[-1], *state)] if state else []

    flattened_df = flatten_versions(
        create_dataframe(spark, VERSIONS, versions), "key", ["x"]
    )
    assert_same_rows(flattened_df, expected)
    assert_same_rows(flatten_versions(flattened_df, "key", ["x"]), expected)


def test_unbounded_version_resumes_after_nested_version(spark):
    day = date(2018, 1, 2)
    versions_df = create_dataframe(
        spark, VERSIONS, [(1, date.min, date.max, 1), (1, day, day, 2)]
    )
    assert_same_rows(
        flatten_versions(versions_df, "key", ["x"]),
        [
            (1, date.min, date(2018, 1, 1), 1),
            (1, day, day, 2),
            (1, date(2018, 1, 3), date.max, 1),
        ],
    )


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = [(n, n + 1) for n in range(2000)]
    star = [(-1, -n) for n in range(2, 501)]
    components_df = connected_components(
        create_dataframe(spark, EDGES, [*chain, *star, *star, (7000, 7000)])
    )
    expected = [(n, 0, 2001) for n in range(2001)] + [
        (-n, -500, 500) for n in range(1, 501)
    ]
    assert_same_rows(components_df, [*expected, (7000, 7000, 1)])
