"""Test the physical plan properties that determine whether the jobs scale."""

import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from saldora import tables
from saldora.defaults import MONTH
from saldora.marts.balances import compute_balance_spans, seed_balances
from saldora.marts.turnover import aggregate_daily_amounts, build_standard_turnover
from saldora.operators.graph import connected_components
from saldora.operators.skew import KeySalting, many_to_many_join
from saldora.plans.closing import fill_balances
from saldora.session import get_shared_dir
from tests.support.compare import assert_same_rows
from tests.support.event_log import recorded
from tests.support.rows import create_dataframe, jan, store
from tests.support.running import QUERIES, largest_task_share, settings
from tests.support.worked_month import SOURCES, YEAR_END, account, posting

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
DAILY_SOURCE_TABLES = (tables.ACCOUNTS, tables.RATES, tables.SNAPSHOTS, tables.POSTINGS)
UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|NestedLoop|EvalPython|InPandas|SinglePartition"
)


@pytest.fixture(
    params=[200_000, -1], ids=["checked broadcasts", "nothing fits a broadcast"]
)
def any_lookup_size(request, monkeypatch):
    monkeypatch.setattr("saldora.operators.skew.BROADCAST_ROWS", request.param)


def get_executed_plan(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan")[0]
        )


@pytest.mark.parametrize(
    "name",
    [
        "daily_trial_balance",
        "ledger_rollup",
        "double_entry_check",
        "snapshot_reconciliation",
        "fix_opening",
        "loan_portfolio_by_month",
        "loan_holiday_overlaps",
        "extract_type_inference",
    ],
)
def test_queries_require_no_broadcast_python_udf_or_single_partition(
    spark, awkward_dir, name, monkeypatch
):
    monkeypatch.setattr("saldora.operators.skew.BROADCAST_ROWS", -1)
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(QUERIES[name](spark, awkward_dir))
    assert UNSCALABLE_PLAN_PATTERN.findall(plan) == []
    assert "Broadcast" not in plan


def test_posting_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_executed_plan(QUERIES["negative_balance_spells"](spark, awkward_dir))
    (scan,) = [line for line in plan.splitlines() if "ft_posting_f" in line]
    assert "LessThanOrEqual(oper_date,2018-01-31)" in scan
    assert "loaded_at" not in scan


def test_posting_legs_prune_unused_amount_columns(spark, awkward_dir):
    assert "_amount" not in get_executed_plan(
        QUERIES["approx_active_accounts"](spark, awkward_dir)
    )


def test_date_filter_prunes_stored_partitions(warehouse):
    store(warehouse, {tables.BALANCES: [(jan(1), 1), (jan(2), 1)]})
    plan = get_executed_plan(
        warehouse.read(tables.BALANCES).where("on_date = date'2018-01-02'")
    )
    assert re.search(r"PartitionFilters: \[[^]]*= 2018-01-02", plan)
    assert len(warehouse.read(tables.BALANCES, [jan(2)]).inputFiles()) == 1


def test_ranking_applies_window_group_limit_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(QUERIES["top_accounts_by_ledger"](spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


@pytest.mark.parametrize("hot_key", [0, 1], ids=["matched", "unmatched"])
@pytest.mark.parametrize("hot_sides", ["left", "right", "left and right"])
def test_many_to_many_left_join_handles_skew_on_either_side(spark, hot_sides, hot_key):
    def build_join_input(side: str, uniform_key_expr: str):
        key_expr = (
            f"if(id % 3 = 0, {hot_key}, id)" if side in hot_sides else uniform_key_expr
        )
        return spark.range(0, 1200, 1, 16).selectExpr(
            f"{key_expr} as key", f"'{side}' as of_{side}"
        )

    left_df = build_join_input("left", "id * 2")
    right_df = build_join_input("right", "id * 4")
    with settings(spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}):
        joined_df = many_to_many_join(left_df, right_df, ["key"], "left")
        assert largest_task_share(joined_df) < 0.3
    assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))


def test_more_shuffle_partitions_lower_hot_key_threshold(spark):
    df = spark.range(200_000).selectExpr("if(id % 250 = 0, -1, id) as key")
    assert not KeySalting.measure(df, ["key"]).by_key_hash
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert len(KeySalting.measure(df, ["key"]).by_key_hash) == 1


@pytest.mark.parametrize(
    ("name", "passes"),
    [
        # Stored tables are scanned twice: for the merge and for the row counts the query reports.
        (
            "load_detail_layer",
            {tables.EXTRACT_FILES: 1, tables.SNAPSHOTS: 2, tables.ACCOUNTS: 2},
        ),
        ("turnover_period", {tables.POSTINGS: 1, tables.ACCOUNTS: 1}),
        ("account_balance_turnover", {tables.RAW_BALANCES: 2, tables.RAW_ACCOUNTS: 2}),
        ("fix_opening", {tables.RAW_BALANCES: 2, tables.RAW_ACCOUNTS: 2}),
        ("loan_holiday_info", {tables.DEALS: 2, tables.HOLIDAYS: 2}),
        ("postings_in_roubles", {tables.POSTINGS: 2}),
        ("duplicate_postings", {tables.POSTINGS: 1}),
        ("posting_reversals", {tables.POSTINGS: 1}),
        ("stream_posting_dedup", {tables.POSTINGS: 1}),
        ("stream_posting_files", {tables.EXTRACT_FILES: 1}),
        ("stream_loan_holiday_info", {tables.DEALS: 1, tables.HOLIDAYS: 1}),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_jobs_avoid_redundant_scans_of_large_inputs(
    spark, awkward_dir, tmp_path, name, passes
):
    with recorded(spark, tmp_path) as metrics:
        QUERIES[name](spark, awkward_dir).write.format("noop").mode("append").save()
    for table, max_scans in passes.items():
        row_count = pq.read_metadata(f"{awkward_dir}/{table.name}.parquet").num_rows
        assert 0 < metrics.rows_scanned(table) <= max_scans * row_count, table.name
    assert not any(
        UNSCALABLE_PLAN_PATTERN.search(node["nodeName"]) for node in metrics.nodes
    )


def test_opening_balance_correction_reuses_join_partitioning(spark, awkward_dir):
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            get_executed_plan(QUERIES["fix_opening"](spark, awkward_dir)).count(
                "hashpartitioning"
            )
            == 2
        )


def test_balance_spans_are_computed_in_one_shuffle(spark):
    spans_df = compute_balance_spans(
        create_dataframe(spark, tables.ACCOUNTS, SOURCES[tables.ACCOUNTS]),
        create_dataframe(spark, tables.BALANCES, [(YEAR_END, 1, 5, 5)]),
        create_dataframe(spark, tables.TURNOVER, [(jan(9), 1, 1, 1, 2, 2)]),
        MONTH,
    )
    plan = get_executed_plan(spans_df)
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 2)


def test_connected_components_avoids_shuffle_skew_on_star_graph(
    spark, tmp_path, any_lookup_size
):
    leaves_df = spark.range(1, 4001, 1, 8)
    edges_df = leaves_df.selectExpr(
        "if(id % 2 = 0, id, 0) as source", "if(id % 2 = 0, 0, id) as target"
    )
    with settings(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF), recorded(
        spark, tmp_path
    ) as metrics:
        assert {row[1:] for row in connected_components(edges_df).collect()} == {
            (0, 4001)
        }
    assert metrics.largest_shuffle_share(least_rows=1000) < 0.3


def test_single_date_and_currency_cause_no_shuffle_skew(
    spark, warehouse, tmp_path, any_lookup_size
):
    account_keys = range(3000)
    store(
        warehouse,
        {
            tables.RATES: SOURCES[tables.RATES],
            tables.ACCOUNTS: [account(n, 40101, "А") for n in account_keys],
            tables.SNAPSHOTS: [(YEAR_END, n, 34, 1) for n in account_keys],
            tables.POSTINGS: [posting(jan(9), n, n, 1, 1) for n in account_keys],
        },
    )
    with settings(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF), recorded(
        spark, tmp_path
    ) as metrics:
        accounts_df, rates_df, snapshots_df, postings_df = map(
            warehouse.read, DAILY_SOURCE_TABLES
        )
        assert len(seed_balances(snapshots_df, rates_df, YEAR_END).collect()) == len(
            account_keys
        )
        assert len(
            build_standard_turnover(
                aggregate_daily_amounts(postings_df), accounts_df, rates_df, [jan(1)]
            ).collect()
        ) == len(account_keys)
    assert metrics.largest_shuffle_share(least_rows=1000) < 0.3


@pytest.mark.parametrize(("task_size", "files_per_day"), [("64m", 1), ("40k", 3)])
def test_balances_are_shuffled_by_week_into_partitions_sized_by_daily_rows(
    spark, warehouse, tmp_path, task_size, files_per_day
):
    account_keys = range(500)
    store(warehouse, {tables.ACCOUNTS: [account(n, 40101, "А") for n in account_keys]})
    partition_size_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_size,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": task_size,
    }
    with settings(spark, partition_size_conf), recorded(spark, tmp_path) as metrics:
        fill_balances(warehouse, jan(1), jan(31), from_snapshot=True)
    mart_df = warehouse.read(tables.BALANCES)
    assert mart_df.count() == 31 * len(account_keys)
    assert metrics.rows_shuffled < 8 * len(account_keys)
    assert len(mart_df.inputFiles()) == 31 * files_per_day


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        ({"spark.checkpoint.dir": "hdfs:/shared"}, "hdfs:/shared"),
        ({}, "hdfs:/tables/checkpoints"),
    ],
)
def test_shared_dir_uses_checkpoint_conf_or_falls_back_to_warehouse(given, expected):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    conf = {"spark.sql.warehouse.dir": "hdfs:/tables", **given}
    assert get_shared_dir(SimpleNamespace(sparkContext=context, conf=conf)) == expected
