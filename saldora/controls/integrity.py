"""Integrity checks: foreign keys, version histories and column profiling."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from saldora import tables
from saldora.operators.merge import union_all
from saldora.schema import Table


class ForeignKey(NamedTuple):
    table: Table
    column: str
    parent: Table
    parent_column: str


# These foreign keys are not enforced: loads accept a row whose parent has not arrived.
FOREIGN_KEYS = (
    ForeignKey(tables.POSTINGS, "credit_account_rk", tables.ACCOUNTS, "account_rk"),
    ForeignKey(tables.POSTINGS, "debet_account_rk", tables.ACCOUNTS, "account_rk"),
    ForeignKey(tables.SNAPSHOTS, "account_rk", tables.ACCOUNTS, "account_rk"),
    ForeignKey(tables.RAW_BALANCES, "account_rk", tables.RAW_ACCOUNTS, "account_rk"),
    ForeignKey(tables.HOLIDAYS, "deal_rk", tables.DEALS, "deal_rk"),
    ForeignKey(tables.DEALS, "product_rk", tables.PRODUCTS, "product_rk"),
)


def find_orphan_keys(
    read_table: Callable[[Table], DataFrame],
    foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS,
) -> DataFrame:
    """Return each foreign key value missing from its parent table, with its row count."""

    def find_missing_keys(fk: ForeignKey) -> DataFrame:
        # Avoid an anti join: the optimizer may push it below the aggregation and join every row.
        parent_keys = (
            read_table(fk.parent)
            .selectExpr(f"{fk.parent_column} as missing_key")
            .distinct()
        )
        return (
            read_table(fk.table)
            .selectExpr(f"{fk.column} as missing_key")
            .dropna()
            .groupBy("missing_key")
            .agg(expr("count(*) as row_count"))
            .join(parent_keys.withColumn("found", lit(True)), "missing_key", "left")
            .filter("found is null")
            .selectExpr(
                f"'{fk.table.name}.{fk.column}' as source_column",
                "missing_key",
                "row_count",
            )
        )

    return union_all(map(find_missing_keys, foreign_keys))


def find_version_conflicts(accounts: DataFrame) -> DataFrame:
    """Find account versions that ``overlap`` earlier ones, leave a ``gap`` or are ``reversed``.

    Overlaps double-count an account's turnover and gaps reset its balance. ``day_count`` is the
    number of overlapping or missing days. An account has one version per start date, so the size
    of each window partition is bounded by the number of calendar days.
    """
    account_window = Window.partitionBy("account_rk").orderBy("first")
    preceding_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        accounts.selectExpr(
            "account_rk", "data_actual_date as first", "data_actual_end_date as last"
        )
        .withColumn(
            "covered_until",
            F.max(expr("if(first <= last, last, null)")).over(preceding_window),
        )
        .selectExpr(
            "*",
            """case when last < first then 'reversed'
                    when first <= covered_until then 'overlap'
                    when datediff(first, covered_until) > 1 then 'gap' end as problem""",
        )
        .filter("problem is not null")
        .selectExpr(
            "account_rk",
            "first as data_actual_date",
            "problem",
            """case problem when 'overlap' then datediff(least(last, covered_until), first) + 1
                            when 'gap' then datediff(first, covered_until) - 1 end as day_count""",
        )
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's row count, null count, exact distinct count and top value frequency.

    Each column is aggregated separately in its native type; with a columnar scan this reads no
    extra data.
    """
    return union_all(
        df.groupBy(col(column).alias("value"))
        .count()
        .selectExpr(
            f"'{table_name}' as table_name",
            f"'{column}' as column_name",
            "coalesce(sum(count), 0) as row_count",
            "coalesce(sum(if(value is null, count, 0)), 0) as null_count",
            "count(value) as distinct_count",
            "coalesce(max(if(value is null, 0, count)), 0) as top_count",
        )
        for column in df.columns
    )
