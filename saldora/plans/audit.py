"""Audit logs: the load log (one row per file) and the procedure log (one row per mart and date).

Log rows are published together with the data they describe, so the two stay consistent.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta, timezone
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from saldora.operators.merge import union_all
from saldora.operators.ordering import with_row_number
from saldora.schema import Table
from saldora.sources.warehouse import StagedChange, Warehouse
from saldora.tables import LISTED_AT, LOAD_LOG, PROCEDURE_LOG

SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Both logs use the bank's local time.
LOG_TIMEZONE = timezone(timedelta(hours=3))


def now() -> Column:
    """Return the call's wall-clock time as a literal; ``current_timestamp`` gives the query time."""
    return expr(f"timestamp_ntz'{datetime.now(LOG_TIMEZONE).replace(tzinfo=None)}'")


@dataclass(frozen=True)
class LoadRun:
    """A single load into, or export from, the table named by ``feed``.

    Log IDs continue from ``last_id``, the maximum ID at the start of the run. Concurrent runs can
    therefore produce duplicate IDs; ``run_id`` distinguishes them.
    """

    warehouse: Warehouse
    feed: str
    last_id: Column
    run_id: str = field(default_factory=lambda: uuid4().hex)
    started: Column = field(default_factory=now)

    @classmethod
    def start(cls, warehouse: Warehouse, feed: str) -> "LoadRun":
        last_id = warehouse.read(LOAD_LOG).selectExpr("max(id)").scalar()
        return cls(warehouse, feed, last_id if warehouse.folders(LOAD_LOG) else lit(0))

    def stage_log(self, file_results: DataFrame) -> StagedChange:
        """Stage one log row per file from its position in the run (``place``) and any log columns."""
        audit_cols = {
            "id": coalesce(self.last_id, lit(0)) + col("place"),
            "run_id": lit(self.run_id),
            "feed": coalesce("feed", lit(self.feed)),
            "start_time": self.started,
            "end_time": now(),
            "created_at": now(),
        }
        log_entries = union_all(
            [file_results, LOAD_LOG.empty(self.warehouse.spark)]
        ).withColumns(audit_cols)
        return self.warehouse.stage_append(LOAD_LOG, log_entries)

    def stage_success(self, file_name: str, df: DataFrame) -> StagedChange:
        """Stage a single SUCCESS log row with the record count of ``df``."""
        log_values = {
            "file_name": lit(file_name),
            "status": lit(SUCCESS),
            "place": lit(1),
        }
        return self.stage_log(
            df.selectExpr("count(*) as record_count").withColumns(log_values)
        )

    def stage_failure(self, error: Exception) -> StagedChange:
        """Stage a run-level FAILED log row, regardless of the status of individual files."""
        log_values = {
            "file_name": self.feed,
            "status": FAILED,
            "record_count": 0,
            "place": 1,
        }
        log_values["error_message"] = f"{type(error).__name__}: {error}"
        log_cols = (lit(value).alias(name) for name, value in log_values.items())
        return self.stage_log(self.warehouse.spark.range(0, 1, 1, 1).select(*log_cols))


@contextmanager
def load_run(warehouse: Warehouse, feed: str) -> Iterator[LoadRun]:
    """Start a run. On an exception, log a FAILED row without a ``file_id`` and re-raise."""
    run = LoadRun.start(warehouse, feed)
    try:
        yield run
    except Exception as error:
        refreshed_run = replace(run, last_id=LoadRun.start(warehouse, feed).last_id)
        warehouse.publish(refreshed_run.stage_failure(error))
        raise


def stage_days_with_log(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    days: Sequence[date],
    procedure_name: Column,
    log_date: Column | None = None,
    *,
    arranged: bool = False,
) -> list[StagedChange]:
    """Stage an overwrite of ``days`` in a mart, with a procedure log row for each non-empty day.

    ``procedure_name`` and ``log_date`` may reference the ``day`` column. Log IDs increase across
    calls, and by date within a call. For ``arranged``, see ``Warehouse.stage_append``.
    """
    if not days:
        return []
    start_time = now()
    change = warehouse.stage_replace(table, df, days, arranged=arranged)
    last_id = (
        warehouse.read(PROCEDURE_LOG).selectExpr("coalesce(max(log_id), 0)").scalar()
    )
    log_entries = (
        warehouse.read_staged(change)
        .groupBy(col(table.partitioning.column).alias("day"))
        .agg(expr("count(*) as row_count"))
        .withColumns(
            {
                "log_id": last_id + expr(f"datediff(day, date'{min(days)}') + 1"),
                "proc_name": procedure_name,
                "on_date": col("day") if log_date is None else log_date,
                "start_time": start_time,
                "end_time": now(),
            }
        )
        .withColumn("duration", expr("end_time - start_time"))
    )
    return [change, warehouse.stage_append(PROCEDURE_LOG, log_entries)]


def publish_with_change_list(
    warehouse: Warehouse,
    changes: Sequence[StagedChange],
    table: Table,
    change_list: DataFrame,
) -> DataFrame:
    """Publish ``changes`` together with their full change list, and return that list."""
    staged_list = warehouse.stage_append(
        table, change_list.withColumn(LISTED_AT.name, now())
    )
    warehouse.publish(*changes, staged_list)
    return warehouse.read_staged(staged_list).drop(LISTED_AT.name)


def read_procedure_log(warehouse: Warehouse) -> DataFrame:
    """Read the procedure log, ranked newest first; ``recency`` is 1 for the latest entry."""
    return with_row_number(warehouse.read(PROCEDURE_LOG), [desc("log_id")], "recency")
