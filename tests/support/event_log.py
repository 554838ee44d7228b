"""Capture a Spark event log in a temporary directory to inspect executed plans and task metrics."""

import json
import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

from tests.support.running import settings


class EventLog:
    def __init__(self):
        self.events = []

    @property
    def nodes(self) -> list[dict]:
        """The operators of all started physical plans, including AQE plan updates."""
        nodes = [
            event["sparkPlanInfo"] for event in self.events if "sparkPlanInfo" in event
        ]
        for node in nodes:
            nodes += node["children"]
        return nodes

    def rows_scanned(self, table) -> int:
        """Count the rows scanned from a dataset table across all jobs."""
        accumulator_ids = {
            metric["accumulatorId"]
            for node in self.nodes
            if f"/{table.name}.parquet" in node["metadata"].get("Location", "")
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        }
        updates = (
            update
            for task in self._tasks
            for update in task["Task Info"]["Accumulables"]
        )
        return sum(
            int(update["Update"])
            for update in updates
            if update["ID"] in accumulator_ids
        )

    def values_scanned(self, column: str) -> int:
        """Count the values of ``column`` scanned from files or checkpoints across all jobs."""
        accumulator_ids = {
            metric["accumulatorId"]
            for node in self.nodes
            if node["nodeName"].startswith("Scan")
            and re.search(rf"\b{column}#", node["simpleString"])
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        }
        updates = (
            update
            for task in self._tasks
            for update in task["Task Info"]["Accumulables"]
        )
        return sum(
            int(update["Update"])
            for update in updates
            if update["ID"] in accumulator_ids
        )

    @property
    def rows_shuffled(self) -> int:
        metrics = (
            task["Task Metrics"]["Shuffle Write Metrics"] for task in self._tasks
        )
        return sum(task_metrics["Shuffle Records Written"] for task_metrics in metrics)

    @property
    def rows_written(self) -> int:
        metrics = (task["Task Metrics"]["Output Metrics"] for task in self._tasks)
        return sum(task_metrics["Records Written"] for task_metrics in metrics)

    def largest_scan(self, column: str) -> int:
        """Return the maximum number of ``column`` values that a single task read from files."""
        accumulator_ids = {
            metric["accumulatorId"]
            for node in self.nodes
            if f"{column}:" in node["metadata"].get("ReadSchema", "")
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        }
        updates = (
            update
            for task in self._tasks
            for update in task["Task Info"]["Accumulables"]
        )
        return max(
            int(update["Update"])
            for update in updates
            if update["ID"] in accumulator_ids
        )

    def largest_shuffle_share(self, least_rows: int) -> float:
        """Return the largest fraction of a stage's shuffle input read by a single task.

        Stages that read fewer than ``least_rows`` shuffle rows are ignored.
        """
        stage_totals, max_task_rows = Counter(), Counter()
        for task in self._tasks:
            rows_read = task["Task Metrics"]["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            stage_totals[task["Stage ID"]] += rows_read
            max_task_rows[task["Stage ID"]] = max(
                max_task_rows[task["Stage ID"]], rows_read
            )
        return max(
            (
                max_task_rows[stage] / total
                for stage, total in stage_totals.items()
                if total >= least_rows
            ),
            default=0,
        )

    @property
    def _tasks(self) -> list[dict]:
        return [event for event in self.events if "Task Metrics" in event]


@contextmanager
def recorded(spark, folder: Path):
    """Record Spark events, yielding an ``EventLog`` that is populated when the block exits."""
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    event_log = EventLog()
    (folder := folder / "events").mkdir()
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "test", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            yield event_log
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    event_log.events += map(json.loads, (folder / "test").read_bytes().splitlines())
