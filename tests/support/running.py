"""Helpers for running jobs concurrently, overriding Spark config and simulating crashes."""

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql.functions import spark_partition_id

from saldora.catalog import all_queries
from saldora.sources.warehouse import Warehouse

QUERIES = all_queries()


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends BaseException to bypass the jobs' error handling."""


class CrashBeforePublishWarehouse(Warehouse):
    """Allows ``publications`` publish calls, then crashes before each subsequent publish."""

    def __init__(self, warehouse: Warehouse, publications: int):
        super().__init__(warehouse.spark, warehouse.root.location)
        self._allowed = iter(range(publications))

    def publish(self, *changes, progress=None) -> None:
        if next(self._allowed, None) is None:
            raise SimulatedCrash
        super().publish(*changes, progress=progress)


def run_queries_concurrently(spark, data_dir: str, names) -> dict[str, Future]:
    """Run the named queries in a thread pool and return a future of an Arrow table for each.

    Small queries spend most of their time waiting, so overlapping them reduces total runtime.
    """
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            n: pool.submit(lambda n=n: QUERIES[n](spark, data_dir).toArrow())
            for n in names
        }


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def largest_task_share(df) -> float:
    """Measure skew as the fraction of all rows in the largest partition."""
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)
