"""Read datasets: directories that store each source table as ``<table name>.parquet``."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from saldora.schema import Table
from saldora.session import get_shared_dir
from saldora.sources.deliveries import BYTES_PER_BATCH, split_files_into_lines
from saldora.sources.warehouse import Warehouse
from saldora.tables import EXTRACT_FILES


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a dataset or a warehouse root, so reports can run against either."""
    if Warehouse.exists(spark, data_dir):
        return Warehouse(spark, data_dir).read(table)
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_pending_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the pending CSV files in the dataset's ``EXTRACT_FILES`` table."""
    return split_files_into_lines(read_table(spark, data_dir, EXTRACT_FILES))


def stream_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the table's existing and newly added files as a stream."""
    # The file source requires a directory or a glob; this glob also matches a single-file table.
    path_glob = f"{data_dir}/{{{table.name}}}.parquet"
    reader = spark.readStream.schema(table.ddl).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    return reader.parquet(path_glob)


def register_source_tables(warehouse: Warehouse, data_dir: str, *tables: Table) -> None:
    """Register the dataset's files as the contents of ``tables`` without copying them."""
    warehouse.publish(
        *(warehouse.stage_adopt(t, table_path(data_dir, t)) for t in tables)
    )


def create_sandbox_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a warehouse in the shared directory, seeded from a dataset that it never modifies."""
    warehouse = Warehouse(spark, f"{get_shared_dir(spark)}/warehouse-{uuid4().hex}")
    register_source_tables(warehouse, data_dir, *tables)
    return warehouse
