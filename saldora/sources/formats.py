"""Spark readers and writers for a table's file format."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr

from saldora.functions.money import plain_decimal
from saldora.schema import CsvDialect, Table

# Keeps each exported file small enough to be transferred or re-imported whole.
CSV_ROWS_PER_FILE = 1_000_000


def create_reader(spark: SparkSession, table: Table) -> DataFrameReader:
    """Create a reader with the declared schema. CSV maps by position and fails on a bad record."""
    reader = spark.read.schema(table.ddl)
    if table.csv is None:
        return reader.format("parquet")
    # Only string columns can contain quoted line breaks; files without them stay splittable.
    has_string_cols = any(field.type == "string" for field in table.fields)
    return reader.format("csv").options(
        **_csv_options(table.csv),
        mode="FAILFAST",
        multiLine=has_string_cols,
        columnPruning=False,
    )


def create_writer(
    df: DataFrame, table: Table, skip_rebalance: bool = False
) -> DataFrameWriter:
    """Create a writer for the table's file format and partitioning.

    Rebalancing gives every partition a few well-sized files: Spark coalesces small partitions into
    one task and splits large ones across many. Set ``skip_rebalance`` to avoid the shuffle if
    ``df`` is already distributed this way.
    """
    df = table.conform(df)
    partitioning = table.partitioning
    if partitioning:
        if partitioning.derived_from:
            df = df.withColumn(partitioning.column, expr(partitioning.derived_from))
        if not skip_rebalance:
            df = df.hint("rebalance", partitioning.column)
    if table.csv is None:
        writer = df.write.format("parquet")
    else:
        decimal_cols = [
            field.name for field in table.fields if field.type.startswith("decimal")
        ]
        df = df.withColumns({name: plain_decimal(name) for name in decimal_cols})
        writer = df.write.format("csv").options(
            **_csv_options(table.csv),
            emptyValue="",
            maxRecordsPerFile=CSV_ROWS_PER_FILE,
        )
    return writer.partitionBy(partitioning.column) if partitioning else writer


def _csv_options(dialect: CsvDialect) -> dict[str, str | bool]:
    return {
        "header": True,
        "encoding": "UTF-8",
        "sep": dialect.separator,
        "dateFormat": dialect.date_format,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
