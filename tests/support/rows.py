"""Helpers for building small test tables from plain Python values."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from saldora.schema import MONEY, RATE, Table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(23, 8),
    RATE: pa.decimal128(14, 8),
}
STRING_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    MONEY: Decimal,
    RATE: Decimal,
}


def jan(day: int) -> date:
    return date(2018, 1, day)


def to_arrow_table(table: Table, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples in column order. Missing values become null."""
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]

    def build_column(field):
        values = [record.get(field.name) for record in records]
        if parse := STRING_PARSERS.get(field.type):
            values = [None if value is None else parse(str(value)) for value in values]
        return pa.array(values, ARROW_TYPES[field.type])

    return pa.table({field.name: build_column(field) for field in table.fields})


def create_dataframe(spark, table: Table, rows):
    return spark.createDataFrame(to_arrow_table(table, rows), table.ddl)


def store(warehouse, rows_by_table: dict) -> None:
    """Overwrite warehouse tables with the given rows."""
    warehouse.publish(
        *(
            warehouse.stage_replace(
                table, create_dataframe(warehouse.spark, table, rows)
            )
            for table, rows in rows_by_table.items()
        )
    )


def write_dataset(output_dir: Path, rows_by_table: dict) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in rows_by_table.items():
        pq.write_table(
            to_arrow_table(table, rows), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


def read_dataset_rows(data_dir: str, table: Table) -> list[dict]:
    path = Path(data_dir) / f"{table.name}.parquet"
    return pq.read_table(path).to_pylist() if path.exists() else []
