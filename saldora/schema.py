"""Table metadata: fields, keys, partitioning and file format."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

MONEY = "decimal(23,8)"
RATE = "decimal(14,8)"
ISO_DATE_FORMAT = "yyyy-MM-dd"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. Only ``delivered`` fields appear in extract files."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    delivered: bool = True


@dataclass(frozen=True)
class Partitioning:
    """A partition column: either a table field or a hidden column computed by ``derived_from``."""

    column: str
    derived_from: str | None = None
    type: str = "date"

    @property
    def expression(self) -> str:
        return self.derived_from or self.column


@dataclass(frozen=True)
class CsvDialect:
    """The separator and date format of a CSV file with a header row."""

    separator: str
    date_format: str = ISO_DATE_FORMAT


@dataclass(frozen=True)
class Table:
    """A warehouse table, stored as Parquet or, if ``csv`` is set, as a CSV export.

    If ``latest_by`` is set, the table is a change log: the current row for each key is the one
    with the highest values in those columns.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    csv: CsvDialect | None = None
    latest_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def delivered_fields(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.delivered)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast this table's columns in schema order. Invalid casts raise an error."""
        return df.selectExpr(
            *(f"cast({f.name} as {f.type}) as {f.name}" for f in self.fields)
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimizer can prune from joins and unions."""
        null_columns = ", ".join(
            f"cast(null as {f.type}) as {f.name}" for f in self.fields
        )
        return spark.sql(f"select {null_columns} where false")
