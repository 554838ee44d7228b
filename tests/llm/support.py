"""Synthetic text and DataFrame helpers for the corpus operator tests."""

import random
import re

import pyarrow as pa

from saldora.llm.batches import arrow_schema
from saldora.llm.words import WORD

DOCS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "ré", "ßo", "vi", "dor", "pen", "ush"]

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = [
    "row",
    "id",
    "group",
    "lane",
    "count",
    "rank",
    "block",
    "version",
    "name",
    "a.b",
    "c `d",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD, text or "")


def generate_words(count: int, seed) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def generate_text(count: int, seed) -> str:
    return " ".join(generate_words(count, seed))


def table(spark, rows, ddl: str = DOCS_SCHEMA, partitions: int = 3):
    schema = arrow_schema(ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table, ddl).repartition(partitions)


def with_conflicting_columns(df, *extra_columns: str):
    escaped_names = [
        name.replace("`", "``")
        for name in [*CONFLICTING_COLUMNS, *extra_columns]
        if name not in df.columns
    ]
    return df.selectExpr("*", *(f"'theirs' as `{name}`" for name in escaped_names))


def preserves_conflicting_columns(rows) -> bool:
    return all(
        row[name] == "theirs"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name != "group"
    )


def uses_python_udf(df) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
