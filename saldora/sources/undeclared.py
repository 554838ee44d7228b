"""Read CSV files without a declared schema, inferring column names and types from each file.

A record is kept if it decodes, has balanced quotes and has as many fields as the header. Numbers
lose their leading zeros; all other values, including dates, remain strings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from saldora.functions.csv_fields import unquote_field, is_of_type, cast_field
from saldora.operators.skew import salted_join
from saldora.schema import MONEY, CsvDialect, Table
from saldora.sources.extracts import decode_feed_lines, fields_of
from saldora.sources.feeds import SUPPORTED_ENCODINGS, REGULAR_FEEDS, Feed, LoadMode
from saldora.sources.landing import read_landed_lines

VALUE_TYPES = {"integer": "bigint", "decimal": MONEY, "text": "string"}


def read_undeclared(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read a single file of any size and supported encoding, inferring its schema."""
    feed = Feed(
        Table("undeclared", ()),
        LoadMode.APPEND,
        CsvDialect(separator),
        SUPPORTED_ENCODINGS,
    )
    lines_df = read_landed_lines(spark, feed, path)
    if lines_df.filter("is_header").count() != 1:
        raise ValueError(f"{path} is not a single file with a header")
    columns = infer_column_types(lines_df, [feed]).sort("column_no").collect()
    typed_cols = [
        expr(
            cast_field(
                unquote_field(f"fields[{index}]"),
                VALUE_TYPES.get(c.inferred_type, "string"),
            )
        ).alias(c.column_name or f"column_{c.column_no}")
        for index, c in enumerate(columns)
    ]
    return (
        _parse_records(lines_df, [feed])
        .filter(f"array_size(fields) = {len(columns)}")
        .select(*typed_cols)
    )


def parse_typed_values(
    lines_df: DataFrame, feeds: Sequence[Feed] = REGULAR_FEEDS
) -> DataFrame:
    """Parse files with differing schemas into the long format of ``tables.UNDECLARED_VALUES``."""
    columns_agg = "sort_array(collect_list(struct(column_no, column_name, inferred_type))) as columns"
    schemas_df = (
        infer_column_types(lines_df, feeds).groupBy("file_id").agg(expr(columns_agg))
    )
    return (
        salted_join(
            _parse_records(lines_df, feeds), schemas_df, ["file_id"], by=["line_no"]
        )
        .filter("array_size(fields) = array_size(columns)")
        .selectExpr("feed", "file_id", "line_no", "inline(arrays_zip(columns, fields))")
        .selectExpr(
            "feed",
            "file_id",
            "line_no",
            "columns.*",
            f"{unquote_field('fields')} as text",
        )
        .selectExpr(
            "* except (text)",
            *(
                f"if(inferred_type = '{name}', {cast_field('text', sql_type)}, null) as {name}_value"
                for name, sql_type in VALUE_TYPES.items()
            ),
        )
    )


def infer_column_types(
    lines_df: DataFrame, feeds: Sequence[Feed] = REGULAR_FEEDS
) -> DataFrame:
    """Return the name, inferred type and null count of each header column in each file.

    Only records with as many fields as the header are considered. ``leading_zeros`` flags codes
    such as ``007``, which type inference would convert to numbers.
    """
    column_keys = ["file_id", "width", "place"]
    count_conditions = {
        "nulls": "text is null",
        "filled": "text is not null",
        "integers": is_of_type("text", "bigint"),
        "decimals": is_of_type("text", MONEY),
        "zero_led": r"text rlike r'\A0[0-9]++\z'",
    }
    # Group header fields separately first, to keep strings out of the large aggregation.
    return (
        decode_feed_lines(lines_df, feeds)
        .withColumn("fields", fields_of("line", feeds))
        .selectExpr(
            "*",
            "array_size(fields) as width",
            "posexplode_outer(fields) as (place, field)",
        )
        .withColumn("text", expr(unquote_field("field")))
        .groupBy(*column_keys, "is_header", expr("if(is_header, text, null) as name"))
        .agg(
            *(
                expr(f"count_if({condition}) as {name}")
                for name, condition in count_conditions.items()
            )
        )
        .groupBy(*column_keys)
        .agg(
            expr("any(is_header) as in_header"),
            expr("max(name) as column_name"),
            *(
                expr(f"sum(if(is_header, 0, {name})) as {name}")
                for name in count_conditions
            ),
        )
        .filter("in_header and place is not null")
        .selectExpr(
            "file_id",
            "place + 1 as column_no",
            "column_name",
            """case filled when 0 then 'empty' when integers then 'integer'
                           when decimals then 'decimal' else 'text' end as inferred_type""",
            "nulls as null_count",
            "zero_led > 0 as leading_zeros",
        )
    )


def _parse_records(lines_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    return decode_feed_lines(lines_df.filter("not is_header"), feeds).withColumn(
        "fields", fields_of("line", feeds)
    )
