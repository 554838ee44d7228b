"""Validate and parse the records of any number of delivered CSV files at once.

``lines_df`` is always a DataFrame from ``sources.deliveries``. Every line after a file's header is
a record. A file is valid (the ``sound`` column) if it has a header and no bad records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    inline,
    inline_outer,
    substring_index,
    when,
)

from saldora.functions.charsets import decode_raw, to_raw_bytes
from saldora.functions.csv_fields import (
    unquote_field,
    is_of_type,
    passes_fast_validation,
    split_fields,
    cast_field,
)
from saldora.schema import Field
from saldora.sources.deliveries import (
    LINE_COLUMNS,
    filter_by_feeds,
    build_per_feed_expr,
)
from saldora.sources.feeds import Feed


def check_files(
    lines_df: DataFrame, feeds: Sequence[Feed], dated_feeds: Sequence[Feed] = ()
) -> DataFrame:
    """Return one validation result per file, without loading any data.

    Each row has the file's metadata, ``record_count``, ``bad_records``, ``sound`` and, for an
    invalid file, an ``error_message`` describing its first error. For ``dated_feeds``, whose
    records start with a date, the same pass also collects each file's distinct dates as ``days``.
    """
    metadata_cols = [
        name for name in lines_df.columns if name not in (*LINE_COLUMNS, "line")
    ]
    # Pre-aggregate records that pass fast validation; only the rest are fully checked and sorted.
    suspect_keys = (
        "if(is_suspect, line_no, 0) as line_no",
        "if(is_suspect, line, '') as line",
    )
    day_field = (
        [_extract_date_field(dated_feeds).alias("day_field")] if dated_feeds else []
    )
    days_agg = (
        [collect_set(_parse_date_field("day_field", dated_feeds)).alias("days")]
        if dated_feeds
        else []
    )
    return (
        _flag_suspect_lines(lines_df, feeds)
        .groupBy(
            *metadata_cols,
            "is_header",
            "is_suspect",
            *map(expr, suspect_keys),
            *day_field,
        )
        .agg(expr("count(*) as lines"))
        .withColumn("fields", _split_suspect_fields(feeds))
        .select("*", inline_outer(_first_validation_error(feeds)))
        .groupBy(*metadata_cols)
        .agg(
            *days_agg,
            expr("count_if(is_header) > 0 as has_header"),
            expr(
                "coalesce(sum(lines) filter (where not is_header), 0) as record_count"
            ),
            expr(
                "coalesce(sum(lines) filter (where reason is not null), 0) as bad_records"
            ),
            expr(
                "min(if(reason is null, null, struct(line_no, reason, column_name))) as fault"
            ),
        )
        .selectExpr(
            "* except (has_header, fault)",
            "has_header and bad_records = 0 as sound",
            """case when not has_header then 'the file has no header'
                    when bad_records > 0 then format_string(
                        '%d bad record(s), the first in line %d: %s',
                        bad_records, fault.line_no, concat_ws(' ', fault.reason, fault.column_name))
               end as error_message""",
        )
    )


def bad_records(lines_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return each bad record with its original bytes, the ``reason`` and the failing column."""
    flagged_df = _flag_suspect_lines(lines_df, feeds).withColumn(
        "fields", _split_suspect_fields(feeds)
    )
    return flagged_df.select(
        "file_id",
        "line_no",
        "feed",
        inline(_first_validation_error(feeds)),
        to_raw_bytes("raw_line").alias("line_bytes"),
    )


def read_records(valid_lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse valid files into typed records with ``arrived_at``, ``file_id`` and ``line_no``."""

    def build_field_expr(index: int, field: Field) -> str:
        text = unquote_field(f"get(fields, {index})")
        return (
            f"{cast_field(text, field.type, feed.dialect.date_format)} as {field.name}"
        )

    field_exprs = [
        build_field_expr(index, field)
        for index, field in enumerate(feed.table.delivered_fields)
    ]
    return (
        decode_feed_lines(valid_lines_df.filter("not is_header"), [feed])
        .withColumn("fields", fields_of("line", [feed]))
        .selectExpr(*field_exprs, "arrived_at", "file_id", "line_no")
    )


def decode_feed_lines(lines_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Filter to ``feeds`` and add the decoded text as ``line``, which is null if decoding fails."""
    return with_decoded_line(filter_by_feeds(lines_df, feeds), feeds)


def with_decoded_line(lines_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add the ``line`` column like ``decode_feed_lines``, without filtering out other feeds."""
    if "line" in lines_df.columns:
        return lines_df
    encodings = [name for feed in feeds for name in feed.encodings]
    return lines_df.withColumn("line", decode_raw("raw_line", "encoding", encodings))


def fields_of(line_col: str, feeds: Sequence[Feed]) -> Column:
    """Split a line into fields on its feed's separator, leaving quotes in place."""
    return build_per_feed_expr(
        feeds,
        lambda feed: feed.dialect.separator,
        lambda sep: expr(split_fields(line_col, sep)),
    )


def _flag_suspect_lines(lines_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Decode the lines and add ``is_suspect``, which flags records that fail fast validation."""
    passes_fast_check = build_per_feed_expr(
        feeds,
        lambda feed: feed,
        lambda feed: expr(
            passes_fast_validation("line", feed.table.delivered_fields, feed.dialect)
        ),
    )
    is_suspect = expr("is_header <=> false") & ~passes_fast_check.eqNullSafe(True)
    return decode_feed_lines(lines_df, feeds).withColumn("is_suspect", is_suspect)


def _extract_date_field(feeds: Sequence[Feed]) -> Column:
    """Extract a record's first field. Dates never contain the separator, so no split is needed."""
    first_field = build_per_feed_expr(
        feeds,
        lambda feed: feed.dialect.separator,
        lambda sep: substring_index("line", sep, 1),
    )
    return when(~col("is_header"), first_field)


def _parse_date_field(field_col: str, feeds: Sequence[Feed]) -> Column:
    return build_per_feed_expr(
        feeds,
        lambda feed: feed.dialect.date_format,
        lambda date_format: expr(
            cast_field(unquote_field(field_col), "date", date_format)
        ),
    )


def _split_suspect_fields(feeds: Sequence[Feed]) -> Column:
    return when(col("is_suspect"), fields_of("line", feeds))


def _first_validation_error(feeds: Sequence[Feed]) -> Column:
    """Return an array with a suspect line's leftmost error as ``(reason, column_name)``, if any.

    The field rules are embedded in the expression as data, so one pass validates any mix of feeds.
    """

    def get_type_label(feed: Feed, field: Field) -> str:
        return feed.dialect.date_format if field.type == "date" else field.type

    def build_rule_structs(feed: Feed) -> str:
        return ", ".join(
            f"named_struct('name', '{f.name}', 'type', '{get_type_label(feed, f)}',"
            f" 'required', {f.required}, 'max_length', int({f.max_length or 'null'}))"
            for f in feed.table.delivered_fields
        )

    def build_error(reason: str, column: str = "string(null)") -> str:
        return f"named_struct('reason', {reason}, 'column_name', {column})"

    rules_by_feed = ", ".join(
        f"'{feed.name}', array({build_rule_structs(feed)})" for feed in feeds
    )
    rules = f"map({rules_by_feed})[feed]"
    type_checks = {
        get_type_label(feed, field): is_of_type(
            "text", field.type, feed.dialect.date_format
        )
        for feed in feeds
        for field in feed.table.delivered_fields
    }
    type_cases = " ".join(
        f"when '{label}' then {check}" for label, check in type_checks.items()
    )
    reason = f"""case when text is null then if(rule.required, 'required', null)
                      when not case rule.type {type_cases} end then 'type'
                      when length(text) > rule.max_length then 'length' end"""
    unquoted_fields = f"transform(fields, field -> {unquote_field('field')})"
    field_errors = f"zip_with({unquoted_fields}, {rules}, (text, rule) -> {build_error(reason, 'rule.name')})"
    return expr(
        f"""case when not is_suspect then null
                 when line is null then array({build_error("'encoding'")})
                 when not array_size(fields) <=> array_size({rules})
                     then array({build_error("'field_count'")})
                 else slice(filter({field_errors}, found -> found.reason is not null), 1, 1) end"""
    )
