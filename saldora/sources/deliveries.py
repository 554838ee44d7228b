"""Convert a table of delivered CSV files into one DataFrame of lines; see also ``landing``.

Lines end in LF or CRLF. Empty lines are skipped but still count towards ``line_no``. The first
non-empty line is the header. A file with no such line yields one row with a null ``line_no``.

Each row has its file's ``file_id``, ``feed``, ``file_name``, ``arrived_at`` and ``encoding`` (null
if none matches), plus the ``LINE_COLUMNS``. See ``functions.charsets`` for the ``raw_line`` format.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, min_by, when

from saldora.functions.charsets import (
    first_matching_encoding,
    is_decodable,
    to_raw_text,
)
from saldora.operators.skew import broadcast_or_salted_join
from saldora.session import checkpoint, get_task_count
from saldora.sources.feeds import ALL_FEEDS, Feed

FILE_COLUMNS = ("file_id", "feed", "file_name", "arrived_at")
LINE_COLUMNS = ("line_no", "is_header", "raw_line")
LINES_PER_CHUNK = 2_000

# Approximate micro-batch size when a stream processes a backlog of files.
BYTES_PER_BATCH = 64 * 2**30


def split_files_into_lines(files_df: DataFrame) -> DataFrame:
    """Split files with the ``tables.EXTRACT_FILES`` schema into lines, keeping any extra columns.

    Files are split into chunks of lines and repartitioned, so one large file does not cause a
    straggler task.
    """
    metadata_cols = [
        *(name for name in files_df.columns if name != "file_bytes"),
        "encoding",
    ]
    encoding = build_per_feed_expr(
        ALL_FEEDS,
        lambda feed: feed.encodings,
        lambda names: first_matching_encoding(
            {name: is_decodable("file_bytes", name) for name in names}
        ),
    )
    chunk_pattern = rf"(?:[^\n]*+\n|[^\n]++){{1,{LINES_PER_CHUNK}}}+"
    chunks_expr = (
        f"regexp_extract_all(substring(raw, length(blanks) + 1), r'{chunk_pattern}', 0)"
    )
    return (
        files_df.withColumns({"encoding": encoding, "raw": to_raw_text("file_bytes")})
        .selectExpr(
            *metadata_cols, "raw", r"regexp_extract(raw, r'\A(?:\r?\n)*+', 0) as blanks"
        )
        .selectExpr(
            *metadata_cols,
            f"posexplode_outer({chunks_expr}) as (chunk_no, chunk)",
            r"regexp_count(blanks, r'\n') + 1L as header_no",
        )
        .repartition(get_task_count(files_df), "file_id", "chunk_no")
        .selectExpr(
            "*", r"posexplode_outer(split(chunk, r'\r?\n')) as (place, raw_line)"
        )
        .filter("raw_line is null or raw_line != ''")
        .selectExpr(
            *metadata_cols,
            f"header_no + chunk_no * {LINES_PER_CHUNK}L + place as line_no",
            "chunk_no = 0 and place = 0 as is_header",
            "raw_line",
        )
    )


def reassemble_files(pieces_df: DataFrame, feed: Feed) -> DataFrame:
    """Reassemble a feed's ``tables.FILE_PIECES`` rows into the ``tables.EXTRACT_FILES`` schema.

    Each file becomes a single binary value, so use this only for small feeds. Load large files
    through a landing directory.
    """
    file_ids_df = filter_by_feeds(pieces_df, [feed]).select("file_id").distinct()
    sorted_pieces = (
        "sort_array(collect_list(struct(piece_id, piece_bytes))).piece_bytes"
    )
    files_df = (
        broadcast_or_salted_join(pieces_df, file_ids_df, ["file_id"], "left_semi")
        .groupBy("file_id")
        .agg(
            *(min_by(name, "piece_id").alias(name) for name in FILE_COLUMNS[1:]),
            expr(
                f"aggregate({sorted_pieces}, X'', (front, piece) -> front || piece) as file_bytes"
            ),
        )
    )
    return checkpoint(filter_by_feeds(files_df, [feed]))


def filter_by_feeds(df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Filter files, lines or validation results to those that belong to ``feeds``."""
    return df.filter(col("feed").isin([feed.name for feed in feeds]))


def build_per_feed_expr(
    feeds: Sequence[Feed],
    get_setting: Callable[[Feed], Hashable],
    build_expr: Callable[..., Column],
) -> Column:
    """Build an expression that dispatches on the row's feed, with one branch per setting value."""
    feed_names = defaultdict(list)
    for feed in feeds:
        feed_names[get_setting(feed)].append(feed.name)
    return coalesce(
        *(
            when(col("feed").isin(feed_names[value]), build_expr(value))
            for value in feed_names
        )
    )
