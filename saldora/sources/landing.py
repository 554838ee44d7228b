"""Read CSV files from landing directories into the line schema described in ``sources.deliveries``.

Every file is read regardless of its name, except hidden ones, which start with a dot or an
underscore. Compression is inferred from the file extension. A file's arrival time is its
modification time. Its id is derived from that time and its path, so the id is stable across
listings, in both batch loads and streams, and changes when the file is overwritten.
"""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    struct,
    substr,
    substring_index,
    xxhash64,
)

from saldora.functions.charsets import (
    RAW_ENCODING,
    UTF8,
    first_matching_encoding,
    is_decodable,
    to_raw_text,
)
from saldora.operators.merge import union_all
from saldora.operators.skew import broadcast_or_salted_join, fits_broadcast
from saldora.schema import Field, Table
from saldora.session import checkpoint, sizes_at_most
from saldora.sources.deliveries import FILE_COLUMNS, LINE_COLUMNS, build_per_feed_expr
from saldora.sources.feeds import ALL_FEEDS, Feed
from saldora.sources.folders import Folder
from saldora.tables import EXTRACT_FILES

# Optional Parquet table that lists a landing zone's files. Its metadata for a ``stored_as`` path,
# relative to the zone, takes precedence over the file system's.
MANIFEST = Table(
    "_manifest", (Field("stored_as", "string"), *EXTRACT_FILES.fields[:-1])
)

FILES_PER_BATCH = 10_000
LARGE_FILE_BYTES = 2**20

# With Spark's defaults, a task gets millions of lines of a large file, or only 32 small files.
TEXT_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 32 * 2**20,
    "spark.sql.files.openCostInBytes": 64 * 2**10,
}

# Expressions over ``content``, the bytes between two line feeds.
IS_BLANK_EXPR = "content in (X'', X'0D')"
STRIP_CR_EXPR = "substring(content, 1, length(content) - int(endswith(content, X'0D')))"

# Matches the scheme and host of a URL.
URI_ORIGIN_PATTERN = "^[^/]*(//[^/]*)?"


class LandedFiles:
    """Reads all files under ``path``, of any size, so point it at the latest deliveries only.

    Spark reads large files in blocks; one pass over them determines line numbers and encodings. The
    blocks are checkpointed because their boundaries, or the files, could change between reads.
    ``feed`` derives a file's feed from its ``path``; ``manifest_df`` can override file metadata.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | list[str],
        feeds: Sequence[Feed],
        feed: Column,
        manifest_df: DataFrame | None = None,
    ):
        text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        scan_df = text_df.selectExpr(
            "xxhash64(input_file_name()) as file",
            "_metadata.file_block_start as block",
            "_metadata.file_modification_time as modified",
            "_metadata.file_size as size",
            "monotonically_increasing_id() as serial",
            "binary(value) as content",
        )
        with sizes_at_most(spark, TEXT_SPLIT_SETTINGS):
            lines_df = checkpoint(scan_df)
        encodings = list(
            dict.fromkeys(name for feed_spec in feeds for name in feed_spec.encodings)
        )
        blocks_df = _with_file_metadata(
            _list_input_files(text_df).join(
                _compute_block_metadata(lines_df, encodings), "file", "left"
            ),
            feed,
        )
        if manifest_df is not None:
            entries_df = manifest_df.select(
                "path", struct(*FILE_COLUMNS).alias("listed")
            )
            overrides = {
                name: coalesce(f"listed.{name}", name) for name in FILE_COLUMNS
            }
            blocks_df = (
                blocks_df.join(entries_df, "path", "left")
                .withColumns(overrides)
                .drop("listed")
            )
        encoding = build_per_feed_expr(
            feeds,
            lambda feed_spec: feed_spec.encodings,
            lambda names: first_matching_encoding(
                {n: f"nvl(fits_{encodings.index(n)}, true)" for n in names}
            ),
        )
        self._blocks = checkpoint(blocks_df.withColumn("encoding", encoding))
        joined_df = _with_blocks(lines_df, self._blocks)
        self._numbered = joined_df.selectExpr("*", "serial + shift as number")

    @classmethod
    def of_feed(
        cls, spark: SparkSession, feed: Feed, path: str | list[str]
    ) -> "LandedFiles":
        return cls(spark, path, [feed], lit(feed.name))

    @property
    def lines(self) -> DataFrame:
        line_filter = f"if(header_no is null, number = 1, not {IS_BLANK_EXPR})"
        lines_df = self._numbered.filter(line_filter).selectExpr(
            "*",
            "if(header_no is null, null, number) as line_no",
            "number = header_no as is_header",
            f"decode({STRIP_CR_EXPR}, '{RAW_ENCODING}') as raw_line",
        )
        empty_files_df = self._blocks.filter("block is null").select(
            *FILE_COLUMNS, "encoding"
        )
        return union_all(
            [lines_df.select(*empty_files_df.columns, *LINE_COLUMNS), empty_files_df]
        )

    @property
    def files(self) -> DataFrame:
        """One row per file, with its ``path`` and a ``digest`` that matches for identical content.

        The digest XORs the hashes of the numbered lines, so no task needs the whole file.
        """
        checksums = ", ".join(
            f"bit_xor(xxhash64({seed}, number, content))" for seed in (1, 2)
        )
        digest = expr(f"concat_ws(':', max(size), {checksums}) as digest")
        files_df = self._blocks.select(*FILE_COLUMNS, "path").distinct()
        return files_df.join(
            self._numbered.groupBy("file_id").agg(digest), "file_id", "left"
        )


def read_landed_lines(
    spark: SparkSession, feed: Feed, path: str | list[str]
) -> DataFrame:
    """Read the lines of the files under ``path``, all of which belong to ``feed``."""
    return LandedFiles.of_feed(spark, feed, path).lines


def read_landing_zone(
    spark: SparkSession, root: str, feeds: Sequence[Feed] | None = None
) -> DataFrame:
    """Read all lines under ``root``, or only those of ``feeds``. Each feed has a subdirectory."""
    zone = Folder(spark, root)
    if not zone.exists(""):
        raise FileNotFoundError(root)
    prefix = re.sub(URI_ORIGIN_PATTERN, "", zone.url(""))
    feed_col = regexp_extract(substr("path", lit(len(prefix) + 1)), "^([^/]*)/", 1)
    manifest_df = None
    if zone.exists(MANIFEST.name):
        manifest_df = spark.read.schema(MANIFEST.ddl).parquet(
            zone.url(f"{MANIFEST.name}/*.parquet")
        )
        manifest_df = manifest_df.withColumn("path", concat(lit(prefix), "stored_as"))
    paths = (
        root
        if feeds is None
        else [zone.url(f.name) for f in feeds if zone.exists(f.name)]
    )
    return LandedFiles(spark, paths, ALL_FEEDS, feed_col, manifest_df).lines


def read_multiline_files(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read small UTF-8 files like ``read_landed_lines``, allowing line breaks in quoted fields."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    contents_df = files_df.select(
        expr("xxhash64(input_file_name()) as file"),
        col("modificationTime").alias("modified"),
        to_raw_text("content").alias("raw"),
    )
    records_expr = (
        r"""regexp_extract_all(raw, r'(?:[^"\r\n]++|"[^"]*+"|"|\r(?!\n))++', 0)"""
    )
    return (
        _with_file_metadata(
            _list_input_files(files_df).join(contents_df, "file", "left"),
            lit(feed.name),
        )
        .selectExpr(
            *FILE_COLUMNS, f"posexplode_outer({records_expr}) as (place, raw_line)"
        )
        .withColumns({"line_no": expr("place + 1L"), "is_header": expr("place = 0")})
        .selectExpr(*FILE_COLUMNS, f"'{UTF8}' as encoding", *LINE_COLUMNS)
    )


def stream_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream the ``url`` of each file landing in ``path``; read batches with ``open_landed_files``.

    Spark's file source skips zero-byte files. The next batch load of the directory logs them.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFilesPerTrigger=FILES_PER_BATCH
    )
    return reader.load(path, "binaryFile").selectExpr("input_file_name() as url")


def open_landed_files(batch_df: DataFrame, feed: Feed) -> LandedFiles:
    """Open the files in a ``stream_landed_files`` micro-batch (at most ``FILES_PER_BATCH``)."""
    escaped_paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(row.url))
        for row in batch_df.collect()
    ]
    return LandedFiles.of_feed(batch_df.sparkSession, feed, escaped_paths)


def _list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return Spark's file listing for a scan, including the zero-byte files that the scan skips."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    urls = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    url_dataset = spark._jsparkSession.createDataset(
        urls, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(url_dataset.toDF(), spark).selectExpr(
        "xxhash64(value) as file",
        f"url_decode(replace(regexp_replace(value, '{URI_ORIGIN_PATTERN}', ''), '+', '%2B')) as path",
    )


def _with_file_metadata(files_df: DataFrame, feed: Column) -> DataFrame:
    return files_df.withColumns(
        {
            "file_id": xxhash64("file", "modified"),
            "feed": feed,
            "file_name": substring_index("path", "/", -1),
            "arrived_at": col("modified").cast("timestamp_ntz"),
        }
    ).drop("modified")


def _with_blocks(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Join each line to its block's metadata.

    If the metadata is too big to broadcast, large and small files are joined separately, so that
    having many small files does not force a shuffle of the large ones.
    """
    join_keys = ["file", "size", "block"]
    is_large = col("size") >= LARGE_FILE_BYTES
    if fits_broadcast(blocks_df):
        return lines_df.join(broadcast(blocks_df), join_keys)
    return union_all(
        broadcast_or_salted_join(
            lines_df.filter(size_filter), blocks_df.filter(size_filter), join_keys
        )
        for size_filter in (is_large, ~is_large)
    )


def _compute_block_metadata(lines_df: DataFrame, encodings: Sequence[str]) -> DataFrame:
    """Compute each block's line offset, plus its file's header line number and matching encodings.

    Adding the offset (``shift``) to a line's ``serial`` gives its line number within the file.
    """
    file_window = "over (partition by file)"
    return (
        lines_df.groupBy("file", "modified", "size", "block")
        .agg(
            expr("count(*) as lines"),
            expr("max(serial) as last_serial"),
            expr(f"min(if({IS_BLANK_EXPR}, null, serial)) as first_filled"),
            *(
                expr(f"every({is_decodable('content', enc)}) as fits_{i}")
                for i, enc in enumerate(encodings)
            ),
        )
        .selectExpr(
            "*",
            "sum(lines) over (partition by file order by block) - last_serial as shift",
        )
        .selectExpr(
            "file",
            "modified",
            "size",
            "block",
            "shift",
            f"min(first_filled + shift) {file_window} as header_no",
            *(
                f"min(fits_{i}) {file_window} as fits_{i}"
                for i in range(len(encodings))
            ),
        )
    )
