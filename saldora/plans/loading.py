"""Load source CSV files into their target tables.

Each file is loaded atomically. All files of a feed are processed in one batch, with the same
result as applying the files in arrival order and their records in line order.
``lines`` is always a DataFrame with the schema described in ``sources.deliveries``.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, max_by, struct, when

from saldora.operators.merge import union_all
from saldora.operators.ordering import ascending, with_row_number
from saldora.operators.skew import broadcast_or_salted_join
from saldora.plans.audit import FAILED, SUCCESS, LoadRun, load_run
from saldora.schema import Field
from saldora.session import checkpoint_as_table, run_concurrently
from saldora.sources.deliveries import FILE_COLUMNS, filter_by_feeds
from saldora.sources.extracts import (
    bad_records,
    check_files,
    decode_feed_lines,
    read_records,
    with_decoded_line,
)
from saldora.sources.feeds import (
    ALL_FEEDS,
    DETAIL_LAYER_FEEDS,
    REGULAR_FEEDS,
    Feed,
    LoadMode,
)
from saldora.sources.landing import read_landing_zone
from saldora.sources.undeclared import parse_typed_values
from saldora.sources.warehouse import StagedChange, Warehouse, collect_partitions
from saldora.tables import LOAD_LOG, QUARANTINED_RECORDS, UNDECLARED_VALUES

LOAD_ORDER = ("feed", "arrived_at", "file_id")
RECORD_ORDER = ("arrived_at", "file_id", "line_no")

# Spark sizes tasks by bytes and file count. Lines compress so well that only a per-file row limit
# bounds the task size.
LINES_PER_FILE = 100_000


class ValidatedFiles:
    """Decoded lines and per-file validation results for ``feeds``.

    Lines are decoded once and checkpointed to a table partitioned by feed. Set ``stored`` to skip
    the checkpoint for a single feed whose lines are already persisted, as in the landing zone.

    Validation results (``verdicts``) are numbered in load order by ``place``. Files from other
    feeds are ignored unless ``reject_others`` is set, which marks them as invalid.
    """

    def __init__(
        self,
        lines: DataFrame,
        feeds: Sequence[Feed],
        reject_others: bool = False,
        *,
        stored: bool = False,
    ):
        is_declared = col("feed").isin([feed.name for feed in feeds])
        lines = (
            with_decoded_line(lines, feeds)
            if reject_others
            else decode_feed_lines(lines, feeds)
        )
        self._lines = other_feeds_df = lines.drop("raw_line")
        if not stored:
            self._lines, other_feeds_df = _checkpoint_by_feed(self._lines, is_declared)
        validation_results = check_files(
            self._lines, feeds, [feed for feed in feeds if feed.rewrites_days]
        )
        if reject_others:
            other_feeds_df = (
                other_feeds_df.filter(~is_declared).select(*FILE_COLUMNS).distinct()
            )
            error_expr = "'no table is declared for this feed' as error_message"
            validation_results = union_all(
                [
                    validation_results,
                    other_feeds_df.selectExpr("*", "false as sound", error_expr),
                ]
            )
        self.verdicts = with_row_number(
            validation_results, ascending(LOAD_ORDER), "place"
        )
        self.others = self.verdicts.filter(~is_declared)
        feed_summaries = self.verdicts.groupBy(
            when(is_declared, col("feed")).alias("feed")
        ).agg(
            expr("count_if(not sound) as unsound"),
            expr("max_by(file_id, if(sound, place, null)) as last_sound"),
        )
        self._summaries = {
            summary.feed: summary for summary in feed_summaries.collect()
        }

    def has_files(self, feed: Feed | None) -> bool:
        """Return whether the feed has any files. Pass None to check for files from other feeds."""
        return (feed and feed.name) in self._summaries

    def last_sound(self, feed: Feed) -> int | None:
        return self._summaries[feed.name].last_sound if self.has_files(feed) else None

    def records(self, feed: Feed) -> DataFrame:
        """Return the typed records from the feed's valid files."""
        lines = filter_by_feeds(self._lines, [feed])
        if invalid_count := self.has_files(feed) and self._summaries[feed.name].unsound:
            invalid_files = (
                filter_by_feeds(self.verdicts, [feed])
                .filter("not sound")
                .select("file_id")
            )
            lines = broadcast_or_salted_join(
                lines,
                invalid_files,
                ["file_id"],
                "left_anti",
                ["line_no"],
                invalid_count,
            )
        return read_records(lines, feed)

    def partitions(self, feed: Feed) -> list | None:
        """Return the target partitions of the feed's records, or None for an unpartitioned table."""
        if not feed.rewrites_days:
            return collect_partitions(self.records(feed), feed.table)
        # The anti join on file_id never excludes records from files with a null ID.
        included_files = filter_by_feeds(self.verdicts, [feed]).filter(
            "sound or file_id is null"
        )
        days = included_files.select(
            explode("days").alias(feed.table.partitioning.expression)
        )
        return collect_partitions(days, feed.table)


def load_landing_zone(warehouse: Warehouse, root: str, *, reload: bool = False) -> str:
    """Load all feeds from their subfolders under ``root``. Any other file is logged as failed."""
    lines = read_landing_zone(warehouse.spark, root)
    return load_feeds(warehouse, lines, ALL_FEEDS, reload=reload, reject_others=True)


def load_feeds(
    warehouse: Warehouse,
    lines: DataFrame,
    feeds: Sequence[Feed] = DETAIL_LAYER_FEEDS,
    *,
    reload: bool = False,
    reject_others: bool = False,
) -> str:
    """Load and log each file of ``feeds``. Return the ``run_id`` of the log rows.

    All files are read once and validated together, then the feeds are loaded concurrently. Each
    table is published with its log rows, and files already in the log are skipped unless
    ``reload`` is set. An interrupted load can therefore be rerun without creating duplicates.
    """
    feeds = list(dict.fromkeys(feeds))
    with load_run(warehouse, ", ".join(feed.name for feed in feeds)) as run:
        pending_lines = lines if reload else filter_unprocessed_lines(warehouse, lines)
        files = ValidatedFiles(pending_lines, feeds, reject_others)

        def publish_feed(feed: Feed) -> None:
            warehouse.publish(*stage_feed(run, files, feed))

        tasks = [partial(publish_feed, feed) for feed in feeds if files.has_files(feed)]
        if files.has_files(None):
            tasks.append(
                lambda: warehouse.publish(run.stage_log(with_load_status(files.others)))
            )
        run_concurrently(warehouse.spark, *tasks)
    return run.run_id


def load_feed(
    warehouse: Warehouse, lines: DataFrame, feed: Feed, *, reload: bool = False
) -> str:
    """Load a single feed."""
    return load_feeds(warehouse, lines, [feed], reload=reload)


def load_undeclared(
    warehouse: Warehouse, lines: DataFrame, feeds: Sequence[Feed] = REGULAR_FEEDS
) -> None:
    """Load values using each file's inferred schema, and log its loaded and skipped record counts.

    Log rows use the values table's name as their feed, so the regular load does not skip the files.
    """
    target = UNDECLARED_VALUES
    with load_run(warehouse, target.name) as run:
        processed_files = (
            warehouse.read(LOAD_LOG)
            .filter(col("feed") == target.name)
            .select("file_id")
        )
        pending_lines = broadcast_or_salted_join(
            decode_feed_lines(lines, feeds),
            processed_files,
            ["file_id"],
            "left_anti",
            by=["line_no"],
        )
        pending_lines = checkpoint_as_table(pending_lines.drop("raw_line"))
        staged_values = warehouse.stage_append(
            target, parse_typed_values(pending_lines, feeds)
        )
        loaded_counts = (
            warehouse.read_staged(staged_values)
            .filter("column_no = 1")
            .groupBy("file_id")
            .count()
        )
        source_counts = pending_lines.groupBy(*FILE_COLUMNS).agg(
            expr("count_if(not is_header) as records")
        )
        file_stats = with_row_number(
            source_counts.join(loaded_counts, "file_id", "left"),
            ascending(LOAD_ORDER),
            "place",
        )
        log_entries = file_stats.selectExpr(
            "* except (feed)",
            f"'{SUCCESS}' as status",
            "coalesce(count, 0) as record_count",
            "records - coalesce(count, 0) as skipped_count",
        )
        warehouse.publish(staged_values, run.stage_log(log_entries))


def quarantine_bad_records(
    warehouse: Warehouse, lines: DataFrame, feeds: Sequence[Feed] = REGULAR_FEEDS
) -> None:
    """Quarantine each bad record once, preserving its raw bytes so the sender can correct it."""
    quarantined_records = warehouse.read(QUARANTINED_RECORDS)
    new_bad_records = bad_records(lines, feeds).join(
        quarantined_records, list(QUARANTINED_RECORDS.key), "left_anti"
    )
    warehouse.publish(warehouse.stage_append(QUARANTINED_RECORDS, new_bad_records))


def filter_unprocessed_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Return the lines of files not yet processed by a batch or streaming load."""
    if not warehouse.folders(LOAD_LOG):
        return lines
    processed_files = warehouse.read(LOAD_LOG).select("feed", "file_id")
    return broadcast_or_salted_join(
        lines, processed_files, processed_files.columns, "left_anti", by=["line_no"]
    )


def stage_feed(run: LoadRun, files: ValidatedFiles, feed: Feed) -> list[StagedChange]:
    """Stage the table changes from the feed's valid files, and log rows for all of its files."""
    warehouse = run.warehouse
    validation_results = filter_by_feeds(files.verdicts, [feed])
    if files.last_sound(feed) is None:
        return [run.stage_log(with_load_status(validation_results))]
    records = files.records(feed)
    if feed.mode is LoadMode.APPEND:
        timestamped_records = records.withColumnRenamed("arrived_at", "loaded_at")
        change = warehouse.stage_append(feed.table, timestamped_records)
    elif feed.mode is LoadMode.REFRESH:
        latest_file_records = records.filter(col("file_id") == files.last_sound(feed))
        change = warehouse.stage_replace(feed.table, latest_file_records)
    else:
        change, insert_counts = _stage_upsert(
            warehouse, feed, records, files.partitions(feed)
        )
        validation_results = validation_results.join(
            insert_counts, "file_id", "left"
        ).selectExpr(
            "*",
            "coalesce(count, 0) as inserted_count",
            "if(sound, record_count - coalesce(count, 0), 0) as updated_count",
        )
    return [change, run.stage_log(with_load_status(validation_results))]


def with_load_status(validation_results: DataFrame) -> DataFrame:
    """Convert validation results to load log rows, with zero record counts for rejected files."""
    count_cols = {
        name: expr(
            f"if(sound, {name if name in validation_results.columns else 'null'}, 0)"
        )
        for name in ("record_count", "inserted_count", "updated_count")
    }
    return validation_results.withColumns(
        {"status": expr(f"if(sound, '{SUCCESS}', '{FAILED}')"), **count_cols}
    )


def _checkpoint_by_feed(
    lines: DataFrame, is_declared: Column
) -> tuple[DataFrame, DataFrame]:
    """Checkpoint in one pass; return the declared feeds' lines and a row per file of other feeds."""
    # An undeclared feed's name may not be a valid partition folder name, so store it in the line
    # column instead of the file's text.
    checkpoint_lines = lines.filter(
        is_declared | expr("is_header is not false")
    ).withColumns(
        {
            "feed": when(is_declared, col("feed")),
            "line": when(is_declared, col("line")).otherwise(col("feed")),
        }
    )
    table = checkpoint_as_table(
        checkpoint_lines, "feed", maxRecordsPerFile=LINES_PER_FILE
    )
    return table.filter(is_declared), table.filter("feed is null").withColumn(
        "feed", col("line")
    )


def _stage_upsert(
    warehouse: Warehouse,
    feed: Feed,
    records: DataFrame,
    affected_partitions: list | None,
) -> tuple[StagedChange, DataFrame]:
    """Stage an upsert that keeps the latest record for each key.

    The first record of a new key counts as an insert; all other records count as updates.
    Return the staged change and the ``count`` of inserts per ``file_id``. A single join yields
    both: its result is written with an extra ``inserted_by`` column that only this function reads.
    """
    table = feed.traced or feed.table
    # Spark sorts fastest with a high-cardinality leading column, so put date columns last.
    date_cols = {field.name for field in table.fields if field.type == "date"}
    key_cols = sorted(feed.table.key, key=lambda name: name in date_cols)
    records_with_lineage = records.withColumns(
        {f"source_{name}": col(name) for name in RECORD_ORDER}
    )
    value_cols = [
        name
        for name in table.columns
        if name in records_with_lineage.columns and name not in key_cols
    ]
    latest_by_key = records_with_lineage.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), struct(*RECORD_ORDER)).alias("last"),
        expr("min(struct(arrived_at, file_id)).file_id as first_file"),
    )
    use_incoming = col("last").isNotNull()
    if feed.traced:
        existing_order, incoming_order = (
            struct(*(f"{prefix}source_{name}" for name in RECORD_ORDER))
            for prefix in ("", "last.")
        )
        use_incoming &= incoming_order >= existing_order
    merged = (
        warehouse.read(table, affected_partitions)
        .withColumn("was_stored", lit(True))
        .join(latest_by_key, key_cols, "full")
        .withColumns(
            {
                name: when(use_incoming, col(f"last.{name}")).otherwise(col(name))
                for name in value_cols
            }
        )
        .withColumn("inserted_by", expr("if(was_stored, null, first_file)"))
    )
    extended_table = replace(
        table, fields=(*table.fields, Field("inserted_by", "bigint"))
    )
    change = warehouse.stage_replace(extended_table, merged, affected_partitions)
    inserts = (
        warehouse.read_staged(change).selectExpr("inserted_by as file_id").dropna()
    )
    return change, inserts.groupBy("file_id").count()
