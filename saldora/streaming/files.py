"""Streaming ingestion of CSV files.

The input stream has the ``tables.EXTRACT_FILES`` schema or, for files of any size in a folder,
comes from ``landing.stream_landed_files``. Streaming and batch loads share the load log, so a file
processed by one is skipped by the other.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from saldora.controls.files import flag_resent_files, with_digest
from saldora.operators.merge import union_all
from saldora.operators.skew import broadcast_or_salted_join
from saldora.plans.audit import LoadRun
from saldora.plans.loading import (
    ValidatedFiles,
    filter_unprocessed_lines,
    stage_feed,
    with_load_status,
)
from saldora.session import checkpoint, checkpoint_as_table, run_concurrently
from saldora.sources import feeds
from saldora.sources.deliveries import split_files_into_lines, filter_by_feeds
from saldora.sources.landing import open_landed_files
from saldora.sources.warehouse import StagedChange, Warehouse
from saldora.streaming.runner import start_stream
from saldora.streaming.tables import LOADED_DIGESTS, QUARANTINED_FILES

SENT_AGAIN = "SENT_AGAIN"


def load_posting_files(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the records of each valid posting file, deduplicating files by content digest.

    Invalid files go to a quarantine table. Every file's outcome is recorded in the load log.
    """
    feed = feeds.POSTINGS

    def stage_batch(batch: DataFrame) -> list[StagedChange]:
        run = LoadRun.start(warehouse, feed.name)
        incoming, validated = _open(warehouse, batch, feed)
        loaded_digests = warehouse.read(LOADED_DIGESTS).selectExpr(
            "*", "true as loaded_earlier"
        )
        results_with_digest = checkpoint(
            validated.verdicts.join(incoming.select("file_id", "digest"), "file_id")
        )
        is_duplicate = "sound and (resent or loaded_earlier is not null)"
        outcomes = checkpoint(
            with_load_status(flag_resent_files(results_with_digest))
            .join(loaded_digests, LOADED_DIGESTS.columns, "left")
            .withColumns(
                {
                    "status": expr(f"if({is_duplicate}, '{SENT_AGAIN}', status)"),
                    "record_count": expr(f"if({is_duplicate}, 0, record_count)"),
                    "repeated": expr(is_duplicate),
                }
            )
        )
        duplicate_file_ids = outcomes.filter("repeated").select("file_id")
        records = broadcast_or_salted_join(
            validated.records(feed),
            duplicate_file_ids,
            ["file_id"],
            "left_anti",
            ["line_no"],
        )
        postings = records.withColumnRenamed("arrived_at", "loaded_at")
        invalid_files = incoming.join(
            outcomes.filter("not sound"), "file_id", "left_semi"
        )
        invalid_files = union_all(
            [invalid_files, QUARANTINED_FILES.empty(warehouse.spark)]
        )
        return run_concurrently(
            warehouse.spark,
            lambda: warehouse.stage_append(feed.table, postings),
            lambda: warehouse.stage_append(
                LOADED_DIGESTS, outcomes.filter("sound and not repeated")
            ),
            lambda: warehouse.stage_append(QUARANTINED_FILES, invalid_files),
            lambda: run.stage_log(outcomes),
        )

    return start_stream(
        warehouse, "posting_files", _filter_by_feed(files, feed), stage_batch, every
    )


def upsert_account_files(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert account files into the account dimension, allowing for out-of-order delivery.

    Each row stores the lineage of its source record and is overwritten only by a later record. A
    row without lineage can be overwritten by any record.
    """
    feed = feeds.ACCOUNTS

    def stage_batch(batch: DataFrame) -> list[StagedChange]:
        run = LoadRun.start(warehouse, feed.name)
        return stage_feed(run, _open(warehouse, batch, feed)[1], feed)

    return start_stream(
        warehouse, "account_files", _filter_by_feed(files, feed), stage_batch, every
    )


def _filter_by_feed(files: DataFrame, feed: feeds.Feed) -> DataFrame:
    return filter_by_feeds(files, [feed]) if "file_bytes" in files.columns else files


def _open(
    warehouse: Warehouse, batch: DataFrame, feed: feeds.Feed
) -> tuple[DataFrame, ValidatedFiles]:
    """Read a batch once; return its files with digests and validation results for unlogged files."""
    if "file_bytes" in batch.columns:
        materialized = checkpoint_as_table(batch)
        incoming = with_digest(materialized)
        lines = split_files_into_lines(materialized)
    else:
        landed = open_landed_files(batch, feed)
        incoming, lines = landed.files, landed.lines
    return incoming, ValidatedFiles(filter_unprocessed_lines(warehouse, lines), [feed])
