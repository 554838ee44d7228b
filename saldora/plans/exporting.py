"""CSV export and re-import of Form 101 and the daily posting archive.

Each export is written to a new folder before it replaces the previous one, so readers never see
partial output. ``Warehouse.folders`` returns the location of the current export.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, expr

from saldora.functions.money import total
from saldora.functions.periods import Period
from saldora.operators.constraints import ConstraintError
from saldora.operators.ordering import with_row_number
from saldora.plans.audit import SUCCESS, load_run
from saldora.plans.loading import (
    ValidatedFiles,
    filter_unprocessed_lines,
    with_load_status,
)
from saldora.plans.stamps import (
    read_load_timestamps,
    with_load_timestamps,
    write_load_timestamps,
)
from saldora.session import checkpoint, run_concurrently
from saldora.sources import feeds
from saldora.sources.extracts import check_files, read_records
from saldora.sources.landing import read_landed_lines, read_multiline_files
from saldora.sources.warehouse import StagedChange, Warehouse
from saldora.tables import (
    FORM101,
    FORM101_COPY,
    FORM101_EXPORT,
    POSTING_ARCHIVE,
    POSTINGS,
)


class IncompleteExportError(RuntimeError):
    """Raised when exported files do not reconcile with the source table."""


def export_form101(warehouse: Warehouse, *, single_file: bool = False) -> str:
    """Export the full stored report, replacing the previous export, and return the output folder."""
    warehouse.publish(*stage_form101_export(warehouse, single_file=single_file))
    return warehouse.folders(FORM101_EXPORT)[0]


def import_form101(warehouse: Warehouse, path: str) -> None:
    """Overwrite the report copy with the CSV at ``path``. An invalid file leaves it unchanged."""
    warehouse.publish(*stage_form101_import(warehouse, path))


def stage_form101_export(
    warehouse: Warehouse, *, single_file: bool = False
) -> list[StagedChange]:
    """Stage the report as CSV. With only a few rows per ledger and month, it fits in one file."""
    with load_run(warehouse, FORM101_EXPORT.name) as run:
        report = warehouse.read(FORM101)
        staged_export = warehouse.stage_replace(
            FORM101_EXPORT, report.coalesce(1) if single_file else report
        )
        return [
            staged_export,
            run.stage_success(
                f"{FORM101_EXPORT.name}/{staged_export.folders[0]}", report
            ),
        ]


def stage_form101_import(warehouse: Warehouse, path: str) -> list[StagedChange]:
    """Parse a report CSV by column position, validate it like a feed and stage it as the new copy."""
    with load_run(warehouse, FORM101_COPY.name) as run:
        lines = checkpoint(
            read_multiline_files(warehouse.spark, feeds.FORM101_COPY, path)
        )
        validation_results = check_files(lines, [feeds.FORM101_COPY])
        file_count, error_message = validation_results.selectExpr(
            "count(*)", "min(file_name || ': ' || error_message)"
        ).first()
        if error_message or not file_count:
            raise ConstraintError(error_message or f"there is no file at {path}")
        staged_copy = warehouse.stage_replace(
            FORM101_COPY, read_records(lines, feeds.FORM101_COPY)
        )
        return [
            staged_copy,
            run.stage_success(path, warehouse.read_staged(staged_copy)),
        ]


def read_exported_lines(warehouse: Warehouse) -> DataFrame:
    """Read the current Form 101 export as ``is_header`` and ``csv_line``, deduplicating headers."""
    line_pattern = r'(?:[^"\n]++|"[^"]*+")++'
    lines = (
        warehouse.spark.read.text(warehouse.folders(FORM101_EXPORT), wholetext=True)
        .selectExpr(
            f"posexplode(regexp_extract_all(value, r'{line_pattern}', 0)) as (place, csv_line)"
        )
        .selectExpr("place = 0 as is_header", "csv_line")
    )
    return lines.filter("is_header").distinct().union(lines.filter("not is_header"))


def archive_postings(warehouse: Warehouse, period: Period | None = None) -> DataFrame:
    """Export all postings, or those in ``period``, as one folder of feed files per posting date.

    The files are read back and replace the previously archived ones only if their control totals
    match the source table's. Return the control totals.
    """
    days = period.days if period else None
    with load_run(warehouse, POSTING_ARCHIVE.name) as run:
        postings = warehouse.read(POSTINGS, days)
        staged_archive, expected_totals = run_concurrently(
            warehouse.spark,
            lambda: warehouse.stage_replace(POSTING_ARCHIVE, postings, days),
            lambda: checkpoint(compute_control_totals(postings)),
        )
        actual_totals = checkpoint(
            compute_control_totals(warehouse.read_staged(staged_archive))
        )
        if (
            not actual_totals.union(expected_totals)
            .groupBy(*actual_totals.columns)
            .count()
            .filter("count = 1")
            .isEmpty()
        ):
            raise IncompleteExportError(
                "the archive's control totals differ from the table's"
            )
        if staged_archive.folders:
            archive_path = (
                f"{POSTING_ARCHIVE.name}/{staged_archive.folders[0].partition('/')[0]}"
            )
            write_load_timestamps(
                postings, actual_totals, warehouse.root.url(archive_path)
            )
        log_entries = with_row_number(
            actual_totals, [asc("oper_date")], "place"
        ).selectExpr(
            "place",
            f"concat('{POSTING_ARCHIVE.name}/', oper_date) as file_name",
            f"'{SUCCESS}' as status",
            "row_count as record_count",
        )
        warehouse.publish(staged_archive, run.stage_log(log_entries))
    return actual_totals


def restore_postings(warehouse: Warehouse, day_folders: list[str]) -> None:
    """Append archived postings with their original ``loaded_at``, skipping files already restored.

    Nothing is restored unless every file is valid and every record has a matching load timestamp.
    """
    spark, feed = warehouse.spark, feeds.POSTINGS
    with load_run(warehouse, feed.name) as run:
        lines = filter_unprocessed_lines(
            warehouse, read_landed_lines(spark, feed, day_folders)
        )
        files = ValidatedFiles(lines, [feed], stored=True)
        if not files.has_files(feed):
            return
        timestamped_records = with_load_timestamps(
            files.records(feed), read_load_timestamps(spark, day_folders)
        )
        staged_postings = warehouse.stage_append(
            POSTINGS, timestamped_records, arranged=True
        )
        all_valid, expected_count = files.verdicts.selectExpr(
            "every(sound)", "sum(record_count)"
        ).first()
        if (
            not all_valid
            or warehouse.read_staged(staged_postings).count() != expected_count
        ):
            raise IncompleteExportError(
                "the archived files are damaged or differ from their stamps"
            )
        warehouse.publish(
            staged_postings, run.stage_log(with_load_status(files.verdicts))
        )


def compute_control_totals(postings: DataFrame) -> DataFrame:
    """Compute daily row counts, credit and debit totals across currencies, and null amount counts."""
    return postings.groupBy("oper_date").agg(
        expr("count(*) as row_count"),
        total("credit_amount").alias("credit_total"),
        total("debet_amount").alias("debet_total"),
        expr(
            "count_if(credit_amount is null) + count_if(debet_amount is null) as null_amounts"
        ),
    )
