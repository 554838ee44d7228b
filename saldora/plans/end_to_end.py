"""End-to-end pipeline from source files to the re-imported copy of Form 101."""

from datetime import date

from pyspark.sql import DataFrame

from saldora.functions.periods import Period
from saldora.plans.closing import MART_SOURCES, build_closing_steps
from saldora.plans.exporting import stage_form101_export, stage_form101_import
from saldora.plans.loading import load_feeds
from saldora.plans.steps import run_steps
from saldora.sources.warehouse import Warehouse
from saldora.tables import FORM101_EXPORT


def build_report_from_files(
    warehouse: Warehouse, lines: DataFrame, month: date
) -> None:
    """Load the detail layer, build the month's marts and report, then export and re-import it.

    Rerunning after an interruption loads any new files. If there are none, the pipeline resumes
    from the last published step.
    """
    load_feeds(warehouse, lines)
    period = Period.month(month)
    steps = [
        *build_closing_steps(warehouse, period, from_snapshot=True),
        lambda: stage_form101_export(warehouse),
        lambda: stage_form101_import(warehouse, warehouse.folders(FORM101_EXPORT)[0]),
    ]
    run_steps(warehouse, f"report from files {period}", steps, MART_SOURCES)
