"""Incremental join of the deal and loan holiday streams."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from saldora.marts.loan_holidays import DEAL_VERSION_KEY, loan_holiday_mart
from saldora.operators.merge import union_all
from saldora.session import checkpoint_as_table, run_concurrently
from saldora.sources.warehouse import StagedChange, Warehouse, collect_partitions
from saldora.streaming.runner import start_stream
from saldora.streaming.tables import MATCHED_HOLIDAYS, SEEN_DEALS, SEEN_HOLIDAYS
from saldora.tables import PRODUCTS


def match_loan_holidays(
    warehouse: Warehouse,
    deals: DataFrame,
    holidays: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append a mart row as soon as both a deal version and its holiday have arrived.

    Either side may arrive first, with unbounded delay. Each batch joins new deals to all holidays
    and previously seen deals to new holidays, so every pair is emitted exactly once.
    """

    def stage_batch(batch: DataFrame) -> list[StagedChange]:
        batch = checkpoint_as_table(batch)
        months = collect_partitions(batch, SEEN_DEALS)
        new_deals = SEEN_DEALS.conform(batch.filter("is_deal"))
        new_holidays = SEEN_HOLIDAYS.conform(batch.filter("not is_deal"))
        all_holidays = warehouse.read(SEEN_HOLIDAYS, months).union(new_holidays)
        existing_deals = warehouse.read(SEEN_DEALS, months)
        build_mart = partial(
            loan_holiday_mart, products=warehouse.read(PRODUCTS), only_on_holiday=True
        )
        matches = build_mart(existing_deals, new_holidays).union(
            build_mart(new_deals, all_holidays)
        )
        return run_concurrently(
            warehouse.spark,
            lambda: warehouse.stage_append(MATCHED_HOLIDAYS, matches),
            lambda: warehouse.stage_append(SEEN_DEALS, new_deals),
            lambda: warehouse.stage_append(SEEN_HOLIDAYS, new_holidays),
        )

    combined = union_all(
        [
            deals.selectExpr("*", "true as is_deal"),
            holidays.selectExpr("*", "false as is_deal"),
        ]
    )
    return start_stream(
        warehouse,
        "loan_holidays",
        combined.dropna(subset=DEAL_VERSION_KEY),
        stage_batch,
        every,
    )
