"""Data quality checks for duplicates, conflicts and missing references in the loan sources."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from saldora.marts.loan_holidays import DEAL_VERSION_KEY
from saldora.operators.merge import union_all
from saldora.operators.skew import salted_join


def count_copies(deals: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``."""
    return deals.groupBy(*deals.columns).agg(expr("count(*) as copies"))


def flag_conflicts(distinct_deals: DataFrame) -> DataFrame:
    """Add a ``conflicting`` flag, true when another row has the same deal and effective date."""
    conflicting_keys = (
        distinct_deals.groupBy(*DEAL_VERSION_KEY).count().filter("count > 1")
    )
    flagged = salted_join(distinct_deals, conflicting_keys, DEAL_VERSION_KEY, "left")
    return flagged.selectExpr(
        *distinct_deals.columns, "count is not null as conflicting"
    )


def find_source_gaps(
    deals: DataFrame, holidays: DataFrame, products: DataFrame
) -> DataFrame:
    """Count each source's rows, and those with a missing deal or product, per effective date.

    A date with orphaned holidays or deals needs to be reloaded.
    """

    def select_keys(df: DataFrame, join_key: str, is_parent: bool) -> DataFrame:
        return df.dropna(subset="effective_from_date").selectExpr(
            "effective_from_date",
            f"'{join_key}' as link",
            f"{join_key} as key",
            f"{is_parent} as defines",
        )

    key_counts = (
        union_all(
            [
                select_keys(deals, "deal_rk", is_parent=True),
                select_keys(holidays, "deal_rk", is_parent=False),
                select_keys(products, "product_rk", is_parent=True),
                select_keys(deals, "product_rk", is_parent=False),
            ]
        )
        .groupBy("effective_from_date", "link", "key")
        .agg(
            expr("count_if(defines) as defining"),
            expr("count_if(not defines) as referring"),
        )
        .selectExpr("*", "if(key is null or defining = 0, referring, 0) as unmatched")
    )
    return key_counts.groupBy("effective_from_date").agg(
        expr("sum(if(link = 'deal_rk', defining, 0)) as deal_rows"),
        expr("sum(if(link = 'deal_rk', referring, 0)) as holiday_rows"),
        expr("sum(if(link = 'product_rk', defining, 0)) as product_rows"),
        expr("sum(if(link = 'deal_rk', unmatched, 0)) as holidays_without_deal"),
        expr("sum(if(link = 'product_rk', unmatched, 0)) as deals_without_product"),
    )
