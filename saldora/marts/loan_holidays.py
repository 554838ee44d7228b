"""The loan holiday mart: each deal version with its repayment holiday and product name.

A holiday or product matches a deal version only if their start dates are equal. Duplicates in any
input fan out in the joins. The mart's effective dates come from the holiday, not the deal.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from saldora.operators.skew import broadcast_or_salted_join, many_to_many_join
from saldora.tables import LOAN_HOLIDAY_MART

DEAL_VERSION_KEY = ["deal_rk", "effective_from_date"]
PRODUCT_VERSION_KEY = ["product_rk", "effective_from_date"]


def loan_holiday_mart(
    deals: DataFrame,
    holidays: DataFrame,
    products: DataFrame,
    *,
    only_on_holiday: bool = False
) -> DataFrame:
    """Build the loan holiday mart. Holiday and product columns are null where there is no match.

    If ``only_on_holiday`` is set, deal rows without a holiday are dropped instead.
    """
    deal_holidays = many_to_many_join(
        deals.drop("effective_to_date").withColumnRenamed("deal_num", "deal_number"),
        holidays.selectExpr("*", "effective_from_date as holiday_from_date"),
        DEAL_VERSION_KEY,
        "inner" if only_on_holiday else "left",
    )
    enriched = broadcast_or_salted_join(
        deal_holidays, products.drop("effective_to_date"), PRODUCT_VERSION_KEY, "left"
    )
    mart = enriched.withColumn("effective_from_date", col("holiday_from_date"))
    return LOAN_HOLIDAY_MART.conform(mart)
