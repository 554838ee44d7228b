"""Audit sampling."""

from pyspark.sql import DataFrame

from saldora.operators.ordering import ascending, systematic_sample

SAMPLE_ORDER = (
    "oper_date",
    "debet_account_rk",
    "credit_account_rk",
    "debet_amount_rub",
)


def monetary_unit_sample(
    rouble_postings: DataFrame, num_points: int = 1000
) -> DataFrame:
    """Sample positive debits at ``num_points`` evenly spaced points along their cumulative sum.

    Selection is weighted by amount, and postings at least as large as the sampling interval are
    always selected. ``hits`` is the number of sampling points that fall within a posting. The
    arithmetic is exact, so the sample is deterministic.
    """
    population = rouble_postings.filter("debet_amount_rub > 0").select(*SAMPLE_ORDER)
    return systematic_sample(
        population, ascending(SAMPLE_ORDER), "debet_amount_rub", num_points
    )
