"""Point-in-time joins against effective-dated dimensions.

Dimensions differ in their date column names and in whether the end date is inclusive.
``with_validity`` and ``with_validity_until_next_start`` normalize these differences; the other
operators use ``valid_from`` and ``valid_to``, both inclusive.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_set, desc, expr, row_number

from saldora.functions.periods import Period, date_array, explode_date_range
from saldora.operators.skew import SALT_COLUMN, KeySalting

VALIDITY = ("valid_from", "valid_to")


def with_validity(
    versions: DataFrame,
    start_col: str = "data_actual_date",
    end_col: str = "data_actual_end_date",
    *,
    end_inclusive: bool = True,
    open_end: date = date.max,
) -> DataFrame:
    """Add validity columns from the start and end dates; a null end defaults to ``open_end``."""
    valid_to_expr = end_col if end_inclusive else f"date_sub({end_col}, 1)"
    return versions.selectExpr(
        "*",
        f"{start_col} as valid_from",
        f"coalesce({valid_to_expr}, date'{open_end}') as valid_to",
    )


def with_validity_until_next_start(
    versions: DataFrame, key: str, start_col: str = "data_actual_date"
) -> DataFrame:
    """Add validity columns that end each version the day before the next one starts.

    Source end dates are ignored. A key has one version per start date, so each window partition is
    bounded by the number of calendar days.
    """
    next_start_expr = (
        f"lead({start_col}) over (partition by {key} order by {start_col})"
    )
    return versions.selectExpr(
        "*",
        f"{start_col} as valid_from",
        f"coalesce(date_sub({next_start_expr}, 1), date'{date.max}') as valid_to",
    )


def filter_overlapping_period(versions: DataFrame, period: Period) -> DataFrame:
    """Return the versions whose validity range overlaps ``period``."""
    return versions.filter(
        f"valid_from <= date'{period.last}' and valid_to >= date'{period.first}'"
    )


def filter_valid_on(versions: DataFrame, day: date) -> DataFrame:
    return filter_overlapping_period(versions, Period.day(day))


def collect_distinct_dates(df: DataFrame, date_col: str) -> list[date]:
    """Collect the distinct dates in ascending order. Low cardinality keeps the result small."""
    return sorted(df.agg(collect_set(date_col)).first()[0])


def explode_on_dates(versions: DataFrame, days: list[date], date_col: str) -> DataFrame:
    """Explode each version into one row per valid date in ``days``, which should be a short list."""
    valid_date = expr("explode(filter(_days, d -> d between valid_from and valid_to))")
    return (
        versions.withColumn("_days", date_array(days))
        .withColumn(date_col, valid_date)
        .drop("_days")
    )


def explode_by_month(versions: DataFrame, months: list[date]) -> DataFrame:
    """Explode each version into one row per overlapping month in ``months``, as ``month_start``."""
    overlapping_month = expr(
        "explode(filter(_months, m -> valid_from <= last_day(m) and valid_to >= m))"
    )
    return (
        versions.withColumn("_months", date_array(months))
        .withColumn("month_start", overlapping_month)
        .drop("_months")
    )


def explode_by_day(versions: DataFrame, months: list[date], date_col: str) -> DataFrame:
    """Explode each version into one row per valid day within ``months``.

    Intended for small dimensions such as rates, so that facts can be matched with an equi-join.
    """
    valid_date = explode_date_range(
        "greatest(valid_from, month_start)", "least(valid_to, last_day(month_start))"
    )
    return (
        explode_by_month(versions, months)
        .withColumn(date_col, valid_date)
        .drop("month_start")
    )


def join_all_valid_versions(
    facts: DataFrame, versions: DataFrame, key: str, date_col: str, how: str = "left"
) -> DataFrame:
    """Join each fact to every version of its key that is valid on the fact's date.

    To avoid skew, the facts must already be reduced to one row per key and date.
    Otherwise, use ``VersionLookup``.
    """
    join_condition = expr(
        f"{key} = _key and {date_col} between valid_from and valid_to"
    )
    return facts.join(
        versions.withColumnRenamed(key, "_key"), join_condition, how
    ).drop("_key")


def join_latest_valid_version(
    facts: DataFrame, versions: DataFrame, key: str, date_col: str, how: str = "left"
) -> DataFrame:
    """Like ``join_all_valid_versions``, but keep only the match with the latest ``valid_from``."""
    latest_first_window = Window.partitionBy(key, date_col).orderBy(desc("valid_from"))
    return (
        join_all_valid_versions(facts, versions, key, date_col, how)
        .withColumn("_choice", row_number().over(latest_first_window))
        .filter("_choice = 1")
        .drop("_choice", *VALIDITY)
    )


def join_versions_for_known_keys(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    months: list[date],
    *,
    only_latest: bool = False,
) -> DataFrame:
    """Left-join facts to their valid versions, dropping facts whose key is not in ``versions``.

    A single join handles both the key existence check and the version lookup. Versions overlapping
    ``months``, which must cover all fact dates, are collected into an array per key. A key has one
    version per start date, so the array size is bounded by the number of calendar days.
    """
    attribute_cols = [name for name in versions.columns if name not in (key, *VALIDITY)]
    period = Period(
        min(months, default=date.max), max(months, default=date.min)
    ).whole_months()
    overlap_condition = (
        f"valid_from <= date'{period.last}' and valid_to >= date'{period.first}'"
    )
    version_struct = f"struct({', '.join([*VALIDITY, *attribute_cols])})"
    versions_by_key = versions.groupBy(key).agg(
        expr(f"collect_list(if({overlap_condition}, {version_struct}, null)) as _all")
    )
    valid_versions_expr = (
        f"filter(_all, v -> {date_col} between v.valid_from and v.valid_to)"
    )
    match_expr = (
        f"array_max({valid_versions_expr})"
        if only_latest
        else f"explode_outer({valid_versions_expr})"
    )
    return (
        facts.join(versions_by_key, key)
        .selectExpr(*facts.columns, f"{match_expr} as _version")
        .select(*facts.columns, *(f"_version.{name}" for name in attribute_cols))
    )


class VersionLookup:
    """A point-in-time join for unaggregated facts with potentially skewed keys.

    The month is part of the join key, so each fact is compared only with that month's versions
    rather than its key's full history. Hot keys are salted using ``salting``. ``months`` must cover
    all fact dates.
    """

    def __init__(
        self, versions: DataFrame, key: str, months: list[date], salting: KeySalting
    ):
        self._lanes = salting
        self._attributes = [
            name for name in versions.columns if name not in (key, *VALIDITY)
        ]
        self._versions = salting.replicate(
            explode_by_month(versions, months), [key]
        ).withColumnsRenamed(
            {key: "_key", "month_start": "_month", SALT_COLUMN: "_version_lane"}
        )

    def join(
        self,
        facts: DataFrame,
        key: str,
        date_col: str,
        *,
        how: str = "left",
        prefix: str = "",
    ) -> DataFrame:
        """Join the attributes of versions valid on ``date_col``, adding ``prefix`` to their names."""
        versions = self._versions.withColumnsRenamed(
            {name: prefix + name for name in self._attributes}
        )
        join_condition = expr(
            f"{key} = _key and trunc({date_col}, 'month') = _month and {SALT_COLUMN} = _version_lane"
            f" and {date_col} between valid_from and valid_to"
        )
        return (
            self._lanes.scatter(facts, [key], by=[date_col])
            .join(versions, join_condition, how)
            .drop("_key", "_month", "_version_lane", SALT_COLUMN, *VALIDITY)
        )
