"""Mix sources to target weights by entropy balancing (Hainmueller, 2012).

Each document gets the sampling rate closest to 1, in relative entropy, such that every source
meets its target token count. The solution is an exponential tilt, ``exp(tilt * size)`` capped at
the copy limit, with one ``tilt`` per source that minimises the convex dual. Each Newton step on the
dual is one aggregation. Rates are then rounded to integer copy counts by order sampling, which
keeps each source within half a document of its target.

Rates therefore change most for long documents, which account for most of the downsampling or
upsampling. Only one row per source is collected to the driver, and the documents themselves are
never shuffled. Everything runs as Spark SQL expressions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, lit, when, xxhash64

from saldora.llm.frames import carried, column, literal_rows
from saldora.session import checkpoint_as_table, get_task_count

MAX_SOURCES = 100_000
MAX_NEWTON_STEPS = 60
TOLERANCE = 1e-4
DRAW_RESOLUTION = 1 << 52

Source = str | None
Weights = Mapping[Source, float] | Sequence[float]
OUTPUT_COLUMNS = ("source_size", "target", "rate", "copies")


def plan_mix(
    df: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_copies: int = 4,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str = "size",
) -> DataFrame:
    """Add per-source ``source_size`` and ``target`` columns and per-row ``rate`` and ``copies``.

    ``budget`` times the total size is allocated across sources by ``compute_capped_targets``.
    ``weights`` is either a mapping by source, where missing sources have weight 0, or a sequence
    that is cycled over the sources in code point order. Null is a separate source and sorts last.
    Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.

    A null or negative size is treated as 0, and such a row gets one copy unless its source has
    weight 0. Rows are never split, regardless of size. Sampling uses a hash of id and size, so it
    is deterministic and duplicate rows get the same number of copies. Existing columns with the
    output names are replaced. Empty input gives empty output.
    """
    docs_df = df.select(
        carried(df, without=OUTPUT_COLUMNS),
        column(source_column).cast("string").alias("source"),
        greatest(column(size_column).cast("long"), lit(0)).alias("size"),
        xxhash64(column(id_column), column(size_column)).alias("lot"),
    )
    sizes_df = checkpoint_as_table(docs_df.drop("row"))
    counts_df = sizes_df.groupBy("source", "size").agg(expr("count(*) as docs"))
    histogram_df = checkpoint_as_table(counts_df.coalesce(get_task_count(sizes_df)))
    source_stats = _source_totals(histogram_df)
    if not isinstance(weights, Mapping):
        weights = dict(
            zip(sorted(source_stats, key=lambda s: (s is None, s)), cycle(weights))
        )
    sizes = {name: stats.tokens for name, stats in source_stats.items()}
    targets = compute_capped_targets(
        sizes, weights, budget * sum(sizes.values()), max_copies
    )
    tilts = _solve_dual(histogram_df, source_stats, targets, max_copies)
    plan_df = literal_rows(
        df.sparkSession,
        [
            (s, sizes[s], targets[s], tilts.get(s), weights.get(s, 0) > 0)
            for s in source_stats
        ],
        "name string, source_size bigint, target double, tilt double, wanted boolean",
    )
    rate = when(col("size") == 0, col("wanted").cast("double")).otherwise(
        _rate(max_copies)
    )

    def add_sampling_columns(input_df: DataFrame) -> DataFrame:
        return (
            _join_by_source(input_df, plan_df)
            .withColumn("rate", rate)
            .withColumn("draw", _sampling_priority())
        )

    max_docs = max((stats.docs for stats in source_stats.values()), default=1)
    cutoffs_df = _compute_cutoffs(
        add_sampling_columns(sizes_df), bands=math.isqrt(max_docs)
    )
    return _join_by_source(add_sampling_columns(docs_df), cutoffs_df).selectExpr(
        "row.*",
        "source_size",
        "target",
        "rate",
        "int(rate) + if(draw <= cutoff, 1, 0) as copies",
    )


def replicate_rows(planned_df: DataFrame) -> DataFrame:
    """Repeat each row from ``plan_mix`` ``copies`` times and drop the planning columns."""
    replicated_df = planned_df.withColumn(
        "copies", expr("explode(array_repeat(0, copies))")
    )
    return replicated_df.drop(*OUTPUT_COLUMNS)


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_copies: int,
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over ``max_copies * size``."""
    shares = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining = Fraction(total)
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        target = min(
            remaining * shares[source] / remaining_weight, max_copies * sizes[source]
        )
        targets[source] = float(target)
        remaining = remaining - target
        remaining_weight = remaining_weight - shares[source]
    return targets


@dataclass
class _DualVariable:
    """A dual variable with a bracketing interval that safeguards Newton's method."""

    value: float
    low: float
    high: float

    def step(self, gradient: float, curvature: float) -> None:
        if gradient > 0:
            self.high = self.value
        else:
            self.low = self.value
        self.value -= gradient / curvature if curvature else math.inf
        if not self.low < self.value < self.high:
            self.value = math.copysign(math.sqrt(self.low * self.high), self.low)


def _source_totals(histogram_df: DataFrame) -> dict:
    totals_df = histogram_df.groupBy("source").agg(
        expr("sum(docs) as docs"),
        expr("sum(docs * size) as tokens"),
        expr("sum(double(docs) * size * size) as squares"),
        expr("min(nullif(size, 0)) as shortest"),
        expr("max(size) as longest"),
    )
    rows = totals_df.orderBy("source").take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
    return {row.source: row for row in rows}


def _solve_dual(
    histogram_df: DataFrame,
    source_stats: Mapping,
    targets: Mapping[Source, float],
    max_copies: int,
) -> dict[Source, float]:
    """Solve for the tilt of each source with a positive target.

    Sources are disjoint, so the Hessian is diagonal.
    """
    converged, active = {}, {}
    for name, stats in source_stats.items():
        if targets[name] > 0:
            log_ratio = math.log(targets[name] / stats.tokens)
            low, high = sorted([log_ratio / stats.longest, log_ratio / stats.shortest])
            is_capped = targets[name] >= max_copies * stats.tokens
            initial_tilt = (
                high + 1 if is_capped else log_ratio * stats.tokens / stats.squares
            )
            active[name] = _DualVariable(initial_tilt, low, high)
    for _ in range(MAX_NEWTON_STEPS):
        if not active:
            break
        tilt_rows = [(name, tilt.value) for name, tilt in active.items()]
        tilts_df = literal_rows(
            histogram_df.sparkSession, tilt_rows, "name string, tilt double"
        )
        moments_df = (
            _join_by_source(histogram_df, tilts_df, "inner")
            .withColumn("rate", _rate(max_copies))
            .groupBy("source")
            .agg(
                expr("sum(rate * docs * size)"),
                expr(f"sum(if(rate < {max_copies}, rate * docs * size * size, 0))"),
            )
        )
        for name, tokens, curvature in moments_df.collect():
            if abs(tokens - targets[name]) <= TOLERANCE * targets[name]:
                converged[name] = active.pop(name)
            else:
                active[name].step(tokens - targets[name], curvature)
    return {name: tilt.value for name, tilt in (converged | active).items()}


def _rate(max_copies: int) -> Column:
    return expr(f"if(tilt is null, 0d, least(exp(tilt * size), {max_copies}d))")


def _sampling_priority() -> Column:
    """Return a row's priority for an extra copy (Rosén, 1997), or null for an integer rate."""
    prob = "(rate - floor(rate))"
    uniform = f"((pmod(lot, {DRAW_RESOLUTION}L) + 0.5d) / {DRAW_RESOLUTION}L)"
    odds_num = f"{uniform} * (1 - {prob})"
    odds_denom = f"(1 - {uniform}) * {prob}"
    priority = f"floor({DRAW_RESOLUTION}L * {odds_num} / ({odds_num} + {odds_denom}))"
    return expr(f"if({prob} > 0, {priority}, null)")


def _compute_cutoffs(rates_df: DataFrame, bands: int) -> DataFrame:
    """Compute the largest ``draw`` that gets an extra copy in each source.

    Sizes are first aggregated into ``bands`` priority ranges, and only the band in which the target
    is reached is sorted. No task processes more than about the square root of a source's document
    count.
    """
    band_width = DRAW_RESOLUTION // bands + 1
    rates_df = rates_df.withColumn("band", expr(f"draw div {band_width}L"))
    source_window = Window.partitionBy("source")
    band_totals_df = rates_df.groupBy("source", "target", "band").agg(
        expr("sum(size * floor(rate)) as sure"),
        expr("sum(if(draw is null, 0, size)) as queued"),
    )
    band_offset = F.sum("queued").over(source_window.orderBy("band")) - col("queued")
    last_bands_df = (
        band_totals_df.withColumn(
            "lacking", col("target") - F.sum("sure").over(source_window) - band_offset
        )
        .filter("band is not null and lacking >= 0")
        .groupBy(col("source").alias("name"))
        .agg(expr("max(band) as last_band"), expr("min(lacking) as lacking"))
    )
    midpoint = F.sum("queued").over(source_window.orderBy("draw")) - col("queued") / 2
    cutoffs_df = (
        _join_by_source(rates_df, last_bands_df, "inner")
        .filter("band = last_band")
        .groupBy("source", "band", "lacking", "draw")
        .agg(expr("sum(size) as queued"))
        .withColumn("taken", midpoint <= col("lacking"))
        .groupBy("source")
        .agg(expr(f"max(if(taken, draw, band * {band_width}L - 1))"))
    )
    return literal_rows(
        rates_df.sparkSession, cutoffs_df.collect(), "name string, cutoff bigint"
    )


def _join_by_source(
    df: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Broadcast-join a lookup table with one row per source (at most ``MAX_SOURCES`` rows)."""
    return df.join(broadcast(lookup_df), expr("source <=> name"), how).drop("name")
