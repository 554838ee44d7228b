"""Near-duplicate document detection using locality-sensitive hashing (LSH) on SetSketches.

1. Deduplicate documents with identical shingle sets.
2. Bucket together documents that match on a whole band of registers.
3. Compare each document with one leader, the most central document in its buckets. This resolves a
   cluster of any size in linear time. Large groups that do not match their leader get a new one.
4. In buckets that still hold several clusters, prune documents with too many unique shingles to
   match any other. This clears buckets caused by shared boilerplate, also in linear time.
5. Compare all remaining cross-cluster pairs in tiles.

Each comparison first estimates the similarity by maximum likelihood. Pairs that are not ruled out
are verified on the full shingle sets. Bucket sizes are not capped, and tasks return a spanning
forest rather than every matching pair. The ``family`` column holds a document's cluster id.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    octet_length,
    xxhash64,
)

from saldora.llm.batches import from_blobs, map_batches, to_blobs
from saldora.llm.frames import carried, column
from saldora.llm.set_sketch import JointLikelihood, ShingleSets, sketch
from saldora.llm.tiles import LEFT, RIGHT, Tiles, into_tiles, map_tiles
from saldora.llm.words import sequence_hashes
from saldora.operators.graph import connected_components
from saldora.operators.merge import union_all
from saldora.operators.skew import broadcast_or_salted_join, lookup_join, salted_join
from saldora.session import checkpoint_as_table

# Prune a pair without verification if its below-threshold estimate is e^16 times as likely as the
# threshold. This wrongly prunes about one in 10^8 pairs that lie exactly on the threshold.
PRUNING_LOG_ODDS = 16

# Size limits for one side of a tile.
TILE_SKETCHES = 1024
TILE_TEXTS = 256
TILE_BYTES = 2 << 20

# Above this many unmatched followers, choosing a new leader is cheaper than pairwise comparison.
CROWD = 2048

SKETCH_SCHEMA = (
    "id bigint, version bigint, load double, n_shingles bigint, "
    "fingerprint binary, registers binary"
)
ASSIGNMENT_SCHEMA = "group bigint, side int, id bigint, family bigint, load double"
LINK_SCHEMA = "source bigint, target bigint"


@dataclass(frozen=True)
class SimilarityRule:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``percent``.

    With the default bands, the chance that a pair shares no band is one in eight million at exactly
    80% similarity, and one in 10^10 at 85%. A lower ``percent`` needs more or shorter bands.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_size: int = 5

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.bands <= 256
        ):
            raise ValueError(
                "need a word per shingle, a percent from 1 to 100, and 1 to 256 bands"
            )

    @property
    def registers(self) -> int:
        return self.bands * self.band_size


def find_near_duplicate_groups(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns each row's id, ``n_shingles``, ``component_id`` (the smallest id in its component) and
    ``kept`` (whether the row has that id).

    Null texts and texts without words have no shingles and match nothing. Long texts are not
    truncated. Rows that share an id are treated as one document, which matches whatever any of its
    texts matches. Rows with a null id are excluded from matching and kept with a null component.
    Other columns are ignored. Empty input gives an empty result.
    """
    texts = docs.select(
        column(id_column).cast("long").alias("id"), column(text_column).alias("text")
    )
    texts = texts.withColumn("version", xxhash64("text"))
    tile_load = greatest(octet_length("text") / TILE_BYTES, lit(1 / TILE_TEXTS))
    sketches = checkpoint_as_table(
        map_batches(
            texts.withColumn("load", tile_load),
            partial(_compute_sketches, rule),
            SKETCH_SCHEMA,
            "text",
        )
    )
    valid_sketches = sketches.filter("id is not null and n_shingles > 0")
    representative = expr(
        "min(struct(id, version, load, n_shingles, registers)) as first"
    )
    distinct_sketches = checkpoint_as_table(
        valid_sketches.groupBy("fingerprint")
        .agg(representative)
        .select("fingerprint", "first.*")
    )
    exact_edges = salted_join(
        valid_sketches.selectExpr("fingerprint", "id as source"),
        distinct_sketches.selectExpr("fingerprint", "id as target"),
        ["fingerprint"],
        by=["source"],
    )
    candidates = _find_candidates(distinct_sketches, texts, rule)
    clusters = _cluster_candidates(candidates, rule)
    leader_edges = clusters.selectExpr("id as source", "family as target")
    assignments = _assign_cross_cluster_comparisons(clusters, candidates, rule)
    cross_cluster_edges = checkpoint_as_table(
        _verify_candidates(assignments, candidates, rule)
    )
    edges = union_all(
        [exact_edges.drop("fingerprint"), leader_edges, cross_cluster_edges]
    ).filter("source != target")
    components = connected_components(edges).selectExpr("node as id", "smallest")
    return sketches.join(components, "id", "left").select(
        col("id").alias(id_column),
        "n_shingles",
        expr("coalesce(smallest, id) as component_id"),
        expr("coalesce(smallest = id, true) as kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups``, deduplicated by id and text.

    All input columns are returned unchanged, regardless of their names.
    """
    groups = find_near_duplicate_groups(
        docs, rule, id_column=id_column, text_column=text_column
    )
    duplicate_ids = checkpoint_as_table(
        groups.groupBy(column(id_column).alias("id"))
        .agg(expr("any(kept) as kept"), expr("count(*) as times"))
        .filter("not kept or times > 1")
    )
    rows = docs.select(
        carried(docs),
        column(id_column).cast("long").alias("id"),
        xxhash64(column(text_column)).alias("version"),
    )
    result = broadcast_or_salted_join(
        rows, duplicate_ids.select("id"), ["id"], "left_anti"
    )
    repeated_canonical_ids = duplicate_ids.filter("kept").select("id")
    if not repeated_canonical_ids.isEmpty():
        deduplicated = broadcast_or_salted_join(
            rows, repeated_canonical_ids, ["id"], "left_semi"
        ).dropDuplicates(["id", "version"])
        result = result.unionByName(deduplicated)
    return result.select("row.*")


def _find_candidates(
    distinct_sketches: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return the documents that share an LSH bucket, with their sketches and texts.

    ``buckets`` lists a document's shared buckets, and ``centrality`` is the sum of their sizes.
    """
    bands = distinct_sketches.withColumn(
        "band", expr(f"explode(sequence(0, {rule.bands - 1}))")
    )
    members = bands.select("id", _lsh_bucket(rule))
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    doc_buckets = checkpoint_as_table(
        salted_join(members, shared_buckets, ["bucket"], by=["id"])
        .groupBy("id")
        .agg(expr("sum(count) as centrality"), expr("collect_set(bucket) as buckets"))
    )
    candidate_texts = broadcast_or_salted_join(
        texts, doc_buckets.select("id"), ["id"], "left_semi"
    )
    sketches = broadcast_or_salted_join(
        distinct_sketches.drop("fingerprint"),
        doc_buckets.select("id"),
        ["id"],
        "left_semi",
    )
    return checkpoint_as_table(
        doc_buckets.join(sketches, "id").join(
            candidate_texts.dropDuplicates(["id", "version"]), ["id", "version"]
        )
    )


def _lsh_bucket(rule: SimilarityRule) -> Column:
    """Hash a ``band``'s registers into a bucket key, with the band number in the lowest byte."""
    band_bytes = 2 * rule.band_size
    band_registers = f"substring(registers, band * {band_bytes} + 1, {band_bytes})"
    return expr(f"shiftleft(xxhash64({band_registers}), 8) | band").alias("bucket")


def _cluster_candidates(candidates: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Assign each candidate a ``leader`` and a cluster id (``family``).

    The cluster id is the leader's id if the two match, and otherwise the candidate's own. Unmatched
    candidates choose new leaders among themselves while their oversized groups keep shrinking.
    """
    resolved = []
    pending = candidates
    previous_oversized_count = math.inf
    while True:
        followers = _with_leaders(pending)
        edges = _verify_candidates(
            _assign_leader_comparisons(followers), pending, rule
        ).toDF("id", "family")
        clustered = checkpoint_as_table(
            followers.join(edges, "id", "left").withColumn(
                "family", coalesce("family", "id")
            )
        )
        unmatched = clustered.filter("family != leader")
        oversized_groups = (
            unmatched.groupBy("leader").count().filter(f"count > {CROWD}")
        )
        oversized_count = oversized_groups.select(F.sum("count")).first()[0]
        if not oversized_count or oversized_count > 0.9 * previous_oversized_count:
            return union_all([*resolved, clustered])
        resolved.append(clustered.filter("family = leader"))
        pending = broadcast_or_salted_join(
            candidates, unmatched.select("id"), ["id"], "left_semi"
        )
        previous_oversized_count = oversized_count


def _with_leaders(candidates: DataFrame) -> DataFrame:
    priority = expr("struct(centrality, id, load) as standing")
    members = candidates.select(
        "id", "load", priority, expr("explode(buckets) as bucket")
    )
    bucket_leaders = members.groupBy("bucket").agg(expr("max(standing) as best"))
    return checkpoint_as_table(
        salted_join(members, bucket_leaders, ["bucket"], by=["id"])
        .groupBy("id")
        .agg(expr("max(load) as load"), expr("max(best) as best"))
        .selectExpr("id", "load", "best.id as leader", "best.load as leader_load")
    )


def _assign_leader_comparisons(followers: DataFrame) -> DataFrame:
    """Build one comparison group per leader, with its followers on the left side."""
    followers = followers.filter("id != leader")
    left = followers.selectExpr("leader as group", f"{LEFT} as side", "id", "load")
    right = followers.selectExpr(
        "leader", str(RIGHT), "leader as id", "leader_load"
    ).distinct()
    return left.union(right).withColumn("family", col("id"))


def _assign_cross_cluster_comparisons(
    clusters: DataFrame, candidates: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Screen sketches in multi-cluster buckets and assign plausible pairs to comparison groups.

    Documents outside a bucket's largest cluster (flagged ``stray``) are screened against all bucket
    members. Each is then assigned to the group of every plausible match's leader, so its text is
    shuffled per group rather than per pair.
    """
    members = clusters.join(candidates.select("id", "buckets"), "id").selectExpr(
        "explode(buckets) as group", "id", "family", "leader", "load as text_load"
    )
    members = checkpoint_as_table(members)
    mixed_buckets = (
        members.groupBy("group", "family")
        .count()
        .groupBy("group")
        .agg(
            expr("max(struct(count, family)).family as largest"),
            expr("count(*) as families"),
        )
        .filter("families > 1")
    )
    unresolved = checkpoint_as_table(
        salted_join(members, mixed_buckets, ["group"], by=["id"])
    )
    unresolved_docs = lookup_join(
        candidates, unresolved.select("id").distinct(), ["id"], "left_semi"
    )
    assignments = lookup_join(
        unresolved, _find_isolated_documents(unresolved_docs, rule), ["id"], "left_anti"
    ).selectExpr(
        *members.columns,
        "family != largest as stray",
        f"{1 / TILE_SKETCHES}d as load",
        f"explode(if(family = largest, array({RIGHT}), array({LEFT}, {RIGHT}))) as side",
    )
    tiled = into_tiles(assignments).join(
        candidates.select("id", "n_shingles", "registers"), "id"
    )
    return checkpoint_as_table(
        map_tiles(tiled, partial(_screen_pairs, rule), ASSIGNMENT_SCHEMA).distinct()
    )


def _find_isolated_documents(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the ids of documents that share too few shingles with the rest to match any."""

    def explode_shingles(batch: pa.RecordBatch) -> tuple:
        sets = ShingleSets.of(batch["text"], rule.shingle_words)
        return np.repeat(batch["id"].to_numpy(), sets.sizes), sets.hashes.view(np.int64)

    unique_shingles = (
        map_batches(
            docs.select("id", "text"),
            explode_shingles,
            "id bigint, shingle bigint",
            "text",
        )
        .groupBy("shingle")
        .agg(expr("min(id) as id"), expr("count(*) as holders"))
        .filter("holders = 1")
    )
    return (
        union_all([unique_shingles, docs.select("id", "n_shingles")])
        .groupBy("id")
        .agg(
            expr("sum(n_shingles) - count(shingle) as shared"),
            expr("min(n_shingles) as n"),
        )
        .filter(f"100 * shared < {rule.percent} * n")
        .select("id")
    )


def _verify_candidates(
    assignments: DataFrame, candidates: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Links between the families of the left and right documents of each group."""
    contents = candidates.select("id", "n_shingles", "registers", "text")
    return map_tiles(
        into_tiles(assignments).join(contents, "id"),
        partial(_verify_pairs, rule),
        LINK_SCHEMA,
    )


def _compute_sketches(rule: SimilarityRule, batch: pa.RecordBatch) -> tuple:
    sets = ShingleSets.of(batch["text"], rule.shingle_words)
    sketches = sketch(sets, rule.registers)
    registers = to_blobs(sketches.ravel(), rule.registers * np.arange(len(batch) + 1))
    return (
        batch["id"],
        batch["version"],
        batch["load"],
        sets.sizes,
        sets.fingerprints(),
        registers,
    )


def _screen_pairs(rule: SimilarityRule, tiles: Tiles) -> Iterator[tuple]:
    """Yield group assignments for plausible pairs, screening each only in its first shared band."""
    registers = _read_registers(tiles)
    ids = tiles["id"]
    is_minority = tiles["stray"]
    leaders = tiles["leader"]
    starts = np.arange(0, registers.size, rule.band_size)
    band_hashes = sequence_hashes(
        registers.ravel().astype(np.uint64), starts, rule.band_size
    )
    band_hashes = band_hashes.reshape(-1, rule.bands)
    band = tiles["group"] & 0xFF
    right_rows, left_assignments = set(), set()
    for left, right in tiles.pairs():
        mask = ~is_minority[right] | (ids[left] < ids[right])
        left, right = left[mask], right[mask]
        mask = (band_hashes[left] == band_hashes[right]).argmax(axis=1) == band[left]
        left, right = _filter_plausible_pairs(
            rule, tiles, registers, left[mask], right[mask]
        )
        right_rows.update(right.tolist())
        left_assignments.update(zip(leaders[right].tolist(), left.tolist()))
    for side, assignments in (
        (LEFT, left_assignments),
        (RIGHT, [(leaders[row], row) for row in right_rows]),
    ):
        if assignments:
            groups, rows = np.array(list(assignments)).T
            sides = np.full(len(rows), side, np.int32)
            yield groups, sides, ids[rows], tiles["family"][rows], tiles["text_load"][
                rows
            ]


def _verify_pairs(rule: SimilarityRule, tiles: Tiles) -> Iterator[tuple]:
    """Verify plausible pairs by exact Jaccard similarity and yield edges that merge clusters."""
    registers = _read_registers(tiles)
    plausible_pairs = [
        np.array(_filter_plausible_pairs(rule, tiles, registers, *pairs))
        for pairs in tiles.pairs()
    ]
    if not any(pairs.size for pairs in plausible_pairs):
        return
    rows, (left, right) = np.unique(np.hstack(plausible_pairs), return_inverse=True)
    sets = ShingleSets.of(tiles.rows["text"].take(rows), rule.shingle_words)
    overlaps = sets.overlaps(left, right)
    is_match = 100 * overlaps >= rule.percent * (
        sets.sizes[left] + sets.sizes[right] - overlaps
    )
    clusters = tiles["family"][rows]
    forest = list(
        _spanning_forest(
            clusters[left[is_match]].tolist(), clusters[right[is_match]].tolist()
        )
    )
    if forest:
        yield np.array(forest).T


def _read_registers(tiles: Tiles) -> np.ndarray:
    return from_blobs(tiles.rows["registers"], np.uint16)[0].reshape(
        len(tiles.rows), -1
    )


def _filter_plausible_pairs(
    rule: SimilarityRule,
    tiles: Tiles,
    registers: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cross-cluster pairs whose set sizes and sketches do not rule out a match."""
    sizes = tiles["n_shingles"]
    clusters = tiles["family"]
    threshold = rule.percent / 100
    smaller, larger = np.sort([sizes[left], sizes[right]], axis=0)
    is_eligible = (clusters[left] != clusters[right]) & (
        100 * smaller >= rule.percent * larger
    )
    left = left[is_eligible]
    right = right[is_eligible]
    if len(left) == 0:
        return left, right
    likelihood = JointLikelihood(
        registers[left], registers[right], sizes[left], sizes[right]
    )
    estimate = likelihood.estimate()
    is_uncertain = (
        likelihood.log_at(estimate) - likelihood.log_at(threshold) < PRUNING_LOG_ODDS
    )
    is_plausible = is_uncertain | (estimate >= threshold)
    return left[is_plausible], right[is_plausible]


def _spanning_forest(
    sources: list[int], targets: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest, using union-find to skip edges that form a cycle."""
    parents = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    for source, target in zip(sources, targets):
        if (source_root := find_root(source)) != (target_root := find_root(target)):
            parents[source_root] = target_root
            yield source, target
