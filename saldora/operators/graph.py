"""Iterative graph algorithms over edge tables with ``source`` and ``target`` nodes.

Every iteration is checkpointed to truncate lineage, so losing an executor costs one iteration.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from saldora.operators.merge import union_all
from saldora.operators.skew import (
    SALT_COLUMN,
    KeySalting,
    broadcast_or_salted_join,
    fits_broadcast,
    salted_join,
)
from saldora.session import (
    checkpoint,
    checkpoint_as_table,
    run_concurrently,
    get_task_count,
)

SALTED_SOURCE_KEY = ["source", SALT_COLUMN]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its component's ``smallest`` node and ``size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Every node merges into the
    neighbour with the minimum hash, reseeded each iteration. The graph shrinks by a constant factor
    per iteration regardless of topology, so even a long chain converges quickly. Every join is
    broadcast or salted to avoid skew from high-degree nodes and giant components.
    """
    root_mappings = []
    edges = checkpoint_as_table(edges.select("source", "target"))
    while not root_mappings or not edges.isEmpty():
        num_tasks = get_task_count(edges)
        root_mapping = checkpoint_as_table(
            _find_min_hash_neighbours(edges, len(root_mappings)).coalesce(num_tasks)
        )
        root_mappings.append(root_mapping)
        edges = checkpoint_as_table(
            _contract_edges(edges, root_mapping).coalesce(num_tasks)
        )
    members = root_mappings.pop()
    for root_mapping in reversed(root_mappings):
        joined = broadcast_or_salted_join(
            root_mapping, members.toDF("root", "later_root"), ["root"], "left", ["node"]
        )
        members = checkpoint(
            joined.selectExpr("node", "coalesce(later_root, root) as root")
        )
    components = members.groupBy("root").agg(
        expr("min(node) as smallest"), expr("count(*) as size")
    )
    return salted_join(members, components, ["root"], by=["node"]).drop("root")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute a PageRank ``score`` per ``node`` from distinct directed edges with a ``weight``.

    Scores start equal and always sum to 1: rank lost to damping or dangling nodes is redistributed
    uniformly. The edges are partitioned once, with high-degree sources salted, so each iteration
    shuffles only scores and their partial sums.
    """
    edges = checkpoint(edges)
    salting = KeySalting.measure(edges, ["source"])
    endpoints = union_all(
        [
            edges.selectExpr("source as node", "weight"),
            edges.selectExpr("target as node"),
        ]
    )
    nodes = checkpoint(endpoints.groupBy("node").agg(expr("sum(weight) as outgoing")))
    node_count = nodes.count()
    zero_contributions = nodes.selectExpr(
        "node", "outgoing is not null as has_edges", "0d as passed"
    )
    if node_count == 0:
        return zero_contributions.selectExpr("node", "passed as score")

    def replicate_by_source(node_values: DataFrame, column: str) -> DataFrame:
        return salting.replicate(
            node_values.selectExpr("node as source", column), ["source"]
        )

    def update_scores(cached_edges: DataFrame, scores: DataFrame) -> DataFrame:
        contributions = cached_edges.join(
            replicate_by_source(scores, "score"), SALTED_SOURCE_KEY
        ).selectExpr("target as node", "false as has_edges", "share * score as passed")
        node_totals = (
            contributions.union(zero_contributions)
            .groupBy("node")
            .agg(expr("any(has_edges) as has_edges"), expr("sum(passed) as passed"))
        )
        checkpointed_totals, (non_dangling_score,) = run_concurrently(
            edges.sparkSession,
            lambda: checkpoint(node_totals),
            lambda: scores.selectExpr("sum(if(has_edges, score, 0))").first(),
        )
        base_score = (1 - damping * non_dangling_score) / node_count
        return checkpointed_totals.selectExpr(
            "node", "has_edges", f"passed + {base_score}d as score"
        )

    transitions = (
        salting.scatter(edges, ["source"], by=["target"])
        .join(replicate_by_source(nodes, "outgoing"), SALTED_SOURCE_KEY)
        .selectExpr(
            *SALTED_SOURCE_KEY, "target", f"{damping}d * weight / outgoing as share"
        )
    )
    scores = zero_contributions.withColumn("score", lit(1 / node_count))
    with _cache_edges_by_source(transitions, get_task_count(edges)) as cached_edges:
        for _ in range(iterations):
            scores = update_scores(cached_edges, scores)
    return scores.select("node", "score")


def earliest_arrivals(edges: DataFrame, origins: DataFrame, max_hops: int) -> DataFrame:
    """Find the nodes reachable from ``origins`` along edges with non-decreasing ``day``.

    Returns each reached ``node`` with its minimum ``hops`` and earliest arrival ``day``. An earlier
    arrival never excludes an edge, so each hop keeps one day per node without enumerating paths.
    """
    edges = checkpoint(edges.distinct())
    salting = KeySalting.measure(edges, ["source"])
    salted_edges = salting.scatter(edges, ["source"], by=["target"])
    frontier = origins.selectExpr("node", "date(null) as day")
    arrivals = []
    with _cache_edges_by_source(salted_edges, get_task_count(edges)) as cached_edges:
        for hops in range(1, max_hops + 1):
            replicated_frontier = salting.replicate(
                frontier.toDF("source", "since"), ["source"]
            )
            frontier = checkpoint(
                cached_edges.join(replicated_frontier, SALTED_SOURCE_KEY)
                .filter("since is null or day >= since")
                .groupBy(col("target").alias("node"))
                .agg(expr("min(day) as day"))
            )
            arrivals.append(frontier.withColumn("hops", lit(hops)))
    arrivals_by_node = union_all(arrivals).groupBy("node")
    return arrivals_by_node.agg(expr("min(hops) as hops"), expr("min(day) as day"))


@contextmanager
def _cache_edges_by_source(edges: DataFrame, partitions: int) -> Iterator[DataFrame]:
    """Cache edges, partitioned and sorted by the join key used in every iteration."""
    partitioned = edges.repartition(
        partitions, *SALTED_SOURCE_KEY
    ).sortWithinPartitions(*SALTED_SOURCE_KEY)
    try:
        yield partitioned.persist()
    finally:
        partitioned.unpersist()


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``root``: the minimum-hash node among itself and its neighbours."""
    min_hash_endpoint = (
        f"if(xxhash64({seed}, source) < xxhash64({seed}, target), source, target)"
    )
    return (
        edges.selectExpr(
            "explode(array(source, target)) as node",
            f"{min_hash_endpoint} as candidate",
        )
        .groupBy("node")
        .agg(expr(f"min_by(candidate, xxhash64({seed}, candidate)) as root"))
    )


def _contract_edges(
    checkpointed_edges: DataFrame, root_mapping: DataFrame
) -> DataFrame:
    """Replace each endpoint with its root, then drop self-loops and duplicate edges."""
    edges = checkpointed_edges
    can_broadcast = fits_broadcast(root_mapping)
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        roots = root_mapping.toDF(endpoint, f"{endpoint}_root")
        if can_broadcast:
            edges = edges.join(broadcast(roots), endpoint)
        else:
            edges = KeySalting.measure(checkpointed_edges, [endpoint]).join(
                edges, roots, [endpoint], "inner", [other_endpoint]
            )
    return (
        edges.filter("source_root != target_root")
        .selectExpr(
            "least(source_root, target_root) as source",
            "greatest(source_root, target_root) as target",
        )
        .distinct()
    )
