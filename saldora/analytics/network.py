"""Payment graph analysis, where each posting is an edge from its debit to its credit account.

Edges are deduplicated first, so the iterative algorithms never process duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from saldora.marts.postings import legs
from saldora.operators.graph import connected_components, earliest_arrivals, page_rank


def find_mutual_payment_groups(postings: DataFrame) -> DataFrame:
    """Assign each account to its connected component in the graph of bidirectional payments.

    ``group_rk`` is the component's smallest account key. Isolated accounts form singleton groups.
    """
    mutual_edges = (
        postings.selectExpr(
            "least(debet_account_rk, credit_account_rk) as source",
            "greatest(debet_account_rk, credit_account_rk) as target",
            "debet_account_rk as payer",
        )
        .groupBy("source", "target")
        .agg(expr("min(payer) != max(payer) as mutual"))
        .filter("mutual")
    )
    accounts = legs(postings).selectExpr("account_rk as node").distinct()
    return accounts.join(connected_components(mutual_edges), "node", "left").selectExpr(
        "node as account_rk",
        "coalesce(smallest, node) as group_rk",
        "coalesce(size, 1) as group_size",
    )


def compute_pagerank(
    postings: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank, with edges weighted by posting count."""
    edges = (
        postings.selectExpr("debet_account_rk as source", "credit_account_rk as target")
        .filter("source != target")
        .groupBy("source", "target")
        .agg(expr("count(*) as weight"))
    )
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "account_rk")


def trace_unknown_funds(
    postings: DataFrame, accounts: DataFrame, max_hops: int = 5
) -> DataFrame:
    """Find known accounts reachable from unknown accounts via chronologically ordered payments.

    ``hops`` is the shortest path length in postings, and ``earliest_date`` is the earliest arrival
    date over all paths.
    """
    edges = postings.filter("debet_amount > 0").selectExpr(
        "debet_account_rk as source", "credit_account_rk as target", "oper_date as day"
    )
    known_accounts = accounts.selectExpr(
        "account_rk as node", "true as known"
    ).distinct()
    payers = edges.selectExpr("source as node").distinct()
    unknown_payers = payers.join(known_accounts, "node", "left").filter("known is null")
    reachable_accounts = earliest_arrivals(edges, unknown_payers, max_hops).join(
        known_accounts, "node"
    )
    return reachable_accounts.selectExpr(
        "node as account_rk", "hops", "day as earliest_date"
    )
