"""Account segmentation by payment behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from saldora.marts.postings import legs
from saldora.session import checkpoint, run_concurrently

# All three features span orders of magnitude, so they are log-transformed.
FEATURES = ("log1p(legs)", "log1p(counterparties)", "log1p(mean_amount)")

# Features whose standard deviation is within rounding error are treated as constant and dropped.
CONSTANT_FEATURE_THRESHOLD = 1e-12


def compute_account_features(postings: DataFrame) -> DataFrame:
    """Compute ``legs``, distinct ``counterparties`` and absolute ``mean_amount`` per account."""
    return (
        legs(postings)
        .groupBy("account_rk")
        .agg(
            expr("count(*) as legs"),
            expr(
                "count(distinct nullif(counterparty_rk, account_rk)) as counterparties"
            ),
            expr("coalesce(avg(abs(double(amount))), 0) as mean_amount"),
        )
    )


def segment_accounts(
    postings: DataFrame, num_segments: int = 4, num_runs: int = 4
) -> DataFrame:
    """Assign each account a ``segment`` using k-means on its standardised features.

    K-means can converge to a poor local optimum, so the best of ``num_runs`` seeded runs is used.
    """
    account_features = checkpoint(compute_account_features(postings))
    output_columns = ["account_rk", "legs", "counterparties"]
    feature_stats = account_features.selectExpr(
        *(f"array(avg({f}), stddev_pop({f}))" for f in FEATURES)
    ).first()
    standardised_exprs = [
        f"coalesce(({feature} - {mean}d) / {stddev}d, 0)"
        for feature, (mean, stddev) in zip(FEATURES, feature_stats)
        if stddev is not None and stddev > CONSTANT_FEATURE_THRESHOLD
    ]
    if not standardised_exprs:
        return account_features.selectExpr(*output_columns, "0 as segment")
    points = account_features.withColumn(
        "features", expr(f"array({', '.join(standardised_exprs)})")
    )
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01)
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    distances = ", ".join(
        " + ".join(
            f"pow(features[{index}] - {value}d, 2)"
            for index, value in enumerate(centroid)
        )
        for centroid in best_model.clusterCenters()
    )
    nearest_cluster = (
        "int(array_position(distances, array_min(distances)) - 1) as segment"
    )
    return points.selectExpr("*", f"array({distances}) as distances").selectExpr(
        *output_columns, nearest_cluster
    )
