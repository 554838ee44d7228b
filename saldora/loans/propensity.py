"""Repayment holiday propensity model: logistic regression on each deal's initial attributes."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, exp, expr, lit, unwrap_udt, zip_with

from saldora.session import checkpoint

CATEGORICAL_COLUMNS = ["deal_type", "product", "sum_unknown"]

# Feature hashing keeps the model size fixed regardless of the number of products and deal types.
NUM_FEATURES = 4096
REG_PARAM = 0.02


def score_holiday_propensity(
    deals: DataFrame, holidays: DataFrame, cut_off: date
) -> DataFrame:
    """Train on deals that start before ``cut_off`` and score those that start on or after it.

    ``score`` estimates the probability of ``took_holiday``, which is returned only for evaluation.
    If the training set has fewer than two classes, the score is its smoothed positive rate.
    """
    examples = checkpoint(_build_examples(deals, holidays))
    train_df = examples.filter(col("start_date") < cut_off)
    test_df = examples.filter(col("start_date") >= cut_off)
    train_count, positive_count = train_df.selectExpr(
        "count(*)", "count_if(took_holiday)"
    ).first()
    if positive_count in (0, train_count):
        smoothed_rate = (positive_count + 1) / (train_count + 2)
        return test_df.select(
            "deal_rk", "took_holiday", lit(smoothed_rate).alias("score")
        )
    hasher = FeatureHasher(
        inputCols=["log_sum", *CATEGORICAL_COLUMNS],
        outputCol="features",
        numFeatures=NUM_FEATURES,
    )
    model = LogisticRegression(regParam=REG_PARAM, tol=1e-4).fit(
        hasher.transform(train_df)
    )
    return hasher.transform(test_df).select(
        "deal_rk", "took_holiday", _predict_probability(model).alias("score")
    )


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Build a column expression for the predicted probability from the sparse ``features``.

    ``model.transform`` would send the model's training summary, and with it the session, to the
    executors. That fails in any session that has used ``DataFrame.observe``.
    """
    weights = expr(
        f"array({', '.join(f'{weight}d' for weight in model.coefficients.toArray())})"
    )
    vector = unwrap_udt("features")
    terms = zip_with(
        vector["indices"], vector["values"], lambda index, x: weights[index] * x
    )
    return 1 / (
        1 + exp(-aggregate(terms, lit(model.intercept), lambda acc, x: acc + x))
    )


def _build_examples(deals: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build one labelled row per deal from the earliest non-null value of each attribute.

    Later versions could leak the label, because a holiday may itself have changed them.
    """

    def earliest_value_sql(column: str) -> str:
        dated_value = (
            f"struct(coalesce(effective_from_date, date'{date.max}'), {column})"
        )
        return f"min(if({column} is null, null, {dated_value})).{column}"

    positive_labels = holidays.selectExpr("deal_rk", "1d as label").distinct()
    return (
        deals.dropna(subset="deal_rk")
        .groupBy("deal_rk")
        .agg(
            expr("min(deal_start_date) as start_date"),
            expr(f"upper(trim({earliest_value_sql('deal_type_cd')})) as deal_type"),
            expr(f"string({earliest_value_sql('product_rk')}) as product"),
            expr(f"log1p(greatest({earliest_value_sql('deal_sum')}, 0)) as log_sum"),
            expr("count(deal_sum) = 0 as sum_unknown"),
        )
        .join(positive_labels, "deal_rk", "left")
        .fillna({"label": 0.0})
        .withColumn("took_holiday", expr("label = 1"))
    )
