"""Predict the probability that a buyer makes a repeat purchase."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    explode,
    lit,
    log,
    log1p,
    sqrt,
    when,
)

from martflow.plans.lines import purchases
from martflow.sources.storage import materialize

_FEATURE_COLUMNS = ("orders_before", "recent_orders", "recency_days")


def _build_labeled_snapshots(
    purchase_history: DataFrame, cutoffs: list[date], horizon: timedelta
) -> DataFrame:
    """Build point-in-time features per cutoff and existing buyer, labelled with `bought_again` within the horizon."""
    days_before = datediff("cutoff", "order_date")
    return (
        purchase_history.withColumn("cutoff", explode(lit(cutoffs)))
        .groupBy("customer_unique_id", "cutoff")
        .agg(
            count_if(days_before > 0).alias("orders_before"),
            count_if(days_before.between(1, horizon.days)).alias("recent_orders"),
            F.min(when(days_before > 0, days_before)).alias("recency_days"),
            F.max(days_before.between(1 - horizon.days, 0)).alias("bought_again"),
        )
        .filter(col("orders_before") > 0)
    )


def _with_features(df: DataFrame) -> DataFrame:
    count = col("orders_before")
    features = array(
        log(count),
        (count > 1).cast("double"),
        log1p("recent_orders"),
        sqrt("recency_days"),
    )
    return df.withColumn("features", array_to_vector(features))


def repeat_purchase_model(
    orders: DataFrame, customers: DataFrame, cutoff: str, until: str
) -> DataFrame:
    """Predict the `probability` of a purchase in [`cutoff`, `until`) for each buyer who ordered before `cutoff`.

    A logistic regression is trained on a snapshot from one horizon earlier, whose labels were all known by
    the cutoff. The returned `bought_again` is the observed outcome and is not used for training.
    """
    as_of = date.fromisoformat(cutoff)
    horizon = date.fromisoformat(until) - as_of
    snapshots = materialize(
        _build_labeled_snapshots(
            purchases(orders, customers), [as_of - horizon, as_of], horizon
        )
    )
    current = snapshots.filter(col("cutoff") == as_of)
    # Aggregate buyers with identical features and labels into one weighted example to keep the training set small.
    training = (
        snapshots.filter(col("cutoff") < as_of)
        .groupBy(*_FEATURE_COLUMNS, col("bought_again").cast("double").alias("label"))
        .count()
    )
    label_counts = dict(training.groupBy("label").sum("count").collect())
    if len(label_counts) == 2:
        estimator = LogisticRegression(
            weightCol="count",
            regParam=1e-3,
            maxIter=50,
            tol=1e-5,
            probabilityCol="odds",
        )
        current = estimator.fit(_with_features(training)).transform(
            _with_features(current)
        )
        probability = vector_to_array(col("odds"))[1]
    else:
        probability = lit(
            (label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2)
        )
    return current.select(
        "customer_unique_id",
        "orders_before",
        "bought_again",
        probability.alias("probability"),
    )
