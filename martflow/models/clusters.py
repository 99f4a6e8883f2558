"""Segment buyers by recency, frequency and monetary value (RFM), as an alternative to fixed order-count thresholds."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, coalesce, count, lit, log1p, stddev_pop

from martflow.plans.buyers import buyer_activity
from martflow.session import run_concurrently
from martflow.sources.storage import materialize

_MEASURES = ("recency_days", "total_orders", "total_revenue")


def cluster_buyers(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    as_of: str,
    clusters: int = 5,
    num_runs: int = 3,
) -> DataFrame:
    """Return each buyer's activity before the ISO date `as_of`, with a zero-based k-means `cluster`.

    Features are log-transformed and standardised so that neither big spenders nor differences in scale dominate.
    K-means can hit a poor local optimum, such as isolating the guest account, so the best of `num_runs` fits is kept.
    """
    buyers = materialize(buyer_activity(orders, items, customers, as_of))
    log_features = [log1p(coalesce(name, lit(0))) for name in _MEASURES]
    buyer_count, means, stds = buyers.agg(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if not buyer_count:
        return buyers.withColumn("cluster", lit(0))

    scaled = [
        (value - mean) / std if std else lit(0.0)
        for value, mean, std in zip(log_features, means, stds)
    ]
    dataset = buyers.withColumn("features", array_to_vector(array(*scaled)))

    def make_fit_job(seed: int):
        return lambda: KMeans(
            k=clusters, seed=seed, maxIter=50, tol=5e-3, predictionCol="cluster"
        ).fit(dataset)

    models = run_concurrently(
        dataset.sparkSession,
        {f"start {seed}": make_fit_job(seed) for seed in range(num_runs)},
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return best_model.transform(dataset).drop("features")
