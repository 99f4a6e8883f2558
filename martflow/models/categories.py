"""Predict a product's category from its title with naive Bayes.

The model is a table of word counts per category, and scoring is a join against it, so neither the
vocabulary nor the set of categories has to fit on one machine.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    struct,
    when,
)

from martflow.operators.joins import skew_join
from martflow.operators.versions import latest_rows
from martflow.sources.storage import materialize

CATEGORY = "product_category_name"

# Smooth each category's word frequencies towards the global ones, as if it had this many extra average titles.
_SMOOTHING = 10.0

# Approximate maximum number of (product, category) pairs scored per task.
_SCORES_PER_TASK = 500_000


def _words(products: DataFrame) -> DataFrame:
    """Tokenize each product's full title into one row per distinct lowercase word."""
    words = array_distinct(
        regexp_extract_all(lower("product_title"), lit(r"[\p{L}\p{M}]+"), 0)
    )
    return products.select("product_id", CATEGORY, explode(words).alias("word"))


def _predict_categories(
    training: DataFrame, to_score: DataFrame, class_sizes: DataFrame, train_size: int
) -> DataFrame:
    """Predict the most likely category for each product in `to_score`, among those sharing a word with its title."""
    counts = _words(training).groupBy("word", CATEGORY).count()
    word_total = F.sum("count").over(Window.partitionBy("word"))
    weights = counts.select(
        "word",
        CATEGORY,
        log1p(col("count") / (_SMOOTHING * word_total / max(train_size, 1))).alias(
            "evidence"
        ),
        (col("count") / word_total).alias("word_share"),
    )
    model = materialize(skew_join(weights, class_sizes, CATEGORY))
    parallelism = to_score.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism,
        math.ceil(to_score.count() * class_sizes.count() / _SCORES_PER_TASK),
    )
    # A common word fans out to every category, so limit the products per partition. If the model is small enough to
    # broadcast, the join preserves this partitioning and Spark skips the second shuffle.
    words = _words(to_score.repartition(num_partitions, "product_id")).drop(CATEGORY)
    matches = (
        skew_join(words, model, "word")
        .repartition(num_partitions, "product_id")
        .groupBy("product_id", CATEGORY, "size")
        .agg(
            F.sum("evidence").alias("evidence"), F.sum("word_share").alias("word_share")
        )
    )
    # A word's shares sum to 1 across categories, so this counts the title's in-vocabulary words.
    known_word_count = F.sum("word_share").over(Window.partitionBy("product_id"))
    class_size = col("size")
    score = (
        log(class_size)
        + col("evidence")
        - known_word_count * log(class_size + _SMOOTHING)
    )
    return (
        matches.withColumn("cost", -F.round(score, 9))
        .groupBy("product_id")
        .agg(F.min(struct("cost", CATEGORY))[CATEGORY].alias("predicted_category"))
    )


def predict_product_categories(products: DataFrame, held_out: Column) -> DataFrame:
    """Return a `predicted_category` for each titled product that has no category or matches `held_out`.

    The model trains on the latest records of the remaining products, so the held-out ones (`role` 'test')
    can be used for evaluation. Titles with no in-vocabulary words fall back to the most frequent category.
    """
    role = when(col(CATEGORY).isNull(), "unlabelled").when(held_out, "test")
    latest = latest_rows(products, ["product_id"], [CATEGORY, "product_title"])
    titled = materialize(
        latest.filter(col("product_title").isNotNull()).withColumn("role", role)
    )
    training = titled.filter(col("role").isNull())
    to_score = titled.filter(col("role").isNotNull())

    class_sizes = training.groupBy(CATEGORY).agg(count("*").alias("size"))
    total, top_category = class_sizes.agg(
        F.sum("size"), F.min(struct(-col("size"), CATEGORY))[CATEGORY]
    ).first()
    predictions = to_score.join(
        _predict_categories(training, to_score, class_sizes, total or 0),
        "product_id",
        "left",
    )
    fallback = lit(top_category).cast("string")
    return predictions.select(
        "product_id",
        "role",
        CATEGORY,
        coalesce("predicted_category", fallback).alias("predicted_category"),
    )
