"""PageRank over the product graph, where an edge's weight is the number of baskets containing both products.

The graph is undirected, so the linear system for score / weight is symmetric and positive definite. The
conjugate gradient method solves it in about a dozen iterations, whereas power iteration needs forty or more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from martflow.operators.baskets import Baskets
from martflow.sources.storage import materialize

_MAX_ITERATIONS = 200

_PartnerSums = Callable[[DataFrame], DataFrame]


def _with_matrix_vector_product(
    nodes: DataFrame, partner_sums: _PartnerSums, damping: float
) -> DataFrame:
    """Add `response`, the product of the system matrix and the search `direction` vector."""
    direction = col("direction")
    neighbour_sums = partner_sums(nodes.select("product_id", direction.alias("value")))
    matvec = col("weight") * direction - damping * col("partner_sum")
    return (
        nodes.join(neighbour_sums, "product_id")
        .withColumn("response", matvec)
        .drop("partner_sum")
    )


def basket_pagerank(
    baskets: Baskets, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the PageRank `score` of each co-purchased product. Scores sum to 1.

    `tolerance` is a guaranteed bound on each score's relative error, which cannot exceed the maximum absolute
    residual divided by the teleport term.
    """
    ones = baskets.product_counts().select("product_id", lit(1.0).alias("value"))
    with baskets.repeated_partner_sums() as partner_sums:
        nodes = materialize(
            partner_sums(ones).withColumnRenamed("partner_sum", "weight")
        )
        return _solve_pagerank(nodes, partner_sums, damping, tolerance)


def _solve_pagerank(
    nodes: DataFrame, partner_sums: _PartnerSums, damping: float, tolerance: float
) -> DataFrame:
    weight, solution, residual, direction = map(
        col, ("weight", "solution", "residual", "direction")
    )
    node_count, total_weight = nodes.agg(count("*"), F.sum(weight)).first()
    if not node_count:
        return nodes.select("product_id", lit(0.0).alias("score"))

    # Initial scores are proportional to node weight. Every iteration keeps their sum at 1.
    teleport = (1 - damping) / node_count
    nodes = nodes.withColumns(
        {
            "solution": lit(1 / total_weight),
            "residual": teleport - (1 - damping) * weight / total_weight,
            "direction": lit(0.0),
        }
    )
    previous_norm_sq = None
    for _ in range(_MAX_ITERATIONS):
        max_residual, norm_sq = nodes.agg(
            F.max(F.abs(residual)), F.sum(residual * residual / weight)
        ).first()
        if max_residual <= tolerance * teleport:
            return nodes.select("product_id", (solution * weight).alias("score"))
        beta = norm_sq / previous_norm_sq if previous_norm_sq else 0.0
        with_direction = nodes.withColumn(
            "direction", residual / weight + beta * direction
        )
        nodes = materialize(
            _with_matrix_vector_product(with_direction, partner_sums, damping)
        )
        step_size = norm_sq / nodes.agg(F.sum(direction * col("response"))).first()[0]
        nodes = nodes.withColumns(
            {
                "solution": solution + step_size * direction,
                "residual": residual - step_size * col("response"),
            }
        )
        previous_norm_sq = norm_sq
    raise ArithmeticError(
        f"PageRank did not reach a tolerance of {tolerance} in {_MAX_ITERATIONS} steps."
    )
