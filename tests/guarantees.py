"""Checks for queries with no exact SQL equivalent: estimates, iterative scores, models and file counts.

Each check takes the result and a DuckDB connection to the same data, recomputes the exact parts by brute force, and
validates the rest against an error bound or an accuracy threshold on held-out data. It returns a metric summary.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from duckdb import DuckDBPyConnection

from martflow.queries.sql import load_query_sql, with_shared_ctes
from tests.compare import assert_same_table


def _query_arrow(connection: DuckDBPyConnection, sql: str) -> pa.Table:
    return connection.sql(with_shared_ctes(f"-- uses: silver\n{sql}")).to_arrow_table()


def _query_pandas(connection: DuckDBPyConnection, sql: str) -> pd.DataFrame:
    return _query_arrow(connection, sql).to_pandas()


def _assert_columns_match(result: pa.Table, expected: pa.Table) -> None:
    assert_same_table(result.select(expected.column_names), expected)


def check_pagerank(result: pa.Table, connection: DuckDBPyConnection) -> str:
    edges_sql = """
        SELECT a.product_id, b.product_id AS partner_id, count(*) AS weight
        FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
    """
    degrees_sql = (
        f"SELECT product_id, count(*) AS partners FROM ({edges_sql}) GROUP BY ALL"
    )
    _assert_columns_match(result, _query_arrow(connection, degrees_sql))
    if not result.num_rows:
        return "no products"
    edges = _query_pandas(connection, edges_sql)
    scores = result.to_pandas().set_index("product_id").score
    source = scores.index.get_indexer(edges.partner_id)
    target = scores.index.get_indexer(edges.product_id)
    transition_probs = (
        edges.weight.to_numpy() / np.bincount(source, edges.weight)[source]
    )
    expected = np.full(len(scores), 1 / len(scores))
    for _ in range(200):
        expected = 0.15 / len(scores) + 0.85 * np.bincount(
            target, transition_probs * expected[source]
        )
    max_relative_error = np.abs(scores.to_numpy() / expected - 1).max()
    assert max_relative_error <= 1e-3 and abs(scores.sum() - 1) < 1e-9
    return f"worst relative error {max_relative_error:.1e}"


def check_distinct_buyers(result: pa.Table, connection: DuckDBPyConnection) -> str:
    expected = _query_arrow(
        connection,
        """
        SELECT period, count(DISTINCT order_date) AS active_days, count(DISTINCT customer_unique_id) AS buyers
        FROM (
            SELECT *, unnest([order_month, order_month[:4], 'all']) AS period
            FROM good_orders JOIN good_customers USING (customer_id) WHERE order_date IS NOT NULL
        )
        GROUP BY period
        """,
    )
    _assert_columns_match(result, expected.drop_columns("buyers"))
    joined = result.to_pandas().merge(expected.to_pandas(), on="period")
    abs_error = (joined.buyers_estimate - joined.buyers).abs()
    assert (abs_error <= np.maximum(0.05 * joined.buyers, 2)).all()
    return f"worst relative error {(abs_error / joined.buyers).max():.3f}"


def check_quantiles(result: pa.Table, connection: DuckDBPyConnection) -> str:
    orders_sql = "SELECT order_month, round(sum(amount), 2)::DOUBLE AS value FROM lines GROUP BY order_month, order_id"
    months = _query_arrow(
        connection,
        f"SELECT order_month, list(value) AS all_values FROM ({orders_sql}) GROUP BY ALL",
    )
    values_by_month = {
        row["order_month"]: np.array(row["all_values"]) for row in months.to_pylist()
    }
    assert result.num_rows == len(values_by_month)
    for row in result.to_pylist():
        values = values_by_month[row["order_month"]]
        assert (
            row["total_orders"] == len(values)
            and row["p50"] <= row["p90"] <= row["p99"]
        )
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[column] in values
            assert (values < row[column]).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= row[column]).sum() >= (quantile - 0.005) * len(values) - 1
    return "ranks within 0.5%"


def check_best_sellers(result: pa.Table, connection: DuckDBPyConnection) -> str:
    units = _query_pandas(
        connection, "SELECT product_id, count(*) AS units FROM good_items GROUP BY ALL"
    )
    units, total = units.set_index("product_id").units, units.units.sum()
    estimates = result.to_pandas().set_index("product_id")
    assert estimates.index.is_unique and (estimates.total_units == total).all()
    assert (
        set(units[units >= 0.004 * total].index)
        <= set(estimates.index)
        <= set(units[units >= 0.002 * total].index)
    )
    abs_error = (estimates.units_estimate - units[estimates.index]).abs()
    assert (abs_error <= 0.001 * total).all()
    return f"worst error {abs_error.max()} units"


def check_clusters(result: pa.Table, connection: DuckDBPyConnection) -> str:
    feature_columns = ["recency_days", "total_orders", "total_revenue"]
    expected = connection.sql(load_query_sql("customer_rfm_scores")).to_arrow_table()
    _assert_columns_match(
        result, expected.select(["customer_unique_id", *feature_columns])
    )
    buyers = result.to_pandas()
    assert (
        buyers.cluster.between(0, 4).all()
        and (buyers.groupby(feature_columns).cluster.nunique() == 1).all()
    )
    if len(buyers) < 200:
        return "too few buyers to judge"
    points = np.log1p(buyers[feature_columns].to_numpy(float))
    points = (points - points.mean(axis=0)) / np.where(
        points.std(axis=0) > 1e-12, points.std(axis=0), 1
    )
    assert buyers.cluster.nunique() == 5
    centroids = np.array(
        [points[buyers.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    nearest_centroid_rate = (squared_distances.argmin(axis=1) == buyers.cluster).mean()
    unexplained_variance = (
        squared_distances[np.arange(len(buyers)), buyers.cluster].sum()
        / (points**2).sum()
    )
    assert nearest_centroid_rate >= 0.95 and unexplained_variance <= 0.4
    return f"{unexplained_variance:.3f} of the variance left, {nearest_centroid_rate:.3f} nearest their own mean"


def check_repeat_purchase(result: pa.Table, connection: DuckDBPyConnection) -> str:
    expected_sql = """
        SELECT customer_unique_id, count(*) FILTER (order_date < '2024-07-01') AS orders_before,
            bool_or(order_date BETWEEN '2024-07-01' AND '2024-12-31') AS bought_again
        FROM purchases GROUP BY ALL HAVING orders_before > 0
    """
    _assert_columns_match(result, _query_arrow(connection, expected_sql))
    buyers = result.to_pandas()
    assert buyers.probability.between(0, 1).all()
    if len(buyers) < 1000 or buyers.bought_again.nunique() < 2:
        return "too few buyers to judge"
    num_positives = buyers.bought_again.sum()
    base_rate = buyers.bought_again.mean()
    positive_rank_sum = buyers.probability.rank()[buyers.bought_again].sum()
    auc = (
        (positive_rank_sum - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (len(buyers) - num_positives)
    )
    brier_ratio = ((buyers.probability - buyers.bought_again) ** 2).mean() / (
        base_rate * (1 - base_rate)
    )
    assert auc >= 0.73 and brier_ratio <= 0.9
    return (
        f"area under ROC {auc:.3f}, squared error {brier_ratio:.3f} of the base rate's"
    )


def check_recommendations(result: pa.Table, connection: DuckDBPyConnection) -> str:
    purchases = _query_pandas(
        connection,
        """
        SELECT customer_unique_id AS buyer, product_id, min(order_date) < '2024-07-01' AS earlier
        FROM buyer_lines WHERE order_date IS NOT NULL GROUP BY ALL
        """,
    )
    history = purchases[purchases.earlier.astype(bool)]
    train_items = history.groupby("buyer").product_id.agg(set).to_dict()
    test_items = (
        purchases[~purchases.earlier.astype(bool)]
        .groupby("buyer")
        .product_id.agg(set)
        .to_dict()
    )
    popular_items = list(
        history.groupby("product_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    catalog = set(popular_items)
    recommendations = {buyer: {} for buyer in train_items}
    for row in result.to_pylist():
        recommendations[row["customer_unique_id"]][row["position"]] = row["product_id"]
    assert sum(map(len, recommendations.values())) == result.num_rows
    for buyer, ranking in recommendations.items():
        products = set(ranking.values())
        assert sorted(ranking) == list(
            range(1, min(10, len(catalog) - len(train_items[buyer])) + 1)
        )
        assert (
            len(products) == len(ranking)
            and products <= catalog
            and not products & train_items[buyer]
        )

    test_buyers = [buyer for buyer in test_items if buyer in train_items]
    if len(test_buyers) < 500:
        return "too few buyers to judge"

    def recommend_best_sellers(buyer: str) -> list[str]:
        return [
            product
            for product in popular_items[: len(train_items[buyer]) + 10]
            if product not in train_items[buyer]
        ][:10]

    hits = sum(
        not test_items[buyer].isdisjoint(recommendations[buyer].values())
        for buyer in test_buyers
    )
    baseline_hits = sum(
        not test_items[buyer].isdisjoint(recommend_best_sellers(buyer))
        for buyer in test_buyers
    )
    assert hits >= 1.05 * baseline_hits
    return f"{hits / baseline_hits:.3f} times the hits of best sellers"


def check_forecast(result: pa.Table, connection: DuckDBPyConnection) -> str:
    expected = _query_arrow(
        connection,
        """
        WITH daily AS (SELECT product_category_name AS category, order_date AS day, count(*) AS units
                       FROM product_lines GROUP BY ALL),
        grid AS (SELECT DISTINCT category, unnest(range(28))::INT AS ahead FROM daily
                 WHERE day < '2024-10-01' AND category IS NOT NULL)
        SELECT g.category AS product_category_name, DATE '2024-10-01' + ahead AS order_date,
            coalesce(a.units, 0) AS actual_units, coalesce(b.units, 0) AS last_week
        FROM grid g
        LEFT JOIN daily a ON a.category = g.category AND a.day = DATE '2024-10-01' + ahead
        LEFT JOIN daily b ON b.category = g.category AND b.day = DATE '2024-09-24' + ahead % 7
        """,
    )
    _assert_columns_match(result, expected.drop_columns("last_week"))
    forecast = result.to_pandas()
    expected = expected.to_pandas()
    assert (
        np.isfinite(forecast.forecast_units).all()
        and (forecast.forecast_units >= 0).all()
    )
    if forecast.actual_units.sum() < 1000:
        return "too few units to judge"
    mae_ratio = (forecast.forecast_units - forecast.actual_units).abs().sum() / (
        expected.last_week - expected.actual_units
    ).abs().sum()
    assert mae_ratio <= 0.95
    return f"{mae_ratio:.3f} times the error of repeating last week"


def check_freight(result: pa.Table, connection: DuckDBPyConnection) -> str:
    train_filter = "landed_on < '2024-10-01' AND freight IS NOT NULL"
    columns = "order_id, order_item_id, product_id, landed_on, freight::DOUBLE AS freight_value"
    _assert_columns_match(
        result,
        _query_arrow(
            connection, f"SELECT {columns} FROM good_items WHERE NOT ({train_filter})"
        ),
    )
    lines = result.to_pandas()
    assert (
        np.isfinite(lines.freight_estimate).all()
        and (lines.freight_estimate >= 0).all()
    )
    if lines.freight_value.count() < 1000:
        return "too few charges to judge"
    median = _query_pandas(
        connection,
        f"SELECT median(freight::DOUBLE) AS guess FROM good_items WHERE {train_filter}",
    ).guess[0]
    mae_ratio = (lines.freight_estimate - lines.freight_value).abs().mean() / (
        median - lines.freight_value
    ).abs().mean()
    assert mae_ratio <= 0.7
    return f"{mae_ratio:.3f} times the error of the median"


def check_categories(result: pa.Table, connection: DuckDBPyConnection) -> str:
    split_sql = """
        SELECT product_id, product_category_name,
            CASE WHEN product_category_name IS NULL THEN 'unlabelled'
                 WHEN right(product_id, 1) IN ('0', '1', '2') THEN 'test' END AS role
        FROM good_products
        QUALIFY row_number() OVER (
            PARTITION BY product_id ORDER BY landed_on DESC, product_category_name, product_title
        ) = 1 AND product_title IS NOT NULL
    """
    _assert_columns_match(
        result,
        _query_arrow(connection, f"SELECT * FROM ({split_sql}) WHERE role IS NOT NULL"),
    )
    train_labels = set(
        _query_pandas(
            connection, f"SELECT * FROM ({split_sql}) WHERE role IS NULL"
        ).product_category_name
    )
    products = result.to_pandas()
    assert set(products.predicted_category) <= (train_labels or {None})
    test_products = products[products.role == "test"]
    if len(test_products) < 100:
        return "too few products to judge"
    accuracy = (
        test_products.predicted_category == test_products.product_category_name
    ).mean()
    assert accuracy >= (0.8 if len(test_products) >= 1000 else 0.5)
    return f"accuracy {accuracy:.3f}"


def check_compaction(result: pa.Table, connection: DuckDBPyConnection) -> str:
    row_counts_sql = """-- uses: silver, verdicts
        SELECT layer, entity, count(*) FILTER (is_stored AND landed_on < '2024-10-01'
                AND (layer = 'bronze' OR landed_on < '2024-07-01')) AS rows_before,
            rows_before AS rows_after, count(*) FILTER (is_stored) AS rows_final
        FROM (
            SELECT *, landed_on IS NOT NULL AND (layer = 'bronze' OR is_valid) AS is_stored
            FROM (SELECT entity, unnest(['bronze', 'silver']) AS layer FROM entities) LEFT JOIN verdicts USING (entity)
        )
        GROUP BY layer, entity
    """
    _assert_columns_match(
        result, connection.sql(with_shared_ctes(row_counts_sql)).to_arrow_table()
    )
    tables = result.to_pandas()
    assert (tables.files_after <= 2 + tables.rows_before / 500_000).all()
    for table in tables[tables.layer == "bronze"].itertuples():
        day_count_sql = f"SELECT count(DISTINCT landed_on) FROM raw_{table.entity} WHERE landed_on < '2024-10-01'"
        assert [(table.files_before,)] == connection.sql(day_count_sql).fetchall()
    return f"{tables.files_before.sum()} files became {tables.files_after.sum()}"
