"""Data quality audits, covering rejected rows and issues that pass validation and reach the marts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    length,
    lit,
    nullif,
    sha2,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType

from martflow.functions import csv_text
from martflow.functions.money import exact, number, round_money, share
from martflow.functions.names import column
from martflow.functions.times import month_label, utc_date
from martflow.operators.joins import skew_join
from martflow.operators.ranking import with_running_totals
from martflow.operators.rules import FAILURES, Rule, passes_all, with_failures
from martflow.plans.lines import order_lines, valid_orders, with_purchase_date
from martflow.sources.storage import materialize

# The columns expected to uniquely identify a row of each entity.
BUSINESS_KEYS = {
    "orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "products": ("product_id",),
    "customers": ("customer_id",),
}


@dataclass(frozen=True)
class ForeignKey:
    """A referential integrity check: every `key` in silver `source` should exist in silver `target`."""

    name: str
    source: str
    key: str
    target: str


FOREIGN_KEYS = (
    ForeignKey("item_without_order", "order_items", "order_id", "orders"),
    ForeignKey("item_without_product", "order_items", "product_id", "products"),
    ForeignKey("order_without_customer", "orders", "customer_id", "customers"),
    ForeignKey("order_without_items", "orders", "order_id", "order_items"),
)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def valid_orders_with_silver_flag(
    raw_orders: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the raw orders that pass the marts' order filter, with a `passes_silver` validation flag."""
    return with_failures(valid_orders(raw_orders), rules).select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        utc_date(col("order_purchase_timestamp")).alias("order_date"),
        passes_all(rules).alias("passes_silver"),
    )


def _count_rule_failures(
    entity: str, raw_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    def count_failures(index: int, rule: Rule) -> Column:
        failed = col(FAILURES)[index].isNotNull()
        return struct(
            lit(rule.column).alias("rule_column"),
            count_if(failed).alias("rows_failed"),
            count_if(failed & passes_all(rules[:index])).alias("rows_failed_first"),
        )

    return (
        with_failures(raw_df, rules)
        .groupBy(month_label(col("landed_on")).alias("landed_month"))
        .agg(
            F.count("*").alias("rows_checked"),
            array(*(count_failures(*rule) for rule in enumerate(rules))).alias("rules"),
        )
        .select(
            lit(entity).alias("entity"), "landed_month", "rows_checked", inline("rules")
        )
    )


def quality_rule_report(
    raw_tables: Mapping[str, DataFrame], rules: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Count the rows that fail each rule, by entity and landing month, in a single scan of each table.

    `rows_failed_first` excludes rows that failed an earlier rule, so it sums to the rows dropped from silver.
    """
    counts = _union_all(
        _count_rule_failures(entity, df, rules[entity])
        for entity, df in raw_tables.items()
        if rules[entity]
    )
    return counts.select(
        "entity",
        "rule_column",
        "landed_month",
        "rows_checked",
        "rows_failed",
        "rows_failed_first",
        share(col("rows_failed"), col("rows_checked")).alias("fail_rate"),
    )


def _unpivot_text_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot the string columns, adding a zero-weight null per column so that empty tables still appear."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    placeholder = df.sparkSession.range(1).select(
        *(lit(None).cast("string").alias(name) for name in string_cols)
    )
    weighted = df.select(*map(column, string_cols), lit(1).alias("_weight")).union(
        placeholder.withColumn("_weight", lit(0))
    )
    unpivoted = weighted.unpivot(
        "_weight", [column(name) for name in string_cols], "column_name", "value"
    )
    return unpivoted.withColumn("table_name", lit(table_name))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each string column: null, exact distinct and padded counts, maximum length and most frequent value."""
    value, row_count = col("value"), col("rows")
    unpivoted = _union_all(
        _unpivot_text_columns(table_name, df) for table_name, df in tables.items()
    )
    frequencies = unpivoted.groupBy("table_name", "column_name", "value").agg(
        F.sum("_weight").alias("rows")
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-row_count).alias("fewer"), value))
    )
    return frequencies.groupBy("table_name", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.sum(when(btrim(value, lit(" \t")) != value, row_count).otherwise(0)).alias(
            "padded_count"
        ),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        coalesce(-most_frequent["fewer"], lit(0)).alias("top_count"),
    )


def landing_file_audit(
    files: DataFrame, required_cols: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Audit files (`file_id`, `entity`, `landed_on`, `content`) for ragged records, missing columns and duplicates.

    Files are compared by SHA-256, so their content is read once and never shuffled. Among identical files with
    records, the first to land is the original, and the others reference it in `duplicate_of`.
    """
    content = col("content")
    field_counts = col("widths")
    header_fields = col("header_fields")
    empty_array = array().cast("array<string>")
    expected_cols = coalesce(
        *(
            when(col("entity") == entity, lit(sorted(names)))
            for entity, names in required_cols.items()
            if names
        ),
        empty_array,
    )
    parsed = files.withColumns(
        {
            "names": coalesce(csv_text.header_names(content), empty_array),
            "widths": transform(
                csv_text.record_lines(content), lambda line: size(csv_text.fields(line))
            ),
        }
    ).withColumn("header_fields", size("names"))
    metrics = {
        "records": size(field_counts).cast("long"),
        "short_records": size(
            F.filter(field_counts, lambda count: count < header_fields)
        ).cast("long"),
        "long_records": size(
            F.filter(field_counts, lambda count: count > header_fields)
        ).cast("long"),
        "missing_columns": array_join(array_except(expected_cols, "names"), ","),
    }
    report_cols = ["file_id", "entity", "header_fields", *metrics]
    digest = sha2(content, 256).alias("digest")
    audited = materialize(
        parsed.withColumns(metrics).select(*report_cols, "landed_on", digest)
    )
    originals = (
        audited.filter(col("records") > 0)
        .groupBy("entity", "digest")
        .agg(F.min(struct("landed_on", "file_id"))["file_id"].alias("original"))
    )
    duplicate_of = nullif(col("original"), col("file_id")).alias("duplicate_of")
    return skew_join(audited, originals, ["entity", "digest"], "left").select(
        *report_cols, duplicate_of
    )


def _find_duplicate_keys(
    entity: str, raw_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    first = F.min("first_landed_on").alias("first_landed_on")
    last = F.max("last_landed_on").alias("last_landed_on")
    versions = (
        raw_df.dropna(subset=list(keys))
        .groupBy(*(column(name) for name in raw_df.columns if name != "landed_on"))
        .agg(
            F.count("*").alias("_copies"),
            F.min("landed_on").alias("first_landed_on"),
            F.max("landed_on").alias("last_landed_on"),
        )
    )
    key_line = col(keys[1]) if len(keys) > 1 else lit(None).cast("string")
    return (
        versions.groupBy(
            lit(entity).alias("entity"),
            col(keys[0]).alias("key_value"),
            key_line.alias("key_line"),
        )
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("version_count"),
            (F.count("*") > 1).alias("conflicting"),
            first,
            last,
        )
        .filter(col("row_count") > 1)
    )


def duplicate_key_audit(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report duplicate `BUSINESS_KEYS` values and whether their rows conflict or are exact duplicates."""
    return _union_all(
        _find_duplicate_keys(entity, df, BUSINESS_KEYS[entity])
        for entity, df in raw_tables.items()
    )


def _foreign_key_occurrences(
    entity: str, raw_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Emit each row's key value and source/target flags for every foreign key involving the entity."""
    is_valid, false_lit = col("_kept"), lit(False)

    def build_occurrence(fk: ForeignKey) -> Column:
        has_key = col(fk.key).isNotNull()
        is_source = fk.source == entity
        return struct(
            lit(fk.name).alias("check_name"),
            col(fk.key).alias("key_value"),
            (is_valid if is_source else false_lit).alias("points"),
            (false_lit if is_source else has_key).alias("in_bronze"),
            (false_lit if is_source else has_key & is_valid).alias("in_silver"),
        )

    occurrences = array(
        *(
            build_occurrence(fk)
            for fk in FOREIGN_KEYS
            if entity in (fk.source, fk.target)
        )
    )
    return (
        with_failures(raw_df, rules)
        .withColumn("_kept", passes_all(rules))
        .select(inline(occurrences))
    )


def orphan_audit(
    raw_tables: Mapping[str, DataFrame], rules: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Report orphaned `FOREIGN_KEYS` values in silver, whose rows are excluded from the marts.

    `rejected_upstream` means the referenced row landed but failed validation. All checks share one scan
    of each table and one aggregation, with no join.
    """
    return (
        _union_all(
            _foreign_key_occurrences(entity, df, rules[entity])
            for entity, df in raw_tables.items()
        )
        .groupBy("check_name", "key_value")
        .agg(
            count_if("points").alias("row_count"),
            F.max("in_bronze").alias("rejected_upstream"),
            F.max("in_silver").alias("resolved"),
        )
        .filter((col("row_count") > 0) & ~col("resolved"))
        .drop("resolved")
    )


def mart_reconciliation(
    orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Reconcile monthly revenue across the sales, product and customer marts.

    The product mart drops order lines with unknown products and fans out lines whose product has duplicate
    dimension rows; the customer mart does the same for customer accounts.
    """
    dimensions = {"product": products, "customer": customers}

    def join_keys(mart: str) -> list[Column]:
        return [lit(mart).alias("mart"), col(f"{mart}_id").alias("key")]

    def sum_revenue(mart: str, weight: Column) -> Column:
        weighted = when(col("mart") == mart, col("revenue") * weight)
        return round_money(coalesce(F.sum(weighted), lit(0)))

    lines = order_lines(
        with_purchase_date(orders),
        items,
        by_order=["month", "customer_id"],
        by_item=["product_id"],
    )
    sales = (
        lines.select(
            "month",
            "revenue",
            inline(array(*(struct(*join_keys(mart)) for mart in dimensions))),
        )
        .groupBy("month", "mart", "key")
        .agg(F.sum("revenue").alias("revenue"))
    )
    key_counts = (
        _union_all(df.select(*join_keys(mart)) for mart, df in dimensions.items())
        .groupBy("mart", "key")
        .count()
    )
    match_count = coalesce("count", lit(0))
    metrics = [sum_revenue("product", lit(1)).alias("sales_revenue")]
    for mart in dimensions:
        metrics += [
            sum_revenue(mart, match_count).alias(f"{mart}_revenue"),
            sum_revenue(mart, (match_count == 0).cast("int")).alias(f"lost_to_{mart}s"),
            sum_revenue(mart, greatest(match_count - 1, lit(0))).alias(
                f"added_by_{mart}s"
            ),
        ]
    order_month = month_label(col("month")).alias("order_month")
    return (
        sales.join(key_counts, ["mart", "key"], "left")
        .groupBy(order_month)
        .agg(*metrics)
    )


def _find_outlier_prices(items: DataFrame, factor: int, min_rows: int) -> DataFrame:
    """Return the distinct outlier (`product_id`, `amount`) pairs, with `median_price` and `direction`."""
    amount = col("amount")
    cum_count = col("upto")
    total = col("upto_total")
    histogram = items.filter(amount.isNotNull()).groupBy("product_id", amount).count()
    cum_histogram = with_running_totals(
        histogram, {"upto": col("count")}, [amount], ["product_id"]
    )
    lower = F.min(when(cum_count * 2 >= total, amount))
    upper = F.min(when(cum_count * 2 > total, amount))
    # Use twice the median so that the arithmetic stays exact for even row counts.
    medians = (
        cum_histogram.filter(total >= min_rows)
        .groupBy("product_id")
        .agg((lower + upper).alias("twice_median"))
    )
    twice_median = col("twice_median")
    direction = when(amount * 2 > twice_median * factor, "high").when(
        amount * 2 * factor < twice_median, "low"
    )
    median_price = (twice_median.cast("double") / 2).alias("median_price")
    classified = skew_join(cum_histogram, medians, "product_id").withColumn(
        "direction", direction
    )
    return classified.dropna(subset="direction").select(
        "product_id", amount, median_price, "direction"
    )


def price_outliers(items: DataFrame, factor: int = 5, min_rows: int = 5) -> DataFrame:
    """Return items priced above `factor` times their product's exact median, or below 1 / `factor` of it.

    Such prices pass silver validation, but are usually amounts entered in cents, or placeholders. Outliers are
    found among distinct prices and materialized, so Spark knows how few there are and can avoid shuffling the items.
    """
    priced_items = items.withColumn("amount", exact(col("price")))
    outliers = materialize(_find_outlier_prices(priced_items, factor, min_rows))
    return skew_join(priced_items, outliers, ["product_id", "amount"]).select(
        "order_id",
        "order_item_id",
        "product_id",
        number(col("price")).alias("price"),
        "median_price",
        "direction",
    )
