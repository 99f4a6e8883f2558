"""Compute exact product co-occurrence counts without enumerating the pairs in very large baskets.

Narrow baskets have a bounded size, so their pairs are counted directly. A wide basket, such as an order id that
a faulty export assigned to a third of all lines, would generate too many pairs. Products that appear in exactly the
same wide baskets are equivalent with respect to those baskets, so they are grouped into a profile, and co-occurrences
are counted between profiles instead. A single wide basket then reduces to one profile and one count.

When wide baskets overlap only slightly, partners are joined to each profile in blocks and counted within its
partition, which emits only a total or the top N. When they overlap heavily, nearly every product has its own profile,
making that approach quadratic in basket size. Profiles are then compared as bitsets, whose bounds prune most partners.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from martflow.operators.basket_bitsets import MAX_BASKETS, BasketBitsets, word_count
from martflow.operators.joins import skew_join
from martflow.operators.ranking import top_n_per_group
from martflow.session import shuffle_partitions
from martflow.sources.storage import materialize

_PARTNER_COLUMN_NAMES = {"product_id": "partner_id", "profile": "partner_profile"}
_BLOCK = 1000
_PAIRS_PER_TASK = 8_000_000

# Cost model parameters, which affect the plan but never the result: the number of profile co-occurrences up to which
# they are always counted directly, and the assumed cost of counting one, measured in bitset word comparisons.
_FEW_MEETINGS, _WORDS_PER_MEETING = 10_000_000, 16


class Baskets:
    """Distinct (`order_id`, `product_id`) rows, materialized once for reuse across multiple passes."""

    def __init__(self, members: DataFrame, wide_threshold: int = 1000):
        self.members = materialize(members)
        self._sizes = self.members.groupBy("order_id").agg(F.count("*").alias("size"))
        self._is_wide = col("size") > wide_threshold

    @cached_property
    def _census(self):
        return self._sizes.agg(
            F.count("*").alias("baskets"), count_if(self._is_wide).alias("wide")
        ).first()

    @property
    def count(self) -> int:
        """The number of baskets."""
        return self._census.baskets

    def product_counts(self) -> DataFrame:
        """Count the `baskets` that contain each product."""
        return self.members.groupBy("product_id").agg(F.count("*").alias("baskets"))

    @cached_property
    def _wide_orders(self) -> DataFrame:
        return materialize(self._sizes.filter(self._is_wide).select("order_id"))

    @cached_property
    def _wide_members(self) -> DataFrame:
        return materialize(
            skew_join(self.members, self._wide_orders, "order_id", "left_semi")
        )

    def _narrow_pairs(self) -> DataFrame:
        """Count each product pair's co-occurrences in narrow baskets as `together`, emitting both directions."""
        narrow_members = self.members
        if self._census.wide:
            narrow_members = skew_join(
                narrow_members, self._wide_orders, "order_id", "left_anti"
            )
        product = col("product_id")
        partner = col("partner_id")
        reversed_pair = struct(partner.alias("product_id"), product.alias("partner_id"))
        return (
            narrow_members.groupBy("order_id")
            .agg(sort_array(collect_list(product)).alias("products"))
            .select("products", posexplode("products").alias("place", "product_id"))
            .select(
                product,
                explode(F.slice("products", 1, col("place"))).alias("partner_id"),
            )
            .groupBy(product, partner)
            .agg(F.count("*").alias("together"))
            .select(inline(array(struct(product, partner), reversed_pair)), "together")
        )

    @cached_property
    def _stored_pairs(self) -> DataFrame:
        return materialize(self._narrow_pairs())

    @cached_property
    def _profiles(self) -> DataFrame:
        """The `profile` of each product in a wide basket: a 128-bit fingerprint of the wide baskets containing it."""
        hashes = (
            bit_xor(xxhash64(lit(half), "order_id")).alias(half)
            for half in ("high", "low")
        )
        aggregates = struct(*hashes).alias("profile"), F.count("*").alias("held")
        return materialize(self._wide_members.groupBy("product_id").agg(*aggregates))

    @cached_property
    def _profile_baskets(self) -> DataFrame:
        """Distinct (profile, wide basket) pairs, with the profile's wide basket count in `held`."""
        baskets = skew_join(self._wide_members, self._profiles, "product_id").select(
            "order_id", "profile", "held"
        )
        return materialize(baskets.distinct())

    @cached_property
    def _bitsets(self) -> BasketBitsets | None:
        """The profile bitsets, or None unless even an all-pairs comparison is cheaper than counting co-occurrences."""
        if not 1 < self._census.wide <= MAX_BASKETS:
            return None
        cooccurrences = (
            self._profile_baskets.groupBy("order_id")
            .count()
            .agg(F.sum(F.pow("count", 2)))
            .first()[0]
        )
        if cooccurrences <= _FEW_MEETINGS:
            return None
        word_comparisons = self._profiles.select(
            "profile"
        ).distinct().count() ** 2 * word_count(self._census.wide)
        if word_comparisons > _WORDS_PER_MEETING * cooccurrences:
            return None
        return BasketBitsets(self._profile_baskets, self._census.wide)

    def _overlaps(
        self, partners: DataFrame, keys: list[str], min_shared: int = 1
    ) -> DataFrame:
        """Count the wide baskets `shared` per profile and partner `keys`, keeping counts of at least `min_shared`.

        `partners` has rows for each `partner_profile`. Each basket's partners are packed into a few large block rows,
        which are joined to the profiles and exploded only within each profile's partition.
        """
        eligible = self._profile_baskets.filter(col("held") >= min_shared).drop("held")
        candidates = skew_join(
            eligible.withColumnsRenamed(_PARTNER_COLUMN_NAMES),
            partners,
            "partner_profile",
        )
        block_counts = candidates.groupBy("order_id").agg(
            ceil(F.count("*") / _BLOCK).alias("blocks")
        )
        blocks = (
            skew_join(candidates, block_counts, "order_id")
            .groupBy("order_id", pmod(xxhash64(*keys), "blocks"))
            .agg(collect_list(struct(*keys)).alias("block"))
        )
        num_partitions = shuffle_partitions(eligible.sparkSession)
        df = skew_join(
            eligible.repartition(num_partitions, "profile"), blocks, "order_id"
        ).repartition(num_partitions, "profile")
        overlaps = (
            df.select("profile", inline("block"))
            .groupBy("profile", *keys)
            .agg(F.count("*").alias("shared"))
        )
        return overlaps.filter(col("shared") >= min_shared)

    def _with_shared(self, pairs: DataFrame) -> DataFrame:
        """Add the number of wide baskets `shared` by each pair of products."""
        keys = ["product_id", "partner_id"]
        partner_baskets = self._wide_members.withColumnsRenamed(_PARTNER_COLUMN_NAMES)
        product_baskets = skew_join(
            pairs.select(*keys), self._wide_members, "product_id"
        )
        shared = skew_join(product_baskets, partner_baskets, ["partner_id", "order_id"])
        return pairs.join(
            shared.groupBy(*keys).agg(F.count("*").alias("shared")), keys, "left"
        ).fillna({"shared": 0})

    def _wide_candidates(self, n: int, min_together: int) -> DataFrame:
        """Return the pairs that could rank in a product's top `n` based on wide baskets alone.

        All products in a profile rank their partners identically, so one list per profile is enough. The list has
        one extra entry because it may include the product itself.
        """
        top_products = top_n_per_group(
            self._profiles, "profile", ["product_id"], n + 1
        ).select("product_id", "profile")
        if self._bitsets:
            candidates = self._bitsets.best_partners(
                top_products.toDF("partner_id", "profile"), n + 1, min_together
            )
        else:
            overlaps = self._overlaps(
                top_products.withColumnsRenamed(_PARTNER_COLUMN_NAMES),
                ["partner_id"],
                min_together,
            )
            candidates = top_n_per_group(
                overlaps, "profile", [desc("shared"), "partner_id"], n + 1
            )
        pairs = skew_join(self._profiles, candidates, "profile").select(
            "product_id", "partner_id"
        )
        return pairs.filter(col("product_id") != col("partner_id"))

    def _wide_reach(self) -> DataFrame:
        """Compute each profile's `reach`: the number of distinct products in its wide baskets, including its own."""
        profile_sizes = self._profiles.groupBy("profile").count()
        if self._bitsets:
            return self._bitsets.reach(profile_sizes)
        overlaps = self._overlaps(
            profile_sizes.withColumnsRenamed(_PARTNER_COLUMN_NAMES),
            ["partner_profile", "count"],
        )
        return overlaps.groupBy("profile").agg(F.sum("count").alias("reach"))

    def top_partners(self, n: int, min_together: int = 1) -> DataFrame:
        """Return each product's `n` most frequent partners with `together` and `partner_rank`, breaking ties by id."""
        pairs = self._narrow_pairs()
        if self._census.wide:
            candidates = pairs.unionByName(
                self._wide_candidates(n, min_together).withColumn("together", lit(0))
            )
            merged = candidates.groupBy("product_id", "partner_id").agg(
                F.sum("together").alias("together")
            )
            pairs = self._with_shared(materialize(merged)).withColumn(
                "together", col("together") + col("shared")
            )
        frequent = pairs.filter(col("together") >= min_together)
        ranked = top_n_per_group(
            frequent, "product_id", [desc("together"), "partner_id"], n
        )
        return ranked.select(
            "product_id", "partner_id", col("place").alias("partner_rank"), "together"
        )

    def partner_counts(self) -> DataFrame:
        """Count the distinct `partners` of each product that has at least one."""
        counts = self._stored_pairs.withColumn("partners", lit(1))
        if self._census.wide:
            wide = skew_join(self._profiles, self._wide_reach(), "profile").withColumn(
                "partners", col("reach") - 1
            )
            narrow_only = self._with_shared(counts).filter(col("shared") == 0)
            counts = narrow_only.select("product_id", "partners").union(
                wide.select("product_id", "partners")
            )
        return counts.groupBy("product_id").agg(F.sum("partners").alias("partners"))

    def partner_sums(self, values: DataFrame) -> DataFrame:
        """Compute each product's `partner_sum`: the sum of its partners' `value`, weighted by shared basket count.

        For each of its products, a wide basket contributes the basket total minus the product's own value.
        """
        pair_values = skew_join(
            self._stored_pairs,
            values.withColumnsRenamed(_PARTNER_COLUMN_NAMES),
            "partner_id",
        )
        return self._summed(pair_values, values)

    @contextmanager
    def repeated_partner_sums(self) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a reusable `partner_sums` that caches the partitioned pairs, so each join shuffles only the values.

        A partner has at most one pair per product, so even a best seller causes little partition skew.
        """
        parallelism = self.members.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, math.ceil(self._stored_pairs.count() / _PAIRS_PER_TASK)
        )
        pairs = self._stored_pairs.repartition(num_partitions, "partner_id").persist()

        def compute_sums(values: DataFrame) -> DataFrame:
            partitioned = values.withColumnsRenamed(_PARTNER_COLUMN_NAMES).repartition(
                num_partitions, "partner_id"
            )
            return self._summed(
                pairs.join(partitioned.hint("shuffle_hash"), "partner_id"), values
            )

        try:
            # Spark only uses a cached DataFrame's partitioning once the cache is populated.
            pairs.count()
            yield compute_sums
        finally:
            pairs.unpersist()

    def _summed(self, pair_values: DataFrame, values: DataFrame) -> DataFrame:
        value = col("value")
        terms = pair_values.select(
            "product_id", (col("together") * value).alias("part")
        )
        if self._census.wide:
            wide_values = skew_join(self._wide_members, values, "product_id")
            totals = wide_values.groupBy("order_id").agg(F.sum(value).alias("total"))
            terms = terms.union(
                skew_join(wide_values, totals, "order_id").select(
                    "product_id", col("total") - value
                )
            )
        return terms.groupBy("product_id").agg(F.sum("part").alias("partner_sum"))
