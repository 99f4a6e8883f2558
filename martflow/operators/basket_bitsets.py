"""Comparing the profiles of wide baskets that overlap heavily, as bitsets with one bit for each basket.

The baskets that two profiles share are then an AND and a bit count, so no pair is grouped or shuffled. Partners are
ordered by their number of baskets, most first, and cut into blocks. A block's summary bounds what any of its members
can share with a profile, which unpacks the block only if that could change its answer. The bounds are exact.
"""

from __future__ import annotations

import functools
import math
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from martflow.operators.joins import skew_join
from martflow.operators.ranking import top_n_per_group, with_running_totals
from martflow.session import shuffle_partitions
from martflow.sources.storage import materialize

# A bitset takes one column for every 64 baskets, and generated code handles only so many columns.
MAX_BASKETS = 1024

_WORD_BITS, _BLOCK = 64, 1024

# The search for the best partners starts with this many, and each further pass reaches this many times as far.
_FIRST_PASS, _GROWTH = 64, 16


def word_count(baskets: int) -> int:
    """How many longs a bitset of so many baskets takes."""
    return math.ceil(baskets / _WORD_BITS)


class BasketBitsets:
    """The bitset of each `profile`, from its rows with the `order_id` of each of the `held` baskets that it lies in.

    Together they name no more than `baskets` orders, which must not exceed `MOST_BASKETS`.
    """

    def __init__(self, profile_baskets: DataFrame, baskets: int):
        if baskets > MAX_BASKETS:
            raise ValueError(
                f"Bitsets hold at most {MAX_BASKETS} baskets, not {baskets}."
            )
        self._words = [f"word_{number}" for number in range(word_count(baskets))]
        numbers = profile_baskets.agg(
            sort_array(collect_set("order_id")).alias("orders")
        )
        numbers = numbers.select(posexplode("orders").alias("number", "order_id"))
        word = floor(col("number") / _WORD_BITS)
        bit = expr(f"shiftleft(1L, number % {_WORD_BITS})")
        words = (
            bit_or(when(word == at, bit).otherwise(0)).alias(name)
            for at, name in enumerate(self._words)
        )
        sets = (
            profile_baskets.join(broadcast(numbers), "order_id")
            .groupBy("profile", "held")
            .agg(*words)
        )
        self._sets = materialize(
            sets.withColumn("seeker", monotonically_increasing_id())
        )

    def _common(self, other: str) -> Column:
        """How many baskets a row's own bitset has in common with that in the struct `other`."""
        return functools.reduce(
            operator.add,
            (expr(f"bit_count({name} & {other}.{name})") for name in self._words),
        )

    def _ordered(self, partners: DataFrame, tie_break: str) -> DataFrame:
        """Rows with a `profile`, each with its bitset and its `position` from 1, those of most baskets first."""
        rows = skew_join(partners, self._sets.drop("seeker"), "profile")
        order = [desc("held"), col(tie_break)]
        return materialize(
            with_running_totals(rows, {"position": lit(1)}, order).drop(
                "profile", "position_total"
            )
        )

    def _blocks(self, partners: DataFrame, summary: Column) -> DataFrame:
        """The `members` of each `block`, the `most` and `fewest` baskets of one, and the bitset of `all` of theirs."""
        return materialize(
            partners.groupBy(floor((col("position") - 1) / _BLOCK).alias("block")).agg(
                collect_list(struct(*partners.drop("position", "held").columns)).alias(
                    "members"
                ),
                struct(*(bit_or(name).alias(name) for name in self._words)).alias(
                    "all"
                ),
                F.max("held").alias("most"),
                F.min("held").alias("fewest"),
                summary,
            )
        )

    def _visits(self, seekers: DataFrame, blocks: DataFrame) -> DataFrame:
        """Each seeker with the summary of each block, and the `bound` on what it shares with a member."""
        first, last = blocks.agg(F.min("block"), F.max("block")).first()
        spread = seekers.repartition(shuffle_partitions(seekers.sparkSession), "seeker")
        visits = spread.withColumn(
            "block", explode(sequence(lit(first).cast("long"), lit(last)))
        )
        visits = skew_join(visits, blocks.drop("members"), "block")
        return visits.withColumn("bound", F.least(self._common("all"), "most"))

    def _unpacked(self, visits: DataFrame, blocks: DataFrame) -> DataFrame:
        """Each visit with each `member` of its block, and the baskets `shared`. A block travels once to each task."""
        tasks = shuffle_partitions(blocks.sparkSession)
        lanes = math.ceil(4 * tasks / blocks.count())
        tile = ["block", "lane"]
        copies = blocks.select(
            "block", "members", explode(sequence(lit(0), lit(lanes - 1))).alias("lane")
        )
        visits = visits.withColumn(
            "lane", pmod(F.hash("seeker"), lit(lanes))
        ).repartition(tasks, *tile)
        met = visits.join(copies.repartition(tasks, *tile).hint("shuffle_hash"), tile)
        return met.withColumn("member", explode("members")).withColumn(
            "shared", self._common("member")
        )

    def best_partners(self, partners: DataFrame, count: int, least: int) -> DataFrame:
        """For each `profile`, the `count` partners with most baskets `shared`, `least` or more; ties go by id.

        `partners` has a `partner_id` and its `profile`. Each pass raises the bar that a further partner must clear.
        """
        least = max(least, 1)
        enough = col("held") >= least
        ordered = self._ordered(partners, "partner_id").filter(enough)
        seekers = self._sets.filter(enough)
        best = (
            seekers.join(partners, "profile")
            .select("seeker", "partner_id", lit(0).alias("shared"))
            .limit(0)
        )
        order = [desc("shared"), "partner_id"]
        total = ordered.count()
        done = 0
        reach = _FIRST_PASS

        def clears_bar(shared: str, partner: str) -> Column:
            is_above = col(shared) > coalesce("bar", lit(least - 1))
            return is_above | (
                (col(shared) == col("bar")) & (col(partner) < col("bar_id"))
            )

        while done < total:
            last = top_n_per_group(best, "seeker", order, count).filter(
                col("place") == count
            )
            bars = last.select(
                "seeker", col("partner_id").alias("bar_id"), col("shared").alias("bar")
            )
            band = ordered.filter(col("position").between(done + 1, reach))
            blocks = self._blocks(band, F.min("partner_id").alias("first_id"))
            visits = self._visits(seekers.join(bars, "seeker", "left"), blocks).filter(
                clears_bar("bound", "first_id")
            )
            better = self._unpacked(visits, blocks).filter(
                clears_bar("shared", "member.partner_id")
            )
            better = better.select("seeker", "member.partner_id", "shared")
            best = materialize(
                top_n_per_group(best.union(better), "seeker", order, count).drop(
                    "place"
                )
            )
            done, reach = reach, reach * _GROWTH
        return best.join(seekers, "seeker").select("profile", "partner_id", "shared")

    def reach(self, sizes: DataFrame) -> DataFrame:
        """Given a `count` for each `profile`, their sum as `reach` over the profiles with which it shares a basket.

        If a profile and a block's smallest member cannot both fit among the block's baskets, all members meet it.
        """
        blocks = self._blocks(
            self._ordered(sizes, "profile"), F.sum("count").alias("total")
        )
        room = functools.reduce(
            operator.add, (bit_count(col("all")[name]) for name in self._words)
        )
        visits = self._visits(self._sets, blocks).filter(col("bound") > 0)
        meets_all = self._common("all") + col("fewest") > room
        some = self._unpacked(visits.filter(~meets_all), blocks).filter(
            col("shared") > 0
        )
        met = (
            some.select("seeker", "member.count")
            .groupBy("seeker")
            .agg(F.sum("count").alias("total"))
        )
        sums = met.union(visits.filter(meets_all).select("seeker", "total")).groupBy(
            "seeker"
        )
        return (
            sums.agg(F.sum("total").alias("reach"))
            .join(self._sets, "seeker")
            .select("profile", "reach")
        )
