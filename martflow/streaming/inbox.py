"""Feed a stream in bounded batches, in row arrival order.

Limiting files per trigger is not enough: backfill files span multiple days, and separate feeds would advance at
different rates. Instead, pending rows in all feeds are counted by day and split at the same day boundaries. Slices are
staged one at a time in a checkpoint subfolder that the stream reads, and each is deleted once its batch is committed.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, unix_date, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martflow.config import SilverEntity
from martflow.functions.names import column
from martflow.sources import storage
from martflow.sources.following import CheckpointProgress
from martflow.sources.landing import landed_on, with_landed_on
from martflow.sources.loads import METADATA_COLUMNS, LOAD, LoadTable
from martflow.sources.tables import (
    TableConflictError,
    process_available,
    file_stream,
    has_progress,
    bind_checkpoint,
    scan_table,
)

_ORIGIN, _DAY = "_origin", "_day"
_READS_BEFORE_SORTING = 2


@dataclass(frozen=True)
class Feed:
    """A source table whose rows arrive in order of `landed_on` or ingestion timestamp.

    This can be a bronze, silver or other append-only table. For a bronze table, `rules` optionally specifies the
    silver entity used to validate its rows. A batch reads at most `batch_rows` rows, unless a single day exceeds that.
    """

    spark: SparkSession
    table: str
    rules: SilverEntity | None = None
    batch_rows: int = 200_000_000


def _origin_filter(origins: Sequence[int]) -> Column:
    return expr(
        f"{_ORIGIN} IN ({', '.join(map(str, origins))})" if origins else "false"
    )


class _FeedSource:
    """A feed reader that tags each row with its arrival day and origin (a load number or file path hash)."""

    def __init__(self, feed: Feed):
        self._loads = LoadTable.find(feed.spark, feed.table)
        self.identity = self._loads.identity if self._loads else None
        if not self._loads:
            self._files = scan_table(feed.spark, feed.table).withColumn(
                _ORIGIN, xxhash64("_metadata.file_path")
            )

    def rows(self, origins: Sequence[int], others: bool = False) -> DataFrame:
        """Return the rows from `origins` or, if `others` is set, all rows that arrived after them."""
        if not self._loads:
            df = self._files.filter(
                ~_origin_filter(origins) if others else _origin_filter(origins)
            )
        else:
            first_load = min(origins, default=1)
            last_load = max(origins, default=0)
            df = (
                self._loads.rows(last_load)
                if others
                else self._loads.rows(first_load - 1, last_load)
            )
            df = df.withColumn(_ORIGIN, col(LOAD))
        return df.withColumn(_DAY, coalesce(unix_date(landed_on(df)), lit(0)))

    def taken(self, origins: Sequence[int]) -> list[int]:
        """Return the origins to checkpoint as read: the highest load number, or all file path hashes."""
        return sorted(set(origins))[-1 if self._loads else 0 :]


def _census(unread_df: DataFrame) -> tuple[list[Row], list[Row]]:
    """Compute each feed's row count per day and its `first` and `last` day per origin in a single scan."""
    counts_df = (
        unread_df.groupBy("feed", "origin", "day").count().withColumn("on", col("day"))
    )
    grouped = counts_df.groupingSets(
        [("feed", "day"), ("feed", "origin")], "feed", "day", "origin"
    )
    stats = grouped.agg(
        F.sum("count").alias("rows"),
        F.min("on").alias("first"),
        F.max("on").alias("last"),
    ).collect()
    return [row for row in stats if row.origin is None], [
        row for row in stats if row.day is None
    ]


def _plan_slices(
    daily_counts: Sequence[Row], origin_ranges: Sequence[Row], row_limits: Sequence[int]
) -> Iterator[dict]:
    """Yield day ranges sized to every feed's row limit, each with the overlapping origins per feed."""

    def build_slice(first_day: int, last_day: int) -> dict:
        overlapping = [
            row
            for row in origin_ranges
            if row.first <= last_day and row.last >= first_day
        ]
        origins_by_feed = [
            [row.origin for row in overlapping if row.feed == feed]
            for feed in range(len(row_limits))
        ]
        return {"days": [first_day, last_day], "origins": origins_by_feed}

    slice_days, slice_counts = [], Counter()
    for day, group in itertools.groupby(
        sorted(daily_counts, key=lambda row: row.day), key=lambda row: row.day
    ):
        counts_by_feed = {row.feed: row.rows for row in group}
        if slice_days and any(
            slice_counts[feed] + count > row_limits[feed]
            for feed, count in counts_by_feed.items()
        ):
            yield build_slice(slice_days[0], slice_days[-1])
            slice_days, slice_counts = [], Counter()
        slice_days.append(day)
        slice_counts.update(counts_by_feed)
    if slice_days:
        yield build_slice(slice_days[0], slice_days[-1])


class FeedBacklog:
    """The pending rows in a set of feeds for the stream that updates `tables` using `checkpoint`.

    `reduce_slice` can optionally reduce each slice before the stream reads it.
    """

    def __init__(
        self,
        feeds: Sequence[Feed],
        checkpoint: str,
        tables: Sequence[str],
        reduce_slice: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = feeds[0].spark
        self._feeds = feeds
        self._checkpoint = checkpoint
        self._reduce = reduce_slice
        bind_checkpoint(self._spark, checkpoint, *tables)
        self._sources, self._progress = list(
            map(_FeedSource, feeds)
        ), CheckpointProgress(self._spark, checkpoint, "slices")
        self._queue_new_rows()

    def _queue_new_rows(self) -> None:
        progress = self._progress
        source_ids = [source.identity for source in self._sources]
        if (progress or has_progress(self._spark, self._checkpoint)) and progress.get(
            "sources"
        ) != source_ids:
            raise TableConflictError(
                f"Checkpoint {self._checkpoint} began with other feeds than these. Rebuild the table."
            )
        seen_origins = progress.get("taken", [[] for _ in self._feeds])
        unread_dfs = (
            source.rows(origins, others=True)
            .select(lit(feed), _ORIGIN, _DAY)
            .toDF("feed", "origin", "day")
            for feed, (source, origins) in enumerate(zip(self._sources, seen_origins))
        )
        daily_counts, origin_ranges = _census(reduce(DataFrame.union, unread_dfs))
        for row in origin_ranges:
            seen_origins[row.feed].append(row.origin)
        queue = [
            *progress.get("queue", []),
            *_plan_slices(
                daily_counts, origin_ranges, [feed.batch_rows for feed in self._feeds]
            ),
        ]
        if not queue and not progress:
            # Queue an initial batch even when there are no rows, so that the tables are created.
            queue = [{"days": [0, 0], "origins": seen_origins}]
        progress.save(
            sources=source_ids,
            taken=list(map(_FeedSource.taken, self._sources, seen_origins)),
            queue=queue,
        )

    def _prepared(self, feed: int, df: DataFrame) -> DataFrame:
        df = df.drop(*METADATA_COLUMNS, _ORIGIN, _DAY)
        rules = self._feeds[feed].rules
        return self._reduce(with_landed_on(rules.validate(df) if rules else df))

    def _queued_origins(self, feed: int) -> Counter:
        return Counter(
            origin
            for queued_slice in self._progress["queue"]
            for origin in queued_slice["origins"][feed]
        )

    def _reader(self, feed: int) -> Callable[[Sequence[int]], DataFrame]:
        """Return a function that reads rows by origin.

        If many slices would rescan the same files, the backlog is first sorted by day and materialized.
        """
        source = self._sources[feed]
        read_counts = self._queued_origins(feed)
        if read_counts.total() <= _READS_BEFORE_SORTING * len(read_counts):
            return source.rows
        df = source.rows(list(read_counts))
        sorted_df = df.repartitionByRange(
            _DAY, xxhash64(*map(column, df.columns))
        ).sortWithinPartitions(_DAY)
        materialized_df = storage.materialize(sorted_df)
        return lambda origins: materialized_df.filter(_origin_filter(origins))

    def waiting(self, feed: int = 0) -> DataFrame:
        """Return the rows from a feed's files or loads that have pending batches. No other files are opened."""
        return self._prepared(
            feed, self._sources[feed].rows(list(self._queued_origins(feed)))
        )

    def stream(self, feed: int = 0) -> DataFrame:
        """Return a feed as a streaming DataFrame to pass to `drain`."""
        folder = f"{self._checkpoint}/inbox/{feed}"
        storage.make_folder(self._spark, folder)
        return (
            file_stream(self._spark)
            .schema(self.waiting(feed).schema)
            .parquet(folder, recursiveFileLookup=True)
        )

    def drain(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
        settings: Mapping[str, object] | None = None,
    ) -> None:
        """Run all pending rows through `stream` and `handler(batch_df, batch_id)`. The handler must be idempotent."""
        spark, progress = self._spark, self._progress

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with storage.scratch_scope(spark):
                handler(batch_df, batch_id)

        def start_query(writer: DataStreamWriter) -> StreamingQuery:
            return writer.foreachBatch(process_batch).start(outputMode=output_mode)

        with storage.scratch_scope(spark):
            readers = [self._reader(feed) for feed in range(len(self._feeds))]
            for slice_id, queued_slice in enumerate(
                progress["queue"], start=progress.get("finished", 0)
            ):
                with ExitStack() as stack:
                    for feed, (read, origins) in enumerate(
                        zip(readers, queued_slice["origins"])
                    ):
                        slice_df = self._prepared(
                            feed,
                            read(origins).filter(
                                col(_DAY).between(*queued_slice["days"])
                            ),
                        )
                        stack.enter_context(
                            storage.hand_over(
                                slice_df, f"{self._checkpoint}/inbox/{feed}", slice_id
                            )
                        )
                    process_available(stream, self._checkpoint, start_query, settings)
                    progress.save(finished=slice_id + 1, queue=progress["queue"][1:])
