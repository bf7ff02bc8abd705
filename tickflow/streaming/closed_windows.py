"""Sliding windows on arrival time, each written once, after every partition of the feed has passed its end.

One partition may lag behind the others by hours after an outage. A watermark over
the whole feed would drop its messages; here the slowest partition decides which
windows are closed, so no line is ever late. A partition that stops sending holds
windows open until it sends again. Lines are stored by their place in the feed, so
redelivered messages and replayed batches change nothing, and no state is kept in memory.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.timefmt import MICROS
from tickflow.operators import enrich, kpis
from tickflow.schemas import LINE_KEY
from tickflow.sources.feed import distinct_messages
from tickflow.streaming.sinks import KeyedTable


def _hour(micros: Column) -> Column:
    return F.floor(micros / F.lit(kpis.HOUR * MICROS)).cast("long")


class ClosedWindows:
    """Hour-long windows over ``keys`` below ``root``; ``finish`` turns closed ones into rows, such as a ranking.

    ``partitions`` are the feed's partitions; no window closes before each has sent a message.
    """

    def __init__(self, root: str, keys: list[str], measures: list[kpis.Measure], finish: Callable[[DataFrame], DataFrame],
                 row_keys: list[str], partitions: set[int]):
        self.keys, self.measures, self.finish, self.partitions = keys, measures, finish, partitions
        self.lines = KeyedTable(os.path.join(root, "lines"), [*LINE_KEY, "hour"], partition_by=["hour"])
        self.progress = KeyedTable(os.path.join(root, "progress"), ["topic_partition"])
        self.closed = KeyedTable(os.path.join(root, "closed"), row_keys)

    def _passed(self, progress: DataFrame | None) -> int | None:
        """The time, in microseconds, that all partitions have reached."""
        reached = {} if progress is None else dict(progress.select("topic_partition", F.unix_micros("arrival_ts")).collect())
        return min(reached.values()) if reached and self.partitions <= reached.keys() else None

    def _windows(self, spark: SparkSession, after: int | None, until: int | None) -> DataFrame:
        """The finished rows of windows that end later than ``after`` and not later than ``until``."""
        arrival, end, inside, wanted = F.unix_micros("arrival_ts"), F.unix_micros("window_end"), F.lit(True), F.lit(True)
        if after is not None:
            first = F.lit(after - kpis.HOUR * MICROS)
            inside, wanted = (F.col("hour") >= _hour(first)) & (arrival >= first), end > after
        if until is not None:
            inside, wanted = inside & (F.col("hour") <= _hour(F.lit(until))) & (arrival < until), wanted & (end <= until)
        windows = kpis.sliding_kpi(self.lines.read(spark, where=inside), self.keys, self.measures, time_col="arrival_ts")
        return self.finish(windows.where(wanted))

    def write_batch(self, messages: DataFrame, dims: enrich.Dimensions, batch_id: int) -> None:
        """Store the lines of one micro-batch, and the windows that it closes."""
        spark = messages.sparkSession
        lines = enrich.enrich_sale_lines(distinct_messages(messages), dims)
        self.lines.write_batch(lines.select(*LINE_KEY, "arrival_ts", "sale_ts", "price", *self.keys, _hour(F.unix_micros("arrival_ts")).alias("hour")), batch_id)
        before = self.progress.batch(spark, batch_id - 1) if batch_id else None
        seen = messages.select("topic_partition", "arrival_ts")
        self.progress.write_batch((seen if before is None else seen.unionByName(before)).groupBy("topic_partition").agg(
            F.max("arrival_ts").alias("arrival_ts")), batch_id)
        after, until = self._passed(before), self._passed(self.progress.batch(spark, batch_id))
        if until is not None and until != after:
            self.closed.write_batch(self._windows(spark, after, until), batch_id)

    def still_open(self, spark: SparkSession) -> DataFrame:
        """The rows of all other windows as they stand, such as at the end of a replay."""
        return self._windows(spark, self._passed(self.progress.read(spark)), None)


def start_closed_windows(feed: DataFrame, load_dimensions: Callable[[], enrich.Dimensions], out: ClosedWindows, checkpoint: str,
                         trigger: dict | None = None):
    """Start the stream that keeps ``out``; a restart goes on after the last committed batch."""
    return (feed.writeStream.foreachBatch(lambda batch, batch_id: out.write_batch(batch, load_dimensions(), batch_id))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
