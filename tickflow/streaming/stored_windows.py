"""Windows over a stream of messages, worked out from the stream's stored sale lines.

Every micro-batch stores its lines by their place in the feed, and then works out
anew the windows that it touched. Redelivered messages, replayed batches and restarts
therefore change nothing, and no state store has to remember every message.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.timefmt import MICROS, bucket_start
from tickflow.operators import enrich, kpis
from tickflow.schemas import LINE_KEY
from tickflow.sources.feed import distinct_messages
from tickflow.streaming.sinks import KeyedTable


class StoredWindows:
    """The tables of one stream below ``root``: its lines, how far it has come, and the ``windows`` keyed by ``row_keys``.

    ``compute`` turns lines into rows, each from the lines of one window of ``size_seconds``
    on ``time_col``; ``columns`` are those it reads beside a line's key. With
    ``lateness_seconds``, a window closes once an earlier batch has brought a line that
    much later than its end. Lines of closed windows are dropped. With ``once``,
    windows are written when they close, and not before.
    """

    def __init__(self, root: str, compute: Callable[[DataFrame], DataFrame], row_keys: list[str], columns: list[str], size_seconds: int,
                 time_col: str = "sale_ts", lateness_seconds: int | None = None, once: bool = False):
        self.compute, self.size, self.time_col, self.lateness, self.once = compute, size_seconds, time_col, lateness_seconds, once
        self.columns = [c for c in dict.fromkeys([time_col, *columns]) if c not in LINE_KEY]
        self.lines = KeyedTable(os.path.join(root, "lines"), [*LINE_KEY, "hour"], distinct_keys=True)
        self.progress = KeyedTable(os.path.join(root, "progress"), ["time_col"], distinct_keys=True)
        self.windows = KeyedTable(os.path.join(root, "windows"), row_keys, distinct_keys=True)

    def _end(self) -> Column:
        """The end of a line's window, in microseconds."""
        return F.unix_micros(bucket_start(F.col(self.time_col), self.size)) + F.lit(self.size * MICROS)

    def _stored(self, spark: SparkSession, inside: Column) -> DataFrame:
        return self.compute(self.lines.read(spark, where=inside, columns=self.columns))

    def _ending(self, after: int | None, until: int | None) -> Column:
        """Lines of windows that end later than ``after`` and not later than ``until``."""
        hour, inside = F.col("hour"), F.lit(True)
        if after is not None:
            inside = inside & (hour >= (after - self.size * MICROS) // (kpis.HOUR * MICROS)) & (self._end() > after)
        if until is not None:
            inside = inside & (hour <= until // (kpis.HOUR * MICROS)) & (self._end() <= until)
        return inside

    def write_batch(self, messages: DataFrame, dims: enrich.Dimensions, batch_id: int) -> None:
        """Store the lines of one micro-batch, and the windows that it touches or closes."""
        spark = messages.sparkSession
        closed = self.progress.batch(spark, batch_id - 1).first()["closed"] if batch_id else None
        lines = enrich.enrich_sale_lines(distinct_messages(messages), dims)
        if closed is not None:
            lines = lines.where(self._end() > closed)
        hour = F.floor(F.unix_micros(self.time_col) / F.lit(kpis.HOUR * MICROS)).cast("long")
        self.lines.write_batch(lines.select(*LINE_KEY, *self.columns, hour.alias("hour")), batch_id)
        new = self.lines.batch(spark, batch_id)
        before = closed
        if self.lateness is not None:
            latest = new.agg(F.max(F.unix_micros(self.time_col))).first()[0]
            closed = max((t for t in (closed, latest and latest - self.lateness * MICROS) if t is not None), default=None)
        if not self.once:
            # At most one row for every hour of the calendar.
            touched = [row[0] for row in new.select("hour").distinct().collect()]
            self.windows.write_batch(self._stored(spark, F.col("hour").isin(touched)), batch_id)
        elif closed != before:
            self.windows.write_batch(self._stored(spark, self._ending(before, closed)), batch_id)
        mark = spark.range(1).select(F.lit(self.time_col).alias("time_col"), F.lit(closed).cast("long").alias("closed"))
        self.progress.write_batch(mark, batch_id)

    def still_open(self, spark: SparkSession) -> DataFrame:
        """The rows of windows that have not closed, as they stand, such as at the end of a replay."""
        return self._stored(spark, self._ending(self.progress.read(spark).first()["closed"], None))


def start_stored_windows(feed: DataFrame, load_dimensions: Callable[[], enrich.Dimensions], out: StoredWindows, checkpoint: str,
                         trigger: dict | None = None):
    """Start the stream that keeps ``out``; a restart goes on after the last committed batch."""
    return (feed.writeStream.foreachBatch(lambda batch, batch_id: out.write_batch(batch, load_dimensions(), batch_id))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
