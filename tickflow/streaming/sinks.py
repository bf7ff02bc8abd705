"""Keyed tables on plain Parquet where the last write per key wins.

A table has a folder for each micro-batch and, now and then, a snapshot of the whole
table. A replayed batch overwrites its own folder, so retries
never duplicate anything. Readers open the latest snapshot and the batches since,
and keep, per key, the row with the highest order columns, or else the latest batch.
Folders without Spark's success mark are unfinished and are not read.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickflow.session import materialize

BATCH_COLUMN = "batch"
SNAPSHOT_EVERY = 50  # batches between two snapshots
_CORRECTIONS = 1000  # places for corrections after each batch
MOST_REWRITTEN = 2_000_000  # keys sent to all executors; with more of them, all rows are shuffled


def version_folder(path: str, number: int) -> str:
    return os.path.join(path, f"table_version={number:019d}")


def finished_versions(spark: SparkSession, path: str) -> list[int]:
    """The numbers of all version folders in ``path`` that carry Spark's success mark, rising."""
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    storage = new_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    if not storage.exists(new_path(path)):
        return []
    folders = [status.getPath() for status in storage.listStatus(new_path(path))]
    return sorted(int(folder.getName().removeprefix("table_version=")) for folder in folders
                  if folder.getName().startswith("table_version=") and storage.exists(new_path(folder, "_SUCCESS")))


class KeyedTable:
    """A table at ``path`` keyed by ``keys``; ``order`` ranks the rows of one key before their batch does.

    ``partition_by`` names columns that depend on the key alone, such as a day:
    reading with a condition on them opens only the files that can match.
    ``distinct_keys`` says that no batch holds a key twice; a table of one batch is
    then read as it is, without a shuffle to find the last write of each key.
    ``few_rewrites`` says that most keys are written once, as in a fact table: readers
    then sort and shuffle whole rows only for the other keys.
    """

    def __init__(self, path: str, keys: list[str], order: list[str] | None = None, partition_by: list[str] | None = None,
                 distinct_keys: bool = False, few_rewrites: bool = False):
        self.path = path
        self.batches, self.snapshots = os.path.join(path, "batches"), os.path.join(path, "snapshots")
        self.keys = list(keys)
        self.order = list(order or [])
        self.partition_by = list(partition_by or [])
        self.distinct_keys, self.few_rewrites = distinct_keys, few_rewrites

    def _write(self, rows: DataFrame, path: str, number: int) -> None:
        if self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.mode("overwrite").partitionBy(*self.partition_by).parquet(version_folder(path, number))

    def _load(self, spark: SparkSession, path: str, numbers: list[int]) -> DataFrame:
        folders = [version_folder(path, number) for number in numbers]
        return spark.read.option("basePath", path).parquet(*folders).drop("table_version")

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch; writing the same batch again replaces it."""
        spark, number = rows.sparkSession, batch_id * _CORRECTIONS
        self._write(rows.withColumn(BATCH_COLUMN, F.lit(number).cast("long")), self.batches, number)
        if number - max(finished_versions(spark, self.snapshots), default=-_CORRECTIONS) >= SNAPSHOT_EVERY * _CORRECTIONS:
            self.write_snapshot(spark)

    def correct(self, rows: DataFrame) -> None:
        """Upsert rows between two batches, without taking a number from the stream that writes the table."""
        number = max(finished_versions(rows.sparkSession, self.batches), default=-1) + 1
        self._write(rows.withColumn(BATCH_COLUMN, F.lit(number).cast("long")), self.batches, number)

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of one written batch."""
        return self._load(spark, self.batches, [batch_id * _CORRECTIONS]).drop(BATCH_COLUMN)

    def write_snapshot(self, spark: SparkSession) -> None:
        """Store the table as it stands, so that readers need only the batches from now on."""
        self._write(self._current(spark), self.snapshots, finished_versions(spark, self.batches)[-1])

    def foreach_batch(self, transform=None):
        """A ``foreachBatch`` function writing each batch (optionally transformed) into the table."""
        def write(batch: DataFrame, batch_id: int) -> None:
            self.write_batch(transform(batch) if transform else batch, batch_id)
        return write

    def _current(self, spark: SparkSession, where: Column | None = None, columns: list[str] | None = None) -> DataFrame | None:
        snapshot = finished_versions(spark, self.snapshots)[-1:]
        since = [n for n in finished_versions(spark, self.batches) if not snapshot or n > snapshot[0]]
        parts = [self._load(spark, path, numbers) for path, numbers in ((self.snapshots, snapshot), (self.batches, since)) if numbers]
        if not parts:
            return None
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        if where is not None:
            rows = rows.where(where)
        if columns is not None:
            rows = rows.select(*dict.fromkeys([*self.keys, *self.order, *columns, BATCH_COLUMN]))
        if len(snapshot) + len(since) == 1 and (snapshot or self.distinct_keys):
            return rows
        return self._last_of_few(rows) if self.few_rewrites else self._last_writes(rows)

    def _last_writes(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys]
        rank = F.struct(*self.order, BATCH_COLUMN)
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), rank).alias("_last"))
        return latest.select(*[F.col(c) if c in self.keys else F.col(f"_last.{c}").alias(c) for c in rows.columns])

    def _last_of_few(self, rows: DataFrame) -> DataFrame:
        """The last writes, found among the rows of keys written several times; all other rows stay where they are."""
        several = rows.groupBy(*self.keys).count().where("count > 1")
        several = materialize(several.select(*[F.col(c).alias(f"_several_{c}") for c in self.keys]))
        if several.count() > MOST_REWRITTEN:
            return self._last_writes(rows)
        same = [F.col(c).eqNullSafe(F.col(f"_several_{c}")) for c in self.keys]
        once, again = (rows.join(F.broadcast(several), same, how) for how in ("left_anti", "left_semi"))
        return once.unionByName(self._last_writes(again))

    def read(self, spark: SparkSession, empty_schema: StructType | str | None = None, where: Column | None = None,
             columns: list[str] | None = None) -> DataFrame:
        """The current table: one row per key, from the last write.

        ``where`` restricts it by key or partition columns, ``columns`` names the values
        to read beside the keys and order columns. A table no batch has
        written yet reads as empty with ``empty_schema``.
        """
        rows = self._current(spark, where, columns)
        if rows is not None:
            return rows.drop(BATCH_COLUMN)
        if empty_schema is None:
            raise ValueError(f"nothing has been written to the table at {self.path}")
        return spark.createDataFrame([], empty_schema)


def upsert_by_key(stream: DataFrame, table: KeyedTable, checkpoint: str, output_mode: str = "update",
                  trigger: dict | None = None, transform=None):
    """Start a streaming query writing ``stream`` into ``table`` (last write per key wins).

    The query checkpoint records progress, so a restarted query resumes after
    the last committed batch, and a batch that is re-run overwrites its own output.
    """
    return (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
            .foreachBatch(table.foreach_batch(transform)).trigger(**(trigger or {"availableNow": True})).start())
