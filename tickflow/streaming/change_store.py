"""A change log compacted into the cell versions still held, in a folder that later compactions go on from."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import changes
from tickflow.streaming.sinks import finished_versions, version_folder


class CompactedLog:
    """Tables below ``path``, one version for each compaction, numbered by the highest ``seq`` that it covers.

    ``cells`` has all cell versions held after that change, ``invalid`` the changes that were left out.
    """

    def __init__(self, path: str):
        self.cells, self.invalid = os.path.join(path, "cells"), os.path.join(path, "invalid")

    def covers(self, spark: SparkSession) -> int | None:
        """The highest ``seq`` that has been compacted; None before the first compaction."""
        return max(finished_versions(spark, self.cells), default=None)

    def read(self, spark: SparkSession) -> DataFrame:
        """The versions still held: ``row_key, family, qualifier, version, value, is_current``."""
        return spark.read.parquet(version_folder(self.cells, self.covers(spark)))

    def compact(self, log: DataFrame) -> DataFrame:
        """Take in the changes of ``log`` beyond those covered, and return the versions still held.

        Changes have to be complete up to the highest ``seq`` in the log: one that is
        delivered after a later change was compacted is not applied any more.
        """
        spark, covered = log.sparkSession, self.covers(log.sparkSession)
        if covered is not None:
            log = log.where(F.col("seq") > covered)
        newest = log.agg(F.max("seq")).first()[0]
        if newest is not None:
            changes.invalid_changes(log).write.mode("overwrite").parquet(version_folder(self.invalid, newest))
            held = changes.held_versions(log, None if covered is None else self.read(spark))
            held.write.mode("overwrite").parquet(version_folder(self.cells, newest))
        return self.read(spark)
