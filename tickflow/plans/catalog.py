"""Locating and reading the stored tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators.enrich import Dimensions
from tickflow.sources.changelog import read_cell_mutations
from tickflow.sources.feed import distinct_messages, read_feed
from tickflow.sources.lookup import read_lookup_hash, read_lookup_updates


class Catalog:
    """The tables ``ticket_feed``, ``lookup_hash``, ``lookup_updates`` and ``cell_mutations``
    stored as Parquet under one folder (``<folder>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.path("ticket_feed"))

    def messages(self) -> DataFrame:
        """Distinct messages of the feed (redeliveries collapsed)."""
        return distinct_messages(self.feed())

    def lookup_hash(self) -> DataFrame:
        return read_lookup_hash(self.spark, self.path("lookup_hash"))

    def lookup_updates(self) -> DataFrame:
        return read_lookup_updates(self.spark, self.path("lookup_updates"))

    def cell_mutations(self) -> DataFrame:
        return read_cell_mutations(self.spark, self.path("cell_mutations"))

    def dimensions(self) -> Dimensions:
        return Dimensions.from_hash(self.lookup_hash())

    def live_dimensions(self) -> Dimensions:
        return Dimensions.from_hash_with_edits(self.lookup_hash(), self.lookup_updates())
