"""The change log of cell mutations against keyed wide-column tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.schemas import CELL_MUTATIONS_SCHEMA


def read_cell_mutations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CELL_MUTATIONS_SCHEMA).parquet(path)
