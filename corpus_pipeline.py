"""From crawled documents to a training mix, in five stages.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame. ``docs`` is
what the stage before kept; ``folder`` holds the tables ``labels`` and
``benchmark``. All stages but the last return the columns of ``docs``.

Null texts pass every filter and give nothing to the mix. Columns beyond those
of ``documents`` are carried along. Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.decontamination import without_benchmark_leaks
from tickflow.llm.line_runs import remove_repeated_passages
from tickflow.llm.mixing import mixed_documents
from tickflow.llm.near_duplicates import without_near_duplicates
from tickflow.llm.tables import read_table, stored
from tickflow.llm.toxicity import without_toxic_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return without_toxic_documents(docs, read_table(spark, folder, "labels"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more out of all documents but the first that has them."""
    cut = remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return without_benchmark_leaks(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents until each source has its target weight, dealt at random to output shards."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents, each reading what the one before has written."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
