"""The ticket feed: broker messages with their position, key, arrival time and text.

A message is identified by ``(topic_partition, msg_offset)``. After a consumer
restart the broker may deliver a message again with the same position and
content; those redeliveries are collapsed to one row. A resend of a ticket
under a new offset is a different message and is kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.schemas import FEED_SCHEMA


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The stored feed as a batch DataFrame with the declared schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files with the declared schema.

    The file source records the files it has consumed in the query's
    checkpoint, so a restarted query resumes after them.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def stream_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single
    local file as a glob matching exactly that file."""
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return os.path.join(folder, "{" + name + "}")
    return path


def read_kafka_feed(spark: SparkSession, bootstrap_servers: str, topic: str,
                    starting_offsets: str = "earliest") -> DataFrame:
    """The feed straight from a Kafka topic, in the feed's columns.

    Needs the Kafka connector on the classpath. The query checkpoint stores
    the consumed offsets, so a restart resumes after the last committed batch.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per message position.

    Redeliveries of a position are identical copies, so ``distinct`` removes
    them exactly; it is a plain hash aggregate whose partial step drops copies
    within each input partition before the shuffle, so redelivery bursts do
    not travel over the network.
    """
    return feed.distinct()
