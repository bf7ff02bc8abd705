"""The fact table and its quarantine, and moving items from one to the other once they can be used."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import enrich, recovery
from tickflow.schemas import LINE_KEY, SALE_LINE_COLUMNS
from tickflow.session import materialize
from tickflow.streaming.sinks import KeyedTable

_MESSAGE = ["topic_partition", "msg_offset"]


class RecoverableLines:
    """Tables below ``root``: sale lines, rejects, and the items recovered from the rejects.

    A reject that was taken out of the quarantine keeps a row without a reason.
    """

    def __init__(self, root: str):
        self.lines, self.quarantine, self.recovered = (
            KeyedTable(os.path.join(root, name), LINE_KEY) for name in ("lines", "quarantine", "recovered"))

    def rejects(self, spark: SparkSession) -> DataFrame:
        """What is in quarantine now: whole messages (without ``item_pos``) and single items."""
        return self.quarantine.read(spark).where("reason is not null")

    def recover(self, messages: DataFrame, live: enrich.Dimensions) -> DataFrame:
        """Try all rejects again under the edits since their arrival; returns all items ever recovered.

        Only what is still in quarantine is tried, so nothing is recovered twice. The
        quarantine is written last: a run that was cut short is made good by the next one.
        """
        spark = messages.sparkSession
        held = self.rejects(spark).select(*_MESSAGE, F.col("item_pos").alias("held_pos"))
        items = recovery.items_at_arrival(messages.join(held.select(*_MESSAGE).distinct(), _MESSAGE, "left_semi"), live)
        waiting = materialize(items.where("reason is not null").join(held, _MESSAGE).where("held_pos is null or held_pos = item_pos"))
        found = materialize(recovery.recovered_lines(waiting, live))
        if not found.isEmpty():
            self.lines.correct(found.select(*SALE_LINE_COLUMNS))
            self.recovered.correct(found)
            self.quarantine.correct(_changed_rejects(waiting, found))
        return self.recovered.read(spark, found.schema)


def _changed_rejects(waiting: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of the quarantine that change once the items in ``found`` are taken out.

    A refused message leaves with its first recovered item, and its other items get rows of their own.
    """
    nothing = F.lit(None).cast("string")
    opened = found.select(*_MESSAGE).distinct()
    tried = waiting.join(opened, _MESSAGE, "left_semi").join(found.select(*LINE_KEY, F.lit(True).alias("taken")), LINE_KEY, "left")
    messages = tried.where("held_pos is null").groupBy(*_MESSAGE).agg(F.min("arrival_ts").alias("arrival_ts"))
    return (tried.select(*LINE_KEY, "arrival_ts", F.when(F.col("taken").isNull(), F.col("reason")).alias("reason"), F.col("token").alias("payload"))
            .unionByName(messages.select(*_MESSAGE, F.lit(None).cast("int").alias("item_pos"), "arrival_ts",
                                         nothing.alias("reason"), nothing.alias("payload"))))
