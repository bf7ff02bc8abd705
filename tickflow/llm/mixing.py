"""Mixing of sources to target weights, with column expressions only.

Every source gets a target number of words. Its documents are dealt at random
into blocks, and a mix takes every block as often as the target holds the whole
source, then more blocks in random order until the target is reached; of the
block that crosses it, documents are taken while they fit.

A splitting tree deals the blocks to the output shards. Each node halves its
shards and draws how many blocks of each source go left from the multivariate
hypergeometric distribution, so the exact quotas of the root are kept at every
level. A shard then takes its quota from each source's permuted blocks, which no
other shard gets, and orders its documents at random.

All random choices are hashes of a seed, so reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """``source``, ``source_size``, ``source_docs`` and ``target`` (words to take) per source of ``(source, size)``.

    Sources in code point order, null last, weigh ``weights``, repeating. They
    share as many words as there are, but no source gets more than
    ``most_repeats`` times its size; what it can't take is shared by the others.

    With sources sorted by the level at which they are full, the water level is
    the highest that any split into full and other sources gives.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank - 1) % len(weights) + 1))
    full = F.col("source_size") * most_repeats
    by_level = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum(full).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / others
    sources = sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return sources.select("source", "source_size", "source_docs",
                          F.least(full.cast("double"), F.col("weight") * F.col("level")).alias("target"))


def _uniform(*key) -> Column:
    """A number in (0, 1) drawn by hashing the key."""
    return (F.pmod(F.xxhash64(*key), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def hypergeometric(u: Column, total: Column, good: Column, draws: Column) -> Column:
    """How many of ``draws`` items out of ``total``, ``good`` of them good, are good: the value at quantile ``u``.

    Sums the exact probabilities over twelve standard deviations around the mode;
    what lies beyond is below double precision.
    """
    mode = F.floor((draws + 1.0) * (good + 1.0) / (total + 2.0))
    spread = F.ceil(12 * F.sqrt(draws * 1.0 * good * (total - good) * (total - draws) / F.greatest(total, F.lit(1)) ** 3)) + 12
    low = F.greatest(F.lit(0), draws - (total - good), mode - spread).cast("long")
    high = F.least(good, draws, mode + spread).cast("long")
    start = F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("below"))

    def step(limit):
        def add(state, k):
            total_p = state["sum"] + state["p"]
            following = state["p"] * (good - k) * (draws - k) / ((k + 1.0) * (total - good - draws + k + 1))
            return F.struct(F.when(k < high, following).otherwise(0.0).alias("p"), total_p.alias("sum"),
                            (state["below"] + F.when(total_p < limit, 1).otherwise(0)).cast("long").alias("below"))
        return add

    values = F.sequence(low, high)
    mass = F.aggregate(values, start, step(F.lit(0.0)), lambda state: state["sum"])
    return low + F.aggregate(values, start, step(u * mass), lambda state: state["below"])


def _draw_left(seed: int, depth: int):
    """One source's draw for the left half of a node: it takes from the room and the blocks that are left."""
    def draw(state, q):
        left = hypergeometric(_uniform(F.lit(seed), F.lit(depth), F.col("node"), q["source_no"]),
                              state["total"], q["blocks"], state["room"]).cast("long")
        picked = F.array(F.struct(q["source_no"].alias("source_no"), left.alias("blocks")))
        return F.struct((state["total"] - q["blocks"]).alias("total"), (state["room"] - left).alias("room"),
                        F.concat(state["left"], picked).alias("left"))
    return draw


def shard_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal the blocks of ``quotas (source_no, blocks)`` to shards: ``source_no``, ``shard`` and ``blocks``.

    A level of the tree holds one row per node and source. Within a node the
    sources draw in turn from what the earlier ones left over.
    """
    nodes = (quotas.groupBy().agg(F.sort_array(F.collect_list(F.struct("source_no", F.col("blocks").cast("long").alias("blocks"))))
                                  .alias("quota")).withColumn("node", F.lit(0).cast("long")))
    for depth in range(int(math.log2(shards))):
        total = F.aggregate("quota", F.lit(0).cast("long"), lambda acc, q: acc + q["blocks"])
        nodes = nodes.withColumn("total", total).withColumn("odd", F.xxhash64(F.lit(seed), F.lit(depth), "node") % 2 != 0)
        room = F.floor((F.col("total") + F.col("odd").cast("int")) / 2).cast("long")
        empty = F.array().cast("array<struct<source_no:int,blocks:bigint>>")

        start = F.struct(F.col("total"), room.alias("room"), empty.alias("left"))
        nodes = stored(nodes.withColumn("left", F.aggregate("quota", start, _draw_left(seed, depth), lambda state: state["left"])), "mix-tree")
        right = F.zip_with("quota", "left", lambda q, l: F.struct(
            q["source_no"].alias("source_no"), (q["blocks"] - l["blocks"]).alias("blocks")))
        halves = F.array(F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("quota")),
                         F.struct((F.col("node") * 2 + 1).alias("node"), right.alias("quota")))
        nodes = nodes.select(F.explode(halves).alias("half")).select("half.*")
    return nodes.select(F.col("node").alias("shard"), F.explode("quota").alias("q")).select("q.*", "shard")


def _picked_docs(seed: int, orders: int = 16) -> Column:
    """Keys of those ``docs`` that best fill ``room``: each of some random orders takes documents while they fit."""
    def fill(order):
        turns = F.array_sort(F.transform("docs", lambda doc: F.struct(
            F.xxhash64(F.lit(seed), order, doc["mix_key"]).alias("turn"), doc["mix_key"], doc["size"])))
        start = F.struct(F.col("room").alias("gap"), F.array().cast("array<bigint>").alias("keys"))
        return F.aggregate(turns, start, lambda state, doc: F.when(doc["size"] <= state["gap"], F.struct(
            (state["gap"] - doc["size"]).alias("gap"), F.concat(state["keys"], F.array(doc["mix_key"])).alias("keys")))
            .otherwise(state))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.lit(orders)), fill))["keys"]


def mixing_plan(sized: DataFrame, shards: int = 64, block_docs: int = 1000, seed: int = 7) -> DataFrame:
    """Decide how often each row of ``sized (doc_id, source, size, ...)`` goes into the mix, and into which shards.

    Returns the given columns with ``source_size``, ``target`` (the words the
    source should get), ``taken`` (the words this row gives, repeats counted) and
    ``shards`` (one entry per repeat). ``shards`` is a power of two. Columns of
    these names in the input are replaced.

    Null sources form a source of their own. A row of size 0 gives nothing. Rows
    that share doc_id and size are treated alike. An empty table gives an empty
    result.
    """
    sized = sized.drop("source_size", "target", "taken", "shards", "source_docs", "source_no", "block", "mix_key")
    targets = stored(source_targets(sized).withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))), "mix-targets")
    known = targets.withColumnRenamed("source", "known_source")
    rows = (sized.join(known, F.col("source").eqNullSafe(F.col("known_source"))).drop("known_source")
            .withColumn("mix_key", F.xxhash64(F.lit(seed), "doc_id", "size"))
            .withColumn("block", F.pmod(F.col("mix_key"), F.ceil(F.col("source_docs") / block_docs)).cast("int")))

    blocks = stored(rows.groupBy("source_no", "block").agg(
        F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("target").alias("target")), "mix-blocks")
    order = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed), "source_no", "block"), "block")
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    blocks = (blocks.withColumn("repeats", repeats.cast("int"))
              .withColumn("room", F.col("target") - F.col("repeats") * F.col("source_size")
                          - (F.sum("words").over(order) - F.col("words")))
              .withColumn("part", (F.col("room") > 0) & (F.col("room") < F.col("words")))
              .withColumn("copies", F.col("repeats") + (F.col("room") > 0).cast("int"))
              .select("source_no", "block", "room", "part", "copies"))

    crossing = blocks.where("part").select("source_no", "block", "room")
    picked = (rows.join(crossing, ["source_no", "block"]).groupBy("source_no", "block")
              .agg(F.sort_array(F.collect_list(F.struct("mix_key", "size"))).alias("docs"), F.first("room").alias("room"))
              .select("source_no", "block", _picked_docs(seed).alias("picked")))

    instances = blocks.where("copies > 0").select("source_no", "block", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    turn = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed + 2), "block", "copy"), "block", "copy")
    instances = instances.withColumn("turn", F.row_number().over(turn))
    quotas = shard_quotas(instances.groupBy("source_no").agg(F.count("*").alias("blocks")), shards, seed)
    so_far = F.sum("blocks").over(Window.partitionBy("source_no").orderBy("shard"))
    turns = (quotas.withColumn("last", so_far).where("blocks > 0")
             .select("source_no", "shard", F.explode(F.sequence(F.col("last") - F.col("blocks") + 1, "last")).alias("turn")))
    dealt = (instances.join(turns, ["source_no", "turn"]).groupBy("source_no", "block")
             .agg(F.transform(F.sort_array(F.collect_list(F.struct("copy", "shard"))), lambda x: x["shard"]).alias("shards")))
    plan = stored(blocks.join(dealt, ["source_no", "block"], "left").join(picked, ["source_no", "block"], "left")
                  .select("source_no", "block", "part", "copies", "shards", "picked"), "mix-plan")

    left_out = F.col("part") & ~F.coalesce(F.array_contains("picked", F.col("mix_key")), F.lit(False))
    copies = F.when(F.col("size") > 0, F.col("copies") - left_out.cast("int")).otherwise(0)
    return (rows.join(plan, ["source_no", "block"])
            .withColumn("taken", copies * F.col("size"))
            .withColumn("shards", F.when(copies > 0, F.slice("shards", F.lit(1), copies)).otherwise(F.array().cast("array<bigint>")))
            .select(*sized.columns, "source_size", "target", "taken", "shards"))


def mixed_documents(docs: DataFrame, shards: int = 64, seed: int = 7) -> DataFrame:
    """The mix itself: each document as often as it is taken, grouped by ``shard`` and in random order within.

    Returns the columns of ``docs (doc_id, source, text, ...)`` with ``shard``;
    a column of that name in the input is replaced.
    """
    columns = [c for c in docs.columns if c != "shard"]
    sized = docs.select("doc_id", "source", word_count().alias("size"), F.struct(*columns).alias("document"))
    mixed = mixing_plan(sized, shards, seed=seed).select("document", F.posexplode("shards").alias("repeat", "shard"))
    place = F.xxhash64(F.lit(seed + 3), "document.doc_id", "repeat")
    return mixed.repartition("shard").sortWithinPartitions("shard", place).select("document.*", "shard")
