"""Applying a change log to keyed wide-column tables.

A change is ``(seq, row_key, family, qualifier, op, value, amount, version)``;
a cell is ``(row_key, family, qualifier)``. Changes apply in ``seq`` order, a
missing version means the change's ``seq``, and a delete affects only earlier
changes. Repeated deliveries of one ``seq`` count once, and invalid changes
are quarantined by :func:`invalid_changes` and ignored everywhere else.

Logs of a single kind reduce to aggregates and joins (puts, increments,
appends, bounded deletes). A mixed log is order dependent, so
:func:`apply_changes` folds each cell's changes in ``seq`` order over sorted
partitions, holding only the cell's current versions in memory. Row and
family deletes enter that fold as at most a few bounded deletes per cell
change, so its input grows with the log rather than with deletes times cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.numbers import integer_text_to_long
from tickflow.operators import cellfold
from tickflow.operators.running import running_aggregate
from tickflow.session import materialize

PUT = "put"
INCREMENT = "increment"
APPEND = "append"
DELETE_VERSION = "delete_version"
DELETE_COLUMN = "delete_column"
DELETE_FAMILY = "delete_family"
DELETE_ROW = "delete_row"
OPS = [PUT, INCREMENT, APPEND, DELETE_VERSION, DELETE_COLUMN, DELETE_FAMILY, DELETE_ROW]
CELL_OPS = [PUT, INCREMENT, APPEND, DELETE_VERSION, DELETE_COLUMN]
CELL = ["row_key", "family", "qualifier"]

# Sequence numbers are unique, so a block of this many holds at most this many changes.
SEQ_BLOCK = 65536
MAX_LONG = (1 << 63) - 1


def change_reason() -> Column:
    """The first failing check of a change, or null when it can be applied."""
    op = F.col("op")
    return (F.when(~op.isin(*OPS), F.lit("unknown_op"))
            .when(F.col("row_key").isNull(), F.lit("missing_row_key"))
            .when(F.col("version") < 0, F.lit("negative_version"))
            .when(F.col("family").isNull() & (op != DELETE_ROW), F.lit("missing_family"))
            .when(F.col("qualifier").isNull() & op.isin(*CELL_OPS), F.lit("missing_qualifier"))
            .when(F.col("value").isNull() & op.isin(PUT, APPEND), F.lit("missing_value"))
            .when(F.col("amount").isNull() & (op == INCREMENT), F.lit("missing_amount")))


def distinct_changes(log: DataFrame) -> DataFrame:
    """One row per change: rows repeating a ``seq`` are identical copies."""
    return log.distinct()


def invalid_changes(log: DataFrame) -> DataFrame:
    """Changes that cannot be applied: ``seq, reason``."""
    return (distinct_changes(log).withColumn("reason", change_reason())
            .filter(F.col("reason").isNotNull()).select("seq", "reason"))


def valid_changes(log: DataFrame, ops: list[str] | None = None) -> DataFrame:
    out = distinct_changes(log).filter(change_reason().isNull())
    if ops is not None:
        out = out.filter(F.col("op").isin(*ops))
    return out


def _effective_version() -> Column:
    return F.coalesce(F.col("version"), F.col("seq"))


def changes_put(log: DataFrame) -> DataFrame:
    """Current value per cell under plain puts: the put with the largest seq wins."""
    puts = valid_changes(log, [PUT])
    return (puts.groupBy(*CELL).agg(F.max("seq").alias("seq"), F.max_by("value", "seq").alias("value"))
            .select(*CELL, "seq", "value"))


def _highest_version(puts: DataFrame) -> DataFrame:
    rank = F.struct(F.col("v"), F.col("seq"))
    best = puts.withColumn("v", _effective_version()).groupBy(*CELL).agg(
        F.max_by(F.struct(F.col("v").alias("version"), "seq", "value"), rank).alias("b"))
    return best.select(*CELL, "b.version", "b.seq", "b.value")


def changes_put_versioned(log: DataFrame) -> DataFrame:
    """Current value per cell under versioned puts: the highest version wins, ties by seq."""
    return _highest_version(valid_changes(log, [PUT]))


def _last_put(log: DataFrame) -> DataFrame:
    puts = valid_changes(log, [PUT])
    return puts.groupBy(*CELL).agg(F.max("seq").alias("p_seq"), F.max_by("value", "seq").alias("p_value"))


def changes_increment(log: DataFrame) -> DataFrame:
    """Counter cells: the last put's integer value (0 without a put) plus later increments.

    The last put per cell is a pre-aggregated join side; increments are summed
    after the join, so a hot counter never gathers its history in one place. Partial
    sums may leave 64 bits; a counter that ends outside them is null.
    """
    incs = valid_changes(log, [INCREMENT])
    joined = incs.join(_last_put(log), CELL, "left")
    after = F.col("p_seq").isNull() | (F.col("seq") > F.col("p_seq"))
    summed = joined.groupBy(*CELL).agg(
        F.sum(F.when(after, F.col("amount")).otherwise(F.lit(0)).cast("decimal(38,0)")).alias("added"),
        F.max("p_seq").alias("p_seq"), F.max("p_value").alias("p_value"))
    base = F.when(F.col("p_seq").isNull(), F.lit(0).cast("bigint")).otherwise(integer_text_to_long(F.col("p_value")))
    return summed.select(*CELL, (base.cast("decimal(38,0)") + F.col("added")).try_cast("bigint").alias("counter"))


def _ordered_concat(df: DataFrame, keys: list[str], order: str, text: str, name: str) -> DataFrame:
    """Concatenate ``text`` in ``order`` per key, in two levels so no group collects
    more than one block of changes at a time."""
    entry = F.struct(F.col(order).alias("o"), F.col(text).alias("t"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["t"]), "")
    level1 = (df.withColumn("_block", F.floor(F.col(order) / F.lit(SEQ_BLOCK)))
              .groupBy(*keys, "_block").agg(F.min(order).alias(order), joined.alias(text)))
    return level1.groupBy(*keys).agg(joined.alias(name))


def changes_append(log: DataFrame) -> DataFrame:
    """Append-built cells: the last put's value (empty without one) plus later appends in seq order."""
    apps = valid_changes(log, [APPEND]).join(_last_put(log), CELL, "left")
    cells = apps.select(*CELL, "p_value").distinct()
    after = apps.filter(F.col("p_seq").isNull() | (F.col("seq") > F.col("p_seq")))
    tail = _ordered_concat(after, CELL, "seq", "value", "tail")
    out = cells.join(tail, CELL, "left")
    return out.select(*CELL, F.concat(F.coalesce("p_value", F.lit("")), F.coalesce("tail", F.lit(""))).alias("text"))


def _surviving_puts(log: DataFrame, delete_op: str, scope: list[str]) -> DataFrame:
    """Puts not removed by a later delete of ``delete_op`` on the same ``scope``.

    For each put, the largest bound among deletes of its scope with a larger
    seq (no version = unbounded) is found with a skew-safe suffix scan in seq
    order; the put is deleted when that bound reaches its version.
    """
    changes = valid_changes(log, [PUT, delete_op])
    bound = F.when(F.col("op") == delete_op, F.coalesce(F.col("version"), F.lit(MAX_LONG)))
    scanned = running_aggregate(changes, scope, [F.col("seq").desc()], F.floor(F.col("seq") / F.lit(SEQ_BLOCK)),
                                bound, "max", "_later_bound", include_current=False, descending=True)
    puts = scanned.filter(F.col("op") == PUT)
    return puts.filter(F.col("_later_bound").isNull() | (F.col("_later_bound") < _effective_version()))


def changes_delete_row(log: DataFrame) -> DataFrame:
    return _highest_version(_surviving_puts(log, DELETE_ROW, ["row_key"]))


def changes_delete_family(log: DataFrame) -> DataFrame:
    return _highest_version(_surviving_puts(log, DELETE_FAMILY, ["row_key", "family"]))


def changes_delete_column(log: DataFrame) -> DataFrame:
    return _highest_version(_surviving_puts(log, DELETE_COLUMN, CELL))


# ---- ordered fold of mixed changes -----------------------------------------

FOLD_INPUT = ["row_key", "family", "qualifier", "seq", "op", "value", "amount", "version"]


def _bit_length(n: Column) -> Column:
    """Bits needed to write a positive count (0 for 0 or null)."""
    return F.when(n > 0, F.length(F.bin(n))).otherwise(F.lit(0))


def _number_deletes(cell_level: DataFrame, deletes: DataFrame, scope: list[str]) -> tuple[DataFrame, DataFrame]:
    """Number the ``scope`` deletes 0, 1, ... in seq order (``_rank``, with their
    ``_bound``), and give every cell-level change ``_lo``: how many of its
    scope's deletes come before it. One skew-safe running count over both,
    materialised because both results feed several branches.
    """
    tagged_cells = cell_level.select(*scope, "seq", F.lit(None).cast("bigint").alias("_bound"),
                                     F.lit(0).cast("bigint").alias("_is_delete"),
                                     *[c for c in CELL if c not in scope])
    bound = F.coalesce(F.col("version"), F.lit(MAX_LONG))
    tagged_deletes = deletes.select(*scope, "seq", bound.alias("_bound"), F.lit(1).cast("bigint").alias("_is_delete"),
                                    *[F.lit(None).cast("string").alias(c) for c in CELL if c not in scope])
    counted = materialize(running_aggregate(tagged_cells.unionByName(tagged_deletes), scope, [F.col("seq")],
                                            F.floor(F.col("seq") / F.lit(SEQ_BLOCK)), F.col("_is_delete"), "sum",
                                            "_lo", include_current=False))
    numbered = counted.filter(F.col("_is_delete") == 1).select(*scope, F.col("_lo").alias("_rank"), "_bound")
    changes = counted.filter(F.col("_is_delete") == 0).select(*CELL, "seq", "_lo")
    return numbered, changes


def _scoped_deletes(cell_level: DataFrame, deletes: DataFrame, scope: list[str]) -> DataFrame:
    """Row or family deletes (``scope``) as bounded column deletes of each cell
    they reach, placed right after the cell's own change that precedes them.

    Threshold deletes between two changes of a cell compose to one with the
    largest bound, and deletes before a cell's first change find it empty, so a
    cell needs only the maximum over each gap between its changes (``MAX_LONG``
    standing for a delete without a version). That range maximum comes from
    blocks of the scope's numbered deletes aligned to powers of two: every
    block is a grouped maximum, and a gap takes at each level the first and
    last block it contains (overlaps are harmless for a maximum). The output
    grows with the changes times the log of the gaps; no delete is paired with
    every cell of its row or family.
    """
    numbered, changes = _number_deletes(cell_level, deletes, scope)
    totals = numbered.groupBy(*scope).agg(F.count(F.lit(1)).alias("_total"))
    levels = F.explode(F.sequence(F.lit(0), _bit_length(F.col("_total")) - F.lit(1))).alias("_level")
    blocks = (numbered.join(totals, scope)
              .select(*scope, "_rank", "_bound", levels)
              .groupBy(*scope, "_level", F.expr("shiftright(_rank, _level)").alias("_block"))
              .agg(F.max("_bound").alias("_bound")))
    next_lo = F.lead("_lo").over(Window.partitionBy(*CELL).orderBy("seq"))
    gaps = (changes.join(totals, scope, "left")
            .withColumn("_hi", F.coalesce(next_lo, F.col("_total"), F.col("_lo")))
            .filter(F.col("_hi") > F.col("_lo")))
    level = F.explode(F.sequence(F.lit(0), _bit_length(F.col("_hi") - F.col("_lo")) - F.lit(1))).alias("_level")
    per_level = gaps.select(*CELL, "seq", "_lo", "_hi", level).select(
        *CELL, "seq", "_level",
        F.expr("shiftright(_lo + shiftleft(1L, _level) - 1, _level)").alias("_first"),
        (F.expr("shiftright(_hi, _level)") - F.lit(1)).alias("_last"))
    wanted = (per_level.filter(F.col("_first") <= F.col("_last"))
              .select(*CELL, "seq", "_level", F.explode(F.array_distinct(F.array("_first", "_last"))).alias("_block")))
    hits = wanted.join(blocks, [*scope, "_level", "_block"])
    return hits.select(*CELL, "seq", F.lit(DELETE_COLUMN).alias("op"), F.lit(None).cast("string").alias("value"),
                       F.lit(None).cast("bigint").alias("amount"), F.col("_bound").alias("version"))


def fold_changes(changes: DataFrame, scoped_deletes: bool = True, only_current: bool = False) -> DataFrame:
    """Every ``version`` that a cell holds after folding its changes in seq order, with its ``value`` and ``is_current``.

    With ``only_current``, only the highest version of each cell is written out.

    Row and family deletes reach a cell as bounded column deletes right after
    one of its own changes (:func:`_scoped_deletes`), so the fold input stays
    close to the size of the log. A delete that bounds every version empties
    the cell, so each cell's changes up to its last such delete are dropped and
    only the tail after it is replayed. One shuffle places each cell in one
    partition, where a window finds that delete and the rows are sorted for the
    fold (a scoped delete after the change of the same seq). With scoped
    deletes the distinct log feeds several branches, so it is materialised
    once in the session's checkpoint folder.
    """
    if scoped_deletes:
        changes = materialize(changes)
    cell_level = changes.filter(F.col("op").isin(*CELL_OPS)).select(*FOLD_INPUT)
    cells = cell_level.withColumn("_after", F.lit(0))
    if scoped_deletes:
        for op, scope in ((DELETE_ROW, ["row_key"]), (DELETE_FAMILY, ["row_key", "family"])):
            extra = _scoped_deletes(cell_level, changes.filter(F.col("op") == op), scope)
            cells = cells.unionByName(extra.select(*FOLD_INPUT, F.lit(1).alias("_after")))
    cells = cells.repartition(*CELL)
    clears = (F.col("op") == DELETE_COLUMN) & (F.col("version").isNull() | (F.col("version") == F.lit(MAX_LONG)))
    last_clear = F.max(F.when(clears, F.col("seq"))).over(Window.partitionBy(*CELL))
    tail = (cells.withColumn("_clear", last_clear)
            .filter(F.col("_clear").isNull() | (F.col("seq") > F.col("_clear"))).drop("_clear"))
    ordered = tail.sortWithinPartitions(*CELL, "seq", "_after").drop("_after")
    fold = cellfold.fold_current if only_current else cellfold.fold_sorted_cells
    return ordered.select(*FOLD_INPUT).mapInArrow(fold, cellfold.FOLD_SCHEMA)


def apply_changes(log: DataFrame) -> DataFrame:
    """Every cell's current value and version after the whole mixed log."""
    return fold_changes(valid_changes(log), only_current=True).drop("is_current")


def held_versions(log: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Every version that any cell holds after the log: ``row_key, family, qualifier, version, value, is_current``.

    ``earlier`` is such a table for the changes before the log; it stands for them,
    since putting each version again leaves the same cells.
    """
    changes = valid_changes(log)
    if earlier is not None:
        changes = changes.unionByName(earlier.select(
            F.lit(-1).cast("long").alias("seq"), *CELL, F.lit(PUT).alias("op"), "value", F.lit(None).cast("long").alias("amount"), "version"))
    return fold_changes(changes)


def changes_delete_version(log: DataFrame) -> DataFrame:
    """Current values after puts and single-version deletes (older versions resurface)."""
    return fold_changes(valid_changes(log, [PUT, DELETE_VERSION]), scoped_deletes=False, only_current=True).drop("is_current")
