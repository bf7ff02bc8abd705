"""Windowed sales KPIs over sale lines.

Windows are epoch-aligned (UTC) and half-open, ``[window_start, window_end)``.
Every windowed result carries ``window_start``, ``window_end`` and
``last_sale_ts``.

Sliding windows (one hour, every 30 s) put each line in 120 windows. Instead
of expanding lines 120-fold, lines are first summed into 30-second panes per
key (partial aggregation absorbs hot keys before the shuffle). Panes then
become windows by one of two exact plans: expansion of each pane to its windows
inside key partitions (cheapest when a window has few panes), or running totals
over the panes that enter and leave, repeated up to the next change.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, FractionalType

from tickflow.functions.timefmt import MICROS, bucket_start, shift_seconds
from tickflow.schemas import MONEY
from tickflow.session import checkpoint_root

HOUR = 3600
SLIDE = 30


@dataclass(frozen=True)
class Measure:
    """One output of a windowed KPI.

    kind: ``sum`` (of ``column``), ``money`` (sum of a money column, carried as
    whole cents in a 64-bit integer so aggregation buffers stay fixed-width),
    ``count`` (lines), ``max`` (of ``column``) or ``max_by`` (``column`` of the
    row with the largest ``order``, a list of columns).
    """

    name: str
    kind: str
    column: str | None = None
    order: tuple[str, ...] = ()

    def partial(self) -> list[Column]:
        if self.kind == "money":
            return [F.sum(to_cents(F.col(self.column))).alias(self.name)]
        if self.kind == "sum":
            return [F.sum(self.column).alias(self.name)]
        if self.kind == "count":
            return [F.count(F.lit(1)).alias(self.name)]
        if self.kind == "max":
            return [F.max(self.column).alias(self.name)]
        if self.kind == "max_by":
            order = F.struct(*self.order)
            return [F.max_by(self.column, order).alias(self.name), F.max(order).alias(f"{self.name}__ord")]
        raise ValueError(f"unknown measure kind {self.kind}")

    def combine(self) -> list[Column]:
        if self.kind in ("sum", "count", "money"):
            return [F.sum(self.name).alias(self.name)]
        if self.kind == "max":
            return [F.max(self.name).alias(self.name)]
        return [F.max_by(self.name, f"{self.name}__ord").alias(self.name)]


REVENUE = Measure("revenue", "money", "price")
UNITS = Measure("units", "count")
LAST_SALE = Measure("last_sale_ts", "max", "sale_ts")
# Sale time of the line whose message arrived last.
LAST_ARRIVED_SALE = Measure("last_sale_ts", "max_by", "sale_ts",
                            ("arrival_ts", "topic_partition", "msg_offset", "item_pos"))


def to_cents(money: Column) -> Column:
    """A DECIMAL(18,2) amount as whole cents (exact)."""
    return (money * F.lit(100)).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Whole cents back to DECIMAL(18,2) (exact)."""
    return (cents.cast(DecimalType(20, 0)) * F.lit(Decimal("0.01"))).cast(MONEY)


def _finish(df: DataFrame, measures: list[Measure]) -> DataFrame:
    out = df
    for m in measures:
        if m.kind == "money":
            out = out.withColumn(m.name, from_cents(F.col(m.name)))
        elif m.kind == "sum":
            out = out.withColumn(m.name, F.col(m.name).cast(MONEY))
        elif m.kind == "count":
            out = out.withColumn(m.name, F.col(m.name).cast("bigint"))
    return out


def tumbling_kpi(lines: DataFrame, keys: list[str], measures: list[Measure], size_seconds: int = HOUR,
                 time_col: str = "sale_ts") -> DataFrame:
    """One row per tumbling window and key with at least one line."""
    ws = bucket_start(F.col(time_col), size_seconds).alias("window_start")
    aggs = [c for m in measures for c in m.partial()]
    out = lines.groupBy(ws, *keys).agg(*aggs)
    out = out.withColumn("window_end", shift_seconds(F.col("window_start"), size_seconds))
    out = out.select("window_start", "window_end", *keys, *[m.name for m in measures])
    return _finish(out, measures)


def sliding_kpi(lines: DataFrame, keys: list[str], measures: list[Measure], size_seconds: int = HOUR,
                slide_seconds: int = SLIDE, time_col: str = "sale_ts", plan: str = "auto") -> DataFrame:
    """One row per sliding window and key with at least one line.

    Lines are first summed into panes of one slide per key. ``plan`` picks how
    panes become windows: ``expand`` (each pane to every window holding it),
    ``range`` (running totals over the panes that enter and leave) or ``auto``, which takes
    ``range`` for windows of many panes. For others it materialises the pane table with
    ``checkpoint()`` and picks the cheaper plan for its density (:func:`choose_window_plan`).
    Spark's ``window`` expression is used when the slide does not divide the size.
    """
    if size_seconds % slide_seconds != 0:
        w = F.window(time_col, f"{size_seconds} seconds", f"{slide_seconds} seconds")
        aggs = [c for m in measures for c in m.partial()]
        out = lines.groupBy(w.alias("w"), *keys).agg(*aggs)
        out = out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         *keys, *[m.name for m in measures])
        return _finish(out, measures)

    panes = pane_aggregate(lines, keys, measures, slide_seconds, time_col)
    return windows_from_pane_table(panes, keys, measures, size_seconds, slide_seconds, plan, time_col)


def windows_from_pane_table(panes: DataFrame, keys: list[str], measures: list[Measure], size_seconds: int = HOUR,
                            slide_seconds: int = SLIDE, plan: str = "auto", time_col: str = "sale_ts") -> DataFrame:
    """Sliding windows from a table of pane partial results (``keys``, ``pane_start``, measures).

    ``time_col`` is the column by which the lines were put into panes.
    """
    if plan == "auto" and size_seconds // slide_seconds > MOST_RANGE_ROWS * RANGE_PLAN_ROW_COST:
        plan = "range"  # cheaper at any density
    if plan == "auto":
        checkpoint_root(panes.sparkSession)
        panes = panes.checkpoint()
        plan = choose_window_plan(panes, keys, size_seconds // slide_seconds, slide_seconds)
    if plan == "range":
        return windows_from_panes(panes, keys, measures, size_seconds, slide_seconds, time_col)
    return windows_by_expansion(panes, keys, measures, size_seconds, slide_seconds)


# Per-row cost of the range-frame plan relative to the expansion plan (measured on local[8]).
RANGE_PLAN_ROW_COST = 6
MOST_RANGE_ROWS = 3  # rows per pane that the range plan is taken to handle at most


def choose_window_plan(panes: DataFrame, keys: list[str], panes_per_window: int, slide_seconds: int) -> str:
    """``range`` when windows are so long that combining panes only where the result changes pays off.

    Expansion combines ``panes_per_window`` rows per pane; the range plan handles
    one row per pane plus one per change, at most two per pane and at most
    the key's span in slides plus one window.
    """
    step = slide_seconds * MICROS
    span = (F.max(F.unix_micros("pane_start")) - F.min(F.unix_micros("pane_start"))) / F.lit(step) + F.lit(1)
    per_key = panes.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), span.alias("span"))
    row = per_key.agg(
        F.sum("n").alias("panes"),
        F.sum(F.least(F.col("span") + F.lit(panes_per_window - 1), F.col("n") * F.lit(2)))
        .alias("starts")).first()
    if not row["panes"]:
        return "expand"
    expanded_rows = row["panes"] * panes_per_window
    range_rows = row["panes"] + row["starts"]
    return "range" if range_rows * RANGE_PLAN_ROW_COST < expanded_rows else "expand"


def pane_aggregate(lines: DataFrame, keys: list[str], measures: list[Measure], slide_seconds: int = SLIDE,
                   time_col: str = "sale_ts") -> DataFrame:
    """Partial results per key and pane (``pane_start``)."""
    pane = bucket_start(F.col(time_col), slide_seconds).alias("pane_start")
    aggs = [c for m in measures for c in m.partial()]
    return lines.groupBy(*keys, pane).agg(*aggs)


def windows_by_expansion(panes: DataFrame, keys: list[str], measures: list[Measure], size_seconds: int = HOUR,
                         slide_seconds: int = SLIDE) -> DataFrame:
    """Expand each pane to every window containing it and combine per window and key.

    Panes are hash-partitioned by key first, so the combining aggregation runs
    inside those partitions without another shuffle; hot keys were already
    reduced to one row per pane by partial aggregation.
    """
    n = size_seconds // slide_seconds
    step = F.lit(slide_seconds * MICROS)
    expanded = (panes.repartition(*keys)
                .withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
                .withColumn("window_start",
                            F.timestamp_micros(F.unix_micros("pane_start") - F.col("_k").cast("bigint") * step)))
    combined = expanded.groupBy("window_start", *keys).agg(*[c for m in measures for c in m.combine()])
    out = combined.withColumn("window_end", shift_seconds(F.col("window_start"), size_seconds))
    return _finish(out.select("window_start", "window_end", *keys, *[m.name for m in measures]), measures)


def _follows_time(measure: Measure, time_col: str) -> bool:
    """Whether a later pane always holds a larger value of a maximum."""
    return measure.column == time_col if measure.kind == "max" else measure.order[:1] == (time_col,)


def windows_from_panes(panes: DataFrame, keys: list[str], measures: list[Measure], size_seconds: int = HOUR,
                       slide_seconds: int = SLIDE, time_col: str = "sale_ts") -> DataFrame:
    """Combine pane results into every sliding window holding at least one pane (range plan).

    From one window to the next the result changes only where a pane enters or
    leaves. So each pane becomes two rows, one at the first window start that holds
    it and one, with its sums negated, at the first start after it. Running totals
    over these rows are the windows' sums, and the latest pane to enter has the
    largest value of all that rises with ``time_col``. The work per pane therefore does
    not grow with the panes that share its windows. Only other maxima, and sums of
    floating-point numbers, are taken anew over each window's panes. Each result
    is then repeated for the starts up to the next change.
    """
    size_us, step = size_seconds * MICROS, slide_seconds * MICROS
    by_time = Window.partitionBy(*keys).orderBy("_t")
    so_far = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = by_time.rangeBetween(step - size_us, Window.currentRow)
    enters = [(F.unix_micros("pane_start") - F.lit(size_us - step)).alias("_t"), F.lit(1).cast("bigint").alias("_panes")]
    leaves = [(F.unix_micros("pane_start") + F.lit(step)).alias("_t"), F.lit(-1).cast("bigint").alias("_panes")]
    results = [F.sum("_panes").over(so_far).alias("_panes")]
    for m in measures:
        value, kind = F.col(m.name), panes.schema[m.name].dataType
        if m.kind in ("sum", "count", "money"):
            enters.append(value)
            if isinstance(kind, FractionalType) and not isinstance(kind, DecimalType):
                leaves.append(F.lit(None).cast(kind).alias(m.name))
                results.append(F.sum(m.name).over(inside).alias(m.name))
                continue
            held = F.when(value.isNotNull(), F.lit(1)).otherwise(F.lit(0))
            enters.append(held.alias(f"{m.name}__held"))
            leaves += [(-value).alias(m.name), (-held).alias(f"{m.name}__held")]
            results.append(F.when(F.sum(f"{m.name}__held").over(so_far) > 0, F.sum(m.name).over(so_far)).alias(m.name))
            continue
        frame = so_far if _follows_time(m, time_col) else inside
        fields = [m.name] + ([f"{m.name}__ord"] if m.kind == "max_by" else [])
        enters += [F.col(c) for c in fields]
        leaves += [F.lit(None).cast(panes.schema[c].dataType).alias(c) for c in fields]
        results.append(F.max(m.name).over(frame).alias(m.name) if m.kind == "max"
                       else F.max_by(m.name, f"{m.name}__ord").over(frame).alias(m.name))
    changes = panes.select(*keys, F.inline(F.array(F.struct(*enters), F.struct(*leaves))))
    changes = changes.select(*keys, "_t", *results, F.lead("_t").over(by_time).alias("_next"))
    # Of several changes at the same time, only the last has windows.
    changes = _finish(changes.filter((F.col("_panes") > 0) & (F.col("_next") > F.col("_t"))), measures)
    starts = F.sequence(F.col("_t"), F.col("_next") - F.lit(step), F.lit(step))
    windows = changes.select(*keys, *[m.name for m in measures], F.explode(starts).alias("_start"))
    return windows.select(F.timestamp_micros("_start").alias("window_start"),
                          F.timestamp_micros(F.col("_start") + F.lit(size_us)).alias("window_end"),
                          *keys, *[m.name for m in measures])


def total_sales_tumbling(lines: DataFrame, size_seconds: int = 20) -> DataFrame:
    """Revenue and line count of all lines per tumbling window (no key)."""
    out = tumbling_kpi(lines, [], [Measure("lines", "count"), REVENUE], size_seconds)
    return out.select("window_start", "window_end", "lines", "revenue")


def brand_sales_hourly(lines: DataFrame, time_col: str = "sale_ts") -> DataFrame:
    last = LAST_SALE if time_col == "sale_ts" else LAST_ARRIVED_SALE
    return tumbling_kpi(lines, ["brand"], [last, REVENUE], HOUR, time_col)


def zone_sales_hourly(lines: DataFrame) -> DataFrame:
    return tumbling_kpi(lines, ["sales_zone"], [LAST_SALE, REVENUE], HOUR)


def country_sales_hourly(lines: DataFrame, earliest: Sequence[str] = ("sale_ts", "ticket_id", "item_pos")) -> DataFrame:
    """Revenue per country and hour; the zone is that of the group's first line in the order of ``earliest``."""
    ws = bucket_start(F.col("sale_ts"), HOUR).alias("window_start")
    first = F.struct(*earliest)
    out = (lines.groupBy(ws, "country")
           .agg(F.min_by("sales_zone", first).alias("sales_zone"),
                F.max("sale_ts").alias("last_sale_ts"),
                F.sum(to_cents(F.col("price"))).alias("revenue")))
    out = out.withColumn("revenue", from_cents(F.col("revenue")))
    return out.select("window_start", shift_seconds(F.col("window_start"), HOUR).alias("window_end"),
                      "country", "sales_zone", "last_sale_ts", "revenue")


def store_attributes(dims_stores: DataFrame) -> DataFrame:
    """Store attributes keyed by numeric-text store key, for joining after aggregation."""
    return dims_stores.select("store_key", "brand", "section", "country", "store_region", "sales_zone")


def _with_store_attributes(sliding: DataFrame, stores: DataFrame) -> DataFrame:
    """Windows of stores with the store's attributes, joined by number: only keys that are a number's text can match."""
    number = F.col("store_key").try_cast("bigint")
    attrs = store_attributes(stores).withColumn("_number", number).where(F.col("_number").cast("string") == F.col("store_key"))
    out = sliding.join(attrs, F.col("store_id") == F.col("_number"), "left")
    return out.select("window_start", "window_end", "store_id", "brand", "section", "country", "store_region",
                      "sales_zone", "last_sale_ts", "revenue")


def store_sales_sliding(lines: DataFrame, stores: DataFrame, time_col: str = "sale_ts") -> DataFrame:
    """Revenue per store over sliding hours, with the store's attributes.

    Attributes are joined after aggregation (broadcast, bounded by the store
    table), keeping strings out of the work on panes and windows.
    """
    last = LAST_SALE if time_col == "sale_ts" else LAST_ARRIVED_SALE
    return _with_store_attributes(sliding_kpi(lines, ["store_id"], [last, REVENUE], time_col=time_col), stores)


def store_sales_sliding_from_panes(panes: DataFrame, stores: DataFrame, measures: list[Measure],
                                   time_col: str = "sale_ts") -> DataFrame:
    """Per-store sliding windows from a table of per-store pane results, with the store's attributes."""
    return _with_store_attributes(windows_from_pane_table(panes, ["store_id"], measures, time_col=time_col), stores)


def product_units_sliding(lines: DataFrame) -> DataFrame:
    out = sliding_kpi(lines, ["brand", "product_class", "model"], [LAST_SALE, UNITS])
    return out.select("window_start", "window_end", "brand", "product_class", "model", "last_sale_ts", "units")


def color_units_sliding(lines: DataFrame) -> DataFrame:
    out = sliding_kpi(lines, ["color"], [LAST_SALE, UNITS])
    return out.select("window_start", "window_end", "color", "last_sale_ts", "units")
