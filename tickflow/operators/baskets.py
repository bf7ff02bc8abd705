"""What customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASKET_COLUMNS = ["brand", "ticket_id", "product_class", "model"]


def products_bought_together(sale_lines: DataFrame) -> DataFrame:
    """Per brand the pairs of product groups bought in one ticket, and how much more often than by chance.

    ``sale_lines`` has one row per brand, ticket and item. A product group is a
    product class and model. ``lift`` is the number of baskets with both groups over
    the number expected if they were bought independently. Baskets are short, so
    pairs are formed inside each basket's sorted set of groups, without a join.
    """
    group = F.struct("product_class", "model")
    baskets = sale_lines.groupBy("brand", "ticket_id").agg(F.array_sort(F.collect_set(group)).alias("groups"))
    later = F.transform("groups", lambda a, i: F.transform(
        F.slice("groups", i + 2, F.size("groups")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    alone = F.transform("groups", lambda a: F.struct(a.alias("a"), F.lit(None).cast(
        "struct<product_class:string,model:string>").alias("b")))
    nothing = F.array(F.struct(*[F.lit(None).cast("struct<product_class:string,model:string>").alias(c) for c in "ab"]))
    # One pass counts the pairs, the single groups (no b) and all baskets of a brand (neither).
    counts = (baskets.select("brand", F.inline(F.concat(F.flatten(later), alone, nothing)))
              .groupBy("brand", "a", "b").agg(F.count("*").alias("n")))
    single = counts.where("a is not null and b is null").select("brand", F.col("a").alias("group"), F.col("n").alias("of_group"))
    every = counts.where("a is null").select("brand", F.col("n").alias("all_baskets"))
    pairs = (counts.where("b is not null")
             .join(single.withColumnsRenamed({"group": "a", "of_group": "baskets_a"}), ["brand", "a"])
             .join(single.withColumnsRenamed({"group": "b", "of_group": "baskets_b"}), ["brand", "b"])
             .join(every, "brand"))
    lift = F.col("n") * F.col("all_baskets") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select(
        "brand", F.col("a.product_class").alias("product_class_a"), F.col("a.model").alias("model_a"),
        F.col("b.product_class").alias("product_class_b"), F.col("b.model").alias("model_b"),
        F.col("n").alias("baskets"), "baskets_a", "baskets_b", lift.alias("lift"))
