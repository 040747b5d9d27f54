"""Pairs of items that often occur in the same group, such as products bought in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.session import Staged

#: Items of a group that a task pairs with the whole group; larger groups are dealt to several tasks.
ITEMS_PER_PART = 100


def frequent_pairs(rows: DataFrame, group: str, item: str, least: int) -> DataFrame:
    """Pairs of different items that at least ``least`` groups hold together.

    Returns ``item_a`` < ``item_b``, ``pair_groups``, ``groups_a``, ``groups_b`` (groups holding
    both, and each) and ``all_groups`` (groups holding any item). A group holds an item once,
    however often it is listed; rows with a null item don't count, and a null group is one
    group. An item of too few groups can't be part of a frequent pair, so only frequent items
    are paired. They are shuffled once, by group. A group of n items, more than ``ITEMS_PER_PART``,
    is dealt to n / ``ITEMS_PER_PART`` tasks. Pairs are counted before they are shuffled.
    """
    held = Staged(rows.select(F.col(group).alias("in_group"), F.col(item).alias("item")).where("item IS NOT NULL").distinct(), "items").df
    frequent = Staged(held.groupBy("item").agg(F.count(F.lit(1)).alias("groups")).where(F.col("groups") >= least), "frequent").df
    sizes = held.groupBy("in_group").agg(F.count(F.lit(1)).alias("n"))
    all_groups, large_groups = sizes.agg(F.count(F.lit(1)), F.count_if(F.col("n") > ITEMS_PER_PART)).first()
    paired = held.join(frequent.select("item"), "item", "left_semi").select("in_group", "item")
    if large_groups:
        large = Staged(sizes.where(F.col("n") > ITEMS_PER_PART), "large").df
        in_large = F.col("p.in_group").eqNullSafe(F.col("l.in_group"))
        together = _pairs(paired.alias("p").join(large.alias("l"), in_large, "left_anti")).unionByName(
            _pairs_in_parts(paired.alias("p").join(large.alias("l"), in_large).select("p.*", "l.n")))
    else:
        together = _pairs(paired)
    pairs = together.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("pair_groups"))
    counts = [frequent.select(F.col("item").alias(f"item_{x}"), F.col("groups").alias(f"groups_{x}")) for x in "ab"]
    return (pairs.where(F.col("pair_groups") >= least).join(counts[0], "item_a").join(counts[1], "item_b")
            .select("item_a", "item_b", "pair_groups", "groups_a", "groups_b", F.lit(all_groups).cast("long").alias("all_groups")))


def _pairs(held: DataFrame) -> DataFrame:
    """Every pair of items of each group. Both sides of the join are the same rows, so Spark shuffles them once."""
    a, b = held.toDF("group_a", "item_a"), held.toDF("group_b", "item_b")
    return a.join(b, F.col("group_a").eqNullSafe(F.col("group_b")) & (F.col("item_a") < F.col("item_b"))).select("item_a", "item_b")


def _pairs_in_parts(held: DataFrame) -> DataFrame:
    """The same for groups of many (``n``) items: each part of a group meets the whole group in a task of its own."""
    sized = held.withColumn("parts", F.ceil(F.col("n") / ITEMS_PER_PART).cast("int"))
    a = sized.withColumn("part", F.pmod(F.xxhash64("item"), F.col("parts")).cast("int")).alias("a")
    b = sized.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).alias("b")
    together = F.col("a.in_group").eqNullSafe(F.col("b.in_group")) & (F.col("a.part") == F.col("b.part")) & (F.col("a.item") < F.col("b.item"))
    return a.join(b, together).select(F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b"))
