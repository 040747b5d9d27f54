"""Exact ranks over a whole table, without a window that puts all rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.session import Staged


def share_borders(df: DataFrame, columns: Sequence[str], parts: int) -> dict[str, list[int | None]]:
    """For each whole-number column, the values from which on at least 1/parts, 2/parts ... of all rows are strictly lower.

    Nulls are lower than any value. A border that no value reaches is null. Values are
    counted first, so ties cost nothing, and their counts are summed in sorted ranges: each
    task sums its own range, and adds what the ranges before it hold.
    """
    spark = df.sparkSession
    listed = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("measure"), F.col(c).cast("long").alias("value")) for i, c in enumerate(columns)])))
    counts = listed.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("measure").asc(), F.col("value").asc_nulls_first()]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = Staged(counts.repartitionByRange(ranges, *order).withColumn("range", F.spark_partition_id()), "counts")
    # One row per range and measure; ranges are few and follow the measures' order.
    sums = {(r["measure"], r["range"]): r["n"] for r in dealt.df.groupBy("measure", "range").agg(F.sum("n").alias("n")).collect()}
    rows = sum(n for (measure, _), n in sums.items() if measure == 0)
    before = [F.struct(F.lit(m).alias("measure"), F.lit(r).alias("range"), F.lit(sum(n for (m2, r2), n in sums.items() if m2 == m and r2 < r)).cast("long").alias("before"))
              for m, r in sums]
    if not before:
        return {c: [None] * (parts - 1) for c in columns}
    offsets = spark.range(1).select(F.inline(F.array(*before)))
    within = Window.partitionBy("measure", "range").orderBy(F.col("value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = dealt.df.withColumn("lower", F.coalesce(F.sum("n").over(within), F.lit(0))).join(F.broadcast(offsets), ["measure", "range"])
    lower = parts * (F.col("lower") + F.col("before"))
    found = ranked.groupBy("measure").agg(*[F.min(F.when(lower >= k * rows, F.col("value"))).alias(f"from{k}") for k in range(1, parts)]).collect()
    dealt.remove()
    return {columns[r["measure"]]: [r[f"from{k}"] for k in range(1, parts)] for r in found}


def share_score(value: Column, borders: Sequence[int | None]) -> Column:
    """1 plus the number of ``borders`` that a whole-number value reaches; null reaches none."""
    score = F.lit(1)
    for border in borders:
        if border is not None:
            score = score + F.when(value >= border, 1).otherwise(0)
    return score.cast("int")
