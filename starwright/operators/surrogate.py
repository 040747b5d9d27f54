"""Dense surrogate keys 1..N in a global order, without a single-partition window.

``row_number()`` over a window with no partition moves the whole table into
one task. Here the rows are range-partitioned on the sort order instead (Spark
samples the input once to choose the boundaries), each row records its bucket
and position inside its sorted bucket, and that result is staged as Parquet, so
the boundaries and positions are fixed once and later reads fetch only the
columns they use. A per-bucket count (one row
per bucket, a bounded table) gives each bucket's offset, applied as a literal
array indexed by bucket. The cost is the boundary sample, one range shuffle
(as for a global sort) and one write of the rows to the shared checkpoint
folder; a per-row salt as the last sort key lets even a group of identical
rows spread over several buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.session import Staged

_BUCKET = "__sk_bucket"
_POS = "__sk_pos"
_SALT = "__sk_salt"


def surrogate_key(df: DataFrame, order_by: Sequence[Column], name: str,
                  num_buckets: int | None = None) -> tuple[DataFrame, int]:
    """Numbers all rows 1..N following ``order_by`` and returns ``(numbered, N)``.

    ``order_by`` should be a total order for a reproducible numbering; rows tied
    on every sort column are numbered in an unspecified order. The new column
    comes first. ``num_buckets`` defaults to ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    n = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows equal on every sort column are interchangeable; a per-row salt as the
    # last sort key lets the range boundaries split even a huge group of copies.
    salted = df.withColumn(_SALT, F.monotonically_increasing_id())
    order = [*order_by, F.col(_SALT).asc()]
    staged = (
        salted.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        # Both are evaluated in the sorted partition, in row order.
        .withColumn(_BUCKET, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    staged = Staged(staged, "numbered").df
    # One row per non-empty bucket: small and bounded by the bucket count.
    counts = {int(r[_BUCKET]): int(r["__sk_count"])
              for r in staged.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("__sk_count")).collect()}
    offsets, running = [], 0
    for bucket in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(bucket, 0)
    # The offsets become a literal array indexed by bucket: no join, no Python at run time.
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_BUCKET) + 1) \
        if offsets else F.lit(0).cast("long")
    local = F.col(_POS) - F.shiftleft(F.col(_BUCKET).cast("long"), 33)
    numbered = staged.select((offset + local + 1).alias(name), *df.columns)
    return numbered, running


class PublishedKeys(NamedTuple):
    """A table whose rows already have keys, and the highest key that was ever given to one of its rows."""

    rows: DataFrame
    highest: int


def keep_surrogate_keys(df: DataFrame, entity: Sequence[str], order_by: Sequence[Column], name: str,
                        published: PublishedKeys) -> tuple[DataFrame, int]:
    """Numbers rows like ``surrogate_key``, but rows of an entity take over the keys that it was published with.

    ``entity`` names the columns that identify it, such as a customer id; it may have several
    rows. They take its published keys in ascending order; further rows get keys above
    ``published.highest``, so that no key is used again for something else. Returns the rows,
    the new column first, and the highest key given so far.
    """
    place, taken = "__sk_place", "__sk_taken"
    within = Window.partitionBy(*entity)
    placed = df.withColumn(place, F.row_number().over(within.orderBy(*order_by))).alias("r")
    kept = published.rows.select(*entity, F.col(name).alias(taken), F.row_number().over(within.orderBy(name)).alias(place)).alias("k")
    same = F.col(f"r.{place}") == F.col(f"k.{place}")
    for column in entity:
        same &= F.col(f"r.{column}").eqNullSafe(F.col(f"k.{column}"))
    matched = Staged(placed.join(kept, same, "left").select("r.*", taken), "matched").df
    known = matched.where(F.col(taken).isNotNull()).select(F.col(taken).alias(name), *df.columns)
    new, added = surrogate_key(matched.where(F.col(taken).isNull()).select(*df.columns), order_by, name)
    return known.unionByName(new.withColumn(name, F.col(name) + published.highest)), published.highest + added
