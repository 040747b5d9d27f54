"""Dimensional-modelling operators: lookups, source integration, key resolution, validity ranges."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.cleanse import fold_key

# Bytes up to which a side may be broadcast once its size is known.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

# Assumed bytes per value when estimating a row's width from its schema.
_WIDTHS = {"string": 64, "long": 8, "integer": 4, "date": 4, "double": 8, "boolean": 1, "timestamp_ntz": 8,
           "timestamp": 8, "short": 2, "byte": 1, "float": 4}


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """Size of ``rows`` rows of ``df``'s schema, with generous widths for text."""
    width = 16 + sum(_WIDTHS.get(f.dataType.typeName(), 32) for f in df.schema.fields)
    return rows * width


def left_lookup(df: DataFrame, lookup: DataFrame, on: tuple[str, str], columns: Sequence[str]) -> DataFrame:
    """Adds ``columns`` from ``lookup`` where ``df[on[0]]`` equals ``lookup[on[1]]``.

    Unmatched rows stay with nulls; repeated lookup keys repeat the row. The text
    keys compare ignoring letter case and trailing spaces.
    """
    lk, rk = "__lookup_lk", "__lookup_rk"
    right = lookup.select(fold_key(on[1]).alias(rk), *columns)
    return df.withColumn(lk, fold_key(on[0])).join(right, F.col(lk) == F.col(rk), "left").drop(lk, rk)


def integrate_sources(df: DataFrame, key: str, sources: Sequence[tuple[DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Widens a master table with other systems' tables on one shared text key.

    Each source is ``(frame, its_key, columns_to_add)``. Keys compare ignoring
    letter case and trailing spaces; rows found only in a source are dropped.
    The folded key is computed once as a column, so every join shuffles on the
    same expression and Spark reuses the master side's partitioning. Rows without a
    key get various stand-ins that end in a space, as no folded key does: they match nothing,
    and spread over all tasks.
    """
    k = "__integrate_key"
    nothing = F.concat(F.pmod(F.xxhash64(*df.columns), F.lit(1 << 20)).cast("string"), F.lit(" "))
    out = df.withColumn(k, F.coalesce(fold_key(key), nothing))
    for i, (frame, fkey, cols) in enumerate(sources):
        rk = f"__integrate_rk{i}"
        right = frame.select(fold_key(fkey).alias(rk), *cols)
        out = out.join(right, F.col(k) == F.col(rk), "left").drop(rk)
    return out.drop(k)


def validity_ranges(df: DataFrame, keys: Sequence[str], start: Column, tiebreak: Sequence[Column],
                    end_name: str) -> Column:
    """End date of each version: the day before the next version's start, null for the last.

    Returns a column expression to select on ``df``; versions of one key are
    ordered by ``start`` then ``tiebreak``.
    """
    w = Window.partitionBy(*keys).orderBy(start, *tiebreak)
    return F.date_sub(F.lead(start).over(w), 1).alias(end_name)


def valid_versions(lines: DataFrame, versions: DataFrame, key: tuple[str, str], date: str, valid: tuple[str, str]) -> DataFrame:
    """Left-joins each line to the versions of its key that were valid on its ``date``.

    ``key`` names the key column of both sides and ``valid`` the first and last day of a
    version (a null last day: still valid). A line without a valid version, key or date stays
    once, with nulls. Lines meet versions per key and calendar month, so the lines of one hot
    key spread over as many tasks as it has months; versions are repeated only for months
    in which their key has lines. Column names of the two sides must differ.
    """
    (line_key, version_key), (start, end) = key, valid
    day, found = F.col(date), F.col(line_key).isNotNull() & F.col(date).isNotNull()
    # Lines that can't match get negative months, which no version has, only to spread them.
    month = F.when(found, F.year(day) * 12 + F.month(day)).otherwise(-1 - F.pmod(F.xxhash64(*lines.columns), F.lit(4096)).cast("int"))
    dated = lines.withColumn("__month", month)
    months = dated.where(found).groupBy(F.col(line_key).alias("__key"), F.col("__month").alias("__in_month")).agg(
        F.min(date).alias("__from"), F.max(date).alias("__to"))
    reaches = (F.col("__key") == F.col(version_key)) & (F.col(start) <= F.col("__to")) & (F.col(end).isNull() | (F.col("__from") <= F.col(end)))
    per_month = versions.join(months, reaches).drop("__key", "__from", "__to")
    on = ((F.col(line_key) == F.col(version_key)) & (F.col("__month") == F.col("__in_month"))
          & (F.col(start) <= day) & (F.col(end).isNull() | (day <= F.col(end))))
    return dated.join(per_month, on, "left").drop("__month", "__in_month")


def hot_keys(df: DataFrame, keys: Sequence[str], least_share: float, fraction: float = 0.05,
             seed: int = 17) -> dict[str, dict]:
    """For each key column, its values (null included) that hold at least ``least_share`` of the rows, with their shares.

    One action reads the key columns of a sample of ``df`` and counts all of them at once.
    At most ``1 / least_share`` values of a column can reach the share, so fetching that
    many of the most frequent ones misses none.
    """
    sample = df.select(*keys).sample(fraction=fraction, seed=seed)
    counted = sample.groupingSets([[F.col(k)] for k in keys] + [[]], *[F.col(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("__rows"), *[F.grouping(k).alias(f"__without_{k}") for k in keys])
    most = len(keys) * int(1 / least_share) + 1  # and the total of all rows
    top = counted.orderBy(F.col("__rows").desc()).limit(most).collect()
    total = max((r["__rows"] for r in top), default=0)
    return {k: {r[k]: r["__rows"] / total for r in top if not r[f"__without_{k}"] and r["__rows"] >= least_share * total}
            for k in keys}


def salted_left_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, shares: Mapping,
                     partitions: int) -> DataFrame:
    """Left join on ``fact[fact_key] == dim[dim_key]`` that splits hot keys across tasks.

    Every key in ``shares`` (null included) gets a salt in ``0..s-1``, with ``s``
    proportional to its share of ``partitions`` tasks, taken from a hash of the row; its
    dimension rows are repeated once per salt. Other keys keep salt 0. Every fact row
    still meets exactly the dimension rows of its key, so the result equals the plain
    left join. ``dim_key`` must not be a column of ``fact``.
    """
    salts = {k: max(1, math.ceil(share * partitions)) for k, share in shares.items() if k is not None}
    null_salts = max(1, math.ceil(shares.get(None, 0) * partitions))
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    fk, dk = F.col(fact_key), F.col(dim_key)
    salt, copies = F.when(fk.isNull(), F.pmod(row_hash, F.lit(null_salts))), F.array(F.lit(0))
    if salts:
        salt_map = F.create_map(*[x for k, s in salts.items() for x in (F.lit(k), F.lit(s))])
        salt = salt.when(fk.isin(*salts), F.pmod(row_hash, F.element_at(salt_map, fk).cast("long")))
        copies = F.when(dk.isin(*salts), F.sequence(F.lit(0), F.element_at(salt_map, dk) - 1)).otherwise(copies)
    left = fact.withColumn("__salt_l", salt.otherwise(0).cast("int"))
    right = dim.withColumn("__salt_r", F.explode(copies))
    return left.join(right, (fk == dk) & (F.col("__salt_l") == F.col("__salt_r")), "left").drop("__salt_l", "__salt_r")


class Lookup(NamedTuple):
    """A dimension to join: its rows, how many they are (None: to be counted), and the key columns on both sides."""

    dim: DataFrame
    rows: int | None
    fact_key: str
    dim_key: str


def resolve_keys(fact: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Left-joins each dimension on its key; fact rows without a match stay with nulls.

    Dimensions whose row count proves them small are broadcast. The others are joined by
    a shuffle in which the fact's hot keys are salted; one sampled pass over the fact,
    before any join, finds the hot keys of all of them.
    """
    large = [x.fact_key for x in lookups
             if estimated_bytes(x.dim, x.dim.count() if x.rows is None else x.rows) > BROADCAST_MAX_BYTES]
    partitions = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = hot_keys(fact, large, min(1.0, 2 / partitions)) if large else {}
    out = fact
    for dim, _, fact_key, dim_key in lookups:
        if fact_key in shares:
            out = salted_left_join(out, dim, fact_key, dim_key, shares[fact_key], partitions)
        else:
            out = out.join(F.broadcast(dim), F.col(fact_key) == F.col(dim_key), "left")
    return out
