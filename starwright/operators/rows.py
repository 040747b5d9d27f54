"""Row-level DataFrame operators: projection, filtering, deduplication, counting, ordering."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.cleanse import fold_key
from starwright.session import ROWS_PER_PARTITION


def project_rename(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Selects columns in the given order under business names.

    ``mapping`` goes from the new name to a source column name or expression.
    """
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(new) for new, src in mapping.items()])


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drops rows lacking any of the business keys."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df if cond is None else df.filter(cond)


def current_rows(df: DataFrame, end_col: str) -> DataFrame:
    """Keeps the open-ended (current) version of each entity."""
    return df.filter(F.col(end_col).isNull())


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keeps one whole row per key: the first in ``order_by`` (e.g. newest date first).

    Planned as a top-1 window; Spark applies the limit on both sides of the
    shuffle (``WindowGroupLimit``), so a hot key sends at most one row per map
    partition across the network.
    """
    rn = "__latest_rn"
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def distinct_rows(df: DataFrame, fold: bool = False) -> DataFrame:
    """Removes rows equal in every column; nulls count as equal.

    With ``fold=True`` text compares ignoring letter case and trailing spaces,
    and each group keeps the spelling of its smallest row in binary order.
    """
    if not fold:
        return df.distinct()
    text = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    keys = [fold_key(c).alias(f"__fold_{c}") if c in text else F.col(c).alias(f"__fold_{c}") for c in df.columns]
    keyed = df.select(*df.columns, *keys)
    fold_cols = [f"__fold_{c}" for c in df.columns]
    out = latest_per_key(keyed, fold_cols, [F.col(c).asc_nulls_first() for c in df.columns])
    return out.select(*df.columns)


def group_count(df: DataFrame, keys: Sequence[Column | str], min_count: int = 1,
                count_name: str = "count") -> DataFrame:
    """Counts rows per key (null is a group) and keeps groups with at least ``min_count`` rows."""
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    return out if min_count <= 1 else out.filter(F.col(count_name) >= min_count)


def sort_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sorts ascending on the columns, nulls first, text in binary order."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in columns])


def deal_rows(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Brings rows with equal ``keys`` together, in as many partitions as ``rows`` rows need.

    Joins and groupings on these keys then sort and hold about ``ROWS_PER_PARTITION`` rows per
    task, however large the table is. One that fits the session's shuffle partitions stays as it is.
    """
    partitions = math.ceil(rows / ROWS_PER_PARTITION)
    if partitions <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(partitions, *keys)
