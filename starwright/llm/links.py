"""Connected components of links between documents, by joins that never gather a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.session import Staged


def _all_stars(edges: DataFrame) -> bool:
    """Whether each id has one lower neighbour at most, and none if it has higher ones."""
    ends = edges.select(F.col("high").alias("id"), F.lit(1).alias("below"), F.lit(0).alias("above")).unionByName(
        edges.select(F.col("low").alias("id"), F.lit(0).alias("below"), F.lit(1).alias("above")))
    return ends.groupBy("id").agg(F.sum("below").alias("below"), F.max("above").alias("above")).where("below + above > 1").isEmpty()


def stars(links: DataFrame) -> Staged:
    """``high`` and ``low``: one row per linked id, with the smallest id reachable, except for those smallest ids.

    In each round every id passes the smallest id it sees on to its neighbours, and all
    links move to that smallest id. Chains so halve in length from round to round, and a
    group of any size ends as a star around its smallest id. Links of ``a`` and ``b`` with a
    null end are ignored.
    """
    both = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("a IS NOT NULL AND b IS NOT NULL")
    edges = Staged(both.where("high <> low").distinct(), "links")
    while not _all_stars(edges.df):
        # All neighbours above an id move to the smallest neighbour or the id itself ...
        around = edges.df.select(F.col("high").alias("id"), F.col("low").alias("other")).unionByName(
            edges.df.select(F.col("low").alias("id"), F.col("high").alias("other")))
        lowest = around.groupBy("id").agg(F.least(F.min("other"), F.first("id")).alias("root"))
        small = around.join(lowest, "id").where("other > id").select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()
        # ... and an id's smaller neighbours, with the id itself, move to the smallest of them.
        least = small.groupBy("high").agg(F.min("low").alias("root"))
        down = small.join(least, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("root").alias("low"))
        new = Staged(down.where("high <> low").distinct(), "links")
        edges.remove()
        edges = new
    return edges


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component_id``, the smallest id reachable by links, of all ids in ``a`` or ``b``."""
    found = stars(links).df
    return found.select(F.col("high").alias("doc_id"), F.col("low").alias("component_id")).unionByName(
        found.select(F.col("low").alias("doc_id"), F.col("low").alias("component_id")).distinct())
