"""Merkle manifests of a table: one digest per row, and a tree of digests over them.

Every row is a leaf. Leaves lie in one tree per group, in a fixed order, and each run of
``FAN_OUT`` neighbours is hashed to their parent, level by level. The groups' roots are the
leaves of a last tree, whose root stands for the whole table. A row is proved to belong
to the table by its siblings on the way up: whoever hashes the row with them must arrive
at the root.

Neighbours come from windows: columns at fixed offsets before and after a node, masked
where they lie outside its run, are its siblings, and the first node of each run hashes
the parent. Windows hold bounded blocks of whole runs, so no group lies in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.dimensional import Lookup, resolve_keys
from starwright.operators.surrogate import surrogate_key
from starwright.session import Staged

FAN_OUT = 8
_BLOCK = FAN_OUT**4  # nodes in a window's partition; a multiple of FAN_OUT, so that no run is cut


def digest(*parts: Column) -> Column:
    """The SHA-256 of the parts end to end, in lower-case hexadecimal."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """A digest of a row's values that tells null from empty text and one column from the next.

    Each value enters as its size in UTF-8 bytes, a colon and its text; null enters as ``-``.
    """
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Adds ``run`` (the parent's place), and the digests ``before`` and ``after`` each node in its run, end to end."""
    slot = F.col("place") % FAN_OUT
    in_run = F.least(F.lit(FAN_OUT), F.col("size") - F.col("place") + slot)
    block = Window.partitionBy("tree", F.floor(F.col("place") / _BLOCK)).orderBy("place")
    before = [F.when(slot >= k, F.lag("node", k).over(block)) for k in range(FAN_OUT - 1, 0, -1)]
    after = [F.when(slot + k < in_run, F.lead("node", k).over(block)) for k in range(1, FAN_OUT)]
    return nodes.withColumns({"run": F.floor(F.col("place") / FAN_OUT), "before": F.concat_ws("", *before), "after": F.concat_ws("", *after)})


def _levels(leaves: DataFrame, largest: int) -> list[DataFrame]:
    """All levels of the trees, leaves first: ``tree``, ``place``, ``size`` (nodes of the tree on that level) and ``node``.

    ``largest`` is the size of the largest tree. A tree ends with the level on which it has one node.
    """
    levels = [leaves]
    while largest > 1:
        runs = _with_siblings(levels[-1].where("size > 1").select("tree", "place", "size", "node")).where(F.col("place") % FAN_OUT == 0)
        parents = runs.select("tree", F.col("run").alias("place"), F.ceil(F.col("size") / FAN_OUT).alias("size"),
                              digest(F.col("node"), F.col("after")).alias("node"))
        levels.append(Staged(parents, "nodes").df)
        largest = -(-largest // FAN_OUT)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``node``: the root of every tree."""
    tops = [level.where("size = 1").select("tree", "node") for level in levels]
    return Staged(_union(tops), "roots").df


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _prove(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``path``, their siblings level by level, and all columns of their tree's row in ``tops``.

    ``tops`` has a row per ``tree``, whose own ``path`` leads on from that tree's root.
    """
    told = [c for c in tops.columns if c not in ("tree", "path")]
    above = None
    for nodes in reversed(levels):
        ended = nodes.where("size = 1").join(tops, "tree")
        if above is not None:
            siblings = _with_siblings(nodes.where("size > 1"))
            higher = above.select("tree", F.col("place").alias("run"), F.col("path").alias("further"), *told)
            step = F.array(F.struct("before", "after"))
            risen = siblings.join(higher, ["tree", "run"]).withColumn("path", F.concat(step, "further"))
            ended = ended.unionByName(risen.drop("run", "before", "after", "further"))
        above = ended
    return above


def prove(rows: DataFrame, group: str, order: Sequence[str], leaf: str) -> DataFrame:
    """``rows`` with ``subroot`` (their group's root), ``root`` (the table's) and ``path`` (see ``fold``).

    ``leaf`` names the column that holds each row's digest, and ``group`` the column that
    assigns rows to trees. Groups follow each other in binary order, null first; so do a
    group's rows by the columns ``order`` and, where those tie, by their digest. Repeated
    rows are leaves of their own. A group of one row has that row's digest as its root, and
    so does a table of one group. An empty table gives no rows. Columns of ``rows`` that are
    named like the three new ones are replaced.
    """
    new = ("subroot", "root", "path")
    kept = F.struct(*[F.col(c) for c in rows.columns if c not in new])
    # Groups as text keys, in which null has a value of its own.
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    by = {f"by{i}": F.col(c) for i, c in enumerate((group, *order))}
    keyed = rows.select(key.alias("group"), *[c.alias(name) for name, c in by.items()], F.col(leaf).alias("node"), kept.alias("row"))
    numbered, _ = surrogate_key(keyed, [F.col(c).asc_nulls_first() for c in (*by, "node")], "number")
    sizes = numbered.groupBy("group").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    trees, groups = surrogate_key(sizes, [F.col("first")], "tree")
    largest = trees.agg(F.max("size")).first()[0] or 0
    placed = resolve_keys(numbered, [Lookup(trees.withColumnRenamed("group", "of"), groups, "group", "of")])
    levels = _levels(placed.select("tree", (F.col("number") - F.col("first")).alias("place"), "size", "node", "row"), largest)
    subroots = _tops(levels)
    # The groups' roots are the leaves of the last tree, in the groups' order.
    last = subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(groups).cast("long").alias("size"), "node")
    upper = _levels(last, groups)
    end = _tops(upper).select("tree", F.col("node").alias("root")).withColumn("path", F.expr("cast(array() as array<struct<before: string, after: string>>)"))
    onward = _prove(upper, end).select((F.col("place") + 1).alias("tree"), F.col("node").alias("subroot"), "root", "path")
    return _prove(levels, onward).select("row.*", *new)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a row's digest leads to: on every level it is hashed between the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def siblings(path: Column) -> Column:
    """All digests in ``path`` end to end: level by level, from left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")
