"""Manifests against a tree built node by node, on made-up rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from starwright.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root, and each leaf's siblings (before, after) on every level."""
    paths, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        level = []
        for k in range(0, len(nodes), merkle.FAN_OUT):
            run = nodes[k : k + merkle.FAN_OUT]
            for j, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append(("".join(n for n, _ in run[:j]), "".join(n for n, _ in run[j + 1 :])))
            level.append((sha(*[n for n, _ in run]), [i for _, below in run for i in below]))
        nodes = level
    return nodes[0][0], paths


def proved(spark, made):
    docs = spark.createDataFrame(made, "doc_id long, lang string, text string")
    docs = docs.withColumns({name: F.lit("other") for name in ("tree", "place", "size", "node", "path", "root", "row")})  # named like inner and new columns
    leaf = merkle.row_digest(F.col("doc_id"), F.col("text"))
    found = merkle.prove(docs.withColumn("leaf", leaf), "lang", ["doc_id"], "leaf")
    told = found.withColumns({"up": merkle.fold(F.col("leaf"), F.col("path")), "beside": merkle.siblings(F.col("path"))}).collect()
    return sorted(((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["beside"], r["up"] == r["root"]) for r in told), key=str)


def expected(made):
    def leaf(doc_id, text):
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)])

    groups = {}
    for doc_id, lang, text in made:
        groups.setdefault(lang, []).append(((doc_id is not None, doc_id or 0), leaf(doc_id, text), doc_id))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    built = [tree([own for _, own, _ in sorted(groups[name])]) for name in names]
    root, upper = tree([subroot for subroot, _ in built])
    return sorted(((doc_id, own, subroot, root, "".join(b + a for b, a in path + onward), True) for name, (subroot, paths), onward in zip(names, built, upper)
                   for (_, own, doc_id), path in zip(sorted(groups[name]), paths)), key=str)


def test_trees_of_all_sizes(spark):
    sizes = {"a": 1, "b": 8, "é": 9, None: 65, "B": 130, "": 2}
    made = [(100 * n + k, lang, f"text {k}") for n, (lang, size) in enumerate(sizes.items()) for k in range(size)]
    assert proved(spark, made) == expected(made)


def test_odd_rows_and_few_rows(spark):
    made = [(1, "a", None), (2, "a", ""), (2, "a", ""), (None, None, "x"), (None, "a", "long " * 9000), (3, "b", "\U0001f600")]
    assert proved(spark, made) == expected(made)
    assert proved(spark, made[:1]) == expected(made[:1])
    assert proved(spark, []) == []


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("a").alias("lang"), merkle.row_digest(F.col("id")).alias("leaf"))
    found = merkle.prove(docs, "lang", ["doc_id"], "leaf").withColumn("changed", merkle.row_digest(F.lit(-1)))
    assert found.where(merkle.fold(F.col("changed"), F.col("path")) == F.col("root")).isEmpty()
    assert found.where(merkle.fold(F.col("leaf"), F.col("path")) != F.col("root")).isEmpty()
