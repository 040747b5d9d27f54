"""URL filter: a list of host and path rules, and boosted trees for addresses that no rule covers.

The trees see lexical features of the address only: lengths, depth, share of
digits, character entropy, number of parameters, and how often its suffix occurs
among blocked and among allowed addresses. They learn from labelled addresses.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Blocks or allows a host with all its subdomains, where the path starts with the rule's."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
         Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))

_FEATURES = ["url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio", "entropy",
             "parameters", "suffix_blocked", "suffix_allowed"]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both are empty for null or without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def apply_rules(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``; null where none fits."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        fitting = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits; 0 for an empty text."""
    chars = F.filter(F.split(text, ""), lambda c: c != "")
    size = F.size(chars)
    share = F.transform(F.array_distinct(chars), lambda c: F.size(F.filter(chars, lambda d: d == c)) / size)
    return F.aggregate(share, F.lit(0.0), lambda total, p: total - p * F.log2(p))


def _features(pages: DataFrame, suffixes: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    depth = lambda text, mark: (F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))).cast("double")
    measured = pages.withColumns({
        "url_length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"), "host_depth": depth(F.col("host"), "."),
        "path_depth": depth(F.col("path"), "/"), "entropy": _entropy(url),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "parameters": depth(url, "=")})
    return measured.join(suffixes, "suffix", "left").fillna(0.0, ["suffix_blocked", "suffix_allowed"])


def suffix_statistics(labelled: DataFrame) -> DataFrame:
    """Per host suffix: its share of all blocked and of all allowed addresses, as logarithms of counts."""
    blocked = F.sum((F.col("verdict") == "block").cast("long"))
    return labelled.groupBy("suffix").agg(F.log1p(blocked).alias("suffix_blocked"),
                                          F.log1p(F.count(F.lit(1)) - blocked).alias("suffix_allowed"))


def fit(labelled: DataFrame, sample_rows: int = 10_000) -> GBTClassificationModel | None:
    """Boosted trees over about ``sample_rows`` addresses with a ``verdict``; None if they all agree.

    The sample is drawn by a hash of the address, so a repeated fit sees the same rows.
    """
    kinds = {r["verdict"]: r["count"] for r in labelled.groupBy("verdict").count().collect()}
    if set(kinds) != {"block", "allow"}:
        return None
    share = min(1.0, sample_rows / sum(kinds.values()))
    drawn = labelled.where(F.pmod(F.xxhash64("url"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = drawn.withColumn("label", (F.col("verdict") == "block").cast("double"))
    rows = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(rows).select("label", "features")
    return GBTClassifier(maxIter=10, maxDepth=4, seed=3).fit(rows.coalesce(4))


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 10_000) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (block or allow) of every row of ``pages``.

    The longest fitting rule decides. Addresses that rules decide also serve as the
    labelled examples from which the trees learn to judge the others; ``blocked_score``
    is their estimate for every address. Where the rules give no example, or examples of
    one kind only, the others get that kind, or allow. A null address has an empty host
    and path, and is judged like any other. Other columns of ``pages`` are ignored.
    """
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    split = split.withColumn("found", apply_rules(F.col("host"), F.col("path"), rules))
    split = split.select("page_id", "url", "host", "path", "found.rule", "found.verdict",
                         F.substring_index("host", ".", -1).alias("suffix"))
    labelled = split.where(F.col("verdict").isNotNull())
    features = _features(split, suffix_statistics(labelled))
    model = fit(features.where(F.col("verdict").isNotNull()), sample_rows)
    if model is None:
        only = labelled.select("verdict").first()
        scored = split.withColumn("blocked_score", F.lit(float(only is not None and only[0] == "block")))
    else:
        scored = model.transform(VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(features))
        scored = scored.withColumn("blocked_score", vector_to_array("probability")[1])
    guess = F.when(F.col("blocked_score") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", guess).alias("verdict"), "blocked_score")


def judge_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge(spark.read.parquet(f"{source_dir}/pages.parquet"))
