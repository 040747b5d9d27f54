"""Data-quality operators. Each returns the offending rows or values; empty means pass.

They are ordinary DataFrame queries, so a check over a large table is a scan
with a pushed-down filter, or a partial-then-final aggregate.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.cleanse import fold_key
from starwright.operators.dimensional import BROADCAST_MAX_BYTES
from starwright.operators.rows import group_count, sort_rows
from starwright.session import Staged

#: Memory that one broadcast word of key bits takes, with its number and the hash table's share.
_WORD_BYTES = 48


def check_primary_key(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Key values that repeat, plus the null key even if it occurs once, with their row counts."""
    counted = group_count(df, keys, count_name=count_name)
    null_key = None
    for k in keys:
        null_key = F.col(k).isNull() if null_key is None else null_key | F.col(k).isNull()
    return counted.filter((F.col(count_name) > 1) | null_key)


def check_unique(df: DataFrame, keys: Sequence[str], count_name: str = "duplicate_count") -> DataFrame:
    """Key values occurring on more than one row; a single null passes."""
    return group_count(df, keys, 2, count_name)


def check_unique_folded(df: DataFrame, key: str, count_name: str) -> DataFrame:
    """Text keys repeated when compared ignoring case and trailing spaces.

    One row per repeated group: its smallest spelling (binary order) and row count.
    """
    return (df.groupBy(fold_key(key).alias("__fold"))
            .agg(F.min(key).alias(key), F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) > 1)
            .select(key, count_name))


def padded(c: str) -> Column:
    """True where a text value has leading or trailing U+0020 spaces; false for null."""
    return F.coalesce(F.col(c) != F.trim(F.col(c)), F.lit(False))


def any_padded(columns: Sequence[str], side: str = "both") -> Column:
    """True where any listed column has padding on the given side ('both' or 'leading')."""
    return reduce(or_, [padded(c) if side == "both" else F.coalesce(F.col(c) != F.ltrim(F.col(c)), F.lit(False)) for c in columns])


def check_whitespace(df: DataFrame, columns: Sequence[str], side: str = "both") -> DataFrame:
    """Rows in which any listed column has padding on the given side ('both' or 'leading')."""
    return df.filter(any_padded(columns, side))


def negative(column: str) -> Column:
    """True where a value is null or below zero."""
    return F.col(column).isNull() | (F.col(column) < 0)


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is null or below zero; zero passes."""
    return df.filter(negative(column))


def out_of_order(earlier: str, later: Sequence[str]) -> Column:
    """True where ``earlier`` falls after any of ``later``; false for equal and null dates."""
    return reduce(or_, [F.coalesce(F.col(earlier) > F.col(c), F.lit(False)) for c in later])


def check_date_order(df: DataFrame, earlier: str, later: Sequence[str]) -> DataFrame:
    """Rows in which ``earlier`` falls after any of ``later``; equal and null dates pass."""
    return df.filter(out_of_order(earlier, later))


def check_int_dates(df: DataFrame, column: str, lo: int = 19000101, hi: int = 20500101) -> DataFrame:
    """Raw integer dates outside ``lo..hi`` (hence also non-positive or not 8 digits); 0 shown as null."""
    c = F.col(column)
    return df.filter(~c.between(lo, hi)).select(F.nullif(c, F.lit(0)).alias(column))


def bad_amounts(amount: str, qty: str, price: str) -> Column:
    """True where amount, quantity and price are inconsistent, null or not positive."""
    a, q, p = F.col(amount), F.col(qty), F.col(price)
    return (a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0)
            | F.coalesce(a != q * p, F.lit(False)))


def check_amounts(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct (amount, quantity, price) triples that are inconsistent, null or not positive, sorted."""
    return sort_rows(df.filter(bad_amounts(amount, qty, price)).select(amount, qty, price).distinct(), [amount, qty, price])


def outside(column: str, lo: datetime.date, hi: datetime.date) -> Column:
    """True where a date lies before ``lo`` or after ``hi``."""
    return (F.col(column) < F.lit(lo)) | (F.col(column) > F.lit(hi))


def check_date_range(df: DataFrame, column: str, lo: datetime.date, hi: datetime.date) -> DataFrame:
    """Distinct dates before ``lo`` or after ``hi``; null passes."""
    return df.filter(outside(column, lo, hi)).select(column).distinct()


def profile_domain(df: DataFrame, column: str, sort: bool = False) -> DataFrame:
    """A column's distinct values for review, optionally sorted (nulls first, binary order)."""
    out = df.select(column).distinct()
    return sort_rows(out, [column]) if sort else out


def without_known_keys(fact: DataFrame, lookups: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """The fact rows whose key is null or missing in any of the lookups, ``(dim, key)``.

    A lookup's keys, whole numbers named alike on both sides, become bits: one 64-bit word
    for each 64 numbers in a row, so dense surrogate keys take a hundredth of the dimension's
    size. The words are counted and broadcast, and no fact row is shuffled. If a lookup has too
    many words for that, all fact rows are returned.
    """
    unknown, marked = F.lit(False), fact
    for i, (dim, key) in enumerate(lookups):
        word, bits = f"__word{i}", f"__bits{i}"
        in_word = F.shiftright(F.col(key).cast("long"), 6)
        place = F.col(key).cast("long").bitwiseAND(F.lit(63)).cast("int")
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
        words = Staged(dim.where(F.col(key).isNotNull()).groupBy(in_word.alias(word)).agg(F.bit_or(bit).alias(bits)), "key-bits").df
        if words.count() * _WORD_BYTES > BROADCAST_MAX_BYTES:
            return fact
        marked = marked.join(F.broadcast(words), in_word == F.col(word), "left")
        unknown = unknown | F.coalesce(F.getbit(bits, place) == 0, F.lit(True))
    return marked.where(unknown).select(*fact.columns)


def check_orphans(fact: DataFrame, lookups: Sequence[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """Fact rows lacking a match in any dimension, with one attribute of each dimension.

    Each lookup is ``(dim, surrogate_key, attribute, output_name)``. Rows whose keys are
    all known are left out first, without a shuffle; then each dimension is left-joined on its
    surrogate key and a row is kept when any join found nothing (a null key included). Surrogate keys
    start at 1, so null keys are joined as various negative numbers: these match
    nothing either, and spread over all tasks.
    """
    out = without_known_keys(fact, [(dim, key) for dim, key, _, _ in lookups])
    missing = None
    spread = -1 - F.pmod(F.xxhash64(*fact.columns), F.lit(1 << 30))
    for i, (dim, key, attr, name) in enumerate(lookups):
        rk, flag = f"__orph_k{i}", f"__orph_m{i}"
        right = dim.select(F.col(key).alias(rk), F.col(attr).alias(name), F.lit(True).alias(flag))
        out = out.join(right, F.coalesce(F.col(key), spread) == F.col(rk), "left").drop(rk)
        test = F.col(flag).isNull()
        missing = test if missing is None else missing | test
    flags = [f"__orph_m{i}" for i in range(len(lookups))]
    return out.filter(missing).drop(*flags)


class Rule(NamedTuple):
    """A check that one row, or the count of one value, decides; several of them share a scan in ``find_all``.

    Shows ``columns`` of the rows that meet ``where`` (None: all rows): each such row, or
    with ``distinct`` each different value once. ``repeated`` names a count column instead:
    then a value is shown, with its count, if it is on several rows or null.
    """

    name: str
    columns: Sequence[str]
    where: Column | None = None
    distinct: bool = False
    repeated: str | None = None


def find_all(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Applies all rules in one scan of ``df``, and returns what they show.

    Each row has ``check_name``, ``found_rows`` (how many rows of ``df`` it stands for) and
    the columns that any rule shows, null where its own rule doesn't. Values are counted before
    they are shuffled.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    shown = [c for c in df.columns if any(c in r.columns for r in rules)]

    def finding(rule: Rule) -> Column:
        values = [(F.col(c) if c in rule.columns else F.lit(None).cast(types[c])).alias(c) for c in shown]
        each_row = F.lit(None).cast("long") if rule.distinct or rule.repeated else F.col("__row")
        found = F.struct(F.lit(rule.name).alias("check_name"), *values, each_row.alias("__row"))
        return found if rule.where is None else F.when(rule.where, found)

    numbered = df.withColumn("__row", F.monotonically_increasing_id())
    found = numbered.select(F.inline(F.array_compact(F.array(*map(finding, rules)))))
    counted = found.groupBy("check_name", *shown, "__row").agg(F.count(F.lit(1)).alias("found_rows"))
    single = [(F.col("check_name") == r.name) & (F.col("found_rows") == 1) & reduce(and_, [F.col(c).isNotNull() for c in r.columns])
              for r in rules if r.repeated]
    return (counted.where(~reduce(or_, single)) if single else counted).select("check_name", "found_rows", *shown)
