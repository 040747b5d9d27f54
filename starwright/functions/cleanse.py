"""Column expressions that cleanse raw values.

Each function takes and returns a ``Column`` so it runs inside a Spark
projection, under whole-stage code generation, with no Python per row.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_key(c: ColumnLike) -> Column:
    """Comparison form of a text key: letter case and trailing spaces ignored.

    Source systems compare keys without regard to case or trailing blanks, so
    joins and groupings on text keys use this form while the stored value keeps
    its original spelling.
    """
    return F.upper(F.rtrim(_col(c)))


def trim_spaces(c: ColumnLike) -> Column:
    """Removes leading and trailing U+0020 spaces; tabs and non-breaking spaces stay."""
    return F.trim(_col(c))


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trims the listed text columns in place, keeping column order."""
    wanted = set(columns)
    return df.select(*[trim_spaces(n).alias(n) if n in wanted else F.col(n) for n in df.columns])


def decode_codes(c: ColumnLike, mapping: Mapping[str, str], default: str) -> Column:
    """Closed code list: trims and upper-cases the value, then looks it up.

    ``mapping`` goes from code to label; several codes may share a label.
    Unknown, blank and null values get ``default``.
    """
    norm = F.upper(F.trim(_col(c)))
    expr = None
    for code, label in mapping.items():
        expr = F.when(norm == code, label) if expr is None else expr.when(norm == code, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def normalize_values(c: ColumnLike, aliases: Mapping[str, str], missing: str) -> Column:
    """Open mapping: expands known aliases and labels blank or null as missing.

    Aliases match the trimmed, upper-cased value. Anything else passes through
    trimmed, in its own spelling.
    """
    trimmed = F.trim(_col(c))
    norm = F.upper(trimmed)
    expr = F.when(trimmed.isNull() | (trimmed == ""), missing)
    for alias, label in aliases.items():
        expr = expr.when(norm == alias, label)
    return expr.otherwise(trimmed)


def split_key_category(c: ColumnLike, length: int = 5) -> Column:
    """Category part of a composite product key: its first characters, '-' as '_'."""
    return F.translate(F.substring(_col(c), 1, length), "-", "_")


def split_key_rest(c: ColumnLike, start: int = 7) -> Column:
    """Product-number part of a composite key: the text from position ``start`` on."""
    return F.substr(_col(c), F.lit(start))


def strip_prefix(c: ColumnLike, prefix: str) -> Column:
    """Removes one leading ``prefix``, matched in any letter case."""
    col = _col(c)
    return F.when(F.upper(F.substring(col, 1, len(prefix))) == prefix.upper(),
                  F.substr(col, F.lit(len(prefix) + 1))).otherwise(col)


def remove_separator(c: ColumnLike, sep: str = "-") -> Column:
    """Removes every occurrence of ``sep``."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def capitalize(c: ColumnLike) -> Column:
    """First character upper case, the rest lower case; null becomes ''.

    Unlike ``initcap`` it does not capitalise later words ('N/A' -> 'N/a').
    """
    col = _col(c)
    return F.concat_ws("", F.upper(F.substring(col, 1, 1)), F.lower(F.substr(col, F.lit(2))))


def prefer_source(primary: ColumnLike, fallback: ColumnLike, missing: str) -> Column:
    """Primary value unless it is the missing label (any case), then the fallback, then the label."""
    p = _col(primary)
    return F.when(F.upper(p) != missing.upper(), p).otherwise(F.coalesce(_col(fallback), F.lit(missing)))


def int_to_date(c: ColumnLike) -> Column:
    """Reads a ``yyyymmdd`` integer as a date.

    Values that are not positive, not exactly 8 digits, or not a real calendar
    day become null. No year range applies.
    """
    col = _col(c)
    year = F.call_function("div", col, F.lit(10000)).cast("int")
    month = (F.call_function("div", col, F.lit(100)) % 100).cast("int")
    day = (col % 100).cast("int")
    # Integer parts into one built-in that yields null for impossible days: no string parse,
    # and a small expression (filters on the parsed date are pushed below the projection and
    # repeat it; large generated methods are not JIT-compiled).
    parts = F.call_function("try_make_timestamp_ntz", year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(col.between(10000000, 99999999), parts.cast("date"))


def truncate_to_date(c: ColumnLike) -> Column:
    """Drops the time of day."""
    return _col(c).cast("date")


def null_future_dates(c: ColumnLike, as_of: datetime.date) -> Column:
    """Null for dates after ``as_of``; ``as_of`` itself and old dates stay."""
    col = _col(c)
    return F.when(col <= F.lit(as_of), col)


def repair_amount(amount: ColumnLike, qty: ColumnLike, price: ColumnLike) -> Column:
    """Line amount, recomputed as quantity times |price| when it is missing, not positive or inconsistent.

    A comparison with null counts as false, so a positive amount stays when the
    recomputed value is null.
    """
    a, q, p = _col(amount), _col(qty), _col(price)
    expected = q * F.abs(p)
    return F.when(a.isNull() | (a <= 0) | (a != expected), expected).otherwise(a)


def derive_price(amount: ColumnLike, qty: ColumnLike, price: ColumnLike) -> Column:
    """Unit price; when not positive, the raw amount divided by quantity, truncated toward zero.

    Zero or null quantity gives null.
    """
    a, q, p = _col(amount), _col(qty), _col(price)
    return F.when(p > 0, p).otherwise(F.call_function("div", a, F.nullif(q, F.lit(0))))


def whole_years_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Number of complete years from ``start`` to ``end`` (an age in years)."""
    s, e = _col(start), _col(end)
    not_yet = (F.month(e) < F.month(s)) | ((F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s)))
    return F.year(e) - F.year(s) - F.when(not_yet, 1).otherwise(0)
