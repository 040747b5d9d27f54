"""Compares a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb

RAW_TABLES = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
              "erp_px_cat_g1v2"]


def duckdb_rows(source_dir: Path, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(df, source_dir: Path, sql: str, ordered: bool = False) -> int:
    """Asserts equal columns and equal multisets of rows (and order when ``ordered``)."""
    cols, expected = duckdb_rows(source_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    g, e = normalized(got), normalized(expected)
    if g != e:
        gs, es = set(g), set(e)
        raise AssertionError(f"{len(g)} vs {len(e)} rows; only spark: {sorted(gs - es, key=_key)[:5]}; "
                             f"only duckdb: {sorted(es - gs, key=_key)[:5]}")
    return len(g)
