"""Each job that states its result in SQL agrees with DuckDB running that SQL."""

from __future__ import annotations

import collections
import os

import duckdb
import pytest

from pregao.jobs import lookups

TABLES = ("quotes", "quote_lines", "quote_archives", "load_ledger", "asset_searches")


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


def test_ordered_jobs_keep_their_order(spark, data_root):
    folder = os.path.join(data_root, "odd")
    for name in ("security_master", "sort_quotes", "sort_master", "tickers_date_quotes", "find_assets", "head_quotes", "top_by_volume"):
        got = [tuple(r) for r in getattr(lookups, name)(spark, folder).collect()]
        want = [tuple(r) for r in _duck(folder, getattr(lookups, name.upper() + "_SQL"))]
        assert got == want, name
