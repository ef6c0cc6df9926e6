"""Batch searches agree with a row-by-row search over every request and asset."""

from __future__ import annotations

import collections
import contextlib
import datetime as dt
import io
import os
import re

import pytest
from pregao.operators.master import build_master
from pregao.plans import search_index
from pregao.sources.tables import read_quote_lines, read_quotes_input

def brute_match(q: str, row) -> bool:
    hist = row["TICKERS_HISTORICOS"] or ""
    word = re.search(r"(?<![\w])" + re.escape(q) + r"(?![\w])", hist) is not None
    return word or q in (row["NOMES_HISTORICOS"] or "") or row["CODISI"] == q


def brute_search(requests, master_rows):
    order = sorted(master_rows, key=lambda r: (r["ULTIMO_TICKER"] is None, r["ULTIMO_TICKER"] or "", r["CODISI"]))
    out = []
    for req in requests:
        if req["query_text"] is None:
            continue
        q = req["query_text"].upper()
        hits = [r for r in order if brute_match(q, r)]
        out += [(req["search_id"], r["CODISI"], r["ULTIMO_TICKER"], i + 1) for i, r in enumerate(hits)]
    return out


def _requests(spark, rows):
    return spark.createDataFrame(
        rows, "search_id bigint, query_text string, asset_class string, start_date date, end_date date, requested_at timestamp"
    )


def of_class(q, klass) -> bool:
    if klass == "equity":
        return q["CODBDI"] in (2, 96) and q["TPMERC"] in (10, 20)
    if klass == "fii":
        return q["CODBDI"] == 12
    return klass != "bdr" or "DR" in (q["ESPECI"] or "").upper()


def _same_search(spark):
    """Made-up requests that all find every asset."""
    return _requests(spark, [(i, "", None, None, None, dt.datetime(2025, 1, 10)) for i in range(40)])


def test_extending_the_index_compares_new_grams_with_changed_assets_only(spark, data_root, workdir, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    search_index.build(read_quotes_input(spark, folder), workdir)
    plan = io.StringIO()

    def explained(store, df):
        with contextlib.redirect_stdout(plan):
            df.explain()

    monkeypatch.setattr(search_index.TableStore, "append", explained)
    search_index.extend(read_quote_lines(spark, folder), workdir)
    assert plan.getvalue().count("LeftSemi") == 2  # the master and the index, each cut to the changed assets
