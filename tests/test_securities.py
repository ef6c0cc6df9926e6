"""Jobs that follow securities over time agree with plain Python on rows made up for the test."""

from __future__ import annotations

import collections
import datetime as dt
import os
from decimal import Decimal

import pytest
from pregao.layout import QUOTE_COLUMNS, QUOTES_SCHEMA
from pregao.operators import identity as idt
from pregao.operators import prices as prc
from pregao.operators.master import build_master
from pregao.plans.ingest import text_quote_rows
from pregao.sources.tables import read_quote_lines, read_quotes_input

import brute


def quotes(spark, *rows):
    """Quote rows with the given columns; the others are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in QUOTE_COLUMNS) for r in rows], QUOTES_SCHEMA)


def q(day, ticker, isin, name="ALFA", **more):
    return {"DATA_PREGAO": day and dt.date(2024, 1, day), "CODNEG": ticker, "CODISI": isin, "NOMRES": name, **more}


A, B = "BRALFAACNOR1", "BRBETAACNOR2"


def test_a_reused_ticker_has_a_period_for_each_holder(spark):
    rows = [q(2, "XPTO3", A), q(2, "XPTO3", A), q(5, "XPTO3", A), q(9, "XPTO3", B), q(9, "XPTO3", "Z"), q(20, "XPTO3", A), q(1, "OUTR3", B), q(None, "XPTO3", B), q(3, None, B)]
    got = sorted(map(tuple, idt.ticker_periods(quotes(spark, *rows)).collect()))
    d = lambda n: dt.date(2024, 1, n)
    assert got == [("OUTR3", d(1), B, d(1), None), ("XPTO3", d(2), A, d(5), d(8)), ("XPTO3", d(9), B, d(9), d(19)), ("XPTO3", d(20), A, d(20), None)]


def test_dated_quotes_leave_out_later_holders_and_keep_rows_without_isin(spark):
    rows = [q(2, "XPTO3", A), q(4, "XPTO3", None, None), q(9, "XPTO3", B, "BETA"), q(10, "XPTO3", None, None), q(3, "XPTO3F", A), q(1, "XPTO3", None), q(2, "XPTO3", A)]
    table = quotes(spark, *rows)
    found = idt.dated_entity_quotes(table, build_master(table), "alfa")
    assert found.columns == list(QUOTE_COLUMNS)
    assert sorted((r.DATA_PREGAO.day, r.CODISI or "") for r in found.collect()) == [(2, A), (2, A), (4, "")]
    assert idt.dated_entity_quotes(table, build_master(table), "alfa", "2024-01-03").count() == 1
    assert idt.dated_entity_quotes(table, build_master(table), "nobody").count() == 0


def test_totals_count_repeated_rows_once_and_hold_large_sums(spark):
    huge = 999_999_999_999_999_999
    rows = [q(d, "AAAA3", A, FATCOT=1, VOLTOT=Decimal(10), QUATOT=huge) for d in range(1, 21)]
    rows += [rows[0], q(1, "AAAA3", A, FATCOT=1, VOLTOT=Decimal(4)), q(1, "BBBB3", B, FATCOT=1, VOLTOT=Decimal(200)), q(1, "CCCC3", B, FATCOT=1), q(1, "DDDD3", B, VOLTOT=Decimal(999))]
    table = quotes(spark, *rows)
    assert [tuple(r) for r in prc.most_traded_tickers(table).collect()] == [(1, "AAAA3", Decimal(200), 20), (2, "BBBB3", Decimal(200), 1)]
    assert [tuple(r) for r in prc.most_traded_tickers(table, "2024-01-02", k=1).collect()] == [(1, "AAAA3", Decimal(190), 19)]
    bar = prc.monthly_bars(table).where("CODNEG = 'AAAA3'").first()
    assert (bar.quantity, bar["value"], bar.days) == (20 * huge, Decimal(200), 20)


def rebuilt_master(spark, folder):
    rows = read_quotes_input(spark, folder).unionByName(text_quote_rows(read_quote_lines(spark, folder)))
    return build_master(rows).collect()
