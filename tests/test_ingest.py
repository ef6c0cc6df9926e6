"""Raw daily files and zip archives decode exactly as the format rules say."""

from __future__ import annotations

import collections
import datetime as dt
import os
from decimal import Decimal

import pytest

import brute
import records as rec
from pregao.layout import QUOTE_COLUMNS
from pregao.operators import decode
from pregao.plans import ingest
from pregao.sources.tables import read_archive_listing, read_quote_lines


def _rows(df):
    return collections.Counter(tuple(r) for r in df.select(*QUOTE_COLUMNS).collect())


def _lines_df(spark, files: dict[str, list[bytes]]):
    data = [(name, i + 1, bytearray(b)) for name, lines in files.items() for i, b in enumerate(lines)]
    return spark.createDataFrame(data, "source_file string, line_no bigint, record binary")


def _listing_df(spark, items: list[tuple[str, bytes]]):
    data = [(p, dt.datetime(2024, 1, 1), len(c), bytearray(c)) for p, c in items]
    return spark.createDataFrame(data, "path string, modificationTime timestamp, length bigint, content binary")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_text_lines_match_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    lines = read_quote_lines(spark, folder)
    got = _rows(ingest.text_quote_rows(lines))
    want = collections.Counter(brute.quotes_of_lines([tuple(r) for r in lines.collect()]))
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archives_match_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    listing = read_archive_listing(spark, folder)
    got = _rows(ingest.zip_quote_rows(listing))
    want = collections.Counter(brute.quotes_of_archives([(r.path, r.content) for r in listing.collect()]))
    assert sum(want.values()) > 0
    assert got == want


def test_odd_records(spark):
    day = dt.date(2024, 1, 2)
    good = rec.render(rec.quote("ABCD3", day, close="12.34", NOMRES="AÇÃO ÉÓ"))
    files = {
        "A.TXT": [
            rec.header(),
            good + b"\r",  # CRLF line
            b"",  # blank line
            b" " * 40,  # all-space line
            good[:121],  # cut after column 121
            rec.render(rec.quote("ABCD4", day, DATA_PREGAO="20230230", DATVEN="00000000", PREULT="00000000012X4")),
            rec.render(rec.quote("NULL", day, NOMRES="N/A", ESPECI="nan", VOLTOT="9" * 18)),
            rec.trailer(),
        ],
        "EMPTY.TXT": [],
        "ONE.TXT": [rec.header()],
        "TWO.TXT": [rec.header(), rec.trailer()],
        "NOTRAILER.txt": [rec.header(), good, rec.render(rec.quote("LAST3", day))],
        "IGNORED.csv": [rec.header(), good, rec.trailer()],
    }
    lines = _lines_df(spark, {k: v for k, v in files.items() if v})
    out = ingest.text_quote_rows(lines, with_lineage=True).collect()
    by_file = collections.Counter(r["source_file"] for r in out)
    assert by_file == {"A.TXT": 4, "NOTRAILER.txt": 1}
    rows = [r for r in out if r["source_file"] == "A.TXT"]
    first = [r for r in rows if r["CODNEG"] == "ABCD3" and r["PREOFC"] is not None][0]
    assert first["NOMRES"] == "AÇÃO ÉÓ" and first["CODISI"] == "BRTEST000001"
    assert first["PREULT"] == Decimal("12.34") and first["DATVEN"] is None
    cut = [r for r in rows if r["PREOFC"] is None]
    assert len(cut) == 1 and cut[0]["PREULT"] == Decimal("12.34") and cut[0]["CODISI"] is None
    bad = [r for r in rows if r["CODNEG"] == "ABCD4"][0]
    assert bad["DATA_PREGAO"] is None and bad["PREULT"] is None
    marker = [r for r in rows if r["CODNEG"] is None][0]
    assert marker["NOMRES"] is None and marker["ESPECI"] is None
    assert marker["VOLTOT"] == Decimal("9999999999999999.99")
    want = brute.quotes_of_lines([(n, i + 1, b) for n, ls in files.items() for i, b in enumerate(ls)])
    assert _rows(ingest.text_quote_rows(lines)) == collections.Counter(want)


def test_header_and_trailer_by_position_even_with_gaps(spark):
    day = dt.date(2024, 1, 2)
    data = [
        ("G.TXT", 10, bytearray(rec.header())),
        ("G.TXT", 12, bytearray(rec.render(rec.quote("GAPX3", day)))),
        ("G.TXT", 30, bytearray(rec.trailer())),
    ]
    lines = spark.createDataFrame(data, "source_file string, line_no bigint, record binary")
    out = decode.drop_header_trailer(decode.text_lines(lines)).collect()
    assert [r["line_no"] for r in out] == [12]
