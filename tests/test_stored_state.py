"""Loads, builds, compactions and refreshes in any order neither lose nor double rows."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from decimal import Decimal

import pytest

from pregao.jobs import folders, ingestion
from pregao.layout import QUOTE_COLUMNS, QUOTES_SCHEMA
from pregao.operators.master import build_master, publish
from pregao.operators.search import ticker_word_match
from pregao.plans import build as bld
from pregao.plans import incremental as inc
from pregao.plans import tables as tb
from pregao.plans.store import TableStore

# One made-up record, typed by hand to the published positions.
RECORD = (
    "01" "20250102" "78" "ABCDA120    " "070" "ALFA        " "ON      NM" "015" "R$  "
    "0000000001234" "0000000002000" "0000000001000" "0000000001500" "0000000001999" "0000000001900" "0000000002001"
    "00007" "000000000000001200" "000000000001800050" "0000000012000" "0" "20250221" "0000001" "0000000000000" "BRABCDACNOR1" "104"
)
VALUES = (
    1, dt.date(2025, 1, 2), 78, "ABCDA120", 70, "ALFA", "ON      NM", 15, "R$",
    *map(Decimal, ("12.34", "20.00", "10.00", "15.00", "19.99", "19.00", "20.01")),
    7, 1200, Decimal("18000.50"), Decimal("120.00"), 0, dt.date(2025, 2, 21), 1, 0, "BRABCDACNOR1", 104,
)


def lines(spark, name, *records):
    rows = [(name, i, r.encode("latin-1")) for i, r in enumerate(["00HEADER", *records, "99TRAILER"], 1)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, record binary")


def record(ticker, isin="BRABCDACNOR1"):
    return RECORD.replace("ABCDA120", ticker.ljust(8)).replace("BRABCDACNOR1", isin)


def archive(spark, *members):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        for name, *records in members:
            z.writestr(name, "\n".join(["00HEADER", *records, "99TRAILER"]))
    return spark.createDataFrame([("file:/in/a.zip", bytearray(data.getvalue()))], "path string, content binary")


def tickers(spark, dataset):
    return sorted(r.CODNEG for r in tb.read_quotes(spark, tb.table_path(dataset, tb.QUOTES)).collect())


def master(spark, dataset):
    return sorted(map(str, publish(inc.read_master_state(spark, dataset)).collect()))


def test_a_record_typed_by_hand(spark, workdir):
    assert len(RECORD) == 245
    got = inc.incremental_ingest(spark, lines(spark, "D1.TXT", RECORD), workdir).collect()
    assert [tuple(r) for r in got] == [VALUES]


def test_files_loaded_before_a_build_are_loaded_again(spark, workdir):
    daily = lines(spark, "D1.TXT", record("AAAA3"))
    assert inc.incremental_ingest(spark, daily, workdir).count() == 1
    bld.full_build(spark, archive(spark, ("OLD.TXT", record("BBBB3"))), workdir)
    assert tickers(spark, workdir) == ["BBBB3"]
    assert inc.incremental_ingest(spark, daily, workdir).count() == 1
    assert inc.incremental_ingest(spark, daily, workdir).count() == 0
    assert tickers(spark, workdir) == ["AAAA3", "BBBB3"]


def test_compaction_between_a_stop_and_a_restart(spark, workdir):
    daily = lines(spark, "D1.TXT", record("AAAA3"))
    inc.incremental_ingest(spark, daily, workdir, stop_after="rows")
    tb.compact_quotes(spark, tb.table_path(workdir, tb.QUOTES))
    inc.incremental_ingest(spark, daily, workdir)
    assert tickers(spark, workdir) == ["AAAA3"]
    done = inc.read_ledger(spark, workdir).where("status = 'done'").collect()
    assert [(r.source_file, r.rows_loaded) for r in done] == [("D1.TXT", 1)]
    assert done[0].started_at < done[0].finished_at


def test_loading_into_a_table_without_file_names(spark, workdir):
    plain = spark.createDataFrame([VALUES], QUOTES_SCHEMA)
    tb.write_quotes(plain, tb.table_path(workdir, tb.QUOTES))
    got = inc.incremental_ingest(spark, lines(spark, "D1.TXT", record("AAAA3")), workdir)
    assert [r.CODNEG for r in got.collect()] == ["AAAA3"]
    assert tickers(spark, workdir) == ["AAAA3", "ABCDA120"]


def test_incomplete_manifests_are_ignored(spark, workdir):
    store = TableStore(spark, os.path.join(workdir, "t"))
    store.replace(spark.createDataFrame([(1,)], "x int"))
    for name, text in (("000000002.json", ""), ("000000003.json", '{"version": 3, "seg')):
        with open(os.path.join(workdir, "t", "_versions", name), "w") as f:
            f.write(text)
    assert [r.x for r in store.read().collect()] == [1]
    store.append(spark.createDataFrame([(2, "b")], "x int, y string"))
    assert sorted(map(tuple, store.read().collect())) == [(1, None), (2, "b")]


def test_an_empty_table_can_be_stored(spark, workdir):
    store = TableStore(spark, os.path.join(workdir, "t"))
    store.append(spark.createDataFrame([], "x int"))
    assert store.read().collect() == []


@pytest.mark.parametrize("stop", ["started", "rows", None])
def test_the_refreshed_master_equals_a_rebuild(spark, workdir, stop):
    inc.incremental_ingest(spark, lines(spark, "D1.TXT", record("AAAA3")), workdir)
    inc.refresh_stored_master(spark, workdir)
    inc.incremental_ingest(spark, lines(spark, "D2.TXT", record("AAAA4")), workdir, stop_after=stop)
    both = lines(spark, "D2.TXT", record("AAAA4")).unionByName(lines(spark, "D3.TXT", record("CCCC3", "BRCCCCACNOR1")))
    inc.incremental_ingest(spark, both, workdir)
    inc.refresh_stored_master(spark, workdir)
    rebuilt = build_master(tb.read_quotes(spark, tb.table_path(workdir, tb.QUOTES)))
    assert master(spark, workdir) == sorted(map(str, rebuilt.collect()))
    assert len(master(spark, workdir)) == 2
    tb.compact_quotes(spark, tb.table_path(workdir, tb.QUOTES))
    before = TableStore(spark, tb.table_path(workdir, tb.MASTER)).manifest().version
    inc.refresh_stored_master(spark, workdir)  # nothing new to read
    assert TableStore(spark, tb.table_path(workdir, tb.MASTER)).manifest().version == before


def test_text_files_alone_make_a_dataset(spark, data_root, workdir):
    folder = os.path.join(data_root, "sf0.001")
    got = folders.text_dataset(spark, folder, workdir).collect()
    want = folders.text_file_ingest(spark, folder).where("TPMERC = 10")
    assert len(got) == want.count() > 0


def test_cleaning_up_keeps_the_current_rows(spark, data_root, workdir):
    folder = os.path.join(data_root, "sf0.001")
    got = folders.clean_storage(spark, folder, workdir)
    want = spark.read.parquet(f"{folder}/quotes.parquet").select(*QUOTE_COLUMNS)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got.select(*QUOTE_COLUMNS)).isEmpty()
    assert len([x for x in os.listdir(os.path.join(workdir, "quotes")) if x.startswith("segment=")]) == 1


def test_cleaning_up_deletes_only_what_was_replaced(spark, workdir):
    path = os.path.join(workdir, "t")
    store = TableStore(spark, path)
    for x in (1, 2):
        store.replace(spark.createDataFrame([(x,)], "x int"))
    store.append(spark.createDataFrame([(3,)], "x int"), token="load")
    os.makedirs(os.path.join(path, "segment=other"))  # a write of another process, still in progress
    assert store.drop_replaced() == 3  # the first segment and two manifests
    assert sorted(r.x for r in store.read().collect()) == [2, 3]
    assert [x for x in os.listdir(os.path.join(path, "_versions")) if x.endswith(".json") and x[0] != "."] == ["000000003.json"]
    assert os.path.isdir(os.path.join(path, "segment=other"))
    assert store.has_token("load") and store.drop_replaced() == 0
    store.append(spark.createDataFrame([(4,)], "x int"))
    assert sorted(r.x for r in store.read().collect()) == [2, 3, 4]


def test_corrections_replace_once(spark, data_root, workdir):
    folder = os.path.join(data_root, "sf0.001")
    once = sorted(map(str, folders.apply_corrections(spark, folder, workdir).collect()))
    assert sorted(map(str, folders.apply_corrections(spark, folder, workdir).collect())) == once


def test_streaming_a_folder_of_part_files(spark, data_root, workdir):
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "quote_lines.parquet"))
    source.repartition(3).write.parquet(f"{workdir}/in/quote_lines.parquet")
    got = ingestion.stream_ingest_quotes(spark, f"{workdir}/in").count()
    assert got == ingestion.ingest_quotes(spark, f"{workdir}/in").count() > 0


def test_damaged_fields_are_listed(spark):
    bad = RECORD.replace("0000000001234", "00000012X4500"[:13]).replace("20250221", "20250230")
    from pregao.plans.corrections import unreadable_fields

    got = unreadable_fields(lines(spark, "D1.TXT", RECORD, bad, RECORD[:130], RECORD.replace("20250221", "99991231"))).collect()
    assert sorted(tuple(r)[1:3] for r in got) == [(3, "DATVEN"), (3, "PREABE"), (4, "RECORD")]


def test_an_empty_ticker_query_matches_every_row(spark):
    rows = spark.createDataFrame([("A",), (None,)], "TICKERS_HISTORICOS string")
    assert rows.where(ticker_word_match("")).count() == 2
