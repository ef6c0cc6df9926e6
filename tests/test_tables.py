"""Stored tables: atomic replacement, idempotent appends, loads that survive stops."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest

import brute
import records as rec
from pregao.layout import MASTER_COLUMNS, QUOTE_COLUMNS
from pregao.operators.master import build_master
from pregao.plans import incremental as inc
from pregao.plans import ingest
from pregao.plans import tables as tb
from pregao.plans.build import QuoteCatalog, full_build, write_dimensions
from pregao.plans.store import TableStore
from pregao.sources.tables import read_archive_listing, read_input, read_quote_lines, read_quotes_input
from pregao.streaming.ingest_stream import read_lines_stream, start_stream_ingest


def _bag(df, cols=QUOTE_COLUMNS):
    return collections.Counter(tuple(r) for r in df.select(*cols).collect())


def test_replace_is_atomic_and_append_is_idempotent(spark, workdir):
    path = os.path.join(workdir, "t")
    store = TableStore(spark, path)
    store.replace(spark.createDataFrame([(1,), (2,)], "x int"))
    assert sorted(r.x for r in store.read().collect()) == [1, 2]
    # A write that fails midway leaves the committed table as it was.
    bad = spark.createDataFrame([(3,), (0,)], "x int").selectExpr("10 / x AS y")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        store.replace(bad)
    assert sorted(r.x for r in store.read().collect()) == [1, 2]
    assert store.append(spark.createDataFrame([(5,)], "x int"), token="file-a") is not None
    assert store.append(spark.createDataFrame([(5,)], "x int"), token="file-a") is None
    assert sorted(r.x for r in store.read().collect()) == [1, 2, 5]
    store.replace(spark.createDataFrame([(9,)], "x int"))
    assert [r.x for r in store.read().collect()] == [9]


def test_quotes_round_trip(spark, data_root, workdir):
    q = read_quotes_input(spark, os.path.join(data_root, "odd"))
    path = os.path.join(workdir, "quotes")
    tb.write_quotes(q, path)
    back = tb.read_quotes(spark, path)
    assert "trade_year" in back.columns
    assert _bag(tb.without_partition(back)) == _bag(q)
    assert tb.without_partition(back).schema == q.schema


def test_incremental_runs_are_idempotent_and_resume(spark, data_root, workdir):
    folder = os.path.join(data_root, "sf0.01")
    lines = read_quote_lines(spark, folder)
    ledger = read_input(spark, folder, "load_ledger")
    done = {r.source_file for r in ledger.where("status = 'done'").collect()}
    raw = [tuple(r) for r in lines.collect()]
    want = collections.Counter(brute.quotes_of_lines([r for r in raw if r[0] not in done]))

    straight = os.path.join(workdir, "straight")
    inc.seed_ledger(spark, straight, ledger)
    first = inc.incremental_ingest(spark, lines, straight)
    assert _bag(first) == want
    again = inc.incremental_ingest(spark, lines, straight)
    assert again.count() == 0
    table = tb.read_quotes(spark, os.path.join(straight, "quotes"))
    assert _bag(table) == want
    entries = inc.read_ledger(spark, straight).where("run_id IS NOT NULL").collect()
    counts = {r.source_file: r.rows_loaded for r in entries if r.status == "done"}
    per_file = collections.Counter(r[0] for r in raw if r[0] not in done and r[0].lower().endswith(".txt"))
    assert set(counts) == set(per_file)
    assert len({r.entry_id for r in inc.read_ledger(spark, straight).collect()}) == inc.read_ledger(spark, straight).count()

    for stop in ("started", "rows"):
        stopped = os.path.join(workdir, f"stopped-{stop}")
        inc.seed_ledger(spark, stopped, ledger)
        inc.incremental_ingest(spark, lines, stopped, stop_after=stop)
        inc.incremental_ingest(spark, lines, stopped)
        assert _bag(tb.read_quotes(spark, os.path.join(stopped, "quotes"))) == want
        assert inc.incremental_ingest(spark, lines, stopped).count() == 0


def test_stream_ingest_restarts_without_loss_or_repeat(spark, data_root, workdir):
    folder = os.path.join(data_root, "sf0.01")
    lines = read_quote_lines(spark, folder)
    names = sorted({r.source_file for r in lines.select("source_file").distinct().collect()})
    landing = os.path.join(workdir, "landing")
    quotes_path = os.path.join(workdir, "ds", "quotes")
    checkpoint = os.path.join(workdir, "ds", "_ckpt")
    half = len(names) // 2
    for i, n in enumerate(names[:half]):
        lines.where(lines.source_file == n).coalesce(1).write.parquet(os.path.join(landing, f"arrival-{i:03d}"))
    stream = read_lines_stream(spark, landing + "/*", files_per_batch=3)
    start_stream_ingest(stream, quotes_path, checkpoint).awaitTermination()
    for i, n in enumerate(names[half:], start=half):
        lines.where(lines.source_file == n).coalesce(1).write.parquet(os.path.join(landing, f"arrival-{i:03d}"))
    start_stream_ingest(read_lines_stream(spark, landing + "/*", files_per_batch=3), quotes_path, checkpoint).awaitTermination()
    start_stream_ingest(read_lines_stream(spark, landing + "/*"), quotes_path, checkpoint).awaitTermination()
    want = collections.Counter(brute.quotes_of_lines([tuple(r) for r in lines.collect()]))
    assert _bag(tb.read_quotes(spark, quotes_path)) == want


def test_master_refresh_equals_rebuild(spark, data_root, workdir):
    folder = os.path.join(data_root, "odd")
    history = read_quotes_input(spark, folder)
    new_rows = ingest.text_quote_rows(read_quote_lines(spark, folder))
    state = inc.master_state(history)
    refreshed = inc.publish(inc.refresh_master_state(state, new_rows))
    rebuilt = build_master(history.unionByName(new_rows))
    assert _bag(refreshed, MASTER_COLUMNS) == _bag(rebuilt, MASTER_COLUMNS)
    inc.write_master_state(state, workdir)
    again = inc.publish(inc.refresh_master_state(inc.read_master_state(spark, workdir), new_rows))
    assert _bag(again, MASTER_COLUMNS) == _bag(rebuilt, MASTER_COLUMNS)


def test_full_build_and_catalog(spark, data_root, workdir):
    folder = os.path.join(data_root, "sf0.01")
    listing = read_archive_listing(spark, folder)
    result = full_build(spark, listing, workdir)
    cat = QuoteCatalog(spark, workdir)
    expected_rows = collections.Counter(brute.quotes_of_archives([(r.path, r.content) for r in listing.collect()]))
    assert _bag(tb.without_partition(cat.quotes)) == expected_rows
    assert _bag(cat.master, MASTER_COLUMNS) == _bag(build_master(tb.read_quotes(spark, result.quotes)), MASTER_COLUMNS)
    assert cat.codbdi.count() == 43 and cat.tpmerc.count() == 10
    report = {r.source: (r.rows, r.error) for r in TableStore(spark, os.path.join(workdir, "ingest_report")).read().collect()}
    assert any(e for _, e in report.values())
    assert sum(n for n, _ in report.values()) == sum(expected_rows.values())
    exported = tb.read_csv_export(spark, result.exports["security_master"], MASTER_COLUMNS)
    assert _bag(exported, MASTER_COLUMNS) == _bag(cat.master, MASTER_COLUMNS)
    assert cat.get_quotes(asset_class="equity").count() > 0
    with pytest.raises(FileNotFoundError):
        QuoteCatalog(spark, os.path.join(workdir, "missing"))


def test_csv_export_keeps_nulls_empties_and_quotes(spark, workdir):
    rows = [("BR1", None, 'A "B", C', "", "X | Y", "ÁÇÃ"), ("BR2", " AB3 ", "\t", " ", "x ", " y")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in MASTER_COLUMNS))
    path = tb.export_csv(df, os.path.join(workdir, "exp"))
    back = tb.read_csv_export(spark, path, MASTER_COLUMNS).collect()
    assert [tuple(r) for r in back] == rows


def test_dimensions_from_stored_quotes(spark, data_root, workdir):
    q = read_quotes_input(spark, os.path.join(data_root, "sf0.001"))
    path = os.path.join(workdir, "quotes")
    tb.write_quotes(q, path)
    _c, _t, master_path, exports = write_dimensions(spark, workdir)
    assert set(exports) == {"security_master", "codbdi", "tpmerc"}
    bdi = tb.read_csv_export(spark, exports["codbdi"], ["CODBDI", "DESCRICAO_CODBDI"]).collect()
    assert len(bdi) == 43 and ("56", "LEILão DE AÇÕES") in [tuple(r) for r in bdi]
    assert TableStore(spark, os.path.join(workdir, "security_master")).read().count() == q.where("CODISI IS NOT NULL").select("CODISI").distinct().count()


def test_day_dates_in_records_helpers():
    assert rec.render(rec.quote("ABCD3", dt.date(2024, 1, 2)))[2:10] == b"20240102"


def test_stream_of_whole_text_files(spark, workdir):
    from pregao.streaming.ingest_stream import read_text_file_stream

    day = dt.date(2024, 1, 2)
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    quotes_path = os.path.join(workdir, "ds", "quotes")
    checkpoint = os.path.join(workdir, "ds", "_ckpt")

    def drop(name, tickers):
        body = b"\r\n".join([rec.header(), *[rec.render(rec.quote(t, day)) for t in tickers], rec.trailer()])
        with open(os.path.join(landing, name), "wb") as f:
            f.write(body)

    drop("D1.TXT", ["AAAA3", "BBBB4"])
    start_stream_ingest(read_text_file_stream(spark, landing), quotes_path, checkpoint).awaitTermination()
    drop("D2.txt", ["CCCC3"])
    drop("ignored.csv", ["DDDD3"])
    start_stream_ingest(read_text_file_stream(spark, landing), quotes_path, checkpoint).awaitTermination()
    start_stream_ingest(read_text_file_stream(spark, landing), quotes_path, checkpoint).awaitTermination()
    got = sorted(r.CODNEG for r in tb.read_quotes(spark, quotes_path).collect())
    assert got == ["AAAA3", "BBBB4", "CCCC3"]


def test_no_input_leaves_the_table_alone(spark, data_root, workdir):
    from pregao.plans.build import ingest_text_files

    folder = os.path.join(data_root, "sf0.001")
    lines = read_quote_lines(spark, folder)
    quotes_path, _ = ingest_text_files(spark, lines, workdir)
    before = _bag(tb.read_quotes(spark, quotes_path))
    ingest_text_files(spark, lines.limit(0), workdir)
    assert _bag(tb.read_quotes(spark, quotes_path)) == before
    empty_listing = read_archive_listing(spark, folder).where("path LIKE '%.nothing'")
    full_build(spark, empty_listing, workdir)
    assert _bag(tb.read_quotes(spark, quotes_path)) == before
    cat = QuoteCatalog(spark, workdir)
    with pytest.warns(UserWarning):
        cat.asset_info("QUARTZITA")


def test_command_line_build_load_and_query(spark, data_root, workdir, capsys):
    import zipfile as zf_mod

    from pregao.__main__ import main

    day = dt.date(2024, 1, 2)
    archives_dir = os.path.join(workdir, "archives")
    daily_dir = os.path.join(workdir, "daily")
    dataset = os.path.join(workdir, "ds")
    os.makedirs(archives_dir)
    os.makedirs(daily_dir)
    body = b"\n".join([rec.header(), rec.render(rec.quote("ABCD3", day, isin="BRABCD000001", NOMRES="ALFA")), rec.trailer()])
    with open(os.path.join(archives_dir, "A.zip"), "wb") as f:
        f.write(rec.zip_bytes({"M01.TXT": body}))
    assert zf_mod.is_zipfile(os.path.join(archives_dir, "A.zip"))
    assert main(["build", "--archives", archives_dir, "--dataset", dataset]) == 0
    later = dt.date(2024, 2, 1)
    daily = b"\r\n".join([rec.header(), rec.render(rec.quote("ABCD4", later, isin="BRABCD000001", NOMRES="ALFA NOVA")), rec.trailer()])
    with open(os.path.join(daily_dir, "D01.TXT"), "wb") as f:
        f.write(daily)
    assert main(["load", "--daily", daily_dir, "--dataset", dataset, "--refresh-master"]) == 0
    assert main(["load", "--daily", daily_dir, "--dataset", dataset, "--refresh-master"]) == 0
    cat = QuoteCatalog(spark, dataset)
    assert sorted(r.CODNEG for r in tb.without_partition(cat.quotes).collect()) == ["ABCD3", "ABCD4"]
    m = cat.master.collect()
    assert [(r.ULTIMO_TICKER, r.TICKERS_HISTORICOS, r.NOMES_HISTORICOS) for r in m] == [("ABCD4", "ABCD3 | ABCD4", "ALFA | ALFA NOVA")]
    capsys.readouterr()
    assert main(["quotes", "--dataset", dataset, "--entity", "alfa"]) == 0
    assert "ABCD4" in capsys.readouterr().out
    out_dir = os.path.join(workdir, "out")
    assert main(["search", "--dataset", dataset, "--query", "ABCD3", "--first", "--out", out_dir]) == 0
    before = _bag(tb.read_quotes(spark, os.path.join(dataset, "quotes"), lineage=True).drop("trade_year"), QUOTE_COLUMNS + ("source_file",))
    assert main(["compact", "--dataset", dataset]) == 0
    store = TableStore(spark, os.path.join(dataset, "quotes"))
    assert len(store.current()) == 1
    after = tb.read_quotes(spark, os.path.join(dataset, "quotes"), lineage=True).drop("trade_year")
    assert _bag(after, QUOTE_COLUMNS + ("source_file",)) == before
