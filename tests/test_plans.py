"""Physical plans: pushed filters, pruned partitions, no Python in JVM-only jobs, no pair joins."""

from __future__ import annotations

import contextlib
import io
import os

from pregao.jobs import lookups
from pregao.operators.master import build_master
from pregao.plans import ingest
from pregao.sources.tables import read_archive_listing, read_quote_lines, read_quotes_input

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_master_is_one_partial_aggregate_without_python(spark, data_root):
    p = plan(build_master(read_quotes_input(spark, os.path.join(data_root, "sf0.001"))))
    assert not any(n in p for n in PYTHON_NODES)
    assert "partial_min" in p and "partial_collect_set" in p
    assert p.count("hashpartitioning(CODISI") == 1
    read_schema = p.split("ReadSchema:")[1].split("\n")[0]
    assert read_schema.count(":") == 5


def test_text_ingestion_stays_in_the_jvm(spark, data_root):
    p = plan(ingest.text_quote_rows(read_quote_lines(spark, os.path.join(data_root, "sf0.001"))))
    assert not any(n in p for n in PYTHON_NODES)
    assert not any(n in p for n in PAIR_NODES)


def test_archive_ingestion_uses_python_only_to_unzip(spark, data_root):
    p = plan(ingest.zip_quote_rows(read_archive_listing(spark, os.path.join(data_root, "sf0.001"))))
    assert "MapInArrow" in p
    assert not any(n in p for n in ("BatchEvalPython", "ArrowEvalPython"))


def test_top_k_does_not_sort_everything(spark, data_root):
    p = plan(lookups.top_by_volume(spark, os.path.join(data_root, "sf0.001")))
    assert "TakeOrderedAndProject" in p
