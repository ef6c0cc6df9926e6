from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pregao.llm import mixing
from tests.llm.conftest import words


def expected_targets(sizes):
    """Give out the mix by weight; cut sources at twice their size until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    total, cut = 1.5 * sum(sizes.values()), set()
    while True:
        rest = total - sum(2 * sizes[s] for s in cut)
        free = sum(weight[s] for s in names if s not in cut)
        target = {s: 2.0 * sizes[s] if s in cut else rest * weight[s] / free for s in names}
        above = {s for s in names if target[s] > 2 * sizes[s] + 1e-6}
        if not above:
            return target
        cut |= above


def check(rows, got):
    size, taken, target = defaultdict(int), defaultdict(int), {}
    sources = {r[0]: r[3] for r in rows}
    for r in rows:
        size[r[3]] += len(words(r[1]))
    assert sorted((r.doc_id or -1, r["size"]) for r in got) == sorted((r[0] or -1, len(words(r[1]))) for r in rows)
    for r in got:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
        assert r.source_size == size[sources[r.doc_id]]
    want = expected_targets(size)
    for s in size:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - want[s]) <= 1


@pytest.mark.parametrize("block", [7, 1024])
def test_each_source_gets_its_target(docs_frame, odd_docs, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", block)
    monkeypatch.setattr(mixing, "STRETCH", 9)
    monkeypatch.setattr(mixing, "CELL_BITS", 3)
    got = mixing.words_taken(docs_frame).collect()
    check(odd_docs, got)
    assert sorted(map(str, got)) == sorted(map(str, mixing.words_taken(docs_frame.repartition(2)).collect()))


def test_every_stretch_of_the_schedule_is_mixed(spark):
    targets = spark.createDataFrame([("a", 0, 500), ("b", 500, 100), ("c", 600, 0), (None, 600, 200)], "source string, first long, blocks long")
    rows = mixing.schedule(targets, 800).orderBy("slot").collect()
    assert [len([r for r in rows if r.source == s]) for s in ("a", "b", "c", None)] == [500, 100, 0, 200]
    for s, share in (("a", 5 / 8), ("b", 1 / 8), (None, 2 / 8)):
        assert [r.rank for r in rows if r.source == s] == list(range(int(800 * share)))
        for at in range(0, 800, 100):
            assert abs(sum(r.source == s for r in rows[at : at + 100]) - 100 * share) <= 5


def test_mixed_documents_keep_their_columns(docs_frame):
    mix = mixing.mixed_documents(docs_frame)
    assert mix.schema == docs_frame.schema
    counts = mix.groupBy("doc_id", "text").count().agg(F.max("count")).first()[0]
    assert counts <= 4  # two copies of a row that the input holds twice


def test_the_mix_comes_in_the_order_of_its_slots(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 10)
    monkeypatch.setattr(mixing, "DOCUMENTS_IN_PART", 50)
    docs = spark.createDataFrame([(i, "word " * 10, "ab"[i % 2]) for i in range(400)], "doc_id long, text string, source string")
    sources = [r.source for r in mixing.mixed_documents(docs).collect()]
    shares = [sources[at : at + 40].count("a") for at in range(0, len(sources) - 40, 40)]
    assert max(shares) - min(shares) <= 6


def test_no_documents(docs_frame):
    assert mixing.words_taken(docs_frame.where("false")).collect() == []
    blank = docs_frame.where("text = '' or text is null")
    assert [r.taken for r in mixing.words_taken(blank).collect()] == [0, 0]
