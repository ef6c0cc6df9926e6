import math
import re
from collections import Counter

import numpy as np

from pregao.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def by_brute_force(docs, items, top):
    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    n_docs = sum(bool(c) for _, c in counted)
    total = sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c in counted:
            score = 0
            for t in terms(text):
                if c[t]:
                    m = 25 + 75 * sum(c.values()) * n_docs // total
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scored.append((-score, doc is None, doc))
        scored.sort(key=lambda x: (x[0], x[1], x[2] or 0))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(scored[:top], 1)]
    return out


def test_ranks_equal_brute_force(spark, docs_frame, odd_docs, monkeypatch):
    # Made-up searches: repeated terms, none at all, null, a long text, terms that no document has.
    items = [(1, "the SUN of Ösen"), (2, "ring ring ring, moon."), (3, None), (4, "..."), (5, odd_docs[3][1]), (6, "absent"), (7, "x#1 日本"), (7, "x#1 日本")]
    monkeypatch.setattr(ranking, "BLOCK_TERMS", 6)
    monkeypatch.setattr(ranking, "FIRST_READ", 2)
    got = ranking.rank_documents(docs_frame, spark.createDataFrame(items, "item_id long, text string"))
    docs = [(r[0], r[1]) for r in odd_docs]
    want = by_brute_force(docs, items[:-1], ranking.TOP)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_reading_stops_before_the_end_of_long_lists():
    n = ranking.FIRST_READ * 100
    values = np.full(n, 5)
    values[:20] = 1000
    docs = np.arange(n)
    found, scores = ranking.best([(docs, values), (docs, values)], n, 10)
    assert found.tolist() == list(range(20)) and set(scores) == {2000}


def test_empty_tables(spark, docs_frame):
    items = spark.createDataFrame([(1, "the sun")], "item_id long, text string")
    assert ranking.rank_documents(docs_frame.limit(0), items).collect() == []
    empty = ranking.rank_documents(docs_frame, items.limit(0))
    assert empty.collect() == [] and empty.columns == ["item_id", "rank", "doc_id", "score"]
