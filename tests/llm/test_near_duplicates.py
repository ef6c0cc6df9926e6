import random

import numpy as np

from pregao.llm import near_duplicates as nd
from tests.llm.conftest import words


def shingles(text):
    w = words((text or "").translate({c: c + 32 for c in range(65, 91)}))
    if len(w) < 5:
        return {tuple(w)} - {()}
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}


def expected(rows):
    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                group[top(i)] = top(j)
    far = 2**63
    least = {}
    for i, r in enumerate(rows):
        least[top(i)] = min(least.get(top(i), far), far if r[0] is None else r[0])
    out = []
    for i, r in enumerate(rows):
        c = None if least[top(i)] == far else least[top(i)]
        out.append((r[0], len(sets[i]), c, r[0] == c))
    return sorted(out, key=str)


def test_odd_documents(docs_frame, odd_docs):
    assert sorted((tuple(r) for r in nd.group_near_duplicates(docs_frame).collect()), key=str) == expected(odd_docs)


def test_one_row_of_each_group_stays(spark):
    """Made-up rows that share ids: equal ones, a near copy under the id of a kept text, and rows without an id."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a, "x"), (1, a, "x"), (1, a, "y"), (2, b, "x"), (3, b + " more", "x"), (3, c, "x"), (None, a, "x"), (None, "d e", "x"), (None, "d e", "x"), (None, "f g", "x")]
    rows += [(4, "", None), (4, "", None), (4, "", "x"), (5, None, "x")]
    got = nd.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, row string")).collect()
    assert sorted((r.doc_id, r.text) for r in got if r.text and r.doc_id) == [(1, a), (2, b), (3, c)]
    rest = [tuple(r) for r in got if not r.text or r.doc_id is None]
    assert sorted(rest, key=str) == sorted([(None, "d e", "x"), (None, "f g", "x"), (4, "", None), (4, "", "x"), (5, None, "x")], key=str)


def test_edited_copies_link_through_each_other(spark, monkeypatch):
    """Made-up copies that drift from one text, so that far ones are linked only through others."""
    monkeypatch.setattr(nd, "BLOCK", 8)
    rng = random.Random(2)
    rows = []
    for base in range(6):
        text = [f"w{rng.randrange(900)}" for _ in range(150)]
        for i in range(40):
            if base % 2:
                text[rng.randrange(150)] = "changed"
                rows.append((1000 * base + i, " ".join(text)))
            else:
                own = list(text)
                for _ in range(rng.randrange(7)):
                    own[rng.randrange(150)] = f"x{rng.randrange(900)}"
                rows.append((1000 * base + i, " ".join(own)))
    rng.shuffle(rows)
    got = nd.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(rows)


def test_no_documents(docs_frame):
    assert nd.group_near_duplicates(docs_frame.where("false")).collect() == []


def test_sketches_allow_every_link_and_few_other_pairs():
    rng = np.random.default_rng(3)
    for size in (40, 700, 1100, 30_000):
        for change, linked in ((0.06, True), (0.13, True), (0.35, False)):
            a = rng.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2)
            b = a.copy()
            b[: int(size * change)] += np.uint64(1)
            b = rng.permutation(b)[: size - size // 200]
            sets, first = np.concatenate((a, b)), np.array([0, len(a), len(a) + len(b)])
            sketch = nd.odd_sketches(sets, first).view(np.uint64)
            n = np.diff(first)
            assert nd.may_link(n[:1], sketch[:1], n[1:], sketch[1:])[0, 0] == linked, (size, change)
