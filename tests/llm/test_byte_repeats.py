import contextlib
import hashlib
import io
import random

import pytest

from pregao.llm import byte_repeats as br


def by_brute_force(docs):
    """``docs`` are distinct ``(doc_id, text)``, with the document that comes first listed first."""
    first, out = {}, []
    for number, (doc, text) in enumerate(docs):
        data = (text or "").encode()
        cut = bytearray(len(data))
        for i in range(len(data) - 99):
            if first.setdefault(data[i : i + 100], (number, i)) < (number, i):
                cut[i : i + 100] = b"\1" * 100
        spans = sum(1 for i, c in enumerate(cut) if c and (i == 0 or not cut[i - 1]))
        kept = bytes(b for b, c in zip(data, cut) if not c)
        out.append((doc, len(data), sum(cut), spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_docs():
    rng = random.Random(9)
    prose = lambda n: "".join(rng.choice("abc é日\n ") for _ in range(n))
    shared, line = prose(300), prose(70)
    docs = [(i, prose(rng.choice([0, 50, 99, 400]))) for i in range(20)]
    docs += [(30 + i, prose(60) + shared[rng.randrange(150) :] + prose(60)) for i in range(15)]
    docs += [(50 + i, prose(90) + line + prose(90)) for i in range(30)]  # one trigger, many surroundings
    docs += [(80, "a" * 1000), (81, "ab" * 400), (82, "a" * 99), (83, "a" * 100), (84, "xyz" + "a" * 500 + shared)]
    docs += [(85 + i, " ".join(prose(1 + i) * 9 for _ in range(40))) for i in range(5)]  # repeats within a few bytes
    docs += [(90, shared), (91, shared), (92, shared[:100]), (93, None), (94, ""), (95, shared * 3)]
    return docs + [(None, shared + prose(20))]


@pytest.mark.parametrize("crowd, piece", [(2, br.PIECE), (br.CROWD, 150)])
def test_repeats_equal_brute_force(spark, monkeypatch, crowd, piece):
    monkeypatch.setattr(br, "CROWD", crowd)
    monkeypatch.setattr(br, "PIECE", piece)
    monkeypatch.setattr(br, "CHUNK", 50)
    monkeypatch.setattr(br, "BUCKET_BYTES", 5000)
    docs = made_up_docs()
    rows = [(*d, "x") for d in docs]
    random.Random(2).shuffle(rows)
    got = br.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3))
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, got.collect()), key=key) == by_brute_force(docs)


def test_rows_equal_in_id_and_text_take_nothing_from_each_other(spark):
    text = "".join(random.Random(4).choices("abcdefgh", k=300))
    rows = br.remove_repeated_bytes(spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in rows) == [(1, 0), (1, 0), (2, 300)]


def test_empty_table(spark):
    assert br.remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_suffixes_are_compared_before_texts_are_joined(spark):
    """Both at once would hold the shuffled suffixes and texts on disk together."""
    docs = spark.createDataFrame([(1, "made up text " * 30), (2, "another made up text " * 30)], "doc_id long, text string")
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        br.remove_repeated_bytes(docs).explain()
    assert "FlatMapGroupsInArrow" not in plan.getvalue()
