import contextlib
import hashlib
import io
from collections import Counter, defaultdict

from pregao.llm import repeats
from tests.llm.conftest import words


def expected(rows):
    least = defaultdict(lambda: 2**63)
    for doc_id, text, *_ in rows:
        w = words(text)
        for i in range(len(w) - 12):
            k = tuple(w[i : i + 13])
            least[k] = min(least[k], 2**63 - 1 if doc_id is None else doc_id)
    out = []
    for doc_id, text, *_ in rows:
        w = words(text)
        gone = set()
        for i in range(len(w) - 12):
            if least[tuple(w[i : i + 13])] < (2**63 - 1 if doc_id is None else doc_id):
                gone.update(range(i, i + 13))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return Counter(out)


def test_passages_of_earlier_documents_go(docs_frame, odd_docs):
    got = repeats.remove_repeats(docs_frame).collect()
    assert Counter(tuple(r) for r in got) == expected(odd_docs)
    assert sum(r.n_removed > 0 for r in got) >= 6


def test_many_buckets_give_the_same_result(docs_frame, odd_docs, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 20_000)
    docs_frame = docs_frame.coalesce(1)
    assert Counter(tuple(r) for r in repeats.remove_repeats(docs_frame).collect()) == expected(odd_docs)


def test_no_documents(docs_frame):
    assert repeats.remove_repeats(docs_frame.where("false")).collect() == []


def test_windows_are_compared_before_texts_are_joined(docs_frame):
    """Both at once would hold the shuffled windows and texts on disk together."""
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        repeats.remove_repeats(docs_frame).explain()
    assert "FlatMapGroupsInArrow" not in plan.getvalue()
