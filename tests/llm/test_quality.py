from collections import Counter

import numpy as np

from pregao.llm import quality
from tests.llm.conftest import words


def figures(text):
    text = text or ""
    w = words(text)
    threes = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    counts, covered = Counter(threes), set()
    for i, x in enumerate(threes):
        if counts[x] > 1:
            covered.update((i, i + 1, i + 2))
    seen, again = set(), 0
    for line in text.split("\n"):
        if words(line):
            again += line in seen
            seen.add(line)
    failed = len(w) < 50 or 100 * len(covered) > 50 * len(w)
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), again, len(covered), failed


def test_figures_of_odd_documents(docs_frame, odd_docs):
    got = quality.judge_quality(docs_frame).collect()
    assert sorted((tuple(r)[:7] for r in got), key=str) == sorted(((r[0], *figures(r[1])) for r in odd_docs), key=str)
    assert not any(r.kept and r.base_failed for r in got)
    assert quality.judge_quality(docs_frame.where("false")).collect() == []


def test_prose_stays_and_other_text_goes(spark):
    """Made-up prose with common words, against symbols and word lists without any."""
    rng = np.random.default_rng(1)
    common = quality.COMMON_WORDS["en"].split()

    def text(share, form):
        return " ".join(str(rng.choice(common)) if rng.random() < share else form(rng) for _ in range(150))

    def word(r):
        return "".join(r.choice(list("etaoinshrdlu"), 6))

    rows = [(i, text(0.4, word), "en") for i in range(60)]
    rows += [(100, text(0.1, lambda r: "#$%&|*" * 2), "en"), (101, text(0.0, word), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality.judge_quality(docs).collect() if r.kept}
    assert kept == set(range(60))
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == kept


def test_clean_text_of_any_language_stays(spark):
    """Made-up prose: mostly English, some German without a language, and two languages without word lists."""
    rng = np.random.default_rng(2)

    def text(common, letters):
        return " ".join(str(rng.choice(common)) if common and rng.random() < 0.4 else "".join(rng.choice(list(letters), 6)) for _ in range(150))

    english, german = (quality.COMMON_WORDS[x].split() for x in ("en", "de"))
    latin, cyrillic = "etaoinshrdlu", "оеаинтсрвлкм"
    rows = [(i, text(english, latin), ("en", "en-US", None)[i % 3]) for i in range(60)]
    rows += [(100 + i, text(german, latin), None if i % 5 else "de") for i in range(10)]
    rows += [(200 + i, text([], latin), "fi") for i in range(5)] + [(300 + i, text([], cyrillic), ("ru", None)[i % 2]) for i in range(6)]
    junk = [(400, text([], "#$%&|*"), None), (401, text([], latin), "en_GB")]

    def kept(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        return {r.doc_id for r in quality.judge_quality(docs).collect() if r.kept}

    assert kept(rows + junk) == {r[0] for r in rows}
    unmarked = [(i, x, None) for i, x, lang in rows + junk if lang != "fi"]
    assert kept(unmarked) == {r[0] for r in rows if r[2] != "fi"}


def test_divergence_is_between_zero_and_one():
    p = np.array([[0.5, 0.5, 0.0], [1.0, 0.0, 0.0]])
    assert np.allclose(quality.divergence(p, p), 0)
    assert np.allclose(quality.divergence(p[1:], np.array([[0.0, 1.0, 0.0]])), 1)
