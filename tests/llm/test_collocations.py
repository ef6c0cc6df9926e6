import random
import re
from collections import Counter, defaultdict

import numpy as np

from pregao.llm import collocations as col

PIECE = re.compile(r"[.,;:!?\x0A-\x0D]")
WORD = re.compile(r"[^\x20\x09]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def by_brute_force(docs, least, top):
    counts, out = defaultdict(Counter), []
    for text, lang in docs:
        for piece in PIECE.split((text or "").translate(LOWER)):
            words = WORD.findall(piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        common = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        scored = []
        for p, a in common.items():
            around = [c for q, c in common.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if all(100 * c < 80 * a for c in around):
                cuts = [(2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n, -score))
    return out


def made_up_docs():
    rng = random.Random(3)
    words = ["the", "Of", "sun", "Ösen", "日本", "x#1", "tide", "salt", " nb", "moon"]
    docs = []
    for i in range(80):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(rng.choice([0, 5, 60])))
        if i % 3 == 0:
            text += " once upon a time "
        docs.append((text, rng.choice(["en", "de", None])))
    return docs + [(None, "en"), ("", "fr"), (docs[5][0], docs[5][1]), ("one two " * 3000, "fr")]


def test_phrases_equal_brute_force(spark, monkeypatch):
    docs = made_up_docs()
    frame = spark.createDataFrame([(*d, "x") for d in docs], "text string, lang string, words string").repartition(3)
    got = sorted(map(tuple, col.collocations(frame, least=6, top=40).collect()))
    assert got == sorted(by_brute_force(docs, 6, 40)) and len(got) > 60


def test_small_tries_burst_and_spill_without_losing_counts(monkeypatch):
    monkeypatch.setattr(col, "BURST", 3)
    rng, trie, want, got = random.Random(1), col.PhraseTrie(), Counter(), Counter()

    def spill(keep):
        for head, tail, counts in trie.take(keep):
            got.update(dict(zip(zip(head.tolist(), tail.tolist()), counts.tolist())))

    for _ in range(40):
        part = Counter((rng.randrange(1, 4) << 32 | rng.randrange(5), rng.randrange(3)) for _ in range(30))
        want += part
        head, tail, counts = (np.array(x, dtype=t) for x, t in zip(zip(*((*p, n) for p, n in sorted(part.items()))), (np.uint64, np.uint64, np.int64)))
        trie.add(head, tail, counts)
        if trie.held > 40:
            spill(20)
            assert trie.held <= 20
    assert len(trie.boxes) > 5
    spill(0)
    assert got == want and trie.held == 0


def test_empty_table(spark):
    assert col.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
