"""Quality rules: fixed counts, and the distance of a text's distributions from its language's.

For each text two histograms are taken: the characters by class, and the words by a short list of
common words. Averaged over all documents that pass the fixed rules they give a reference for each
language. A text is rejected if the Jensen-Shannon distance of either histogram from the reference
is too large; texts too short for a histogram to mean anything are not judged by it.

A text of unknown language is compared with the reference nearest to it. Common words only count
against a text if its language has a list of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pregao.llm.words import BASE, Texts, full, mixed, separators, slices, windows

#: Common words of the languages whose texts are judged by them.
COMMON_WORDS = {
    "de": "der die und das in zu den mit von ist des sich auf für nicht ein eine dem auch es",
    "en": "the of and to in is was that for it with as are be this have from or by not",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le les et des en un une du est dans que pour au sur par pas qui ne",
}

#: Other codes of these languages, and codes that name none.
CODES = {"eng": "en", "deu": "de", "ger": "de", "spa": "es", "fra": "fr", "fre": "fr"} | dict.fromkeys(("mis", "mul", "und", "zxx"), "")
_CODE = re.compile(r"\s*([a-z]{2,3})(?![^-_\s])")

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Largest distances from the reference, from 0 (equal) to 1, and the words needed to judge them.
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.32
MIN_WORDS_FOR_COMMON = 100

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

#: Character classes: a-z, A-Z, 0-9, bytes of other scripts' characters, white space, sentence marks, the rest.
CLASSES = np.full(256, 6, dtype=np.uint8)
for _k, _chars in enumerate((range(97, 123), range(65, 91), range(48, 58), range(128, 256), (32, *range(9, 14)), b".,;:!?'\"()-")):
    CLASSES[list(_chars)] = _k
N_CLASSES = 7
OTHER_SCRIPTS = 3

VOCABULARY = sorted({w for words in COMMON_WORDS.values() for w in words.split()})

#: Shares are summed as whole numbers, so the sum doesn't depend on the order of tasks.
SCALE = 1_000_000

METRICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, character_distance double, word_distance double"


def _repeated(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more in their text, and which of them came earlier in it."""
    keys = mixed(hashes + owner.astype(np.uint64) * np.uint64(BASE))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    several, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    several[order[1:]] = same
    several[order[:-1]] |= same
    return several, later


def _lines(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and texts of the lines that hold a word."""
    breaks = np.flatnonzero(t.data == 10)
    starts = np.sort(np.concatenate((t.offsets[:-1], breaks + 1)))
    ends = np.sort(np.concatenate((breaks, t.offsets[1:])))
    held = np.searchsorted(t.starts, ends) > np.searchsorted(t.starts, starts)
    starts, ends = starts[held], ends[held]
    return starts, ends, np.searchsorted(t.offsets, starts, side="right") - 1


def _counts(t: Texts) -> dict[str, np.ndarray]:
    n_words = np.diff(t.first)
    inside = ~separators(t.data) & ((t.data & 0xC0) != 0x80)
    starts, ends, line_owner = _lines(t)
    _, later = _repeated(t.hashes(starts, ends), line_owner)
    hashes = t.word_hashes()
    at = np.flatnonzero(full(t, 3))
    several, _ = _repeated(windows(hashes, 3)[at], t.owner[at])
    covered = np.zeros(len(t.starts), dtype=bool)
    for k in range(3):
        covered[at[several] + k] = True
    repeated = np.bincount(t.owner[covered], minlength=len(t))
    return {
        "n_words": n_words,
        "word_chars": t.per_text(inside),
        "n_symbols": t.per_text(SYMBOLS[t.data]),
        "n_dup_lines": np.bincount(line_owner[later], minlength=len(t)),
        "n_repeat_words": repeated,
        "base_failed": (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words),
    }


def _histograms(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the character classes and of the common words (last: all others) in each text."""
    owner = np.repeat(np.arange(len(t)), np.diff(t.offsets))
    chars = np.bincount(owner * N_CLASSES + CLASSES[t.data], minlength=len(t) * N_CLASSES).reshape(len(t), -1)
    known = _vocabulary()
    hashes = t.lower().word_hashes()
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    word = np.where(known[at] == hashes, at, len(known))
    words = np.bincount(t.owner * (len(known) + 1) + word, minlength=len(t) * (len(known) + 1)).reshape(len(t), -1)
    return tuple(x / np.maximum(1, x.sum(axis=1, keepdims=True)) for x in (chars, words))


def _vocabulary() -> np.ndarray:
    return np.sort(_word_hashes(VOCABULARY))


def _word_hashes(words: list[str]) -> np.ndarray:
    return next(slices(pa.array(words))).word_hashes()


def _language(column: pa.Array) -> np.ndarray:
    """Language codes without region or script (``en`` of ``en-US``), empty where none is given."""
    codes = [_CODE.match((x or "").lower()) for x in column.to_pylist()]
    return np.array([CODES.get(m[1], m[1]) if m else "" for m in codes], dtype=object)


def _guesses(chars: np.ndarray, words: np.ndarray) -> np.ndarray:
    """``?`` and the language whose common words are most frequent in each text.

    ``?`` alone stands for texts in other scripts, and an empty string for those without such words.
    """
    known = _vocabulary()
    lists = [np.isin(known, _word_hashes(x.split())) for x in COMMON_WORDS.values()]
    shares = words[:, :-1] @ np.array(lists, dtype=np.float64).T
    names = np.array([f"?{x}" for x in COMMON_WORDS], dtype=object)[shares.argmax(axis=1)]
    names[shares.max(axis=1) == 0] = ""
    names[chars[:, OTHER_SCRIPTS] > 0.5] = "?"
    return names


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language, summed shares over the texts that pass the fixed rules."""
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = _language(batch.column("lang"))
        for t in slices(batch.column("text")):
            good = ~_counts(t)["base_failed"]
            chars, words = _histograms(t)
            shares = np.rint(np.hstack((chars, words)) * SCALE).astype(np.int64)
            own = languages[t.row : t.row + len(t)]
            if "" in own:
                own = np.where(own == "", _guesses(chars, words), own)
            for language in set(own[good]) - {""}:
                total[language] = total.get(language, 0) + shares[good & (own == language)].sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array([x.tolist() for x in total.values()], pa.list_(pa.int64()))], names=["lang", "shares"])


def language_references(docs: DataFrame) -> dict[str, list[int]]:
    """Summed histograms of each language, and of texts of unknown language in other scripts (``?``).

    Texts of unknown language only make up the reference of a language that no text is marked with.
    At most one row for each language code reaches the driver.
    """
    sums = docs.select("lang", "text").mapInArrow(_sums, "lang string, shares array<long>")
    n = N_CLASSES + len(VOCABULARY) + 1
    rows = sums.groupBy("lang").agg(*[F.sum(F.col("shares")[i]).alias(f"s{i}") for i in range(n)]).collect()
    sums = {r["lang"]: list(r)[1:] for r in rows}
    guessed = {x[1:] or x: sums.pop(x) for x in sorted(sums) if x.startswith("?")}
    return guessed | sums


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) between rows of shares."""
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
    return np.sqrt(np.clip(parts.sum(axis=1) / 2, 0, 1))


def _judge(t: Texts, languages: np.ndarray, references: dict[str, list[int]]) -> dict[str, np.ndarray]:
    out = _counts(t)
    shares = _histograms(t)
    far, listed = np.full((2, len(t)), np.inf), np.zeros(len(t), dtype=bool)
    for language, sums in sorted(references.items()):
        at = np.flatnonzero((languages == language) | (languages == ""))
        parts = np.split(np.array(sums, dtype=np.float64), [N_CLASSES])
        here = np.stack([divergence(x[at], r / np.maximum(1, r.sum())) for x, r in zip(shares, parts)])
        nearer = here.sum(axis=0) < far[:, at].sum(axis=0)
        far[:, at[nearer]], listed[at[nearer]] = here[:, nearer], language in COMMON_WORDS
    far[np.isinf(far)] = 0
    rejected = (far[0] > MAX_CHARACTER_DISTANCE) | (far[1] > MAX_WORD_DISTANCE) & listed & (out["n_words"] >= MIN_WORDS_FOR_COMMON)
    return out | {"kept": ~out["base_failed"] & ~rejected, "character_distance": far[0], "word_distance": far[1]}


def judge_quality(docs: DataFrame) -> DataFrame:
    """Quality figures and verdict of each document.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``. Returns one row for each input row with the
    columns of ``METRICS`` after ``doc_id``. Null texts count as empty and fail for their length;
    a text without a language is judged by the nearest one, and one whose language has no list of
    common words by its characters alone.
    """
    references = language_references(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = _language(batch.column("lang"))
            for t in slices(batch.column("text")):
                found = _judge(t, languages[t.row : t.row + len(t)], references)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(t.row, len(t)), *map(pa.array, found.values())], names=["doc_id", *found])

    return docs.select("doc_id", "text", "lang").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, {METRICS}")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns."""
    references = language_references(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = _language(batch.column("lang"))
            for t in slices(batch.column("text")):
                kept = pa.array(_judge(t, languages[t.row : t.row + len(t)], references)["kept"])
                yield batch.select(["doc"]).slice(t.row, len(t)).filter(kept)

    rows = docs.select("text", "lang", F.struct("*").alias("doc"))
    good = rows.mapInArrow(run, T.StructType([rows.schema["doc"]]))
    return good.select(*[F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
