"""Phrases whose words keep company, from exact phrase counts gathered in burst tries (HAT-trie).

Phrases are counted size by size: a longer phrase can only be frequent if all pairs of
neighbouring words in it are, so rare words and pairs stop the trie from growing. What is frequent
is passed on as a bitmap of fixed size: it may let rare phrases through, but never stops a
frequent one.

Each task counts in a trie of word ids: a shallow tree of prefixes over containers, each with all
phrases of its range of prefixes. A container that outgrows ``BURST`` splits between first words,
or between second ones where all its phrases begin alike. When the trie holds ``MOST_HELD``
phrases, its largest containers are written out as a sorted run, cut into parts by the first two
words of a phrase. Spark brings the same part of all runs together and adds up its phrases there.
Most phrases are rare, so a run holds one row for all phrases of a part that occur equally often.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pregao.llm.scratch import Scratch
from pregao.llm.words import BASE, Texts, full, mixed, slices, windows

LONGEST = 4
LEAST_COUNT = 30
TOP = 2000
#: A phrase is dropped if a longer one around it occurs at least this often, in percent of its own count.
COVERED_PERCENT = 80

BURST = 1 << 15
MOST_HELD = 1 << 19
#: Bytes of text whose phrases are counted before they enter the trie.
SLICE = 1 << 20
#: Words that a task numbers; one that meets more writes everything out and starts over.
MOST_WORDS = 1 << 17
#: Bits of the bitmap of frequent words or pairs, 8 MB.
BITMAP_BITS = 1 << 26
_BUCKET_BITS = 1 << 15  # bits in one value of Spark's bitmap functions

#: ``phrases`` holds, one on each line, those of a ``part`` that a task has met ``n`` times.
RUNS = "lang string, part long, n long, phrases string"
#: Parts of a run for each shuffle partition; several even out their sizes.
PARTS = 4


_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_BETWEEN_WORDS = _ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))


def between_words(data: np.ndarray) -> np.ndarray:
    return _BETWEEN_WORDS[data]


def ends_piece(data: np.ndarray) -> np.ndarray:
    """``. , ; : ! ?`` and line ends, which no phrase crosses."""
    return _ENDS_PIECE[data]


@dataclass
class Container:
    """Phrases of one range of prefixes: parts that are merged, and so counted together, from time to time.

    A phrase is two numbers, each with the ids of two words; 0 stands for no word.
    """

    begin: int
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    size: int = 0
    merged: int = 0

    def add(self, head: np.ndarray, tail: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((head, tail, counts))
        self.size += len(head)

    def merge(self) -> None:
        head, tail, counts = map(np.concatenate, zip(*self.parts))
        order = np.lexsort((tail, head)) if tail.any() else np.argsort(head)
        head, tail, counts = head[order], tail[order], counts[order]
        begins = np.flatnonzero(np.concatenate(([True], (head[1:] != head[:-1]) | (tail[1:] != tail[:-1]))))
        self.parts = [(head[begins], tail[begins], np.add.reduceat(counts, begins))]
        self.size = self.merged = len(begins)


class PhraseTrie:
    """Phrase counts in containers; one that outgrows ``BURST`` splits in two between prefixes."""

    def __init__(self) -> None:
        self.boxes = [Container(0)]

    @property
    def held(self) -> int:
        return sum(box.size for box in self.boxes)

    def add(self, head: np.ndarray, tail: np.ndarray, counts: np.ndarray) -> None:
        """Count phrases that are in order of ``head``."""
        cuts = np.searchsorted(head, np.array([box.begin for box in self.boxes[1:]], dtype=np.uint64))
        for box, a, b in zip(list(self.boxes), [0, *cuts], [*cuts, len(head)]):
            if a < b:
                box.add(head[a:b], tail[a:b], counts[a:b])
            if box.size > max(BURST, 2 * box.merged):
                box.merge()
                self._burst(box)

    def _burst(self, box: Container) -> None:
        while box.size > BURST:
            (head, tail, counts), = box.parts
            middle = head[len(head) // 2]
            word = middle >> np.uint64(32) << np.uint64(32)
            # Between first words if there are several, else between second ones.
            cut = int(np.searchsorted(head, word if word > head[0] else middle))
            if not cut:
                return
            more = Container(int(head[cut]), [(head[cut:], tail[cut:], counts[cut:])], len(head) - cut, len(head) - cut)
            box.parts, box.size, box.merged = [(head[:cut], tail[:cut], counts[:cut])], cut, cut
            self.boxes.insert(self.boxes.index(box) + 1, more)
            self._burst(more)

    def take(self, keep: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Empty the largest containers until at most ``keep`` phrases are held."""
        for box in self.boxes:
            if box.size > box.merged:
                box.merge()
        held = self.held
        for box in sorted(self.boxes, key=lambda box: -box.size):
            if held <= keep or not box.size:
                return
            held -= box.size
            yield box.parts[0]
            box.parts, box.size, box.merged = [], 0, 0


class _Counter:
    """One task's trie with its word ids; hands out sorted runs as Arrow batches."""

    def __init__(self, parts: int) -> None:
        self.parts = parts
        self.trie = PhraseTrie()
        self.ids: dict[tuple[str, bytes], int] = {}
        self.hashes = np.zeros(MOST_WORDS, dtype=np.uint64)

    def number(self, words: list[tuple[str, bytes]], hashes: np.ndarray) -> np.ndarray:
        ids = self.ids
        numbers = np.array([ids.setdefault(word, len(ids) + 1) for word in words], dtype=np.uint64)
        if len(ids) >= len(self.hashes):
            self.hashes = np.concatenate((self.hashes, np.zeros(len(ids) + 1, dtype=np.uint64)))
        self.hashes[numbers] = hashes
        return numbers

    def runs(self, keep: int) -> Iterator[pa.RecordBatch]:
        taken = sorted(self.trie.take(keep), key=lambda part: part[0][0])
        if not taken:
            return
        head, tail, counts = map(np.concatenate, zip(*taken))
        names, texts = zip(*self.ids)
        names, texts = pa.array([None, *names], pa.string()), pa.array([b"", *texts], pa.binary()).cast(pa.string())
        low = np.uint64((1 << 32) - 1)
        ids = np.stack((head >> np.uint64(32), head & low, tail >> np.uint64(32), tail & low)).astype(np.int64)
        # The hash of a word depends on its language too, but equal ones would only share a part.
        part = (mixed(self.hashes[ids[0]] * np.uint64(BASE) + self.hashes[ids[1]]) % np.uint64(self.parts)).astype(np.int64)
        lang = names.dictionary_encode().indices.fill_null(-1).to_numpy()[ids[0]]
        sizes = np.count_nonzero(ids, axis=0)
        row = (lang.astype(np.int64) * self.parts + part) * (counts.max() + 1) + counts
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            own = own[np.argsort(row[own], kind="stable")]
            begins = np.flatnonzero(np.diff(row[own], prepend=-1))
            words = [texts.take(pa.array(ids[k, own])) for k in range(size)]
            phrases = pc.binary_join_element_wise(*words, " ") if size > 1 else words[0]
            lines = pc.binary_join(pa.ListArray.from_arrays(pa.array([*begins, len(own)], pa.int32()), phrases), "\n")
            first = own[begins]
            yield pa.RecordBatch.from_arrays([names.take(pa.array(ids[0, first])), pa.array(part[first]), pa.array(counts[first]), lines], names=["lang", "part", "n", "phrases"])


def _allowed(hashes: np.ndarray, bitmap: np.ndarray | None) -> np.ndarray:
    if bitmap is None:
        return np.ones(len(hashes), dtype=bool)
    bit = hashes % np.uint64(BITMAP_BITS)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _phrases(t: Texts, words: np.ndarray, size: int, bitmap: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """First words and counts of the distinct phrases of ``size`` words in a slice.

    ``words`` are hashes of words with their language; ``bitmap`` holds the frequent words (for
    pairs) or pairs.
    """
    breaks = np.concatenate(([0], np.cumsum(ends_piece(t.data))))[t.starts]
    n = max(0, len(words) - size + 1)
    inside = full(t, size) & (breaks[:n] == breaks[size - 1 : size - 1 + n])
    if size > 1:
        part = 1 if size == 2 else 2
        frequent = _allowed(windows(words, part) if part > 1 else words, bitmap)
        for k in range(size - part + 1):
            inside &= frequent[k : k + n]
    at = np.flatnonzero(inside)
    _, first, counts = np.unique((windows(words, size) if size > 1 else words)[at], return_index=True, return_counts=True)
    return at[first], counts


def _counted(sizes: tuple[int, ...], bitmap: np.ndarray | None, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter(parts)
        for batch in batches:
            names, langs = np.unique(batch.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            codes = mixed(np.array([_language_code(x) for x in names], dtype=np.uint64))
            for t in slices(batch.column("text"), between_words, SLICE):
                t, own = t.lower(), langs[t.row : t.row + len(t)]
                words = t.word_hashes() ^ codes[own[t.owner]]
                for size in sizes:
                    at, counts = _phrases(t, words, size, bitmap)
                    places = (at + np.arange(size)[:, None]).ravel()
                    _, first, code = np.unique(words[places], return_index=True, return_inverse=True)
                    used = places[first]
                    data = t.data.tobytes()
                    spelled = [(names[o], data[a:b]) for o, a, b in zip(own[t.owner[used]].tolist(), t.starts[used].tolist(), t.ends[used].tolist())]
                    ids = np.zeros((LONGEST, len(at)), dtype=np.uint64)
                    ids[:size] = counter.number(spelled, words[used])[code].reshape(size, -1)
                    head, tail = ids[0] << np.uint64(32) | ids[1], ids[2] << np.uint64(32) | ids[3]
                    order = np.argsort(head)
                    counter.trie.add(head[order], tail[order], counts[order])
                if counter.trie.held > MOST_HELD:
                    yield from counter.runs(keep=MOST_HELD // 2)
                if len(counter.ids) > MOST_WORDS:
                    yield from counter.runs(keep=0)
                    counter = _Counter(parts)
        yield from counter.runs(keep=0)

    return run


def _language_code(name: str) -> int:
    code = 1469598103934665603
    for byte in name.encode():
        code = (code ^ byte) * 1099511628211 % (1 << 64)
    return code


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bit of each phrase in the bitmap, from the same hashes as in texts."""
    for batch in batches:
        bits = []
        codes = np.array([_language_code(x) for x in batch.column("lang").to_pylist()], dtype=np.uint64)
        for t in slices(batch.column("phrase"), between_words):
            words = t.word_hashes() ^ mixed(codes[t.row : t.row + len(t)][t.owner])
            size = int(t.first[1] - t.first[0])
            bits.append((windows(words, size)[t.first[:-1]] if size > 1 else words) % np.uint64(BITMAP_BITS))
        if bits:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(bits).astype(np.int64))], names=["bit"])


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """Bitmap of phrases of one size; its size doesn't depend on their number."""
    # Spark's bitmap functions count from 1.
    bits = phrases.select("lang", "phrase").mapInArrow(_hashed, "bit long").select((F.col("bit") + 1).alias("bit"))
    parts = bits.groupBy(F.expr("bitmap_bucket_number(bit)").alias("bucket")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("bits"))
    out = np.zeros(BITMAP_BITS // 8, dtype=np.uint8)
    for bucket, part in parts.toLocalIterator():
        begin = (bucket - 1) * (_BUCKET_BITS // 8)
        out[begin : begin + len(part)] |= np.frombuffer(part, dtype=np.uint8)
    return out


def phrase_counts(docs: DataFrame, scratch: Scratch, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, n)`` of all phrases of up to ``LONGEST`` words that occur ``least`` times, and the words of each ``lang``."""
    parts = PARTS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def counted(sizes: tuple[int, ...], bitmap: np.ndarray | None) -> DataFrame:
        runs = docs.mapInArrow(_counted(sizes, bitmap, parts), RUNS).repartition("part")
        phrases = runs.select("lang", "part", "n", F.explode(F.split("phrases", "\n")).alias("phrase"))
        return phrases.groupBy("lang", "part", "phrase").agg(F.sum("n").alias("n")).select("lang", "phrase", "n")

    every_word = scratch.save(counted((1,), None), "words")
    totals = every_word.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = F.col("n") >= least
    words = every_word.where(frequent)
    pairs = scratch.save(counted((2,), _bitmap(words)).where(frequent), "pairs")
    longer = scratch.save(counted(tuple(range(3, LONGEST + 1)), _bitmap(pairs)).where(frequent), "longer")
    return words.unionByName(pairs).unionByName(longer).select("lang", "phrase", "n"), totals


def _part(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The phrases of 2 to 4 words that cling together most, ranked for each language.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. Returns ``lang`` (null counts
    as ``und``), ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the two parts
    of its weakest cut, the number ``n`` of words in the language, and the ``score``
    ``2000000 a / (l + r)``, rounded down. Only A-Z count as lower case. Phrases that occur mostly
    within one longer phrase are left out. Texts that are null or have no words add nothing.
    """
    scratch = Scratch(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts, totals = phrase_counts(docs, scratch, least)
    listed = counts.withColumn("words", F.split("phrase", " ", -1)).withColumn("size", F.size("words"))
    found = listed.where("size > 1")

    cuts = found.select("lang", "phrase", F.col("n").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) div (l + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    inner = found.where("size > 2").select("lang", "words", "size", F.col("n").alias("longer"), F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("lang", "words", "longer", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    inner = inner.select("lang", _part(F.col("start"), F.col("length")).alias("phrase"), "longer").groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(f"longer IS NULL OR longer * CAST(100 AS DECIMAL(20, 0)) < a * CAST({COVERED_PERCENT} AS DECIMAL(20, 0))")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(F.broadcast(totals), "lang")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
