"""Removal of byte strings that occur earlier in the corpus, by prefix-free parsing.

A string counts from ``LENGTH`` bytes. Each text is parsed into phrases at triggers: the smallest
rolling hash of ``TRIGGER`` bytes within every string of ``LENGTH``. Equal strings hold the same
trigger, wherever they stand. A phrase is the run of string starts that share a trigger; together
with the ``LENGTH - 1`` bytes that the parse continues with, it fixes all strings that start in it.
So phrases are compared first, one digest for about 35 bytes of text, and everything in a later
copy of a phrase is a repeat.

What is left to sort are the suffixes of the dictionary: of phrases that share a trigger but
differ somewhere, each is taken once, where it occurs first. Their suffixes, continued by the
parse, are put in order by a digest of their first ``LENGTH`` bytes; neighbours that agree are
repeats, and the earliest of them stays. Where a text isn't repeated, its suffixes are never sorted.

Copies within one task are settled there, and only the first is sent on. However often a passage
occurs, the partition that compares it gets one entry from each chunk of texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.scratch import Scratch
from pregao.llm.words import BASE, INVERSE, Texts, mixed, powers, slices

LENGTH = 100
TRIGGER = 32
SPAN = LENGTH - TRIGGER + 1  # triggers that a string may have

#: Texts are parsed in slices, and longer ones in pieces, of this many bytes.
PIECE = 1 << 19
PLACE_BITS = 22  # enough for a place in a piece
#: Phrases that are compared within a task before the rest is sent on.
CHUNK = 1 << 18
#: Phrases with one trigger in a chunk, beyond which they are compared by their suffixes right away.
CROWD = 16
#: Bytes of text for each partition that compares phrases.
BUCKET_BYTES = 16 << 20

#: Second base of the digests and its inverse modulo 2**64.
OTHER = 0xD1342543DE82EF95
OTHER_INVERSE = pow(OTHER, -1, 1 << 64)

TO_COMPARE, REPEATED, OPEN = range(3)
PACKED = "bucket int, state int, keys binary, codes binary, starts binary, sizes binary, counts binary, docs binary, rows binary"
PLACES = "row long, start int, size int, open boolean"
_TYPES = {"keys": np.uint64, "codes": np.uint64, "starts": np.uint32, "sizes": np.uint32, "counts": np.uint32, "docs": np.int64, "rows": np.int64}


def _no_words(data: np.ndarray) -> np.ndarray:
    return np.ones(len(data), dtype=bool)


def _sums(values: np.ndarray, base: int) -> np.ndarray:
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(base, len(values)), out=out[1:])
    return out


def _hashes(sums: np.ndarray, inverse: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((sums[ends] - sums[starts]) * powers(inverse, len(sums))[starts])


def lowest(values: np.ndarray, span: int) -> np.ndarray:
    """Smallest of every ``span`` consecutive values."""
    width = 1
    while 2 * width <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (span - width)], values[span - width :])


@dataclass
class Runs:
    """Runs of string starts, with their trigger or second digest (``keys``) and digest (``codes``).

    ``texts`` numbers the text of each; ``docs`` and ``rows`` are those of the texts.
    """

    keys: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    texts: np.ndarray
    docs: np.ndarray
    rows: np.ndarray

    def take(self, at: np.ndarray) -> Runs:
        return Runs(self.keys[at], self.codes[at], self.starts[at], self.sizes[at], self.texts[at], self.docs, self.rows)

    def repeated(self) -> np.ndarray:
        """Which runs have an equal one in an earlier document or earlier in the same."""
        if not len(self.codes):
            return np.zeros(0, dtype=bool)
        age = np.zeros(len(self.docs), dtype=np.uint64)
        order = np.lexsort((self.rows, self.docs))
        new = (np.diff(self.docs[order]) != 0) | (np.diff(self.rows[order]) != 0)
        age[order] = np.concatenate(([0], np.cumsum(new)))
        place = age[self.texts] << np.uint64(32) | self.starts.astype(np.uint64)
        order = np.argsort(self.codes)
        codes, keys, place = self.codes[order], self.keys[order], place[order]
        begins = np.flatnonzero(np.concatenate(([True], (codes[1:] != codes[:-1]) | (keys[1:] != keys[:-1]))))
        out = np.empty(len(order), dtype=bool)
        out[order] = place > np.repeat(np.minimum.reduceat(place, begins), np.diff(begins, append=len(order)))
        return out

    def crowds(self) -> tuple[np.ndarray, np.ndarray]:
        """For each run, how many runs have its trigger, and how many of those come before it."""
        order = np.argsort(self.keys, kind="stable")
        keys = self.keys[order]
        begins = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, dtype=np.int64)
        sizes = np.diff(begins, append=len(keys))
        count, before = np.empty(len(keys), dtype=np.int64), np.empty(len(keys), dtype=np.int64)
        count[order] = np.repeat(sizes, sizes)
        before[order] = np.arange(len(keys)) - np.repeat(begins, sizes)
        return count, before


def _joined(parts: list[Runs]) -> Runs:
    shift = np.cumsum([0, *(len(p.docs) for p in parts)])
    for part, more in zip(parts, shift):
        part.texts = part.texts + more
    return Runs(*(np.concatenate([getattr(p, f.name) for p in parts]) for f in fields(Runs)))


def parse(t: Texts, docs: np.ndarray, rows: np.ndarray) -> Runs:
    """The phrases of a slice of texts."""
    n = max(0, len(t.data) - LENGTH + 1)
    empty = np.zeros(0, dtype=np.int64)
    if not n:
        return Runs(empty.view(np.uint64), empty.view(np.uint64), empty, empty, empty, docs, rows)
    values = t.data.astype(np.uint64) + np.uint64(1)
    sums = _sums(values, BASE)
    grams = mixed((sums[TRIGGER:] - sums[:-TRIGGER]) * powers(INVERSE, len(sums))[: len(sums) - TRIGGER])
    # With its place in the low bits, the first of equal triggers is the lowest.
    mask = np.uint64((1 << PLACE_BITS) - 1)
    trigger = (lowest((grams & ~mask) | np.arange(len(grams), dtype=np.uint64), SPAN) & mask).astype(np.int64)
    whole = np.zeros(n + 1, dtype=bool)
    sizes = np.diff(t.offsets)
    for a, b in zip(t.offsets[:-1][sizes >= LENGTH], t.offsets[1:][sizes >= LENGTH]):
        whole[a : b - LENGTH + 1] = True
    change = np.concatenate(([True], (trigger[1:] != trigger[:-1]) | ~whole[: n - 1]))
    starts = np.flatnonzero(change & whole[:n])
    ends = np.flatnonzero(whole[:n] & np.concatenate((change[1:] | ~whole[1:n], [True])))
    texts = np.searchsorted(t.offsets, starts, side="right") - 1
    codes = _hashes(_sums(mixed(values), OTHER), OTHER_INVERSE, starts, ends + LENGTH)
    return Runs(grams[trigger[starts]], codes, starts - t.offsets[texts], ends - starts + 1, texts, docs, rows)


def pieces(t: Texts) -> Iterator[tuple[int, Texts]]:
    """A slice as it is, or a long text in pieces that share no string start; with each piece's place."""
    if len(t) > 1 or len(t.data) <= PIECE + LENGTH:
        yield 0, t
        return
    for begin in range(0, len(t.data) - LENGTH + 1, PIECE):
        data = t.data[begin : begin + PIECE + LENGTH - 1]
        yield begin, replace(t, data=data, offsets=np.array([0, len(data)]))


def suffixes(t: Texts, docs: np.ndarray, rows: np.ndarray, texts: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Runs:
    """Every string that starts in the given phrases, as a run of one start.

    Starts before the slice or too close to its end belong to other pieces of a long text.
    """
    ends = np.minimum(starts + sizes, np.diff(t.offsets)[texts] - LENGTH + 1)
    starts = np.maximum(starts, 0)
    own = ends > starts
    texts, starts, sizes = texts[own], starts[own], (ends - starts)[own]
    values = t.data.astype(np.uint64) + np.uint64(1)
    at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    texts = np.repeat(texts, sizes)
    begin = at + t.offsets[texts]
    keys, codes = (_hashes(_sums(v, b), i, begin, begin + LENGTH) for v, b, i in ((values, BASE, INVERSE), (mixed(values), OTHER, OTHER_INVERSE)))
    return Runs(keys, codes, at, np.ones(len(at), dtype=np.int64), texts, docs, rows)


def _packed(runs: Runs, state: int, bucket: np.ndarray) -> Iterator[tuple]:
    """One row for each bucket with the runs that go there."""
    order = np.lexsort((runs.starts, runs.texts, bucket))
    runs, bucket = runs.take(order), bucket[order]
    if state == REPEATED and len(order):  # neighbours become one long run
        ends = runs.starts + runs.sizes
        begins = np.flatnonzero(np.concatenate(([True], (runs.starts[1:] != ends[:-1]) | (np.diff(runs.texts) != 0) | (np.diff(bucket) != 0))))
        sizes = np.add.reduceat(runs.sizes, begins)
        runs, bucket = runs.take(begins), bucket[begins]
        runs.sizes = sizes
    for part in np.split(np.arange(len(bucket)), np.flatnonzero(np.diff(bucket)) + 1) if len(bucket) else ():
        own = runs.take(part)
        first = np.flatnonzero(np.diff(own.texts, prepend=-1))
        texts = own.texts[first]
        compared = [own.keys, own.codes] if state == TO_COMPARE else [own.keys[:0], own.codes[:0]]
        columns = [*compared, own.starts, own.sizes, np.diff(first, append=len(part)), own.docs[texts], own.rows[texts]]
        yield (int(bucket[part[0]]), state, *(x.astype(t).tobytes() for x, t in zip(columns, _TYPES.values())))


def _unpacked(group: pa.Table) -> tuple[Runs, np.ndarray]:
    """The runs of a bucket and the state of each."""
    got = {c: [np.frombuffer(x.as_buffer(), dtype=t) for x in group.column(c)] for c, t in _TYPES.items()}
    states = np.repeat(group.column("state").to_numpy(), [len(x) for x in got["starts"]])
    whole = {c: np.concatenate(x) for c, x in got.items()}
    texts = np.repeat(np.arange(len(whole["counts"])), whole["counts"])
    keys, codes = np.zeros(len(states), dtype=np.uint64), np.zeros(len(states), dtype=np.uint64)
    keys[states == TO_COMPARE], codes[states == TO_COMPARE] = whole["keys"], whole["codes"]
    return Runs(keys, codes, whole["starts"].astype(np.int64), whole["sizes"].astype(np.int64), texts, whole["docs"], whole["rows"]), states


_ARROW = pa.schema([("bucket", pa.int32()), ("state", pa.int32()), *((c, pa.binary()) for c in _TYPES)])


def _sent(runs: Runs, buckets: int, by_trigger: bool) -> pa.RecordBatch:
    """A chunk's runs: repeats are settled, and the first of equal runs are sent to be compared."""
    again = runs.repeated()
    firsts = runs.take(~again)
    rows = []
    if by_trigger:
        count, before = firsts.crowds()
        # Two of a crowd go on, so that phrases of other chunks with this trigger are opened too.
        crowded = (count > CROWD) & (before > 1)
        opened, firsts = firsts.take(crowded), firsts.take(~crowded)
        rows += _packed(opened, OPEN, (mixed(opened.rows.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)[opened.texts])
    target = mixed(firsts.keys if by_trigger else firsts.codes)
    rows += _packed(firsts, TO_COMPARE, (target % np.uint64(buckets)).astype(np.int64))
    settled = runs.take(again)
    rows += _packed(settled, REPEATED, (mixed(settled.rows.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)[settled.texts])
    columns = list(zip(*rows)) or [()] * len(_ARROW)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


def _lists(column: pa.Array, t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and size of the runs that a list column holds for the texts of a slice."""
    own = column.slice(t.row, len(t))
    sizes = own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = own.flatten()
    start, size = (flat.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
    return np.repeat(np.arange(len(t)), sizes), start, size


def _runs_of(buckets: int, by_trigger: bool) -> Callable:
    """Phrases of whole texts, or the suffixes of those that are still open."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[Runs] = []
        for batch in batches:
            docs, rows = batch.column("doc").to_numpy(), batch.column("row").to_numpy()
            for t in slices(batch.column("text"), _no_words, PIECE):
                own = slice(t.row, t.row + len(t))
                for begin, piece in pieces(t):
                    if by_trigger:
                        runs = parse(piece, docs[own], rows[own])
                    else:
                        texts, starts, sizes = _lists(batch.column("open"), t)
                        runs = suffixes(piece, docs[own], rows[own], texts, starts - begin, sizes)
                    runs.starts = runs.starts + begin
                    waiting.append(runs)
                if sum(len(w.codes) for w in waiting) >= CHUNK:
                    yield _sent(_joined(waiting), buckets, by_trigger)
                    waiting = []
        if waiting:
            yield _sent(_joined(waiting), buckets, by_trigger)

    return run


def _compared(by_trigger: bool) -> Callable:
    """Within a bucket, the repeated runs and, of phrases, those that only share their trigger."""

    def run(bucket: pa.Table) -> pa.Table:
        runs, states = _unpacked(bucket)
        at = np.flatnonzero(states == TO_COMPARE)
        again = runs.take(at).repeated()
        states[at[again]] = REPEATED
        if by_trigger:
            firsts = at[~again]
            states[firsts[runs.take(firsts).crowds()[0] > 1]] = OPEN
        found = np.flatnonzero(states != TO_COMPARE)
        out = runs.take(found)
        columns = [pa.array(out.rows[out.texts]), pa.array(out.starts.astype(np.int32)), pa.array(out.sizes.astype(np.int32)), pa.array(states[found] == OPEN)]
        return pa.table(columns, names=["row", "start", "size", "open"])

    return run


def _result(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and digests after the repeated runs are taken out; only texts with open phrases stay."""
    for batch in batches:
        for t in slices(batch.column("text"), _no_words, PIECE):
            texts, start, size = _lists(batch.column("repeated"), t)
            edge = np.zeros(len(t.data) + 1, dtype=np.int32)
            begin = start + t.offsets[texts]
            np.add.at(edge, begin, 1)
            np.add.at(edge, begin + size - 1 + LENGTH, -1)
            cut = np.cumsum(edge[:-1]) > 0
            new = cut.copy()
            new[1:] &= ~cut[:-1]
            first = t.offsets[:-1][np.diff(t.offsets) > 0]
            new[first] = cut[first]
            kept, bounds = memoryview(t.data[~cut]), np.concatenate(([0], np.cumsum(t.per_text(~cut))))
            own = batch.slice(t.row, len(t))
            again = own.column("open").is_valid()
            done = {
                "doc_id": own.column("doc_id"), "doc": own.column("doc"), "row": own.column("row"),
                "text": own.column("text").take(pa.array(np.arange(len(t)), mask=~again.to_numpy(zero_copy_only=False))),
                "repeated": own.column("repeated"), "open": own.column("open"),
                "n_bytes": pa.array(np.diff(t.offsets)), "n_removed": pa.array(t.per_text(cut)), "n_spans": pa.array(t.per_text(new)),
                "kept_sha256": pa.array([hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])], pa.string()),
            }
            yield pa.RecordBatch.from_arrays(list(done.values()), names=list(done))


RUN_LIST = "array<struct<start: int, size: int>>"
RESULT = f"doc_id long, doc long, row long, text string, repeated {RUN_LIST}, open {RUN_LIST}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
DIGESTS = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Take out of each document every string of 100 bytes or more that starts earlier too.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Earlier means in a document
    of smaller ``doc_id``, or before it in the same. Strings are judged on the input, not on what
    is left, and may overlap. Returns one row for each input row: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept_sha256``, the digest of the bytes
    that stay. Null texts count as empty; a null ``doc_id`` is later than all others. Of rows that
    share a ``doc_id`` one comes first, always the same; rows equal in ``doc_id`` and text take
    nothing from each other.
    """
    scratch = Scratch(docs.sparkSession)
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
        F.xxhash64("doc_id", "text").alias("row"),
        "text",
    )
    buckets = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES

    def found(texts: DataFrame, by_trigger: bool) -> DataFrame:
        sent = texts.mapInArrow(_runs_of(buckets, by_trigger), PACKED).repartition(buckets, "bucket")
        places = sent.groupBy("bucket").applyInArrow(_compared(by_trigger), PLACES)
        run = F.struct("start", "size")
        lists = places.groupBy("row").agg(F.collect_list(F.when(~F.col("open"), run)).alias("repeated"), F.collect_list(F.when(F.col("open"), run)).alias("open"))
        return lists.select("row", "repeated", F.when(F.size("open") > 0, F.col("open")).alias("open"))

    places = scratch.save(found(docs.select("doc", "row", "text"), by_trigger=True), "phrases")
    first = scratch.save(docs.join(places, "row", "left").select("doc_id", "doc", "row", "text", "repeated", "open").mapInArrow(_result, RESULT), "first")
    scratch.drop("phrases")

    opened = first.where("open IS NOT NULL")
    # Stored, so that the suffixes are off the disks before texts are shuffled again.
    more = scratch.save(found(opened.select("doc", "row", "text", "open"), by_trigger=False).select("row", F.col("repeated").alias("more")), "suffixes")
    rest = opened.join(more, "row", "left")
    repeated = F.concat(F.coalesce("repeated", F.array().cast(RUN_LIST)), F.coalesce("more", F.array().cast(RUN_LIST))).alias("repeated")
    rest = rest.select("doc_id", "doc", "row", "text", repeated, F.lit(None).cast(RUN_LIST).alias("open")).mapInArrow(_result, RESULT)
    return first.where("open IS NULL").select(*DIGESTS).unionByName(rest.select(*DIGESTS))
