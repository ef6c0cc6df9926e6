"""Removal of passages that an earlier document already holds, word for word.

A passage counts from ``WINDOW`` words. Every document is cut into non-overlapping blocks of
``BLOCK`` words, which form the index; since any run of 13 words holds a whole block of 7, each
repeat contains at least one. All rolling runs of 7 words probe the index. Where one hits, it is
extended: the 13-word windows around it are compared exactly, and the windows that an earlier
document holds merge into maximal repeats.

Probes travel packed: each task sends one row per hash bucket with its hashes and word positions
as byte strings, about 5 bytes a word instead of a row a word. The number of buckets follows the
size of the texts, so a bucket stays small at any scale.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.scratch import Scratch
from pregao.llm.words import Texts, full, mixed, separators, slices, windows

WINDOW = 13
BLOCK = 7

#: Bytes of text for each hash bucket.
BUCKET_BYTES = 16 << 20

PACKED = "bucket int, hashes binary, steps binary, docs binary, rows binary, counts binary"
PARTS = "part int, rows binary, counts binary, places binary"
PLACES = "row long, places binary"


def _packed(texts: Texts, docs: np.ndarray, rows: np.ndarray, at: np.ndarray, hashes: np.ndarray, buckets: int, width: str) -> Iterator[tuple]:
    """The runs that start at words ``at``, as one row for each bucket that has any."""
    bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.uint16 if buckets < 1 << 16 else np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for part in np.split(order, cuts) if len(order) else ():
        place, text = at[part], texts.owner[at[part]]
        begins = np.flatnonzero(np.diff(text, prepend=-1))
        steps = np.diff((place - texts.first[text]).astype(np.uint32), prepend=np.uint32(0))
        yield (
            int(bucket[part[0]]),
            hashes[part].astype(width).tobytes(),
            np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 4).T).tobytes(),  # by byte: all but the lowest compress away
            docs[text[begins]].tobytes(),
            rows[text[begins]].tobytes(),
            np.diff(begins, append=len(text)).astype(np.uint32).tobytes(),
        )


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_PACKED = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("hashes", "steps", "docs", "rows", "counts"))])
_PARTS = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("rows", "counts", "places"))])
_PLACES = pa.schema([("row", pa.int64()), ("places", pa.binary())])


def _probes(buckets: int):
    """All rolling runs of ``BLOCK`` words; those at multiples of ``BLOCK`` are also the index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, rows = batch.column("doc").to_numpy(), batch.column("row").to_numpy()
            for t in slices(batch.column("text")):
                at = np.flatnonzero(full(t, BLOCK))
                hashes = windows(t.word_hashes(), BLOCK)[at]
                own = slice(t.row, t.row + len(t))
                yield _batch(list(_packed(t, docs[own], rows[own], at, hashes, buckets, "<u4")), _PACKED)

    return run


def _extensions(buckets: int):
    """The windows of ``WINDOW`` words that hold a hit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, rows, hits = batch.column("doc").to_numpy(), batch.column("row").to_numpy(), batch.column("hits")
            for t in slices(batch.column("text")):
                reach = np.zeros(len(t.starts) + 1, dtype=np.int32)
                for k in range(len(t)):
                    hit = np.frombuffer(hits[t.row + k].as_py() or b"", dtype=np.uint32) + t.first[k]
                    np.add.at(reach, np.maximum(hit - (WINDOW - BLOCK), t.first[k]), 1)
                    np.add.at(reach, hit + 1, -1)
                inside = full(t, WINDOW)
                at = np.flatnonzero(inside & (np.cumsum(reach)[: len(inside)] > 0))
                hashes = windows(t.word_hashes(), WINDOW)[at]
                own = slice(t.row, t.row + len(t))
                yield _batch(list(_packed(t, docs[own], rows[own], at, hashes, buckets, "<u8")), _PACKED)

    return run


def _shared(width: str, later_only: bool, parts: int):
    """Within a bucket, the places of runs that several documents hold.

    For probes, runs that the index holds too; for windows, those that an earlier document holds.
    """

    def run(bucket: pa.Table) -> pa.Table:
        hashes, places, text, docs, rows, n = [], [], [], [], [], 0
        for h, s, d, r, c in zip(*(bucket.column(x) for x in ("hashes", "steps", "docs", "rows", "counts"))):
            steps = np.ascontiguousarray(np.frombuffer(s.as_buffer(), dtype=np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
            hashes.append(np.frombuffer(h.as_buffer(), dtype=width))
            places.append(np.cumsum(steps, dtype=np.uint32))
            docs.append(np.frombuffer(d.as_buffer(), dtype=np.int64))
            rows.append(np.frombuffer(r.as_buffer(), dtype=np.int64))
            text.append(np.repeat(np.arange(n, n + len(docs[-1]), dtype=np.int32), np.frombuffer(c.as_buffer(), dtype=np.uint32)))
            n += len(docs[-1])
        hashes, places, text, docs, rows = map(np.concatenate, (hashes, places, text, docs, rows))
        age = np.unique(docs, return_inverse=True)[1].astype(np.int32)  # documents by rank, to save memory
        order = np.argsort(hashes)
        begins = np.flatnonzero(np.concatenate(([True], np.diff(hashes[order]) != 0)))
        sizes = np.diff(begins, append=len(order))
        own = age[text[order]]
        least = np.repeat(np.minimum.reduceat(own, begins), sizes)
        if later_only:
            found = own > least
        else:
            several = np.repeat(np.maximum.reduceat(own, begins), sizes) > least
            found = several & np.repeat(np.logical_or.reduceat(places[order] % BLOCK == 0, begins), sizes)
        found = np.sort(order[found])
        row, places = rows[text[found]], places[found]
        begins = np.flatnonzero(np.diff(row, prepend=~row[:1])) if len(row) else np.zeros(0, dtype=np.int64)
        return _to_documents(row[begins], np.diff(begins, append=len(row)), places, parts)

    return run


def _arranged(order: np.ndarray, counts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The places of runs of ``counts`` values, with the runs put in ``order``."""
    starts, sizes = (np.cumsum(counts) - counts)[order], counts[order]
    return places[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]


def _to_documents(rows: np.ndarray, counts: np.ndarray, places: np.ndarray, parts: int) -> pa.Table:
    """Places packed into one row for each part of the documents, to be gathered there."""
    part = (mixed(rows.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    places, rows, counts, part = _arranged(order, counts, places), rows[order], counts[order], part[order]
    begins = np.flatnonzero(np.diff(part, prepend=-1))
    ends = np.append(begins[1:], len(part))
    at = np.concatenate(([0], np.cumsum(counts)))
    out = [(int(part[a]), rows[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes(), places[at[a] : at[b]].tobytes()) for a, b in zip(begins, ends)]
    return pa.Table.from_batches([_batch(out, _PARTS)])


def _gathered(part: pa.Table) -> pa.Table:
    """One row for each document of a part, with all its places."""
    rows, counts, places = (np.concatenate([np.frombuffer(x.as_buffer(), dtype=t) for x in part.column(c)]) for c, t in (("rows", np.int64), ("counts", np.uint32), ("places", np.uint32)))
    order = np.argsort(rows, kind="stable")
    places, rows, counts = _arranged(order, counts.astype(np.int64), places), rows[order], counts[order]
    begins = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
    ends = np.concatenate((np.concatenate(([0], np.cumsum(counts)))[begins], [len(places)])).astype(np.int32) * 4
    blobs = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(places.tobytes())])
    return pa.Table.from_arrays([pa.array(rows[begins]), blobs], schema=_PLACES)


def digests(texts: Texts, kept: np.ndarray) -> list[str]:
    """SHA-256 of each text's kept words joined by single spaces."""
    mark = np.zeros(len(texts.data) + 1, dtype=np.int8)
    starts, ends = texts.starts[kept], texts.ends[kept]
    mark[starts] += 1
    mark[ends] -= 1
    inside = np.cumsum(mark[:-1], dtype=np.int8).astype(bool)
    # Words that touch (never within one text) share a boundary; only separators get a space.
    owner = texts.owner[kept]
    inner = ends[:-1][owner[1:] == owner[:-1]]
    inside[inner] = True
    data = np.where(separators(texts.data), np.uint8(32), texts.data)[inside]
    bounds = np.concatenate(([0], np.cumsum(texts.per_text(inside))))
    view = memoryview(np.ascontiguousarray(data))
    return [hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])]


def _result(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and digests after the windows at ``places`` are taken out; other columns stay."""
    for batch in batches:
        places = batch.column("places")
        for t in slices(batch.column("text")):
            edge = np.zeros(len(t.starts) + WINDOW + 1, dtype=np.int32)
            for k in range(len(t)):
                at = np.frombuffer(places[t.row + k].as_py() or b"", dtype=np.uint32) + t.first[k]
                np.add.at(edge, at, 1)
                np.add.at(edge, at + WINDOW, -1)
            kept = np.cumsum(edge)[: len(t.starts)] == 0
            n_words = np.diff(t.first)
            left = np.concatenate(([0], np.cumsum(kept)))
            removed = n_words - (left[t.first[1:]] - left[t.first[:-1]])
            done = {"n_words": pa.array(n_words.astype(np.int64)), "n_removed": pa.array(removed.astype(np.int64)), "kept_sha256": pa.array(digests(t, kept))}
            own = batch.slice(t.row, len(t)).drop_columns(["places"])
            if "hits" in own.schema.names:  # only documents with hits are looked at again
                again = own.column("hits").is_valid().to_numpy(zero_copy_only=False)
                own = own.set_column(own.schema.get_field_index("text"), "text", own.column("text").take(pa.array(np.arange(len(t)), mask=~again)))
            else:
                own = own.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*own.columns, *done.values()], names=[*own.schema.names, *done])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Take out of each document every passage of 13 or more words that an earlier one holds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Earlier means a smaller
    ``doc_id``. Windows are judged on the input, not on what is left of it. Returns one row for
    each input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, the digest of the
    kept words joined by single spaces. Null texts count as empty; a null ``doc_id`` is later than
    all others; rows that share a ``doc_id`` take nothing from each other.
    """
    scratch = Scratch(docs.sparkSession)
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
        F.xxhash64("doc_id", "text").alias("row"),
        "text",
    )
    buckets = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES

    def shared(packed: DataFrame, width: str, later_only: bool) -> DataFrame:
        found = packed.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(_shared(width, later_only, buckets), PARTS)
        return found.repartition(buckets, "part").groupBy("part").applyInArrow(_gathered, PLACES)

    hits = shared(docs.select("doc", "row", "text").mapInArrow(_probes(buckets), PACKED), "<u4", later_only=False)
    hits = scratch.save(hits, "hits").withColumnRenamed("places", "hits")
    counted = "n_words long, n_removed long, kept_sha256 string"
    first = docs.join(hits, "row", "left").select("doc_id", "doc", "row", "text", "hits", F.lit(None).cast("binary").alias("places"))
    first = scratch.save(first.mapInArrow(_result, f"doc_id long, doc long, row long, text string, hits binary, {counted}"), "first")
    scratch.drop("hits")

    judged = first.where("hits is not null")
    # Stored, so that the windows are off the disks before texts are shuffled again.
    repeated = scratch.save(shared(judged.select("doc", "row", "text", "hits").mapInArrow(_extensions(buckets), PACKED), "<u8", later_only=True), "repeated")
    scratch.free()
    cut = judged.select("row", "doc_id", "text").join(repeated, "row", "left").select("doc_id", "text", "places")
    return first.where("hits is null").select("doc_id", "n_words", "n_removed", "kept_sha256").unionByName(cut.mapInArrow(_result, f"doc_id long, {counted}"))
