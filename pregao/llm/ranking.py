"""The best documents for each of many search texts, by reading lists sorted by impact (NRA).

A first pass keeps, for each document, its length and how often it holds each search term. Each
Arrow batch of that table is a shard: its lists hold, for every term, the documents with that term
in order of the term's share of their score. For a search text the lists of its terms are read in
step, from the top. What has been read of a document is a lower bound of its score; adding the
last value read of every list that has not shown it yet gives an upper bound. Reading goes on until
every document that could still be among the best, ties included, has one certain score. The
best of all shards are then merged.

Search texts are handled in blocks with a bounded number of terms, so what each task holds of them
does not grow with their number. Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pregao.llm.scratch import Scratch
from pregao.llm.words import slices

TOP = 10
#: Terms, with repeats, of the search texts that are ranked together.
BLOCK_TERMS = 1 << 20
#: Entries read from each list at first; every further step reads twice as many.
FIRST_READ = 512

#: Weight of a document's length in its score, in percent.
LENGTH_WEIGHT = 75

POSTINGS = "doc_id long, n long, terms binary, counts binary"
SCORES = "item int, doc_id long, score long"


def between_terms(data: np.ndarray) -> np.ndarray:
    """All ASCII characters but letters and digits."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    return (data < 128) & ~letter & ~((data >= 48) & (data <= 57))


def _terms(texts: Iterable[str | None]) -> list[np.ndarray]:
    """Hashes of each text's terms, with repeats."""
    found = (t.lower() for t in slices(pa.array(texts, pa.large_string()), between_terms))
    return list(chain.from_iterable(np.split(t.word_hashes(), t.first[1:-1]) for t in found))


def _postings(vocabulary: np.ndarray):
    """Length of each document in terms, and its terms of the vocabulary by number, with counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in slices(batch.column("text"), between_terms):
                hashes = t.lower().word_hashes()
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                pairs, counts = np.unique(t.owner[known] * len(vocabulary) + at[known], return_counts=True)
                owner, terms = np.divmod(pairs, len(vocabulary))
                cuts = np.searchsorted(owner, np.arange(len(t) + 1))
                terms, counts = terms.astype(np.int32), counts.astype(np.int32)
                packed = ([x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])] for x in (terms, counts))
                columns = [batch.column("doc_id").slice(t.row, len(t)), pa.array(np.diff(t.first).astype(np.int64)), *(pa.array(x, pa.binary()) for x in packed)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "counts"])

    return run


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a task hold each term."""
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        held = np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), dtype=np.int32), minlength=len(total))
        held[: len(total)] += total
        total = held
    terms = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(total[terms])], names=["term", "df"])


def best(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``top`` best, and the exact scores of those that are.

    Each list holds documents, numbered below ``n_docs``, and their values in falling order. A
    document's score is the sum of its values. Documents that tie with the last of the best are
    returned too.
    """
    low = np.zeros(n_docs, dtype=np.int64)
    seen = np.zeros(n_docs, dtype=np.int64)  # last values of the lists that have shown a document
    last = [int(values[0]) for _, values in lists]
    read, step = 0, FIRST_READ
    while True:
        for i, (docs, values) in enumerate(lists):
            if not last[i]:
                continue
            new = slice(read, read + step)
            now = int(values[new][-1]) if read + step < len(values) else 0
            seen[docs[:read]] -= last[i] - now
            seen[docs[new]] += now
            low[docs[new]] += values[new]
            last[i] = now
        read, step = read + step, 2 * step
        high = low + (sum(last) - seen)
        least = max(1, int(np.partition(low, -top)[-top])) if n_docs >= top else 1
        hopeful = high >= least
        if not (hopeful & (high > low)).any():
            docs = np.flatnonzero(hopeful)
            return docs, low[docs]


def _ranked(items: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int, top: int):
    """The best documents of each shard for each item, given as terms and their repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            order_id = ids.fill_null(2**63 - 1).to_numpy(zero_copy_only=False)
            terms, tf = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.int32).astype(np.int64) for c in ("terms", "counts"))
            sizes = np.array([len(x.as_buffer()) // 4 if x.is_valid else 0 for x in batch.column("terms")], dtype=np.int64)
            docs = np.repeat(np.arange(len(batch)), sizes)
            length = 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * batch.column("n").to_numpy() * n_docs // max(1, n_terms)
            value = 1_000_000_000 * tf // (1000 * tf + 8 * length[docs])
            order = np.argsort((terms << 20) - value, kind="stable")  # values are below 2**20
            docs, value = docs[order], value[order] * weights[terms[order]]
            first = np.searchsorted(terms[order], np.arange(len(weights) + 1))
            found: tuple[list, list, list] = ([], [], [])
            for item, (own, repeats) in enumerate(items):
                lists = [(docs[a:b], value[a:b] * r) for a, b, r in zip(first[own], first[own + 1], repeats) if a < b and value[a] > 0]
                if not lists:
                    continue
                doc, score = best(lists, len(batch), top)
                keep = np.lexsort((order_id[doc], -score))[:top]
                found[0].append(np.full(len(keep), item, dtype=np.int32))
                found[1].append(doc[keep])
                found[2].append(score[keep])
            if found[0]:
                item, doc, score = map(np.concatenate, found)
                yield pa.RecordBatch.from_arrays([pa.array(item), ids.take(pa.array(doc)), pa.array(score)], names=["item", "doc_id", "score"])

    return run


def _blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """The items in blocks of bounded size, each with the hashes of its terms."""
    block, size = [], 0
    for row in items.toLocalIterator():
        terms = np.concatenate([np.zeros(0, dtype=np.uint64), *_terms([row["text"]])])
        if block and size + len(terms) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        block.append((row["item_id"], terms))
        size += len(terms)
    if block:
        yield block


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``; other columns are
    ignored. Terms are runs of letters, digits and non-ASCII characters; only A-Z count as lower
    case. A score sums, over the item's terms with repeats, the term's rarity times a share that
    grows with its count in the document and falls with the document's length. Only scores above 0
    rank; equal ones go by ``doc_id``, null last. A null text has no terms. Items that are repeated
    exactly count once; two texts under one ``item_id`` are ranked each on its own.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = []
    for number, block in enumerate(_blocks(items.select("item_id", "text").distinct())):
        vocabulary = np.unique(np.concatenate([terms for _, terms in block]))
        if not len(vocabulary):
            continue
        postings, (n_docs, n_terms) = scratch.save_measured(
            docs.mapInArrow(_postings(vocabulary), POSTINGS), f"postings-{number}", F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))
        )
        weights = np.zeros(len(vocabulary), dtype=np.int64)
        for term, df in postings.select("terms").mapInArrow(_frequencies, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        coded = [np.unique(np.searchsorted(vocabulary, terms), return_counts=True) for _, terms in block]
        scores = postings.mapInArrow(_ranked(coded, weights, n_docs, n_terms, top), SCORES)
        best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        scores = scores.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        parts.append(scratch.save(scores.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), f"best-{number}"))
        scratch.drop(f"postings-{number}")
    if not parts:
        return items.select("item_id").limit(0).selectExpr("item_id", "0 AS rank", "0L AS doc_id", "0L AS score")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
