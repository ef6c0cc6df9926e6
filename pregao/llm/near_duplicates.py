"""Groups of documents whose sets of five-word shingles nearly agree, by MinHash and odd sketches.

Each document gets ``BANDS * ROWS`` MinHash values. Documents that agree in all rows of a band
share a bucket and may be linked. The shingles of smallest hash, about ``SAMPLES`` of them or all
of a short text, are also folded into an odd sketch: a bitmap in which every sample flips one bit.
Samples that two documents share cancel out, so the set bits of the XOR of two sketches count
those that differ. Similar documents differ in few, where the count is almost exact; it discards
the other pairs before the rest are confirmed on their full shingle sets.

Documents with equal sets form one class and are compared once. A bucket never yields all its
pairs: its members are compared with one of them, the links found merge groups, and only members
of different groups are compared again, with another centre. What a few such rounds leave open is
compared exhaustively, in blocks of sketches, and only across groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.components import connected_components
from pregao.llm.scratch import Scratch
from pregao.llm.words import BASE, Texts, full, mixed, slices, windows

SHINGLE = 5
#: Documents are linked from this share of common shingles, in percent of the union.
PERCENT = 75

#: 32 bands of 4 samples miss a pair at the threshold once in about 200,000 times.
BANDS, ROWS = 32, 4
SKETCH_BITS = 2048
#: Most shingles that are folded into a sketch, about; longer texts fold in every second, fourth, ...
SAMPLES = 1024

#: Rounds of comparison with a centre; whatever they leave open is compared exhaustively.
ROUNDS = 5
#: Sketches compared at once with another block when a bucket is searched exhaustively.
BLOCK = 1024

#: Two classes and the component of each.
PAIR = ["a", "b", "group_a", "group_b"]
PAIRS = ", ".join(f"{c} long" for c in PAIR)

SIGNATURES = "doc_id long, row long, n_shingles long, class long, sketch binary, bands array<long>"


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, and where each text's begin.

    Letters A-Z count as lower case. A text of fewer than five words has one shingle of all its
    words; one without words has none.
    """
    words = texts.lower().word_hashes()
    at = np.flatnonzero(full(texts, SHINGLE))
    hashes, owner = [windows(words, SHINGLE)[at]], [texts.owner[at]]
    n_words = np.diff(texts.first)
    for size in range(1, SHINGLE):
        short = np.flatnonzero(n_words == size)
        if len(short):
            hashes.append(mixed(windows(words, size)[texts.first[short]] + np.uint64(size)))
            owner.append(short)
    hashes, owner = np.concatenate(hashes), np.concatenate(owner)
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order].astype(np.uint16 if len(texts) < 1 << 16 else np.int64), kind="stable")]
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def levels(sizes: np.ndarray) -> np.ndarray:
    """How often a set is halved before it is folded into its sketch."""
    return np.ceil(np.log2(np.maximum(1, sizes / SAMPLES))).astype(np.int64)


def odd_sketches(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Two bitmaps for each set: at its own level and at the next, for partners that need that one."""
    sizes = np.diff(first)
    owner, level = np.repeat(np.arange(len(sizes)), sizes), np.repeat(levels(sizes), sizes)
    bit = (mixed(sets) % np.uint64(SKETCH_BITS)).astype(np.int64) + owner * SKETCH_BITS
    leading_zeros = 64 - np.frexp(sets.astype(np.float64))[1]
    out = []
    for more in (0, 1):
        odd = np.bincount(bit[leading_zeros >= level + more], minlength=len(sizes) * SKETCH_BITS) & 1
        out.append(np.packbits(odd.astype(bool)).reshape(len(sizes), SKETCH_BITS // 8))
    return np.stack(out, axis=1)


def most_differing(sizes: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Bits in which the sketches of linked sets can differ, given the sum of the sets' sizes.

    Linked sets differ in at most a seventh of that sum, and cancelled bits only lower the count.
    Where sets were halved, six standard deviations are added.
    """
    most = sizes * (100 - PERCENT) / (100 + PERCENT) / 2.0**level
    return most + np.where(level > 0, 6 * np.sqrt(most) + 6, 0)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
    for batch in batches:
        for t in slices(batch.column("text")):
            sets, first = shingle_sets(t)
            sizes = np.diff(first)
            some = np.flatnonzero(sizes)
            samples = np.zeros((len(t), BANDS * ROWS), dtype=np.uint64)
            identity = np.zeros(len(t), dtype=np.uint64)
            if len(some):
                for k, factor in enumerate(factors):
                    samples[some, k] = np.minimum.reduceat(sets * factor, first[some])
                total, parity = np.add.reduceat(mixed(sets), first[some]), np.bitwise_xor.reduceat(sets, first[some])
                identity[some] = mixed(total ^ mixed(parity + sizes[some].astype(np.uint64)))
            bands = np.zeros((len(t), BANDS), dtype=np.uint64)
            for row in range(ROWS):
                bands = mixed(bands * np.uint64(BASE) + samples[:, row::ROWS])
            bands = mixed(bands + np.arange(BANDS, dtype=np.uint64))
            own = batch.slice(t.row, len(t))
            yield pa.RecordBatch.from_arrays(
                [
                    own.column("doc_id"),
                    own.column("row"),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(identity.view(np.int64), mask=sizes == 0),
                    pa.array([x.tobytes() for x in odd_sketches(sets, first)], pa.binary()),
                    pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                ],
                names=["doc_id", "row", "n_shingles", "class", "sketch", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for t in slices(batch.column("text")):
            sets, first = shingle_sets(t)
            blobs = [sets[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("class").slice(t.row, len(t)), pa.array(blobs, pa.binary())], names=["class", "shingles"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets reach the threshold."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("set_a"), batch.column("set_b")):
            a, b = np.frombuffer(a.as_buffer(), dtype=np.uint64), np.frombuffer(b.as_buffer(), dtype=np.uint64)
            both = np.sort(np.concatenate((a, b)), kind="stable")
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * common >= PERCENT * (len(a) + len(b) - common))
        yield batch.select(PAIR).filter(pa.array(keep, pa.bool_()))


def may_link(size_a: np.ndarray, sketch_a: np.ndarray, size_b: np.ndarray, sketch_b: np.ndarray) -> np.ndarray:
    """Whether sizes and sketches allow a link, for each row of ``a`` with each of ``b``."""
    low, high = np.minimum(size_a[:, None], size_b), np.maximum(size_a[:, None], size_b)
    ok = 100 * low >= PERCENT * high
    level_a, level_b = levels(size_a)[:, None], levels(size_b)
    for up_a, up_b in ((0, 0), (0, 1), (1, 0)):
        here = ok & (level_a + up_a == level_b + up_b)
        if here.any():
            differ = np.zeros(ok.shape, dtype=np.uint16)
            for k in range(sketch_a.shape[2]):
                differ += np.bitwise_count(sketch_a[:, up_a, k, None] ^ sketch_b[None, :, up_b, k])
            ok &= ~here | (differ <= most_differing(low + high, level_a + up_a))
    return ok


def _sketches(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint64).reshape(len(column), 2, -1)


def _likely_pairs(group: pa.Table) -> pa.Table:
    """Across the two blocks of a group, pairs of different components that the sketches allow."""
    side = group.column("side").to_numpy()
    node, component, size = (group.column(c).to_numpy() for c in ("class", "component", "n_shingles"))
    sketch = _sketches(group.column("sketch"))
    left, right = np.flatnonzero(side <= 0), np.flatnonzero(side != 0) if (side > 0).any() else np.flatnonzero(side <= 0)
    found = []
    for part in np.array_split(left, max(1, len(left) // 128)):
        ok = may_link(size[part], sketch[part], size[right], sketch[right])
        i, j = np.nonzero(ok & (component[part][:, None] != component[right]))
        found.append(np.stack((part[i], right[j])))
    a, b = np.concatenate(found, axis=1)
    a, b = np.where(node[a] > node[b], a, b), np.where(node[a] > node[b], b, a)
    return pa.table([node[a], node[b], component[a], component[b]], names=PAIR)


def _groups(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Signatures of ``doc_id``, ``row`` and ``text``, and the component of each class that has links."""
    scratch = Scratch(docs.sparkSession)
    signed = scratch.save(docs.mapInArrow(_signatures, SIGNATURES), "signatures")

    # One member stands for each class of equal sets; the bands of a class are those of any member.
    buckets = signed.where("class is not null").select("class", F.explode("bands").alias("bucket")).distinct()
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members"), F.sum(F.hash("class").cast("long")).alias("content"), F.max("class").alias("last")).where("members > 1")
    # The same members often meet in several bands; one of those buckets is enough.
    shared = shared.groupBy("members", "content", "last").agg(F.min("bucket").alias("bucket"))
    buckets = scratch.save(buckets.join(shared.select("bucket"), "bucket"), "buckets")

    active = buckets.select("class").distinct()
    members = signed.where("class is not null").join(active, "class").groupBy("class").agg(F.min("row").alias("row"))
    nodes = signed.join(members, ["class", "row"]).select("class", "n_shingles", "sketch").dropDuplicates(["class"])
    nodes = scratch.save(nodes, "nodes")
    sets = docs.join(members, "row").select("class", "text").mapInArrow(_sets, "class long, shingles binary").dropDuplicates(["class"])
    sets = scratch.save(sets, "sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        a = sets.select(F.col("class").alias("a"), F.col("shingles").alias("set_a"))
        b = sets.select(F.col("class").alias("b"), F.col("shingles").alias("set_b"))
        return pairs.join(a, "a").join(b, "b").select(*PAIR, "set_a", "set_b").mapInArrow(_linked, PAIRS)

    groups, last = nodes.select("class", F.col("class").alias("component")), "nodes"

    def merged(pairs: DataFrame, step: str) -> bool:
        """Confirm pairs and merge the components that they link; whether there were any.

        Only the new links are searched, as edges between components, so the graph shrinks from
        round to round.
        """
        nonlocal groups, last
        found, (links,) = scratch.save_measured(confirmed(pairs), f"links-{step}", F.count("*"))
        if not links:
            return False
        of = connected_components(found.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")), scratch, f"components-{step}")
        of = of.select(F.col("node").alias("component"), F.col("component").alias("merged"))
        groups = groups.join(of, "component", "left").select("class", F.coalesce("merged", "component").alias("component"))
        groups, last = scratch.save(groups, f"groups-{step}"), f"groups-{step}"
        return True

    def open_buckets() -> DataFrame:
        """Members of buckets that still hold several components."""
        rows = buckets.join(groups, "class")
        mixed_ones = rows.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
        return rows.join(mixed_ones.select("bucket"), "bucket")

    step, more = 0, True
    while more and step < ROUNDS:
        rows = open_buckets()
        centre = rows.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("class", F.lit(step)).alias("order"), "class", "component")).alias("centre"))
        pairs = rows.join(centre, "bucket").where("component <> centre.component")
        own, other = F.struct("class", "component"), F.struct("centre.class", "centre.component")
        pairs = pairs.select(F.greatest(own, other).alias("x"), F.least(own, other).alias("y"))
        pairs = pairs.select(F.col("x.class").alias("a"), F.col("y.class").alias("b"), F.col("x.component").alias("group_a"), F.col("y.component").alias("group_b")).distinct()
        a, b = (nodes.select(F.col("class").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
        pairs = pairs.join(a, "a").join(b, "b").where(f"100 * least(n_a, n_b) >= {PERCENT} * greatest(n_a, n_b)")
        pairs = pairs.mapInArrow(_plausible, PAIRS)
        more, step = merged(pairs, str(step)), step + 1

    rest = open_buckets().join(nodes, "class").withColumn("block", F.pmod(F.hash("class"), F.lit(1 << 30)))
    blocks = buckets.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    rest = rest.join(blocks, "bucket").withColumn("block", F.col("block") % F.col("blocks"))
    # Each block meets itself and every other block of its bucket once, as block pair (low, high).
    rest = rest.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rest = rest.select(
        "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        F.signum(F.col("block") - F.col("other")).cast("int").alias("side"), "class", "component", "n_shingles", "sketch",
    )
    pairs = rest.groupBy("bucket", "low", "high").applyInArrow(_likely_pairs, PAIRS).distinct()
    merged(pairs, "rest")
    scratch.keep("signatures", last)
    return signed, groups


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Assign each document to its group of near-duplicates.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row for each
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that links
    lead to) and ``kept``, true for that document. Texts without words, null ones included, are
    linked with nothing. Rows that share a ``doc_id`` are compared like any others; a null
    ``doc_id`` never names a group that has another.
    """
    signed, groups = _groups(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row"), "text"))
    rows = signed.select("doc_id", "n_shingles", "class")
    least = rows.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("least"))
    least = least.join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    named = least.groupBy("component").agg(F.min("least").alias("component_id"))
    named = least.join(named, "component").select("class", "component_id")
    out = rows.join(named, "class", "left").withColumn("component_id", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near-duplicates, with all its columns.

    It is the one with the smallest ``doc_id``, whether or not other rows share that. Texts without
    words are no near-duplicates, but of rows equal in all columns only one stays.
    """
    columns = [docs[f"`{c}`"] for c in docs.columns]
    # Hashes skip nulls, so it also counts which columns are null.
    row = F.xxhash64(*columns, *[c.isNull() for c in columns]).alias("row")
    signed, groups = _groups(docs.select(F.col("doc_id").cast("long").alias("doc_id"), row, "text"))
    first = signed.where("class is not null").groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    first = first.join(groups, "class", "left").groupBy(F.coalesce("component", "class")).agg(F.min("first").alias("first"))
    kept = first.select("first.row").unionByName(signed.where("class is null").select("row"))
    return docs.select(row, F.struct("*").alias("doc")).dropDuplicates(["row"]).join(kept, "row", "left_semi").select("doc.*")


def _plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches allow a link."""
    for batch in batches:
        a, b = _sketches(batch.column("sketch_a")), _sketches(batch.column("sketch_b"))
        n_a, n_b = batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy()
        level = np.maximum(levels(n_a), levels(n_b))
        up_a, up_b = np.minimum(level - levels(n_a), 1), np.minimum(level - levels(n_b), 1)
        at = np.arange(len(a))
        differ = np.bitwise_count(a[at, up_a] ^ b[at, up_b]).sum(axis=1)
        yield batch.select(PAIR).filter(pa.array(differ <= most_differing(n_a + n_b, level)))
