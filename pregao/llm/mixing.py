"""A mix of sources in target proportions, scheduled by a low-discrepancy sequence.

The documents of each source are put in a shuffled order and their words cut into equal blocks.
The schedule has one slot for each block of the mix. Slot ``n`` gets the van der Corput point of
``n`` (its binary digits reversed); the points fall into the sources' shares of the unit interval,
so that every stretch of the schedule holds the sources in nearly the target proportions. The
slots of each source, in order, take its blocks one after another, at most twice through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.llm.scratch import Scratch

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: The mix has this many percent of all words, and repeats no source more than ``MOST`` times.
PERCENT = 150
MOST = 2

BLOCK_WORDS = 1024

#: Rows of a source that are ordered together when running totals are taken.
STRETCH = 2_000
#: Slots that are looked up together.
CELL_BITS = 12
#: Documents in each partition of the mix, about.
DOCUMENTS_IN_PART = 10_000


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target`` and ``quota``.

    ``sizes`` needs ``source`` and ``size``. Sources share the mix by weight; where that exceeds
    ``MOST`` times what a source has, it is cut and the excess goes to the others by weight. With
    sources ordered by how soon they are exhausted, the final share of one unit of weight is the
    largest that any split between exhausted and other sources gives. ``quota`` is the target in
    whole words. The windows run over one row for each source.
    """
    by_name = Window.orderBy(F.col("source").isNotNull().desc(), "source")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    sources = sources.withColumn("weight", weight.cast("double")).withColumn("most", F.lit(MOST) * F.col("source_size"))

    every = Window.partitionBy(F.lit(0))
    soonest = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNotNull().desc(), "source")
    before, after = soonest.rowsBetween(Window.unboundedPreceding, -1), soonest.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) * F.lit(PERCENT / 100) - F.coalesce(F.sum("most").over(before), F.lit(0))
    sources = sources.withColumn("unit", left / F.sum("weight").over(after))
    target = F.least(F.col("most").cast("double"), F.greatest(F.max("unit").over(every), F.lit(0.0)) * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target")).withColumn("quota", F.floor(F.col("target") + 0.5).cast("long"))


def _with_running_total(rows: DataFrame, key: str, stretch: Column, order: str, value: str, name: str) -> DataFrame:
    """Add the total of ``value`` over all earlier rows of the same ``key``.

    ``stretch`` numbers short stretches of rows that follow the order, so that no task orders all
    rows of a frequent key: totals of whole stretches are added up first.
    """
    rows = rows.withColumn("_stretch", stretch)
    parts = rows.groupBy(key, "_stretch").agg(F.sum(value).alias("_sum"))
    so_far = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col(key).alias("_key"), F.col("_stretch").alias("_of"), F.coalesce(F.sum("_sum").over(so_far), F.lit(0)).alias("_before"))
    within = Window.partitionBy(key, "_stretch").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    joined = rows.withColumn("_inner", F.coalesce(F.sum(value).over(within), F.lit(0)))
    joined = joined.join(parts, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_stretch") == F.col("_of")))
    return joined.withColumn(name, F.col("_before") + F.col("_inner")).drop("_stretch", "_key", "_of", "_before", "_inner")


def _bits_reversed(n: Column, bits: int) -> Column:
    return F.conv(F.reverse(F.lpad(F.bin(n), bits, "0")), 2, 10).cast("long") if bits else F.lit(0).cast("long")


def schedule(targets: DataFrame, total_blocks: int) -> DataFrame:
    """``slot``, ``source`` and ``rank`` (which of the source's blocks, from 0) of the whole mix.

    ``targets`` needs ``source``, ``first`` and ``blocks``: each source's stretch of the blocks
    ``0 .. total_blocks - 1``. Points beyond the last block are skipped.
    """
    bits = max(0, total_blocks - 1).bit_length()
    slots = targets.sparkSession.range(1 << bits).withColumnRenamed("id", "slot")
    slots = slots.withColumn("point", _bits_reversed(F.col("slot"), bits)).where(F.col("point") < total_blocks)
    last = F.col("first") + F.col("blocks") - 1
    cells = targets.where("blocks > 0").select("source", "first", last.alias("last"))
    cells = cells.withColumn("cell", F.explode(F.sequence(F.shiftright("first", CELL_BITS), F.shiftright("last", CELL_BITS))))
    slots = slots.withColumn("cell", F.shiftright("point", CELL_BITS)).join(cells, "cell").where("point between first and last")
    slots = slots.select("slot", "source", F.lit(1).alias("one"))
    return _with_running_total(slots, "source", F.floor(F.col("slot") / STRETCH), "slot", "one", "rank").drop("one")


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS) -> tuple[DataFrame, DataFrame]:
    """Plan the mix; returns ``(sizes, pieces)``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; a null source counts as one of its own.
    ``sizes`` has one row for each input row: ``uid``, ``doc_id``, ``row`` (a hash of document and
    text), ``size`` in words, ``source_size`` and ``target``. ``pieces`` is the mix, to be read by
    ``slot``: ``slot``, ``uid``, ``first_word`` (from 0) and ``n_words``. Null and empty texts have
    size 0 and no piece. Reruns give the same mix, but for exact copies of a row, which may swap.
    """
    scratch = Scratch(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("row"), F.monotonically_increasing_id().alias("uid"))
    sized = scratch.save(sized, "sizes")

    in_order = Window.orderBy(F.col("source").isNotNull().desc(), "source").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(sized, weights).withColumn("blocks", F.ceil(F.col("quota") / BLOCK_WORDS))
    targets = scratch.save(targets.withColumn("first", F.coalesce(F.sum("blocks").over(in_order), F.lit(0))), "targets")
    total_blocks = targets.agg(F.sum("blocks")).first()[0] or 0

    # Shuffled by a hash of the document, in stretches of equal ranges of the hash.
    hashed = F.shiftrightunsigned(F.xxhash64(F.lit("order"), "row"), 1)
    order = F.struct(hashed.alias("hash"), F.col("uid"))
    stretch = F.shiftright(F.shiftright(hashed, 32) * F.lit(1 + sized.count() // STRETCH), 31)
    placed = _with_running_total(sized.withColumn("order", order), "source", stretch, "order", "size", "start")
    placed = placed.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    placed = scratch.save(placed.select("uid", "doc_id", "row", "size", "source", "source_size", "target", "quota", "start"), "placed")

    # Each pass through a source puts its documents behind those of the pass before.
    turns = placed.where("size > 0").withColumn("begin", F.explode(F.transform(F.sequence(F.lit(0), F.lit(MOST - 1)), lambda k: k * F.col("source_size") + F.col("start"))))
    turns = turns.withColumn("end", F.least(F.col("begin") + F.col("size"), "quota")).where("begin < end")
    cut = turns.withColumn("rank", F.explode(F.sequence(F.floor(F.col("begin") / BLOCK_WORDS), F.floor((F.col("end") - 1) / BLOCK_WORDS))))
    left, right = F.greatest("begin", F.col("rank") * BLOCK_WORDS), F.least("end", (F.col("rank") + 1) * BLOCK_WORDS)
    cut = cut.select("uid", F.col("source").alias("_source"), F.col("rank").alias("_rank"), (left - F.col("begin")).alias("first_word"), (right - left).alias("n_words"))
    slots = schedule(targets, total_blocks)
    pieces = slots.join(cut, F.col("source").eqNullSafe(F.col("_source")) & (F.col("rank") == F.col("_rank")))
    return placed.drop("source", "quota", "start"), pieces.select("slot", "uid", "first_word", "n_words")


def words_taken(docs: DataFrame, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """How many words the mix takes of each document, repeats counted, and when.

    Returns one row for each input row of ``docs``: ``doc_id``, ``size``, ``source_size``,
    ``target`` (of its source), ``taken``, ``row`` (a hash of document and text) and the first and
    last slots of the mix that hold words of it, null if there are none.
    """
    sizes, pieces = mix_sources(docs, weights)
    taken = pieces.groupBy("uid").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot"))
    taken_words = F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    return sizes.join(taken, "uid", "left").select("doc_id", "size", "source_size", "target", taken_words, "row", "first_slot", "last_slot")


def mixed_documents(docs: DataFrame, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it.

    Rows are in the order of the mix: the first copy of a document stands at its first slot, others
    at its last. Documents are kept whole: what is taken of one, in part only of the last document
    of a source, is rounded to full copies. Documents without words are left out.
    """
    taken = Scratch(docs.sparkSession).save(words_taken(docs, weights).where("taken > 0"), "taken")
    copies = taken.groupBy("row").agg(F.floor(F.sum("taken") / F.sum("size") + 0.5).cast("int").alias("copies"), F.min("first_slot").alias("first"), F.max("last_slot").alias("last"))
    places = copies.where("copies > 0").select("row", F.explode(F.expr("transform(sequence(1, copies), k -> if(k = 1, first, last))")).alias("slot"))
    mix = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.struct("*").alias("doc")).join(places, "row")
    end = 1 + (taken.agg(F.max("last_slot")).first()[0] or 0)
    parts = 1 + taken.count() // DOCUMENTS_IN_PART
    ordered = mix.repartitionById(parts, F.expr(f"cast(slot * {parts}L div {end}L as int)")).sortWithinPartitions("slot", "row")
    return ordered.select(*[F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
