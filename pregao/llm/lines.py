"""Removal of lines that repeat an earlier line, exactly or but for one word.

Near repeats are found through deletion neighbourhoods. The variants of a line are the line itself
and what is left when any one word is taken out. Two lines that differ by one replaced, added or
missing word have a variant in common, so equal hashes of variants bring them together without
comparing all pairs. From each group of equal variants only its earliest line goes on as a
candidate for the others, and the edit distance of the two is verified on their words.

Variants are made only for lines that can have a partner: one edit leaves the first or the last
half of a line as it was, so lines that share neither half with another line are left out.
All steps are built-in expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao.llm.scratch import Scratch

#: Lines with fewer words are removed only if they repeat exactly.
MIN_WORDS = 8


def _words(line: Column) -> Column:
    """The words of a line: what stands between spaces, tabs, form feeds and carriage returns."""
    rare = "\t\x0b\x0c\r"
    has_rare = F.contains(line, F.lit(rare[0])) | F.contains(line, F.lit(rare[1])) | F.contains(line, F.lit(rare[2])) | F.contains(line, F.lit(rare[3]))
    plain = F.when(has_rare, F.translate(line, rare, " " * len(rare))).otherwise(line)
    return F.array_remove(F.split(plain, " "), "")


def _lines(docs: DataFrame) -> DataFrame:
    """Lines that hold a word: ``row``, ``doc``, ``line`` (from 0) and ``words``."""
    # Only lines with a character that belongs to a word are split.
    lines = docs.select("row", "doc", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    lines = lines.where(F.col("content").rlike(r"[^\x20\x09-\x0D]"))
    return lines.select("row", "doc", "line", _words(F.col("content")).alias("words"))


def _halves(words: Column) -> Column:
    """Hashes of the first and last half of a line, as seen by partners as long or one word shorter or longer."""
    n = F.size(words)

    def pair(length: Column) -> list[Column]:
        half = F.floor(length / 2).cast("int")
        return [F.xxhash64(F.lit("first"), length, F.slice(words, 1, half)), F.xxhash64(F.lit("last"), length, F.slice(words, n - half + 1, half))]

    return F.array(*pair(n), *pair(n - 1))


def _running_xor(values: str, start: str) -> Column:
    """``start`` combined with the values before each place.

    An array grows by copying, so running totals are taken within short stretches, and over the
    totals of stretches, to keep long lines affordable.
    """

    def running(x: Column, first: Column) -> Column:
        return F.aggregate(x, F.array(first), lambda a, v: F.concat(a, F.array(F.element_at(a, -1).bitwiseXOR(v))))

    zero, n = F.lit(0).cast("long"), F.greatest(F.size(values), F.lit(1))
    length = F.ceil(F.sqrt(n)).cast("int")
    stretches = F.transform(F.sequence(F.lit(1), n, length), lambda at: running(F.slice(values, at, length), zero))
    before = running(F.transform(stretches, lambda s: F.element_at(s, -1)), F.col(start))
    # The last of each stretch is the total that the next one starts from.
    inside = F.zip_with(stretches, F.slice(before, 1, F.size(stretches)), lambda s, b: F.transform(F.slice(s, 1, F.size(s) - 1), lambda v: v.bitwiseXOR(b)))
    return F.flatten(inside)


def _with_variants(lines: DataFrame) -> DataFrame:
    """One row for each variant of each line: ``id``, ``key`` and ``kind``.

    A word's hash depends on its place, and a variant's key on the XOR of the hashes of its words,
    so all keys follow from running totals. ``replaced`` variants keep the gap and meet lines with
    another word there; ``shortened`` ones close it and meet lines that lack the word (``whole``).
    """

    def total(hashes: str) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x))

    def variant(kind: str, length: Column, *hashed: Column) -> Column:
        return F.struct(F.xxhash64(F.lit(kind == "replaced"), length, *hashed).alias("key"), F.lit(kind).alias("kind"))

    n = F.size("here")
    lines = lines.withColumns({"here": F.transform("words", lambda w, i: F.xxhash64(w, i)), "moved": F.transform("words", lambda w, i: F.xxhash64(w, i - 1))})
    lines = lines.withColumns({"all_here": total("here"), "all_moved": total("moved")})
    # upto[i]: the words before i hashed where they stand, those from i on as if moved up by one.
    lines = lines.withColumn("change", F.zip_with("here", "moved", lambda h, m: h.bitwiseXOR(m)))
    lines = lines.withColumn("upto", _running_xor("change", "all_moved"))
    variants = F.concat(
        F.transform("here", lambda h, i: variant("replaced", n, i, F.col("all_here").bitwiseXOR(h))),
        F.array(variant("whole", n, F.col("all_here"))),
        F.zip_with("moved", "upto", lambda m, u: variant("shortened", n - 1, u.bitwiseXOR(m))),
    )
    return lines.select("id", F.explode(variants).alias("v")).select("id", "v.key", "v.kind")


def within_one_word(a: Column, b: Column) -> Column:
    """Whether two arrays of words differ by at most one replaced, added or missing word."""

    def common(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False)
        return F.when(differs > 0, differs - 1).otherwise(F.size(x))

    longest = F.greatest(F.size(a), F.size(b))
    return (F.abs(F.size(a) - F.size(b)) <= 1) & (common(a, b) + common(F.reverse(a), F.reverse(b)) >= longest - 1)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Which lines of each document repeat an earlier line.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Lines end at line feeds and
    are compared word by word, so white space makes no difference. Earlier means a smaller
    ``doc_id`` (null last), then an earlier line. Lines are judged on the input, not on what is
    left. Lines without words never count. Returns one row for each input row: ``doc_id``, ``row``
    (a hash of document and text), ``n_lines``, ``n_removed`` and ``removed``, the numbers of the
    lines to remove, from 0. Null texts have no lines. Of rows that are equal in document and text
    all or none lose a line.
    """
    scratch = Scratch(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"), F.xxhash64("doc_id", "text").alias("row"), "text")
    place = F.struct("doc", "row", "line")

    lines = _lines(docs).withColumn("id", F.xxhash64("words"))
    halves = F.when(F.size("words") >= MIN_WORDS, _halves(F.col("words")))
    lines = scratch.save(lines.select("doc", "row", "line", "id", halves.alias("halves")), "lines")
    first = scratch.save(lines.groupBy("id").agg(F.min(place).alias("first"), F.count("*").alias("copies")), "first")

    keys = lines.where("halves is not null").select("id", F.explode("halves").alias("half")).distinct()
    shared = keys.groupBy("half").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("half")
    likely = keys.join(shared, "half").select("id").distinct()
    likely = likely.join(first, "id").select("id", "first", F.col("first.row").alias("row"), F.col("first.line").alias("line"))
    # Only first occurrences of likely lines bring their words along.
    wanted = likely.groupBy("row").agg(F.collect_list(F.struct("line", "id", "first")).alias("wanted"))
    texts = docs.join(wanted, "row").dropDuplicates(["row"]).withColumn("content", F.split("text", "\n"))
    texts = texts.select(F.col("content"), F.explode("wanted").alias("w"))
    words = _words(F.get("content", F.col("w.line")))
    likely = scratch.save(texts.select("w.id", "w.first", words.alias("words")), "likely")

    # Few variants meet one of another line; only those go on. Of each group of equal variants only
    # the earliest line of each kind is kept as a partner.
    variants = _with_variants(likely)
    met = variants.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("key")
    variants = scratch.save(variants.join(met, "key").join(likely.select("id", "first"), "id"), "variants")
    line = F.struct("first", "id")
    earliest = [F.min(F.when(F.col("kind") == k, line)).alias(k) for k in ("replaced", "whole", "shortened")]
    groups = variants.groupBy("key").agg(*earliest)
    partner = F.when(F.col("kind") == "replaced", F.col("replaced")).when(F.col("kind") == "whole", F.col("shortened")).otherwise(F.col("whole"))
    pairs = variants.join(groups, "key").withColumn("partner", partner).where("partner.first < first")
    pairs = pairs.select("id", F.col("partner.id").alias("other")).distinct()
    pairs = pairs.join(likely.select("id", "words"), "id").join(likely.select(F.col("id").alias("other"), F.col("words").alias("others")), "other")
    near = pairs.where(within_one_word(F.col("words"), F.col("others"))).select("id").distinct().withColumn("near", F.lit(True))

    # Most lines occur once and have no near repeat: only the others are looked up again.
    several = first.join(near, "id", "left").where("copies > 1 or near")
    again = lines.select("doc", "row", "line", "id").join(several, "id").where(F.col("near").isNotNull() | (place != F.col("first")))
    found = scratch.save(again.groupBy("row").agg(F.sort_array(F.collect_set("line")).alias("removed")), "found")
    scratch.keep("found")
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    n_lines = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D][^\n]*")), F.lit(0)).cast("long")
    out = docs.select("doc_id", "row", n_lines.alias("n_lines")).join(found, "row", "left")
    return out.select("doc_id", "row", "n_lines", F.size(removed).cast("long").alias("n_removed"), removed.alias("removed"))


def drop_repeated_lines(docs: DataFrame, least_words: int = 50, most_removed: int = 50) -> DataFrame:
    """The documents without the lines that ``repeated_lines`` finds, with all their columns.

    What is left of a document that loses lines must still be worth reading: it is dropped if it
    has fewer than ``least_words`` words or has lost more than ``most_removed`` percent of them.
    Copies of earlier documents, exact or near, go this way and leave no fragments. Documents that
    lose nothing stay as they are.
    """
    found = repeated_lines(docs).where("n_removed > 0").select("row", "removed").dropDuplicates(["row"])
    joined = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.struct("*").alias("doc")).join(found, "row", "left")
    left = F.array_join(F.filter(F.split("doc.text", "\n"), lambda x, i: ~F.array_contains("removed", i)), "\n")
    joined = joined.withColumn("left", F.when(F.col("removed").isNotNull(), left))
    before, after = (F.regexp_count(c, F.lit(r"[^\x20\x09-\x0D]+")) for c in ("doc.text", "left"))
    worth = (after >= least_words) & (100 * after >= (100 - most_removed) * before)
    kept = joined.where(F.col("removed").isNull() | worth)
    return kept.select(*[F.coalesce("left", "doc.text").alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
