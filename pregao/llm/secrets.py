"""Search for credentials in every stored version of every document, each distinct text once.

Texts are known by their content: a ledger table records for each SHA-256 which rule versions have
scanned it and what they found. A run scans only texts and rules that the ledger doesn't have yet,
and joins what is known back to all documents that hold the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao.llm.scratch import Scratch
from pregao.plans.store import TableStore


class Rule(NamedTuple):
    """A kind of credential; raise ``version`` whenever the pattern or the length changes."""

    kind: str
    version: int
    pattern: str
    least: int  # characters that the last group (or the whole match) needs
    flags: int = re.ASCII

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"


RULES = (
    Rule("assign", 1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, re.ASCII | re.IGNORECASE),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 24),
    Rule("private_key", 1, r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----", 1),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
)

FOUND = "array<struct<rule:string,start:int,end:int>>"


def _scan(rules: Sequence[Rule]):
    patterns = {r.name: (re.compile(r.pattern, r.flags), r.least) for r in rules}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found_type = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = []
            for text, missing in zip(batch.column("text"), batch.column("rules").to_pylist()):
                text, own = text.as_py() or "", []
                for name in missing:
                    pattern, least = patterns[name]
                    for m in pattern.finditer(text):
                        a, b = m.span(m.lastindex or 0)
                        if b - a >= least:
                            own.append({"rule": name, "start": m.start(), "end": m.end()})
                found.append(own)
            yield pa.RecordBatch.from_arrays([batch.column("blob"), batch.column("rules"), pa.array(found, found_type)], names=["blob", "rules", "found"])

    return run


def scan_for_secrets(docs: DataFrame, ledger: str | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Findings of all ``rules`` in each document.

    ``docs`` needs ``doc_id`` and ``text``; ``ledger`` is the folder of the ledger table, created
    if missing (without one, the run starts a new ledger of its own). Returns one row for each
    input row: ``doc_id``, ``blob`` (SHA-256 of the text) and ``found``, an array of rule, start
    and end in characters, by start and then by the order of ``rules``. Null texts count as empty.
    """
    spark = docs.sparkSession
    names = [r.name for r in rules]
    store = TableStore(spark, ledger or f"{Scratch(spark).path}/ledger")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumns({"blob": F.unhex(F.sha2("text", 256)), "row": F.xxhash64("doc_id", "text")})

    todo = docs.groupBy("blob").agg(F.min("row").alias("row"))
    wanted = F.array(*map(F.lit, names))
    if store.is_table():
        seen = store.read().groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
        todo = todo.join(seen, "blob", "left").withColumn("rules", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))))
    else:
        todo = todo.withColumn("rules", wanted)
    todo = todo.where(F.size("rules") > 0).select("row", "rules")
    # Rows with the same document and text share a row key; one of them is enough, and a second
    # scan of the same text would only repeat its findings.
    new = docs.select("row", "blob", "text").join(todo, "row").select("blob", "text", "rules")
    store.append(new.mapInArrow(_scan(rules), f"blob binary, rules array<string>, found {FOUND}"))

    order = F.create_map(*[F.lit(x) for i, n in enumerate(names) for x in (n, i)])
    known = store.read().where(F.size("found") > 0).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"))
    known = known.withColumn("found", F.filter("found", lambda x: x["rule"].isin(names)))
    ordered = F.array_sort(F.transform("found", lambda x: F.struct(x["start"].alias("start"), order[x["rule"]].alias("at"), x["end"].alias("end"), x["rule"].alias("rule"))))
    known = known.withColumn("found", F.transform(ordered, lambda x: F.struct(x["rule"].alias("rule"), x["start"].alias("start"), x["end"].alias("end"))))
    return docs.select("doc_id", "blob").join(known, "blob", "left").select("doc_id", "blob", F.coalesce("found", F.array().cast(FOUND)).alias("found"))


def summarize_secrets(found: DataFrame) -> DataFrame:
    """Counts by kind and the spans as text, ``kind:start:end`` joined by commas.

    ``base_sha256`` is the digest of the spans of the three basic kinds alone.
    """
    basic = ("assign", "access", "hex")

    def kind(x: Column) -> Column:
        return F.substring_index(x["rule"], "/", 1)

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", kind(x), x["start"], x["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda x: kind(x).isin(*kinds))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in basic]
    digest = F.sha2(text(of(*basic)), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), text(F.col("found")).alias("spans"))
