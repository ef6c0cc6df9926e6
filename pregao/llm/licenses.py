"""License notices in texts, found by patience alignment with known wordings.

A stretch of text and a notice are aligned on the words that occur exactly once in both: the
longest run of such anchors that keeps its order is taken, and the gaps between them are aligned
in the same way. The share of the notice's words that find a partner is its coverage, which
tolerates changed names, line breaks, comment marks and small edits. The words that tell a license
from others, its name and version, must all be there and stand together.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame


def _gnu(short: str, name: str, version: str) -> tuple[str, ...]:
    opening = "This program is free software: you can redistribute it and/or modify it under the terms of the"
    return (
        f"Released under «the {short} version {version}» License.",
        f"This work is licensed under the «GNU {name}, version {version}».",
        f"{opening} «GNU {name}» as published by the Free Software Foundation, either «version {version} of the License», or (at your option) any later version.",
        f"{opening} «GNU {name} version {version}» as published by the Free Software Foundation.",
    )


def _creative_commons() -> dict[str, tuple[str, ...]]:
    out = {}
    for version, scope in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        no_changes = "NoDerivatives" if version == "4.0" else "NoDerivs"
        terms = {"BY": "", "BY-SA": "-ShareAlike", "BY-ND": f"-{no_changes}", "BY-NC": "-NonCommercial", "BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": f"-NonCommercial-{no_changes}"}
        for short, long in terms.items():
            out[f"CC-{short}-{version}"] = (
                f"Licensed under «CC {short} {version}».",
                f"This work is licensed under the «Creative Commons Attribution{long} {version}» {scope} License.",
            )
    return out


#: Wordings of common license notices: the usual one-line forms and the opening of the full texts.
#: Words in «» tell the license from others. Where no version is named, the license has none either.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the «Apache» License, «Version 2.0».",
        "Licensed under the «Apache» License, «Version 2.0» (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    "BSD": (
        "Released under the «BSD» License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ),
    **_creative_commons(),
    "GPL": ("Released under «the GPL» License.", "This work is licensed under the «GNU General Public License»."),
    "GPL-2.0": _gnu("GPL", "General Public License", "2"),
    "GPL-3.0": _gnu("GPL", "General Public License", "3"),
    "LGPL": ("Released under «the LGPL» License.", "This work is licensed under the «GNU Lesser General Public License»."),
    "LGPL-2.0": _gnu("LGPL", "Library General Public License", "2"),
    "LGPL-2.1": _gnu("LGPL", "Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("LGPL", "Lesser General Public License", "3"),
    "AGPL": ("Released under «the AGPL» License.", "This work is licensed under the «GNU Affero General Public License»."),
    "AGPL-3.0": _gnu("AGPL", "Affero General Public License", "3"),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",),
    "MIT": (
        "Released under the «MIT» License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the «Mozilla Public License, v. 2.0».",),
}

#: Share of a notice's words that must be found, and how many other words may stand between two of them.
COVERAGE = 0.8
GAP = 3

#: Words that may be missing from a name or stand within it: before a version, and comment marks.
LOOSE = frozenset(("version", "v", "gnu", "br", "c", "dnl", "rem"))

_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
_VERSION = re.compile(r"v?([0-9]+(?:\.[0-9]+)*?)(?:\.0)?")

FOUND = "array<struct<license:string,coverage:double,start:int,end:int>>"


def _words(text: str) -> list[str]:
    """Words in lower case; versions without ``v`` and a final ``.0``."""
    return [w if w.isalpha() or not (m := _VERSION.fullmatch(w)) else m[1] for w in _WORD.findall(text.lower())]


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence in which the second numbers rise."""
    tops: list[int] = []
    last: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, j) in enumerate(pairs):
        at = bisect_left(tops, j)
        before[i] = last[at - 1] if at else -1
        tops[at : at + 1] = [j]
        last[at : at + 1] = [i]
    out, i = [], last[-1] if last else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def align(a: Sequence[str], b: Sequence[str]) -> list[tuple[int, int]]:
    """Pairs of positions at which two word lists agree, rising in both."""
    out: list[tuple[int, int]] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            out.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a1, b1))
        once = [w for w, n in Counter(b[b0:b1]).items() if n == 1]
        counts = Counter(a[a0:a1])
        where = {b[j]: j for j in range(b0, b1)}
        anchors = {w for w in once if counts[w] == 1}
        chain = _rising([(i, where[a[i]]) for i in range(a0, a1) if a[i] in anchors])
        if chain:
            out += chain
            ends = [(a0 - 1, b0 - 1), *chain, (a1, b1)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(ends, ends[1:]) if k - i > 1 and m - j > 1]
    return sorted(out)


class Notice:
    def __init__(self, license: str, text: str):
        self.license, self.words = license, _words(text)
        self.counts, self.known = Counter(self.words), frozenset(self.words)
        self.least = int(-(-len(self.words) * COVERAGE // 1))
        # Every second part stands in «»; of each, the places of its words in the notice.
        ends = [0, *accumulate(len(_words(x)) for x in re.split("[«»]", text))]
        self.names = [[j for j in range(a, b) if self.words[j] not in LOOSE] for a, b in zip(ends[1::2], ends[2::2])]
        self.needed = frozenset(self.words[j] for name in self.names for j in name)

    def _aligned(self, words: list[str], hits: list[int]) -> tuple[list[int], list[tuple[int, int]]]:
        part = hits[: len(self.words) + max(1, len(self.words) // 4)]
        return part, align([words[i] for i in part], self.words)

    def _named(self, words: list[str], part: list[int], matched: list[tuple[int, int]]) -> bool:
        """Whether the words that tell the license from others are matched and stand together."""
        at = {j: part[i] for i, j in matched}
        return all(
            all(j in at for j in name) and all(w in LOOSE for j, k in zip(name, name[1:]) for w in words[at[j] + 1 : at[k]])
            for name in self.names
        )

    def find(self, words: list[str], present: set[str]) -> Iterator[tuple[float, int, int]]:
        """Coverage, first and last word (exclusive) of each place that holds the notice."""
        if not self.needed <= present or sum(n for w, n in self.counts.items() if w in present) < self.least:
            return
        hits = [i for i, w in enumerate(words) if w in self.known]
        cuts = [0, *(k for k in range(1, len(hits)) if hits[k] - hits[k - 1] > GAP + 1), len(hits)]
        size = len(self.words)
        for first, last in zip(cuts, cuts[1:]):
            begin = first
            while last - begin >= self.least:
                # Long stretches are looked at in pieces a little longer than the notice.
                part, matched = self._aligned(words, hits[begin : min(last, begin + 2 * size)])
                if len(matched) >= self.least:
                    # The piece may have begun before the notice and cut off its end.
                    start = begin + matched[0][0]
                    again = self._aligned(words, hits[start : min(last, start + 2 * size)])
                    part, matched = max((part, matched), again, key=lambda x: (self._named(words, *x), len(x[1])))
                    if self._named(words, part, matched):
                        yield len(matched) / size, part[matched[0][0]], part[matched[-1][0]] + 1
                        begin = bisect_left(hits, part[matched[-1][0]]) + 1
                        continue
                begin += max(1, size // 8)


def find_licenses(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES) -> DataFrame:
    """License notices in each document.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row for each input row: ``doc_id``,
    ``license`` (of the notice with most words found, null if there is none), ``coverage`` and
    ``found``, every notice with its license, coverage and place in words, by place. Where places
    overlap, the notice with more words found counts. Null and empty texts hold none. In ``notices``,
    words in «» must all be found, next to each other.
    """
    known = [Notice(name, text) for name, texts in notices.items() for text in texts]

    def search(text: str | None) -> list[dict]:
        words = _words(text or "")
        present = set(words)
        places = [(-round(c * len(n.words)), start, end, n.license, c) for n in known for c, start, end in n.find(words, present)]
        taken: list[tuple] = []
        for place in sorted(places):
            if all(place[2] <= t[1] or t[2] <= place[1] for t in taken):
                taken.append(place)
        return [{"license": name, "coverage": c, "start": start, "end": end, "words": -n} for n, start, end, name, c in taken]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [search(x.as_py()) for x in batch.column("text")]
            best = [f[0] if f else {} for f in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([b.get("license") for b in best], pa.string()),
                    pa.array([b.get("coverage") for b in best], pa.float64()),
                    pa.array([sorted(f, key=lambda x: x["start"]) for f in found], kind),
                ],
                names=["doc_id", "license", "coverage", "found"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, license string, coverage double, found {FOUND}")
