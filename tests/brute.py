"""Straightforward single-process decoders used as oracles by the tests.

They restate the file format rules line by line in plain Python, with no
Spark, so the distributed implementation can be checked against them.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from decimal import Decimal

from pregao.functions.parsing import MISSING_MARKERS
from pregao.layout import QUOTE_FIELDS

LOW = dt.date(1677, 9, 22)
HIGH = dt.date(2262, 4, 11)


def decode_line(raw: bytes) -> str:
    s = raw.decode("latin-1")
    return s[:-1] if s.endswith("\r") else s


def field_value(line: str, f):
    if len(line) < f.start:
        return None
    raw = line[f.start - 1 : f.start - 1 + f.width]
    if f.kind == "text":
        t = raw.strip()
        return None if t in MISSING_MARKERS else t
    t = raw.strip(" \t")
    if f.kind == "date":
        if not re.fullmatch(r"[0-9]{8}", t):
            return None
        try:
            d = dt.datetime.strptime(t, "%Y%m%d").date()
        except ValueError:
            return None
        return d if LOW <= d <= HIGH else None
    if not re.fullmatch(r"[0-9]+", t):
        return None
    if f.kind == "money":
        return (Decimal(int(t)) / 100).quantize(Decimal("0.01"))
    v = int(t)
    limit = 2**31 if f.kind == "int" else 2**63
    return v if v < limit else None


def parse_record(line: str) -> tuple:
    return tuple(field_value(line, f) for f in QUOTE_FIELDS)


def quotes_of_file(lines: list[tuple[int, bytes]]) -> list[tuple]:
    """Rows of one file given its ``(line_no, record)`` pairs."""
    if not lines:
        return []
    ordered = sorted(lines)
    first, last = ordered[0][0], ordered[-1][0]
    out = []
    for n, raw in ordered:
        if n in (first, last):
            continue
        text = decode_line(raw)
        if not text.strip():
            continue
        out.append(parse_record(text))
    return out


def quotes_of_lines(rows) -> list[tuple]:
    """Rows of a ``quote_lines`` table given as ``(source_file, line_no, record)``."""
    files: dict[str, list] = {}
    for name, n, rec in rows:
        if not name.lower().endswith(".txt"):
            continue
        files.setdefault(name, []).append((n, bytes(rec)))
    out = []
    for name in files:
        out.extend(quotes_of_file(files[name]))
    return out


def member_file_name(member: str) -> str:
    base = member.rsplit("/", 1)[-1]
    return base if base.lower().endswith(".txt") else base + ".TXT"


def split_lines(data: bytes) -> list[bytes]:
    if not data:
        return []
    parts = data.split(b"\n")
    if data.endswith(b"\n"):
        parts = parts[:-1]
    return parts


def zip_contents(listing) -> tuple[dict, list]:
    """Chosen member data per file name, and unreadable archive paths."""
    chosen: dict[str, tuple[str, str, bytes]] = {}
    bad = []
    for path, content in listing:
        if not path.lower().endswith(".zip"):
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(bytes(content)))
            infos = [i for i in zf.infolist() if not i.filename.endswith("/")]
            datas = [(i.filename, zf.read(i)) for i in infos]
        except Exception:
            bad.append(path)
            continue
        for member, data in datas:
            name = member_file_name(member)
            if name not in chosen or (path, member) > chosen[name][:2]:
                chosen[name] = (path, member, data)
    return chosen, bad


def quotes_of_archives(listing) -> list[tuple]:
    chosen, _ = zip_contents(listing)
    out = []
    for _name, (_a, _m, data) in chosen.items():
        lines = list(enumerate(split_lines(data), start=1))
        out.extend(quotes_of_file(lines))
    return out
