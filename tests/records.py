"""Renders quote rows as fixed-width records, for tests that build raw files."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from decimal import Decimal

from pregao.layout import QUOTE_FIELDS, RECORD_WIDTH


def render(row: dict) -> bytes:
    """A 245-character Latin-1 record; missing fields are spaces."""
    parts = []
    for f in QUOTE_FIELDS:
        v = row.get(f.name)
        if v is None:
            s = " " * f.width
        elif isinstance(v, str) and f.kind != "text" and len(v) == f.width:
            s = v  # raw field text of full width, used as is
        elif f.kind == "text":
            s = v.ljust(f.width)
        elif f.kind == "date":
            s = v.strftime("%Y%m%d") if isinstance(v, dt.date) else str(v)
        elif f.kind == "money":
            s = str(int(Decimal(v) * 100)).zfill(f.width)
        else:
            s = str(v).zfill(f.width)
        assert len(s) == f.width, (f.name, s)
        parts.append(s)
    line = "".join(parts)
    assert len(line) == RECORD_WIDTH
    return line.encode("latin-1")


def header(day: str = "20240102") -> bytes:
    return ("00COTAHIST.2024BOLSA   " + day).ljust(RECORD_WIDTH).encode("latin-1")


def trailer(n: int = 0) -> bytes:
    return ("99COTAHIST.2024BOLSA   20240102" + str(n).zfill(11)).ljust(RECORD_WIDTH).encode("latin-1")


def quote(ticker: str, day: dt.date, close: str = "10.00", isin: str | None = "BRTEST000001", **extra) -> dict:
    """A made-up quote row for tests; every value is a placeholder."""
    row = {
        "TIPREG": 1,
        "DATA_PREGAO": day,
        "CODBDI": 2,
        "CODNEG": ticker,
        "TPMERC": 10,
        "NOMRES": "TESTE",
        "ESPECI": "ON",
        "MODREF": "R$",
        "PREABE": close,
        "PREMAX": close,
        "PREMIN": close,
        "PREMED": close,
        "PREULT": close,
        "PREOFC": close,
        "PREOFV": close,
        "TOTNEG": 1,
        "QUATOT": 100,
        "VOLTOT": "1000.00",
        "PREEXE": "0",
        "INDOPC": 0,
        "DATVEN": "99991231",
        "FATCOT": 1,
        "PTOEXE": 0,
        "CODISI": isin,
        "DISMES": 100,
    }
    row.update(extra)
    return row


def zip_bytes(members: dict[str, bytes], folders: tuple[str, ...] = ()) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for d in folders:
            z.writestr(zipfile.ZipInfo(d), b"")
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()
