"""Row predicates over the quotes table.

Each function returns a ``Column`` predicate, so callers combine them with
``&`` and Catalyst pushes the simple ones (``IN``, ranges, ``startswith``) into
the Parquet scan. A null in a tested column always fails the test. Date-range
predicates also bound the ``trade_year`` partition column when the table has
it, so a date range prunes whole partitions instead of only row groups.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao.layout import PARTITION_COLUMN
from pregao.sources.codes import as_list, resolve_bdi, resolve_market

# Asset classes by BDI category and market type.
EQUITY_BDI = (2, 96)
EQUITY_MARKETS = (10, 20)
FII_BDI = 12
OPTION_MARKETS = (70, 80, 12, 13)

ASSET_CLASSES = ("equity", "fii", "options", "bdr")


def _date(value: object) -> _dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def tickers_in(tickers: object) -> Column:
    """``CODNEG`` equals one of ``tickers`` after upper-casing them (not trimmed)."""
    wanted = [str(t).upper() for t in as_list(tickers)]
    return F.col("CODNEG").isin(wanted) if wanted else F.lit(False)


def isin_in(codes: object) -> Column:
    """``CODISI`` equals one of ``codes`` exactly as given."""
    wanted = [str(c) for c in as_list(codes)]
    return F.col("CODISI").isin(wanted) if wanted else F.lit(False)


def date_between(column: str, start: object = None, end: object = None) -> Column:
    """Inclusive, optional bounds on a date column; a null date fails any bound."""
    s, e = _date(start), _date(end)
    c = F.col(column)
    pred = F.lit(True)
    if s is not None:
        pred = pred & (c >= F.lit(s))
    if e is not None:
        pred = pred & (c <= F.lit(e))
    return pred


def trade_dates(start: object = None, end: object = None, partitioned: bool = False) -> Column:
    """Trading date within inclusive bounds; also prunes year partitions when present."""
    pred = date_between("DATA_PREGAO", start, end)
    if partitioned:
        s, e = _date(start), _date(end)
        y = F.col(PARTITION_COLUMN)
        if s is not None:
            pred = pred & (y >= F.lit(s.year))
        if e is not None:
            pred = pred & (y <= F.lit(e.year))
    return pred


def expiry_between(vmin: object = None, vmax: object = None) -> Column:
    """Expiry date within inclusive bounds; rows without expiry fail any bound."""
    return date_between("DATVEN", vmin, vmax)


def bdi_in(values: object) -> Column:
    """BDI category given by codes, digit strings or descriptions."""
    codes = resolve_bdi(values)
    return F.col("CODBDI").isin(codes) if codes else F.lit(False)


def market_in(values: object) -> Column:
    """Market type given by codes, digit strings or descriptions."""
    codes = resolve_market(values)
    return F.col("TPMERC").isin(codes) if codes else F.lit(False)


def is_equity() -> Column:
    """Lot or odd-lot shares on the cash or odd-lot market; specification is not consulted."""
    return F.col("CODBDI").isin(*EQUITY_BDI) & F.col("TPMERC").isin(*EQUITY_MARKETS)


def is_fii() -> Column:
    """Real-estate funds."""
    return F.col("CODBDI") == F.lit(FII_BDI)


def is_option() -> Column:
    """Calls, puts and their exercises."""
    return F.col("TPMERC").isin(*OPTION_MARKETS)


def is_bdr() -> Column:
    """Depositary receipts: the specification contains ``DR`` in any case."""
    return F.upper(F.col("ESPECI")).contains("DR")


def asset_class(name: str) -> Column:
    """Predicate of a named asset class (case-insensitive); unknown names raise."""
    key = name.strip().lower()
    if key == "equity":
        return is_equity()
    if key == "fii":
        return is_fii()
    if key == "options":
        return is_option()
    if key == "bdr":
        return is_bdr()
    raise ValueError(f"unknown asset class {name!r}; expected one of {ASSET_CLASSES}")


def ticker_root(root: str) -> Column:
    """Ticker starts with the upper-cased root, of any length."""
    return F.col("CODNEG").startswith(root.upper())


def specification_matches(patterns: object) -> Column:
    """``ESPECI`` matches any of the regular expressions somewhere, ignoring case."""
    pats = [str(p) for p in as_list(patterns)]
    if not pats:
        return F.lit(False)
    return F.col("ESPECI").rlike("(?iu)" + "|".join(f"(?:{p})" for p in pats))


def has_isin() -> Column:
    return F.col("CODISI").isNotNull()


def apply(df: DataFrame, *predicates: Column) -> DataFrame:
    """Keep rows passing every predicate."""
    out = df
    for p in predicates:
        out = out.where(p)
    return out


def column_test(column: str, op: str, value: object) -> Column:
    """One simple test ``(column, op, value)`` with ``op`` in ``=``, ``in``, ``>=``, ``<=``."""
    c = F.col(column)
    if op in ("=", "=="):
        return c == F.lit(value)
    if op == "in":
        vals = as_list(value)
        return c.isin(vals) if vals else F.lit(False)
    if op == ">=":
        return c >= F.lit(value)
    if op == "<=":
        return c <= F.lit(value)
    raise ValueError(f"unsupported operator {op!r}")


def scan(quotes: DataFrame, cols: Sequence[str], tests: Sequence[tuple[str, str, object]] = ()) -> DataFrame:
    """Chosen columns of the rows passing every ``(column, op, value)`` test."""
    return apply(quotes, *[column_test(c, op, v) for c, op, v in tests]).select(*cols)
