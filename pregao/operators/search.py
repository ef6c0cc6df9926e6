"""Asset search over the security master and the ticker lists it yields.

A search text matches a master row when, after upper-casing it:

* it occurs in the ticker history as a whole ticker (no letter, digit or
  underscore directly before or after it), or
* it is a literal substring of the name history, or
* it equals the ISIN.

Text is always taken literally. The master holds one row per ISIN, far fewer
rows than the quotes, so these are cheap filters on a cached DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao.functions.text import WORD_CHAR, search_key, whole_word_in
from pregao.layout import HISTORY_SEPARATOR
from pregao.operators.master import master_order

# Well-formed share tickers: four letters A-Z and one or two digits.
VALID_TICKER = r"^[A-Z]{4}[0-9]{1,2}$"
# Endings of share and unit tickers (ON, PN, PNA, PNB, units).
EQUITY_SUFFIX = r"([3-6]|11)$"
# The four-letter root of a ticker.
ROOT_PATTERN = r"^[A-Z]{4}"


def ticker_word_match(query: str, regex: bool = False) -> Column:
    if regex:
        return F.col("TICKERS_HISTORICOS").rlike(f"(?iu)(?<!{WORD_CHAR})(?:{query})(?!{WORD_CHAR})")
    if not search_key(query):
        return F.lit(True)
    return whole_word_in(F.col("TICKERS_HISTORICOS"), search_key(query))


def name_match(query: str, regex: bool = False) -> Column:
    if regex:
        return F.col("NOMES_HISTORICOS").rlike(f"(?iu){query}")
    return F.col("NOMES_HISTORICOS").contains(search_key(query))


def isin_match(query: str) -> Column:
    return F.col("CODISI") == F.lit(search_key(query))


def asset_match(query: str, regex: bool = False) -> Column:
    """Whole ticker, name substring or ISIN match of the upper-cased ``query``.

    The text is literal unless ``regex`` is set, in which case it is a Java
    regular expression, matched ignoring case (the pattern itself is not
    upper-cased, so escapes such as ``\\d`` keep their meaning), in the ticker
    history between word boundaries and anywhere in the name history.
    """
    return ticker_word_match(query, regex) | name_match(query, regex) | isin_match(query)


def find_assets(master: DataFrame, query: str, regex: bool = False) -> DataFrame:
    """Master rows matching ``query`` by ticker, name or ISIN, in master order."""
    return master.where(asset_match(query, regex)).orderBy(*master_order())


def first_match(master: DataFrame, query: str, regex: bool = False) -> DataFrame:
    """The first matching master row in master order, or no row."""
    return find_assets(master, query, regex).limit(1)


def split_history(c: Column) -> Column:
    """The entries of a history text, split on the literal separator."""
    return F.split(c, "\\Q" + HISTORY_SEPARATOR + "\\E")


def history_tickers(master: DataFrame) -> DataFrame:
    """One row per ``(CODISI, ticker)`` of each ticker history, split on the literal separator."""
    return (
        master.select("CODISI", F.explode(split_history(F.col("TICKERS_HISTORICOS"))).alias("ticker"))
        .where(F.col("ticker") != "")
        .distinct()
    )


def valid_ticker_shape() -> Column:
    return F.col("ticker").rlike(VALID_TICKER)


def equity_suffix() -> Column:
    return F.col("ticker").rlike(EQUITY_SUFFIX)


def entity_tickers(master: DataFrame, equity: bool = False) -> DataFrame:
    """Well-formed history tickers of the given master rows, optionally shares only."""
    t = history_tickers(master).where(valid_ticker_shape())
    if equity:
        t = t.where(equity_suffix())
    return t


def root_of(c: Column) -> Column:
    """The first four characters when they are letters A-Z, else null."""
    return F.when(c.rlike(ROOT_PATTERN), F.substring(c, 1, 4))


def list_tickers(master: DataFrame, asset_type: str = "acoes", specification_text: str = "ACÕES") -> DataFrame:
    """Sorted distinct latest tickers.

    With ``asset_type='acoes'`` only master rows whose latest specification
    contains ``specification_text`` are kept; any other value keeps all rows.
    """
    m = master
    if asset_type == "acoes":
        m = m.where(F.col("ULTIMA_ESPECIFICACAO").contains(specification_text))
    return (
        m.select("ULTIMO_TICKER")
        .where(F.col("ULTIMO_TICKER").isNotNull())
        .distinct()
        .orderBy("ULTIMO_TICKER")
    )
