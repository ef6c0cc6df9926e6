"""Quote queries: any mix of tickers, entity, ISIN, category, market, asset class,
ticker root, specification, trade-date and expiry ranges.

Arguments become ``Column`` predicates on a lazy DataFrame; Catalyst pushes the
``IN`` lists, date bounds and ticker prefix into the Parquet scan and prunes
year partitions. An entity (a company name, ticker or ISIN typed by a person)
is first resolved against the security master:

* for options, the root of the first matching asset selects option tickers;
* otherwise every well-formed historical ticker of every matching asset.

A resolved ticker list of bounded size is pushed down as an ``IN`` list; a
larger one is applied as a left-semi join, broadcast after its size is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.layout import PARTITION_COLUMN
from pregao.operators import filters as flt
from pregao.operators.joins import join_small
from pregao.operators.search import entity_tickers, find_assets, root_of

# Output columns that every quote query returns first.
KEY_COLUMNS = ("DATA_PREGAO", "CODNEG", "CODISI")
# Columns returned when the caller names none.
DEFAULT_COLUMNS = ("PREABE", "PREMAX", "PREMIN", "PREULT", "VOLTOT", "QUATOT")

# Largest resolved ticker list applied as a pushed-down IN list.
MAX_PUSHED_TICKERS = 1000


def _given(v: object) -> bool:
    return v is not None and not (isinstance(v, str) and v == "")


def quote_columns(columns: Sequence[str] | None = None, needs_specification: bool = False) -> list[str]:
    """Keys, then the requested (or default) columns without repeats, then ``ESPECI`` when needed."""
    out: list[str] = list(KEY_COLUMNS)
    for c in columns if columns else DEFAULT_COLUMNS:
        if c not in out:
            out.append(c)
    if needs_specification and "ESPECI" not in out:
        out.append("ESPECI")
    return out


def select_quote_columns(quotes: DataFrame, columns: Sequence[str] | None = None, needs_specification: bool = False) -> DataFrame:
    return quotes.select(*quote_columns(columns, needs_specification))


def entity_quotes(
    quotes: DataFrame,
    master: DataFrame,
    entity: str,
    equity: bool = False,
    start_date: object = None,
    end_date: object = None,
) -> DataFrame:
    """Quote rows of every well-formed historical ticker of the assets ``entity`` finds."""
    tickers = entity_tickers(find_assets(master, entity), equity=equity).select("ticker").distinct()
    pred = flt.trade_dates(start_date, end_date, PARTITION_COLUMN in quotes.columns)
    return restrict_to_tickers(quotes.where(pred), tickers)


def restrict_to_tickers(quotes: DataFrame, tickers: DataFrame) -> DataFrame:
    """Rows whose ``CODNEG`` is in ``tickers`` (a one-column ``ticker`` DataFrame).

    Up to ``MAX_PUSHED_TICKERS`` tickers are fetched to the driver and pushed
    into the scan as an ``IN`` list; beyond that a left-semi join is used.
    """
    probe = [r[0] for r in tickers.limit(MAX_PUSHED_TICKERS + 1).collect()]
    if len(probe) <= MAX_PUSHED_TICKERS:
        return quotes.where(F.col("CODNEG").isin(probe)) if probe else quotes.where(F.lit(False))
    return join_small(quotes, tickers, quotes["CODNEG"] == tickers["ticker"], "left_semi")


def entity_root(master: DataFrame, entity: str) -> tuple[bool, str | None]:
    """Whether ``entity`` finds an asset, and the four-letter root of the first one."""
    first = find_assets(master, entity).select(root_of(F.col("ULTIMO_TICKER")).alias("root")).limit(1).collect()
    if not first:
        return False, None
    return True, first[0]["root"]


def entity_options(
    quotes: DataFrame,
    master: DataFrame,
    entity: str,
    ticker_root: str | None = None,
    vencimento_min: object = None,
    vencimento_max: object = None,
) -> DataFrame:
    """Options on the root of the first asset ``entity`` finds (or on ``ticker_root``).

    No hit, or a first hit without a four-letter root and no explicit root,
    gives no rows.
    """
    found, root = entity_root(master, entity)
    if _given(ticker_root):
        root = str(ticker_root)
    if not found or root is None:
        return quotes.where(F.lit(False))
    return quotes.where(flt.is_option() & flt.ticker_root(root) & flt.expiry_between(vencimento_min, vencimento_max))


def _needs_spec(klass: str | None, root: str | None, especificacao: object) -> bool:
    return klass == "bdr" or root is not None or _given(especificacao)


def _empty_result(quotes: DataFrame, columns: Sequence[str] | None, needs_spec: bool) -> DataFrame:
    return select_quote_columns(quotes.where(F.lit(False)), columns, needs_spec)
