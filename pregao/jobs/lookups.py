"""Ready-to-run lookups over a folder of input tables.

Each job takes a Spark session and a folder holding ``quotes.parquet`` (and,
for batch searches, ``asset_searches.parquet``) and returns a lazy DataFrame.
Keyword arguments carry the query parameters; the defaults are typical
requests (the most traded issuer's tickers, one year of trading, one month of
receipts) so a job can be run as is. Each ``*_SQL`` constant states the same
result in plain SQL over tables registered under their file names, and the
tests compare the two.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.layout import MASTER_COLUMNS, QUOTE_COLUMNS
from pregao.operators import filters as flt
from pregao.operators import master as mst
from pregao.operators import ordering as ordr
from pregao.operators import prices as prc
from pregao.operators import search as srch
from pregao.plans import incremental as inc
from pregao.plans import query as qry
from pregao.sources import codes
from pregao.session import materialize, new_run_folder
from pregao.sources.tables import read_quotes_input

ALL = ", ".join(QUOTE_COLUMNS)

DEFAULT_TICKERS = ("qrtz3", "ISEZ4", "RDMO34", "QRTZ4F")
YEAR_START, YEAR_END = "2023-01-01", "2023-12-31"


def quotes(spark: SparkSession, tables: str) -> DataFrame:
    return read_quotes_input(spark, tables)


def master(spark: SparkSession, tables: str) -> DataFrame:
    return mst.build_master(quotes(spark, tables))


def materialized_master(spark: SparkSession, tables: str) -> DataFrame:
    """The master built once and checkpointed to the shared checkpoint folder.

    Jobs that read the master several times (index, frequencies, verification)
    then aggregate the quote history once instead of once per use, and a lost
    executor recomputes nothing upstream of the checkpoint.
    """
    return materialize(mst.build_master(quotes(spark, tables)))


# ---------------------------------------------------------------- filters


def filter_tickers(spark: SparkSession, tables: str, tickers: object = DEFAULT_TICKERS) -> DataFrame:
    """Quote rows of the given tickers (upper-cased before matching)."""
    return quotes(spark, tables).where(flt.tickers_in(tickers))


FILTER_TICKERS_SQL = f"SELECT {ALL} FROM quotes WHERE CODNEG IN ('QRTZ3', 'ISEZ4', 'RDMO34', 'QRTZ4F')"


def filter_isin(spark: SparkSession, tables: str, codisi: object = ("BRQRTZACNOR2", "BRRDMOBDR003", "brrpfdacnpr7")) -> DataFrame:
    """Quote rows of the given ISINs, matched exactly as given."""
    return quotes(spark, tables).where(flt.isin_in(codisi))


FILTER_ISIN_SQL = f"SELECT {ALL} FROM quotes WHERE CODISI IN ('BRQRTZACNOR2', 'BRRDMOBDR003', 'brrpfdacnpr7')"


def filter_trade_dates(spark: SparkSession, tables: str, start_date: str = "2023-01-01", end_date: str = "2023-06-30") -> DataFrame:
    """Quote rows traded within an inclusive date range."""
    return quotes(spark, tables).where(flt.trade_dates(start_date, end_date))


FILTER_TRADE_DATES_SQL = f"SELECT {ALL} FROM quotes WHERE DATA_PREGAO >= DATE '2023-01-01' AND DATA_PREGAO <= DATE '2023-06-30'"


def filter_expiry(spark: SparkSession, tables: str, vencimento_min: str = "2023-07-01", vencimento_max: str = "2023-12-31") -> DataFrame:
    """Quote rows whose expiry lies within an inclusive range."""
    return quotes(spark, tables).where(flt.expiry_between(vencimento_min, vencimento_max))


FILTER_EXPIRY_SQL = f"SELECT {ALL} FROM quotes WHERE DATVEN >= DATE '2023-07-01' AND DATVEN <= DATE '2023-12-31'"


def filter_codbdi(spark: SparkSession, tables: str, codbdi: object = ("fundos imobiliários", 96, "78")) -> DataFrame:
    """Quote rows in the given BDI categories, by description, code or digit text."""
    return quotes(spark, tables).where(flt.bdi_in(codbdi))


FILTER_CODBDI_SQL = f"SELECT {ALL} FROM quotes WHERE CODBDI IN (12, 96, 78)"


def filter_tpmerc(spark: SparkSession, tables: str, tpmerc: object = ("vista", "opções de compra", "80")) -> DataFrame:
    """Quote rows in the given market types, by description, code or digit text."""
    return quotes(spark, tables).where(flt.market_in(tpmerc))


FILTER_TPMERC_SQL = f"SELECT {ALL} FROM quotes WHERE TPMERC IN (10, 70, 80)"


def class_equity(spark: SparkSession, tables: str) -> DataFrame:
    """Shares: lot and odd-lot categories on the cash and odd-lot markets."""
    return quotes(spark, tables).where(flt.is_equity())


CLASS_EQUITY_SQL = f"SELECT {ALL} FROM quotes WHERE CODBDI IN (2, 96) AND TPMERC IN (10, 20)"


def class_fii(spark: SparkSession, tables: str) -> DataFrame:
    """Real-estate funds."""
    return quotes(spark, tables).where(flt.is_fii())


CLASS_FII_SQL = f"SELECT {ALL} FROM quotes WHERE CODBDI = 12"


def class_options(spark: SparkSession, tables: str) -> DataFrame:
    """Calls, puts and their exercises."""
    return quotes(spark, tables).where(flt.is_option())


CLASS_OPTIONS_SQL = f"SELECT {ALL} FROM quotes WHERE TPMERC IN (70, 80, 12, 13)"


def class_bdr(spark: SparkSession, tables: str) -> DataFrame:
    """Depositary receipts."""
    return quotes(spark, tables).where(flt.is_bdr())


CLASS_BDR_SQL = f"SELECT {ALL} FROM quotes WHERE upper(ESPECI) LIKE '%DR%'"


def filter_ticker_root(spark: SparkSession, tables: str, root: str = "qrtz") -> DataFrame:
    """Quote rows whose ticker starts with the upper-cased root."""
    return quotes(spark, tables).where(flt.ticker_root(root))


FILTER_TICKER_ROOT_SQL = f"SELECT {ALL} FROM quotes WHERE starts_with(CODNEG, 'QRTZ')"


def filter_specification(spark: SparkSession, tables: str, especificacao: object = ("PN", "dr")) -> DataFrame:
    """Quote rows whose specification matches any pattern, ignoring case."""
    return quotes(spark, tables).where(flt.specification_matches(especificacao))


FILTER_SPECIFICATION_SQL = f"SELECT {ALL} FROM quotes WHERE regexp_matches(ESPECI, '(?i)(PN)|(dr)')"


def drop_null_isin(spark: SparkSession, tables: str) -> DataFrame:
    """Quote rows that carry an ISIN."""
    return quotes(spark, tables).where(flt.has_isin())


DROP_NULL_ISIN_SQL = f"SELECT {ALL} FROM quotes WHERE CODISI IS NOT NULL"


def quotes_scan(
    spark: SparkSession,
    tables: str,
    cols: Sequence[str] = ("DATA_PREGAO", "CODNEG", "PREULT"),
    tests: Sequence[tuple[str, str, object]] = (("CODBDI", "in", [2, 96]), ("DATA_PREGAO", ">=", dt.date(2023, 1, 1))),
) -> DataFrame:
    """Chosen columns under a conjunction of simple column tests."""
    return flt.scan(quotes(spark, tables), cols, tests)


QUOTES_SCAN_SQL = "SELECT DATA_PREGAO, CODNEG, PREULT FROM quotes WHERE CODBDI IN (2, 96) AND DATA_PREGAO >= DATE '2023-01-01'"


def select_quote_columns(spark: SparkSession, tables: str, cols: Sequence[str] | None = None, needs_specification: bool = False) -> DataFrame:
    """Output columns of a quote query: keys, then requested or default columns."""
    return qry.select_quote_columns(quotes(spark, tables), cols, needs_specification)


SELECT_QUOTE_COLUMNS_SQL = "SELECT DATA_PREGAO, CODNEG, CODISI, PREABE, PREMAX, PREMIN, PREULT, VOLTOT, QUATOT FROM quotes"


# ---------------------------------------------------------------- master


def security_master(spark: SparkSession, tables: str, dataset: str | None = None) -> DataFrame:
    """One row per ISIN: latest ticker, name and specification and both histories.

    The master is stored in ``dataset`` (by default a new run folder) and read back in search order.
    """
    dataset = dataset or new_run_folder(spark)
    inc.write_master_state(mst.master_state(quotes(spark, tables)), dataset)
    return mst.sort_master(mst.publish(inc.read_master_state(spark, dataset)))


SECURITY_MASTER_SQL = mst.SECURITY_MASTER_SQL


def latest_per_isin(spark: SparkSession, tables: str) -> DataFrame:
    """Each ISIN's most recent ticker, name and specification."""
    return mst.latest_per_isin(quotes(spark, tables))


LATEST_PER_ISIN_SQL = mst.LATEST_PER_ISIN_SQL


def ticker_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each ISIN's sorted distinct tickers as one text."""
    return mst.ticker_history(quotes(spark, tables))


TICKER_HISTORY_SQL = mst.TICKER_HISTORY_SQL


def name_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each ISIN's sorted distinct issuer names as one text."""
    return mst.name_history(quotes(spark, tables))


NAME_HISTORY_SQL = mst.NAME_HISTORY_SQL


def master_join(spark: SparkSession, tables: str) -> DataFrame:
    """The master assembled from its three parts by one-to-one joins on ISIN."""
    q = quotes(spark, tables)
    return mst.join_master_parts(mst.latest_per_isin(q), mst.ticker_history(q), mst.name_history(q))


MASTER_JOIN_SQL = mst.SECURITY_MASTER_SQL


def master_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The master's six named columns in their fixed order."""
    return master(spark, tables).select(*MASTER_COLUMNS)


MASTER_COLUMNS_SQL = mst.SECURITY_MASTER_SQL


def sort_master(spark: SparkSession, tables: str) -> DataFrame:
    """The master in search order: latest ticker (nulls last), then ISIN."""
    return mst.sort_master(master(spark, tables))


SORT_MASTER_SQL = mst.SECURITY_MASTER_SQL

_HIST = """
WITH m AS ({master})
SELECT DISTINCT CODISI, ticker FROM (SELECT CODISI, unnest(string_split(TICKERS_HISTORICOS, ' | ')) AS ticker FROM m)
WHERE ticker <> '' {cond}
"""


def explode_ticker_history(spark: SparkSession, tables: str) -> DataFrame:
    """One row per ISIN and each ticker of its history."""
    return srch.history_tickers(master(spark, tables))


EXPLODE_TICKER_HISTORY_SQL = _HIST.format(master=mst.SECURITY_MASTER_SQL, cond="")


def valid_ticker_shape(spark: SparkSession, tables: str) -> DataFrame:
    """History tickers of four letters and one or two digits."""
    return srch.history_tickers(master(spark, tables)).where(srch.valid_ticker_shape())


VALID_TICKER_SHAPE_SQL = _HIST.format(master=mst.SECURITY_MASTER_SQL, cond="AND regexp_full_match(ticker, '[A-Z]{4}[0-9]{1,2}')")


def equity_ticker_suffix(spark: SparkSession, tables: str) -> DataFrame:
    """Well-formed history tickers ending like shares or units (3, 4, 5, 6 or 11)."""
    return srch.entity_tickers(master(spark, tables), equity=True)


EQUITY_TICKER_SUFFIX_SQL = _HIST.format(
    master=mst.SECURITY_MASTER_SQL,
    cond="AND regexp_full_match(ticker, '[A-Z]{4}[0-9]{1,2}') AND regexp_matches(ticker, '([3-6]|11)$')",
)


def ticker_root(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct ticker with its four-letter root, or null."""
    t = quotes(spark, tables).select("CODNEG").where(F.col("CODNEG").isNotNull()).distinct()
    return t.select("CODNEG", srch.root_of(F.col("CODNEG")).alias("root"))


TICKER_ROOT_SQL = """
SELECT CODNEG, CASE WHEN regexp_matches(CODNEG, '^[A-Z]{4}') THEN substr(CODNEG, 1, 4) END AS root
FROM (SELECT DISTINCT CODNEG FROM quotes WHERE CODNEG IS NOT NULL)
"""


def distinct_tickers(spark: SparkSession, tables: str) -> DataFrame:
    """The distinct tickers present in the quotes table."""
    return ordr.distinct_tickers(quotes(spark, tables))


DISTINCT_TICKERS_SQL = "SELECT DISTINCT CODNEG FROM quotes"


# ---------------------------------------------------------------- search

_MATCH = """
WITH m AS ({master})
SELECT * FROM m WHERE {cond}
"""


def _word_cond(q: str) -> str:
    return (
        "regexp_matches(TICKERS_HISTORICOS, '(^|[^\\pL\\pN_])' || "
        f"regexp_escape('{q}') || '([^\\pL\\pN_]|$)')"
    )


def _any_cond(q: str) -> str:
    return f"({_word_cond(q)} OR contains(NOMES_HISTORICOS, '{q}') OR CODISI = '{q}')"


def match_ticker_word(spark: SparkSession, tables: str, q: str = "qrtz3") -> DataFrame:
    """Master rows whose ticker history holds the query as a whole ticker."""
    return master(spark, tables).where(srch.ticker_word_match(q))


MATCH_TICKER_WORD_SQL = _MATCH.format(master=mst.SECURITY_MASTER_SQL, cond=_word_cond("QRTZ3"))


def match_name(spark: SparkSession, tables: str, q: str = "quartz") -> DataFrame:
    """Master rows whose name history contains the query."""
    return master(spark, tables).where(srch.name_match(q))


MATCH_NAME_SQL = _MATCH.format(master=mst.SECURITY_MASTER_SQL, cond="contains(NOMES_HISTORICOS, 'QUARTZ')")


def match_isin(spark: SparkSession, tables: str, q: str = "brqrtzacnor2") -> DataFrame:
    """The master row whose ISIN equals the upper-cased query."""
    return master(spark, tables).where(srch.isin_match(q))


MATCH_ISIN_SQL = _MATCH.format(master=mst.SECURITY_MASTER_SQL, cond="CODISI = 'BRQRTZACNOR2'")


def find_assets(spark: SparkSession, tables: str, q: str = "sidertex") -> DataFrame:
    """Master rows matching the query by ticker, name or ISIN, in search order."""
    return srch.find_assets(master(spark, tables), q)


FIND_ASSETS_SQL = _MATCH.format(master=mst.SECURITY_MASTER_SQL, cond=_any_cond("SIDERTEX")) + " ORDER BY ULTIMO_TICKER NULLS LAST, CODISI"


def first_match(spark: SparkSession, tables: str, q: str = "QRTZ4") -> DataFrame:
    """The first master row, in search order, that matches the query."""
    return srch.first_match(master(spark, tables), q)


FIRST_MATCH_SQL = (
    _MATCH.format(master=mst.SECURITY_MASTER_SQL, cond=_any_cond("QRTZ4")) + " ORDER BY ULTIMO_TICKER NULLS LAST, CODISI LIMIT 1"
)


def asset_info(spark: SparkSession, tables: str, q: str = "isez3") -> DataFrame:
    """Registration data of the first asset the query finds, or no row."""
    return srch.first_match(master(spark, tables), q)


ASSET_INFO_SQL = (
    _MATCH.format(master=mst.SECURITY_MASTER_SQL, cond=_any_cond("ISEZ3")) + " ORDER BY ULTIMO_TICKER NULLS LAST, CODISI LIMIT 1"
)


def list_tickers(spark: SparkSession, tables: str, asset_type: str = "acoes") -> DataFrame:
    """Sorted distinct latest tickers; ``'acoes'`` keeps only share specifications."""
    return srch.list_tickers(master(spark, tables), asset_type)


LIST_TICKERS_SQL = (
    "WITH m AS (" + mst.SECURITY_MASTER_SQL + ") SELECT DISTINCT ULTIMO_TICKER FROM m WHERE ULTIMO_TICKER IS NOT NULL AND contains(ULTIMA_ESPECIFICACAO, 'ACÕES') ORDER BY 1"
)


def entity_quotes(
    spark: SparkSession, tables: str, entity: str = "sidertex", equity: bool = False, start_date: str = "2020-01-01", end_date: str = "2024-12-31"
) -> DataFrame:
    """Quotes of every well-formed historical ticker of the assets an entity search finds."""
    q = quotes(spark, tables)
    return qry.entity_quotes(q, mst.build_master(q), entity, equity, start_date, end_date)


ENTITY_QUOTES_SQL = f"""
WITH m AS ({mst.SECURITY_MASTER_SQL}),
hit AS (SELECT * FROM m WHERE {_any_cond('SIDERTEX')}),
t AS (SELECT DISTINCT ticker FROM (SELECT unnest(string_split(TICKERS_HISTORICOS, ' | ')) AS ticker FROM hit)
      WHERE regexp_full_match(ticker, '[A-Z]{{4}}[0-9]{{1,2}}'))
SELECT {ALL} FROM quotes WHERE CODNEG IN (SELECT ticker FROM t)
  AND DATA_PREGAO >= DATE '2020-01-01' AND DATA_PREGAO <= DATE '2024-12-31'
"""


def entity_options(
    spark: SparkSession,
    tables: str,
    entity: str = "quartzita",
    ticker_root: str | None = None,
    vencimento_min: str = "2024-01-01",
    vencimento_max: str = "2024-12-31",
) -> DataFrame:
    """Options on the root of the first asset an entity search finds."""
    q = quotes(spark, tables)
    return qry.entity_options(q, mst.build_master(q), entity, ticker_root, vencimento_min, vencimento_max)


ENTITY_OPTIONS_SQL = f"""
WITH m AS ({mst.SECURITY_MASTER_SQL}),
hit AS (SELECT * FROM m WHERE {_any_cond('QUARTZITA')} ORDER BY ULTIMO_TICKER NULLS LAST, CODISI LIMIT 1),
r AS (SELECT substr(ULTIMO_TICKER, 1, 4) AS root FROM hit WHERE regexp_matches(ULTIMO_TICKER, '^[A-Z]{{4}}'))
SELECT {ALL} FROM quotes, r WHERE TPMERC IN (70, 80, 12, 13) AND starts_with(CODNEG, r.root)
  AND DATVEN >= DATE '2024-01-01' AND DATVEN <= DATE '2024-12-31'
"""


def _codes_values(rows) -> str:
    return ", ".join(f"({code}, '{text}')" for code, text in rows)


def get_quotes(spark: SparkSession, tables: str, **kwargs: object) -> DataFrame:
    """Quote query by any mix of filters; by default an issuer's shares over a year."""
    args = kwargs or {"entity": "quartzita", "asset_class": "Equity", "start_date": "2024-01-01", "end_date": "2024-12-31"}
    q = quotes(spark, tables)
    return qry.get_quotes(q, mst.build_master(q), **args)


GET_QUOTES_SQL = f"""
WITH m AS ({mst.SECURITY_MASTER_SQL}),
hit AS (SELECT * FROM m WHERE {_any_cond('QUARTZITA')}),
t AS (SELECT DISTINCT ticker FROM (SELECT unnest(string_split(TICKERS_HISTORICOS, ' | ')) AS ticker FROM hit)
      WHERE regexp_full_match(ticker, '[A-Z]{{4}}[0-9]{{1,2}}') AND regexp_matches(ticker, '([3-6]|11)$'))
SELECT DATA_PREGAO, CODNEG, CODISI, PREABE, PREMAX, PREMIN, PREULT, VOLTOT, QUATOT FROM quotes
WHERE CODNEG IN (SELECT ticker FROM t) AND CODBDI IN (2, 96) AND TPMERC IN (10, 20)
  AND DATA_PREGAO >= DATE '2024-01-01' AND DATA_PREGAO <= DATE '2024-12-31'
ORDER BY CODNEG NULLS LAST, DATA_PREGAO NULLS LAST, CODISI NULLS LAST, PREABE NULLS LAST, PREMAX NULLS LAST,
         PREMIN NULLS LAST, PREULT NULLS LAST, VOLTOT NULLS LAST, QUATOT NULLS LAST
"""


# ---------------------------------------------------------------- ordering and reports


def sort_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Every quote row ordered by ticker, then date, then the other columns."""
    return ordr.sort_quotes(quotes(spark, tables))


SORT_QUOTES_SQL = f"SELECT {ALL} FROM quotes ORDER BY " + ", ".join(
    ["CODNEG NULLS LAST", "DATA_PREGAO NULLS LAST"] + [f"{c} NULLS LAST" for c in QUOTE_COLUMNS if c not in ("CODNEG", "DATA_PREGAO")]
)


def head_quotes(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ticker and date order."""
    return ordr.head_quotes(quotes(spark, tables), n)


HEAD_QUOTES_SQL = SORT_QUOTES_SQL + " LIMIT 5"


def top_by_volume(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` rows with the greatest value traded."""
    return ordr.top_by_volume(quotes(spark, tables), k)


TOP_BY_VOLUME_SQL = f"SELECT {ALL} FROM quotes ORDER BY " + ", ".join(
    ["VOLTOT DESC NULLS LAST", "CODNEG NULLS LAST", "DATA_PREGAO NULLS LAST"]
    + [f"{c} NULLS LAST" for c in QUOTE_COLUMNS if c not in ("VOLTOT", "CODNEG", "DATA_PREGAO")]
) + " LIMIT 10"


def count_quotes(spark: SparkSession, tables: str, start_date: str | None = YEAR_START, end_date: str | None = YEAR_END) -> DataFrame:
    """Row count and exact distinct ticker count of the quotes in a date range."""
    return ordr.count_quotes(quotes(spark, tables).where(flt.trade_dates(start_date, end_date)))


COUNT_QUOTES_SQL = """
SELECT count(*) AS rows, count(DISTINCT CODNEG) AS tickers FROM quotes
WHERE DATA_PREGAO >= DATE '2023-01-01' AND DATA_PREGAO <= DATE '2023-12-31'
"""


def tickers_date_quotes(
    spark: SparkSession,
    tables: str,
    tickers: object = ("QRTZ3", "ISEZ4", "RDMO34"),
    start_date: str = YEAR_START,
    end_date: str = YEAR_END,
    cols: Sequence[str] | None = None,
) -> DataFrame:
    """Default quote columns for a few tickers over a date range, sorted."""
    return qry.get_quotes(quotes(spark, tables), tickers=tickers, start_date=start_date, end_date=end_date, columns=cols)


TICKERS_DATE_QUOTES_SQL = """
SELECT DATA_PREGAO, CODNEG, CODISI, PREABE, PREMAX, PREMIN, PREULT, VOLTOT, QUATOT FROM quotes
WHERE CODNEG IN ('QRTZ3', 'ISEZ4', 'RDMO34') AND DATA_PREGAO >= DATE '2023-01-01' AND DATA_PREGAO <= DATE '2023-12-31'
ORDER BY CODNEG, DATA_PREGAO
"""


def bdr_month_quotes(spark: SparkSession, tables: str, start_date: str = "2023-05-01", end_date: str = "2023-05-31") -> DataFrame:
    """All depositary-receipt quotes in one month, with issuer name."""
    return qry.get_quotes(
        quotes(spark, tables), asset_class="bdr", start_date=start_date, end_date=end_date, columns=["NOMRES"]
    )


BDR_MONTH_QUOTES_SQL = """
SELECT DATA_PREGAO, CODNEG, CODISI, NOMRES, ESPECI FROM quotes
WHERE upper(ESPECI) LIKE '%DR%' AND DATA_PREGAO >= DATE '2023-05-01' AND DATA_PREGAO <= DATE '2023-05-31'
ORDER BY CODNEG, DATA_PREGAO
"""


def root_options_by_expiry(
    spark: SparkSession, tables: str, root: str = "QRTZ", vencimento_min: str = "2023-07-01", vencimento_max: str = "2023-12-31"
) -> DataFrame:
    """Options on one ticker root expiring within a date range, with strike and expiry."""
    return qry.get_quotes(
        quotes(spark, tables),
        asset_class="options",
        ticker_root=root,
        vencimento_min=vencimento_min,
        vencimento_max=vencimento_max,
        columns=["PREULT", "PREEXE", "DATVEN", "VOLTOT"],
    )


ROOT_OPTIONS_BY_EXPIRY_SQL = """
SELECT DATA_PREGAO, CODNEG, CODISI, PREULT, PREEXE, DATVEN, VOLTOT, ESPECI FROM quotes
WHERE TPMERC IN (70, 80, 12, 13) AND starts_with(CODNEG, 'QRTZ')
  AND DATVEN >= DATE '2023-07-01' AND DATVEN <= DATE '2023-12-31'
ORDER BY CODNEG, DATA_PREGAO
"""


def specification_quotes(
    spark: SparkSession,
    tables: str,
    tickers: object = ("QRTZ3", "QRTZ4", "ISEZ4"),
    start_date: str = YEAR_START,
    end_date: str = YEAR_END,
    especificacao: object = "PN",
) -> DataFrame:
    """Quotes of given tickers over a date range, kept where the specification matches."""
    return qry.get_quotes(
        quotes(spark, tables), tickers=tickers, start_date=start_date, end_date=end_date, especificacao=especificacao
    )


SPECIFICATION_QUOTES_SQL = """
SELECT DATA_PREGAO, CODNEG, CODISI, PREABE, PREMAX, PREMIN, PREULT, VOLTOT, QUATOT, ESPECI FROM quotes
WHERE CODNEG IN ('QRTZ3', 'QRTZ4', 'ISEZ4') AND DATA_PREGAO >= DATE '2023-01-01' AND DATA_PREGAO <= DATE '2023-12-31'
  AND regexp_matches(ESPECI, '(?i)PN')
ORDER BY CODNEG, DATA_PREGAO
"""


def codbdi_table(spark: SparkSession, tables: str) -> DataFrame:
    """The 43-row BDI category table, with how many quote rows use each code.

    The code table itself is fixed; the usage count comes from one partially
    aggregated pass over the quotes, joined to the 43 codes.
    """
    used = quotes(spark, tables).groupBy("CODBDI").agg(F.count(F.lit(1)).alias("quote_rows"))
    return codes.codbdi_table(spark).join(used, "CODBDI", "left").select(
        "CODBDI", "DESCRICAO_CODBDI", F.coalesce(F.col("quote_rows"), F.lit(0)).alias("quote_rows")
    )



CODBDI_TABLE_SQL = f"""
WITH codes(CODBDI, DESCRICAO_CODBDI) AS (VALUES {_codes_values(codes.BDI_CODES)}),
used AS (SELECT CODBDI, count(*) AS n FROM quotes GROUP BY CODBDI)
SELECT c.CODBDI, c.DESCRICAO_CODBDI, coalesce(u.n, 0) AS quote_rows FROM codes c LEFT JOIN used u USING (CODBDI)
"""


def resolve_code_description(spark: SparkSession, tables: str) -> DataFrame:
    """Each BDI category used in the quotes, its description, and the code that
    description resolves back to (codes sharing a description resolve to the
    greatest of them), with the number of quote rows."""
    used = quotes(spark, tables).where(F.col("CODBDI").isNotNull()).groupBy("CODBDI").agg(F.count(F.lit(1)).alias("quote_rows"))
    table = codes.codbdi_table(spark)
    named = used.join(F.broadcast(table), "CODBDI", "left")
    return codes.resolve_column(named, "DESCRICAO_CODBDI", table, "CODBDI", "DESCRICAO_CODBDI").select(
        "CODBDI", "DESCRICAO_CODBDI", "resolved_code", "quote_rows"
    )


RESOLVE_CODE_DESCRIPTION_SQL = f"""
WITH codes(CODBDI, DESCRICAO_CODBDI) AS (VALUES {_codes_values(codes.BDI_CODES)}),
idx AS (SELECT DESCRICAO_CODBDI AS d, max(CODBDI) AS code FROM codes GROUP BY 1),
used AS (SELECT CODBDI, count(*) AS n FROM quotes WHERE CODBDI IS NOT NULL GROUP BY CODBDI)
SELECT u.CODBDI, c.DESCRICAO_CODBDI, coalesce(i.code, TRY_CAST(trim(c.DESCRICAO_CODBDI) AS INTEGER)) AS resolved_code, u.n AS quote_rows
FROM used u LEFT JOIN codes c USING (CODBDI) LEFT JOIN idx i ON upper(c.DESCRICAO_CODBDI) = i.d
"""


def tpmerc_table(spark: SparkSession, tables: str) -> DataFrame:
    """The 10-row market type table, with how many quote rows use each code."""
    used = quotes(spark, tables).groupBy("TPMERC").agg(F.count(F.lit(1)).alias("quote_rows"))
    return codes.tpmerc_table(spark).join(used, "TPMERC", "left").select(
        "TPMERC", "DESCRICAO_TPMERC", F.coalesce(F.col("quote_rows"), F.lit(0)).alias("quote_rows")
    )


# ---------------------------------------------------------------- batch searches


def batch_asset_search(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored search request run against the security master, matches ranked."""
    from pregao.operators.batch_search import batch_asset_search as run

    requests = spark.read.parquet(f"{tables.rstrip('/')}/asset_searches.parquet")
    return run(requests, materialized_master(spark, tables))


_REQUEST_HITS = f"""
m AS ({mst.SECURITY_MASTER_SQL}),
r AS (SELECT search_id, upper(query_text) AS q, lower(asset_class) AS klass, start_date, end_date
      FROM asset_searches WHERE query_text IS NOT NULL),
hits AS (
  SELECT r.search_id, r.klass, r.start_date, r.end_date, m.*,
         row_number() OVER (PARTITION BY r.search_id ORDER BY m.ULTIMO_TICKER NULLS LAST, m.CODISI) AS rk
  FROM r JOIN m ON (
    regexp_matches(m.TICKERS_HISTORICOS, '(^|[^\\pL\\pN_])' || regexp_escape(r.q) || '([^\\pL\\pN_]|$)')
    OR contains(m.NOMES_HISTORICOS, r.q) OR m.CODISI = r.q)
)"""

BATCH_ASSET_SEARCH_SQL = f"""
WITH {_REQUEST_HITS}
SELECT search_id, CODISI, ULTIMO_TICKER, CAST(rk AS INTEGER) AS rank FROM hits
"""


def batch_entity_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """For every stored search request, the quotes of the assets it finds in its date range."""
    from pregao.operators.batch_search import batch_entity_quotes as run

    requests = spark.read.parquet(f"{tables.rstrip('/')}/asset_searches.parquet")
    return run(requests, materialized_master(spark, tables), quotes(spark, tables))


BATCH_ENTITY_QUOTES_SQL = f"""
WITH {_REQUEST_HITS},
roots AS (
  SELECT search_id, start_date, end_date, substr(ULTIMO_TICKER, 1, 4) AS root FROM hits
  WHERE rk = 1 AND klass = 'options' AND regexp_matches(ULTIMO_TICKER, '^[A-Z]{{4}}')
),
tick AS (
  SELECT DISTINCT search_id, klass, start_date, end_date, t AS ticker FROM (
    SELECT search_id, klass, start_date, end_date, unnest(string_split(TICKERS_HISTORICOS, ' | ')) AS t
    FROM hits WHERE klass IS NULL OR klass <> 'options')
  WHERE regexp_full_match(t, '[A-Z]{{4}}[0-9]{{1,2}}')
    AND (klass IS NULL OR klass <> 'equity' OR regexp_matches(t, '([3-6]|11)$'))
)
SELECT t.search_id, q.DATA_PREGAO, q.CODNEG, q.CODISI, q.PREABE, q.PREMAX, q.PREMIN, q.PREULT, q.VOLTOT, q.QUATOT
FROM tick t JOIN quotes q ON q.CODNEG = t.ticker
WHERE CASE t.klass WHEN 'equity' THEN q.CODBDI IN (2, 96) AND q.TPMERC IN (10, 20) WHEN 'fii' THEN q.CODBDI = 12
    WHEN 'bdr' THEN contains(upper(q.ESPECI), 'DR') ELSE true END AND (t.start_date IS NULL OR q.DATA_PREGAO >= t.start_date) AND (t.end_date IS NULL OR q.DATA_PREGAO <= t.end_date)
UNION ALL
SELECT r.search_id, q.DATA_PREGAO, q.CODNEG, q.CODISI, q.PREABE, q.PREMAX, q.PREMIN, q.PREULT, q.VOLTOT, q.QUATOT
FROM roots r JOIN quotes q ON q.TPMERC IN (70, 80, 12, 13) AND starts_with(q.CODNEG, r.root)
WHERE (r.start_date IS NULL OR q.DATA_PREGAO >= r.start_date) AND (r.end_date IS NULL OR q.DATA_PREGAO <= r.end_date)
"""


TPMERC_TABLE_SQL = f"""
WITH codes(TPMERC, DESCRICAO_TPMERC) AS (VALUES {_codes_values(codes.MARKET_CODES)}),
used AS (SELECT TPMERC, count(*) AS n FROM quotes GROUP BY TPMERC)
SELECT c.TPMERC, c.DESCRICAO_TPMERC, coalesce(u.n, 0) AS quote_rows FROM codes c LEFT JOIN used u USING (TPMERC)
"""


# ---------------------------------------------------------------- price series


def monthly_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly open, high, low, close and totals of every ticker."""
    return prc.monthly_bars(quotes(spark, tables))


MONTHLY_BARS_SQL = prc.MONTHLY_BARS_SQL


def continuous_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Daily close and return of every security, continued through ticker changes."""
    return prc.continuous_returns(quotes(spark, tables))


CONTINUOUS_RETURNS_SQL = prc.CONTINUOUS_RETURNS_SQL


def options_with_underlying(spark: SparkSession, tables: str) -> DataFrame:
    """Each option quote with the same day's close of its underlying share."""
    return prc.options_with_underlying(quotes(spark, tables))


OPTIONS_WITH_UNDERLYING_SQL = prc.OPTIONS_WITH_UNDERLYING_SQL
