"""The security master: one row per ISIN with its latest identity and its history.

For every ISIN the master keeps the ticker, issuer name and specification of
its most recent quote row, and the sorted distinct tickers and names it has
ever traded under. All of it comes out of a single ``groupBy(CODISI)``: the
latest row is a ``min`` over a struct whose fields encode the ordering, and the
histories are ``collect_set`` aggregates. Both are combined on the map side, so
an ISIN that holds a large share of all rows (a heavily traded issuer) costs a
handful of partial states per task, not a skewed partition.

The same aggregate also yields a *state* (latest date and history arrays)
that a stored master keeps, so it can later be refreshed from new rows alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao.layout import HISTORY_SEPARATOR, MASTER_COLUMNS


def with_isin(quotes: DataFrame) -> DataFrame:
    """Quote rows that carry an ISIN, the only rows the master uses."""
    return quotes.where(F.col("CODISI").isNotNull())


def latest_key(d: Column, t: Column, n: Column, e: Column) -> Column:
    """Ordering key of a candidate latest row: latest date first (null dates
    last), then ticker, name and specification ascending with nulls last.

    Each field is preceded by its null flag, so ``min`` over the struct picks
    the latest row with nulls ordered last.
    """
    return F.struct(
        d.isNull().alias("k0"),
        (-F.unix_date(d)).alias("k1"),
        t.isNull().alias("k2"),
        t.alias("k3"),
        n.isNull().alias("k4"),
        n.alias("k5"),
        e.isNull().alias("k6"),
        e.alias("k7"),
    )


def _quote_key() -> Column:
    return latest_key(F.col("DATA_PREGAO"), F.col("CODNEG"), F.col("NOMRES"), F.col("ESPECI"))


def _history(c: str) -> Column:
    return F.array_join(F.array_sort(F.collect_set(c)), HISTORY_SEPARATOR)


def _latest_columns(k: Column) -> list[Column]:
    return [
        k["k3"].alias("ULTIMO_TICKER"),
        k["k5"].alias("ULTIMO_NOME"),
        k["k7"].alias("ULTIMA_ESPECIFICACAO"),
    ]


def latest_per_isin(quotes: DataFrame) -> DataFrame:
    """Ticker, name and specification of each ISIN's most recent quote row."""
    agg = with_isin(quotes).groupBy("CODISI").agg(F.min(_quote_key()).alias("_k"))
    return agg.select("CODISI", *_latest_columns(F.col("_k")))


def ticker_history(quotes: DataFrame) -> DataFrame:
    """Each ISIN's sorted distinct tickers joined by ``' | '``; ``''`` if none."""
    return with_isin(quotes).groupBy("CODISI").agg(_history("CODNEG").alias("TICKERS_HISTORICOS"))


def name_history(quotes: DataFrame) -> DataFrame:
    """Each ISIN's sorted distinct issuer names joined by ``' | '``; ``''`` if none."""
    return with_isin(quotes).groupBy("CODISI").agg(_history("NOMRES").alias("NOMES_HISTORICOS"))


def _parts(quotes: DataFrame) -> DataFrame:
    """``(CODISI, _k, _ticker, _name)`` rows of the quotes that carry an ISIN."""
    return with_isin(quotes).select(
        "CODISI", _quote_key().alias("_k"), F.col("CODNEG").alias("_ticker"), F.col("NOMRES").alias("_name")
    )


def state_from_parts(parts: DataFrame) -> DataFrame:
    """The master with its merge state, from rows of ``(CODISI, _k, _ticker, _name)``.

    Besides the six published columns it keeps ``ULTIMA_DATA`` (the latest
    trading date) and the history arrays ``TICKERS`` and ``NOMES``, which is
    all a later refresh needs. ``min`` and ``collect_set`` are combined on the
    map side, so a heavily traded ISIN costs a few partial states, never one
    huge group.
    """
    agg = parts.groupBy("CODISI").agg(
        F.min("_k").alias("_k"),
        F.array_sort(F.collect_set("_ticker")).alias("TICKERS"),
        F.array_sort(F.collect_set("_name")).alias("NOMES"),
    )
    return agg.select(
        "CODISI",
        *_latest_columns(F.col("_k")),
        F.array_join("TICKERS", HISTORY_SEPARATOR).alias("TICKERS_HISTORICOS"),
        F.array_join("NOMES", HISTORY_SEPARATOR).alias("NOMES_HISTORICOS"),
        F.date_from_unix_date(-F.col("_k.k1")).alias("ULTIMA_DATA"),
        "TICKERS",
        "NOMES",
    )


def master_state(quotes: DataFrame) -> DataFrame:
    """The master with its merge state, built from all the given quote rows."""
    return state_from_parts(_parts(quotes))


def publish(state: DataFrame) -> DataFrame:
    """The six published master columns of a master state."""
    return state.select(*MASTER_COLUMNS)


def build_master(quotes: DataFrame) -> DataFrame:
    """The security master, unordered: one aggregate over the quotes."""
    return publish(master_state(quotes.select("CODISI", "DATA_PREGAO", "CODNEG", "NOMRES", "ESPECI")))


def refresh_master_state(state: DataFrame, new_quotes: DataFrame) -> DataFrame:
    """Combine a stored master state with newly loaded quote rows.

    Only the state (one row per ISIN) and the new rows are read: the state
    contributes its latest-row key and one row per history entry, the new rows
    their own keys and values, and the same aggregate merges them. The result
    equals a master built from the whole history plus the new rows.
    """
    new = _parts(new_quotes)
    no_key = F.lit(None).cast(new.schema["_k"].dataType).alias("_k")
    none = F.lit(None).cast("string")
    old_keys = state.select(
        "CODISI",
        latest_key(F.col("ULTIMA_DATA"), F.col("ULTIMO_TICKER"), F.col("ULTIMO_NOME"), F.col("ULTIMA_ESPECIFICACAO")).alias("_k"),
        none.alias("_ticker"),
        none.alias("_name"),
    )
    old_tickers = state.select("CODISI", no_key, F.explode("TICKERS").alias("_ticker"), none.alias("_name"))
    old_names = state.select("CODISI", no_key, none.alias("_ticker"), F.explode("NOMES").alias("_name"))
    return state_from_parts(old_keys.unionByName(old_tickers).unionByName(old_names).unionByName(new))


def join_master_parts(latest: DataFrame, tickers: DataFrame, names: DataFrame) -> DataFrame:
    """Attach both histories to the latest row: one-to-one joins on ``CODISI``.

    The three parts are keyed by ISIN, so each join is one to one; a left join
    keeps every ISIN even if a part is missing for it.
    """
    return (
        latest.join(tickers, "CODISI", "left")
        .join(names, "CODISI", "left")
        .select(*MASTER_COLUMNS)
    )


def master_order() -> list[Column]:
    """Master order: latest ticker ascending with nulls last, then ISIN.

    This order defines which asset a search finds first.
    """
    return [F.col("ULTIMO_TICKER").asc_nulls_last(), F.col("CODISI").asc_nulls_last()]


def sort_master(master: DataFrame) -> DataFrame:
    return master.orderBy(*master_order())


def security_master(quotes: DataFrame) -> DataFrame:
    """The security master in search order."""
    return sort_master(build_master(quotes))


# Security master over the quotes table, as plain SQL.
SECURITY_MASTER_SQL = """
WITH ranked AS (
  SELECT CODISI, CODNEG, NOMRES, ESPECI,
         row_number() OVER (PARTITION BY CODISI ORDER BY DATA_PREGAO DESC NULLS LAST,
                            CODNEG ASC NULLS LAST, NOMRES ASC NULLS LAST, ESPECI ASC NULLS LAST) AS rn
  FROM quotes WHERE CODISI IS NOT NULL
), hist AS (
  SELECT CODISI,
         coalesce(array_to_string(list_sort(list_distinct(list(CODNEG))), ' | '), '') AS TICKERS_HISTORICOS,
         coalesce(array_to_string(list_sort(list_distinct(list(NOMRES))), ' | '), '') AS NOMES_HISTORICOS
  FROM quotes WHERE CODISI IS NOT NULL GROUP BY CODISI
)
SELECT r.CODISI, r.CODNEG AS ULTIMO_TICKER, r.NOMRES AS ULTIMO_NOME, r.ESPECI AS ULTIMA_ESPECIFICACAO,
       h.TICKERS_HISTORICOS, h.NOMES_HISTORICOS
FROM ranked r JOIN hist h USING (CODISI)
WHERE r.rn = 1
ORDER BY ULTIMO_TICKER ASC NULLS LAST, CODISI
"""

# Latest row per ISIN, as plain SQL.
LATEST_PER_ISIN_SQL = """
SELECT CODISI, ULTIMO_TICKER, ULTIMO_NOME, ULTIMA_ESPECIFICACAO FROM (
  SELECT CODISI, CODNEG AS ULTIMO_TICKER, NOMRES AS ULTIMO_NOME, ESPECI AS ULTIMA_ESPECIFICACAO,
         row_number() OVER (PARTITION BY CODISI ORDER BY DATA_PREGAO DESC NULLS LAST,
                            CODNEG ASC NULLS LAST, NOMRES ASC NULLS LAST, ESPECI ASC NULLS LAST) AS rn
  FROM quotes WHERE CODISI IS NOT NULL
) WHERE rn = 1
"""

# Ticker history per ISIN, as plain SQL.
TICKER_HISTORY_SQL = """
SELECT CODISI, coalesce(array_to_string(list_sort(list_distinct(list(CODNEG))), ' | '), '') AS TICKERS_HISTORICOS
FROM quotes WHERE CODISI IS NOT NULL GROUP BY CODISI
"""

# Name history per ISIN, as plain SQL.
NAME_HISTORY_SQL = """
SELECT CODISI, coalesce(array_to_string(list_sort(list_distinct(list(NOMRES))), ' | '), '') AS NOMES_HISTORICOS
FROM quotes WHERE CODISI IS NOT NULL GROUP BY CODISI
"""
