"""Price series derived from the quote history: monthly bars, continued returns, option values.

All take quote rows and return one row for each security or ticker and period. Repeated and
conflicting rows of a day are reduced to one by a fixed order of preference, with an aggregate
that combines before the shuffle, so a heavily traded issuer is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.operators.filters import trade_dates


def _preferred(*columns: str) -> Column:
    """A value whose maximum is the row with the greatest columns in turn, nulls last."""
    return F.struct(*[F.col(c) for c in columns])


def _unit(price: str) -> Column:
    """A price of one unit: quoted prices may be for a lot of ``FATCOT``."""
    return F.col(price).cast("double") / F.col("FATCOT")


def ticker_days(quotes: DataFrame) -> DataFrame:
    """One row for each ticker and day, so that repeated and corrected rows count once.

    Of several, it is the one with most value traded, then the greatest close, open, high, low,
    quantity and quotation factor.
    """
    order = ("VOLTOT", "PREULT", "PREABE", "PREMAX", "PREMIN", "QUATOT", "FATCOT")
    rows = quotes.where("CODNEG is not null and DATA_PREGAO is not null and FATCOT >= 1")
    return rows.groupBy("CODNEG", "DATA_PREGAO").agg(F.max(_preferred(*order)).alias("day")).select("CODNEG", "DATA_PREGAO", "day.*")


def most_traded_tickers(quotes: DataFrame, start_date: object = None, end_date: object = None, k: int = 10) -> DataFrame:
    """The ``k`` tickers with the greatest value traded in a period, with ``rank``, ``value`` and ``days``.

    Days count as in ``ticker_days``. Both dates are inclusive and may be left out. Equal values go
    by ticker; a ticker whose values are all null is left out.
    """
    rows = quotes.where(trade_dates(start_date, end_date))
    totals = ticker_days(rows).groupBy("CODNEG").agg(F.sum("VOLTOT").cast("decimal(28,2)").alias("value"), F.count("*").alias("days"))
    top = totals.where("value is not null").orderBy(F.desc("value"), "CODNEG").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("value"), "CODNEG")).alias("rank"), "CODNEG", "value", "days")


def monthly_bars(quotes: DataFrame) -> DataFrame:
    """Open, high, low, close and totals of each ticker and month, of the rows in ``ticker_days``.

    Prices are for one unit.
    """
    days = ticker_days(quotes)

    def at(edge, price: str) -> Column:
        return edge(F.when(F.col(price).isNotNull(), F.struct("DATA_PREGAO", _unit(price).alias("price"))))["price"]

    return days.groupBy("CODNEG", F.trunc("DATA_PREGAO", "month").alias("month")).agg(
        at(F.min, "PREABE").alias("open"),
        F.max(_unit("PREMAX")).alias("high"),
        F.min(_unit("PREMIN")).alias("low"),
        at(F.max, "PREULT").alias("close"),
        F.sum(F.col("QUATOT").cast("decimal(19,0)")).cast("decimal(28,0)").alias("quantity"),
        F.sum("VOLTOT").cast("decimal(28,2)").alias("value"),
        F.count("*").alias("days"),
    )


def continuous_returns(quotes: DataFrame) -> DataFrame:
    """Daily close and return of each ISIN on the cash market, through all its tickers.

    Of several rows on one day, the one with most value traded counts, then the greatest close of
    one unit, then the smallest ticker. The return compares with the ISIN's previous day.
    """
    rows = quotes.where("TPMERC = 10 and CODISI is not null and DATA_PREGAO is not null and PREULT > 0 and FATCOT >= 1")
    rows = rows.withColumn("close", _unit("PREULT"))
    # Smallest first: greatest value and close as negative numbers, nulls last.
    best = F.struct(F.col("VOLTOT").isNull(), -F.col("VOLTOT"), -F.col("close"), F.col("CODNEG").isNull(), F.col("CODNEG").alias("CODNEG"), F.col("close").alias("close"))
    days = rows.groupBy("CODISI", "DATA_PREGAO").agg(F.min(best).alias("day"))
    days = days.select("CODISI", "DATA_PREGAO", "day.CODNEG", "day.close")
    before = F.lag("close").over(Window.partitionBy("CODISI").orderBy("DATA_PREGAO"))
    return days.withColumn("daily_return", F.col("close") / before - 1)


def options_with_underlying(quotes: DataFrame) -> DataFrame:
    """Each option quote with its underlying's close of the same day.

    The underlying is a cash-market ticker of the option's root and one or two digits whose
    specification begins with the same word; of several, the one with most value traded, then the
    greatest close, then the smallest ticker.
    """
    word = F.nullif(F.substring_index(F.trim("ESPECI"), " ", 1), F.lit(""))
    keys = {"_root": F.substring("CODNEG", 1, 4), "_word": word}
    shares = quotes.where("TPMERC = 10 and PREULT is not null and DATA_PREGAO is not null").where(F.col("CODNEG").rlike("^[A-Z]{4}[0-9]{1,2}\\z")).withColumns(keys)
    best = F.struct(F.col("VOLTOT").isNull(), -F.col("VOLTOT"), -F.col("PREULT"), F.col("CODNEG").alias("underlying"), F.col("PREULT").alias("underlying_close"))
    shares = shares.where("_word is not null").groupBy("DATA_PREGAO", "_root", "_word").agg(F.min(best).alias("_share"))
    options = quotes.where("TPMERC in (70, 80)").withColumns(keys).join(shares, ["DATA_PREGAO", "_root", "_word"], "left")
    close = F.col("_share.underlying_close")
    gain = F.when(F.col("TPMERC") == 70, close - F.col("PREEXE")).otherwise(F.col("PREEXE") - close)
    return options.select(
        "DATA_PREGAO", "CODNEG", "CODISI", "TPMERC", "DATVEN", "PREEXE", "PREULT",
        F.col("_share.underlying").alias("underlying"),
        close.alias("underlying_close"),
        F.when(gain < 0, F.lit(0)).otherwise(gain).cast("decimal(14,2)").alias("intrinsic"),
        F.datediff("DATVEN", "DATA_PREGAO").alias("days_to_expiry"),
    )


MONTHLY_BARS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY CODNEG, DATA_PREGAO ORDER BY VOLTOT DESC NULLS LAST, PREULT DESC NULLS LAST, PREABE DESC NULLS LAST,
    PREMAX DESC NULLS LAST, PREMIN DESC NULLS LAST, QUATOT DESC NULLS LAST, FATCOT DESC) AS r
  FROM quotes WHERE CODNEG IS NOT NULL AND DATA_PREGAO IS NOT NULL AND FATCOT >= 1)
SELECT CODNEG, CAST(date_trunc('month', DATA_PREGAO) AS DATE) AS month,
  arg_min(CAST(PREABE AS DOUBLE) / FATCOT, DATA_PREGAO) FILTER (WHERE PREABE IS NOT NULL) AS open,
  max(CAST(PREMAX AS DOUBLE) / FATCOT) AS high, min(CAST(PREMIN AS DOUBLE) / FATCOT) AS low,
  arg_max(CAST(PREULT AS DOUBLE) / FATCOT, DATA_PREGAO) FILTER (WHERE PREULT IS NOT NULL) AS close,
  CAST(sum(QUATOT) AS DECIMAL(28,0)) AS quantity, CAST(sum(VOLTOT) AS DECIMAL(28,2)) AS value, count(*) AS days
FROM ranked WHERE r = 1 GROUP BY ALL
"""

CONTINUOUS_RETURNS_SQL = """
WITH ranked AS (
  SELECT *, CAST(PREULT AS DOUBLE) / FATCOT AS close, row_number() OVER (PARTITION BY CODISI, DATA_PREGAO
    ORDER BY VOLTOT DESC NULLS LAST, CAST(PREULT AS DOUBLE) / FATCOT DESC, CODNEG ASC NULLS LAST) AS r
  FROM quotes WHERE TPMERC = 10 AND CODISI IS NOT NULL AND DATA_PREGAO IS NOT NULL AND PREULT > 0 AND FATCOT >= 1)
SELECT CODISI, DATA_PREGAO, CODNEG, close, close / lag(close) OVER (PARTITION BY CODISI ORDER BY DATA_PREGAO) - 1 AS daily_return
FROM ranked WHERE r = 1
"""

OPTIONS_WITH_UNDERLYING_SQL = """
WITH keyed AS (SELECT *, CODNEG[1:4] AS root, nullif(split_part(trim(ESPECI), ' ', 1), '') AS word FROM quotes),
shares AS (
  SELECT DATA_PREGAO AS day, root, word, CODNEG AS underlying, PREULT AS underlying_close, row_number() OVER (PARTITION BY DATA_PREGAO, root, word
    ORDER BY VOLTOT DESC NULLS LAST, PREULT DESC, CODNEG) AS r
  FROM keyed WHERE TPMERC = 10 AND PREULT IS NOT NULL AND regexp_full_match(CODNEG, '[A-Z]{4}[0-9]{1,2}'))
SELECT DATA_PREGAO, CODNEG, CODISI, TPMERC, DATVEN, PREEXE, PREULT, underlying, underlying_close,
  CAST(CASE WHEN underlying_close IS NULL OR PREEXE IS NULL THEN NULL
    ELSE greatest(0, CASE TPMERC WHEN 70 THEN underlying_close - PREEXE ELSE PREEXE - underlying_close END) END AS DECIMAL(14,2)) AS intrinsic,
  CAST(DATVEN - DATA_PREGAO AS INTEGER) AS days_to_expiry
FROM keyed k LEFT JOIN shares s ON k.DATA_PREGAO = s.day AND k.root = s.root AND k.word = s.word AND s.r = 1
WHERE TPMERC IN (70, 80)
"""

MOST_TRADED_TICKERS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY CODNEG, DATA_PREGAO ORDER BY VOLTOT DESC NULLS LAST) AS r
  FROM quotes WHERE CODNEG IS NOT NULL AND DATA_PREGAO IS NOT NULL AND FATCOT >= 1),
totals AS (SELECT CODNEG, sum(VOLTOT) AS value, count(*) AS days FROM ranked WHERE r = 1 GROUP BY CODNEG HAVING sum(VOLTOT) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY value DESC, CODNEG) AS INTEGER) AS rank, CODNEG, CAST(value AS DECIMAL(28,2)) AS value, days
FROM totals ORDER BY value DESC, CODNEG LIMIT 10
"""
