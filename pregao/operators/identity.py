"""Who held a ticker when, how many tickers trade, and quotes matched to securities by date.

Tickers are reused: after a company leaves the exchange, another may trade under its ticker. The
periods below tell them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pregao.operators.filters import trade_dates
from pregao.operators.joins import join_small
from pregao.operators.search import VALID_TICKER, find_assets


def ticker_periods(quotes: DataFrame) -> DataFrame:
    """One row for each stretch of days on which a ticker belonged to one ISIN.

    Columns: ``CODNEG``, ``valid_from``, ``CODISI``, ``last_traded`` and ``valid_to``, the day
    before the ticker's next period, null for the latest. On a day with several ISINs the smallest
    holds the ticker. Quotes are first reduced to one row per ticker and day, before the shuffle;
    what is then put in order for a ticker is at most one row per trading day.
    """
    dated = quotes.where("CODNEG is not null and CODISI is not null and DATA_PREGAO is not null")
    days = dated.groupBy("CODNEG", "DATA_PREGAO").agg(F.min("CODISI").alias("CODISI"))
    by_day = Window.partitionBy("CODNEG").orderBy("DATA_PREGAO")
    days = days.withColumn("new", (~F.col("CODISI").eqNullSafe(F.lag("CODISI").over(by_day))).cast("int"))
    periods = days.withColumn("period", F.sum("new").over(by_day)).groupBy("CODNEG", "period").agg(
        F.min("DATA_PREGAO").alias("valid_from"), F.min("CODISI").alias("CODISI"), F.max("DATA_PREGAO").alias("last_traded")
    )
    following = F.lead("valid_from").over(Window.partitionBy("CODNEG").orderBy("period"))
    return periods.select("CODNEG", "valid_from", "CODISI", "last_traded", F.date_sub(following, 1).alias("valid_to"))


def dated_entity_quotes(quotes: DataFrame, master: DataFrame, entity: str, start_date: object = None, end_date: object = None) -> DataFrame:
    """Quotes of the securities that a search finds, under any ticker they held at the time.

    A row belongs to its own ISIN, or without one to the ISIN that held its ticker on that day. Only
    well-formed tickers count; dates are inclusive and may be left out.
    """
    found = find_assets(master, entity).select("CODISI").distinct()
    rows = quotes.where(trade_dates(start_date, end_date) & F.col("CODNEG").rlike(VALID_TICKER))
    own = join_small(rows.where("CODISI is not null"), found, "CODISI", "left_semi")
    held = ticker_periods(quotes).join(found, "CODISI").select(F.col("CODNEG").alias("held"), "valid_from", "valid_to")
    day = F.col("DATA_PREGAO")
    on_day = (F.col("CODNEG") == F.col("held")) & (day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day <= F.col("valid_to")))
    unnamed = join_small(rows.where("CODISI is null"), held, on_day, "left_semi")
    return own.select(*quotes.columns).unionByName(unnamed.select(*quotes.columns))


def active_tickers(quotes: DataFrame, spans: tuple[int, ...] = (30, 365)) -> DataFrame:
    """For each trading day, the distinct tickers of that day and of the ``spans`` days that end with it.

    A traded day keeps its ticker active until the span is over or the ticker trades again. So every
    traded day adds one on its date and takes it off at the end, and running totals of these changes
    are exact distinct counts. Their number is bounded by the calendar.
    """
    days = quotes.where("CODNEG is not null and DATA_PREGAO is not null").select("CODNEG", "DATA_PREGAO").distinct()
    again = F.lead("DATA_PREGAO").over(Window.partitionBy("CODNEG").orderBy("DATA_PREGAO"))
    names = {1: "tickers", **{n: f"tickers_{n}" for n in spans}}

    def change(date, n: int, by: int):
        return F.struct(date.alias("date"), *[F.lit(by if m == n else 0).alias(c) for m, c in names.items()])

    ends = [change(F.least(F.date_add("DATA_PREGAO", n), "again"), n, -1) for n in names]
    begin = F.struct(F.col("DATA_PREGAO").alias("date"), *[F.lit(1).alias(c) for c in names.values()])
    changes = days.withColumn("again", again).select(F.explode(F.array(begin, *ends)).alias("x")).select("x.*", (F.col("x.tickers") > 0).alias("traded"))
    changes = changes.groupBy("date").agg(*[F.sum(c).alias(c) for c in names.values()], F.max("traded").alias("traded"))
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select(F.col("date").alias("DATA_PREGAO"), "traded", *[F.sum(c).over(running).alias(c) for c in names.values()])
    return totals.where("traded").drop("traded")


TICKER_PERIODS_SQL = """
WITH days AS (SELECT CODNEG, DATA_PREGAO AS d, min(CODISI) AS isin FROM quotes
  WHERE CODNEG IS NOT NULL AND CODISI IS NOT NULL AND DATA_PREGAO IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, isin IS DISTINCT FROM lag(isin) OVER (PARTITION BY CODNEG ORDER BY d) AS new,
  lag(d) OVER (PARTITION BY CODNEG ORDER BY d) AS before, max(d) OVER (PARTITION BY CODNEG) AS latest FROM days),
starts AS (SELECT * FROM marked WHERE new)
SELECT CODNEG, d AS valid_from, isin AS CODISI, coalesce(lead(before) OVER w, latest) AS last_traded, lead(d) OVER w - 1 AS valid_to
FROM starts WINDOW w AS (PARTITION BY CODNEG ORDER BY d)
"""

ACTIVE_TICKERS_SQL = """
WITH pairs AS (SELECT DISTINCT CODNEG, DATA_PREGAO AS d FROM quotes WHERE CODNEG IS NOT NULL AND DATA_PREGAO IS NOT NULL),
days AS (SELECT DISTINCT d FROM pairs)
SELECT days.d AS DATA_PREGAO, count(DISTINCT CODNEG) FILTER (WHERE pairs.d = days.d) AS tickers,
  count(DISTINCT CODNEG) FILTER (WHERE pairs.d > days.d - 30) AS tickers_30, count(DISTINCT CODNEG) AS tickers_365
FROM days JOIN pairs ON pairs.d <= days.d AND pairs.d > days.d - 365 GROUP BY days.d
"""
