"""Quote queries and asset searches on small hand-written quote rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pregao.layout import QUOTES_SCHEMA
from pregao.operators import master as mst
from pregao.operators import search as srch

D = dt.date

# Hand-written rows, made up for the tests (real-looking tickers, placeholder prices):
# (date, CODBDI, CODNEG, TPMERC, NOMRES, ESPECI, DATVEN, ISIN number).
ROWS = [
    (D(2023, 1, 2), 2, "ITSA4", 10, "ITAUSA", "PN N1", None, 1),
    (D(2023, 1, 5), 2, "TAEE11", 10, "TAESA", "UNT N2", None, 2),
    (D(2023, 1, 6), 2, "BBSE3", 10, "BBSEGURIDADE", "ON NM", None, 3),
    (D(2023, 3, 1), 2, "GGBR3", 10, "GERDAU", "ON N1", None, 4),
    (D(2023, 3, 1), 2, "GGBR4", 10, "GERDAU", "PN N1", None, 5),
    (D(2023, 3, 1), 96, "GGBR4F", 20, "GERDAU", "PN N1", None, 5),
    (D(2023, 4, 3), 2, "CMIG4", 10, "CEMIG", "PN", None, 6),
    (D(2013, 1, 2), 2, "AMBV3", 10, "CIA BEBIDAS", "ON", None, 7),
    (D(2023, 4, 3), 2, "ABEV3", 10, "AMBEV S/A", "ON", None, 7),
    (D(2023, 5, 10), 2, "AAPL34", 10, "APPLE", "DRN", None, 8),
    (D(2023, 6, 1), 2, "VALE3", 10, "VALE", "ON NM", None, 9),
    (D(2023, 6, 1), 78, "VALEG70", 70, "VALE", "ON NM", D(2023, 7, 21), 9),
    (D(2023, 6, 1), 82, "VALEM60", 80, "VALE", "ON NM", D(2024, 1, 19), 9),
    (D(2023, 6, 1), 12, "FUND11", 10, "FII AÇÃO", "CI", None, 10),
    (D(2023, 6, 1), 2, "B3SA3", 10, "BOLSA", "ON NM", None, 11),
    (D(1999, 1, 4), 2, "PETR4", 10, "PETROBRAS", "PNA", None, None),
    (D(2023, 6, 1), 2, "TEST3", 10, "TESTE", "ACÕES", None, 12),
]


def isin(n):
    return None if n is None else "BR" + str(n).zfill(10)


@pytest.fixture(scope="module")
def quotes(spark):
    data = []
    for d, bdi, tk, mkt, name, spec, exp, n in ROWS:
        p = Decimal("10.00")
        data.append(
            (1, d, bdi, tk, mkt, name, spec, None, "R$", p, p, p, p, p, p, p, 1, 100, Decimal("1000.00"), Decimal("0.00"), 0, exp, 1, 0, isin(n), 100)
        )
    return spark.createDataFrame(data, QUOTES_SCHEMA).cache()


@pytest.fixture(scope="module")
def master(quotes):
    return mst.build_master(quotes).cache()


def tickers(df):
    return [r["CODNEG"] for r in df.collect()]


def test_find_assets_by_name(master):
    assert [r["CODISI"] for r in srch.find_assets(master, "CEMIG").collect()] == [isin(6)]


def test_master_rows(master):
    rows = {r["CODISI"]: r for r in master.collect()}
    assert len(rows) == 12
    assert rows[isin(5)]["ULTIMO_TICKER"] == "GGBR4"
    assert rows[isin(5)]["TICKERS_HISTORICOS"] == "GGBR4 | GGBR4F"
    assert rows[isin(7)]["ULTIMO_TICKER"] == "ABEV3"
    assert rows[isin(7)]["NOMES_HISTORICOS"] == "AMBEV S/A | CIA BEBIDAS"
    assert rows[isin(9)]["ULTIMO_TICKER"] == "VALE3"


def test_search_is_literal_and_whole_word(master):
    assert srch.find_assets(master, "PETR4").count() == 0  # no ISIN, not in the master
    assert srch.find_assets(master, "GGBR").count() == 0  # not a whole ticker
    assert srch.find_assets(master, "GGBR4").count() == 1
    assert srch.find_assets(master, "(").count() == 0
    assert srch.find_assets(master, ".").count() == 0
    assert srch.find_assets(master, "").count() == 12
    assert srch.find_assets(master, "ação").count() == 1  # upper-cased to AÇÃO
    assert srch.find_assets(master, "GGBR[34]", regex=True).count() == 2
    assert srch.find_assets(master, "^(cemig|VALE)$", regex=True).count() == 2
    assert srch.find_assets(master, r"ggbr\d", regex=True).count() == 2


def test_first_match_and_list_tickers(master):
    first = srch.first_match(master, "GERDAU").collect()
    assert [r["ULTIMO_TICKER"] for r in first] == ["GGBR3"]
    assert [r["ULTIMO_TICKER"] for r in srch.list_tickers(master).collect()] == ["TEST3"]
    assert len(srch.list_tickers(master, "todos").collect()) == 12


def test_descriptions_resolve_as_data(spark):
    from pregao.sources import codes

    v = spark.createDataFrame([("leilão",), ("LEILão DE AÇÕES",), ("56",), ("x",), (None,), (" 12 ",)], "v string")
    out = codes.resolve_column(v, "v", codes.codbdi_table(spark), "CODBDI", "DESCRICAO_CODBDI").collect()
    assert {r.v: r.resolved_code for r in out} == {"leilão": 62, "LEILão DE AÇÕES": 54, "56": 56, "x": None, None: None, " 12 ": 12}
    assert codes.resolve_bdi(["leilão", "LEILÃO DE AÇÕES", 56, "12"]) == [62, 54, 56, 12]
    assert codes.resolve_market(["vista", "opções de compra"]) == [10, 70]


def test_histories_of_all_null_values_are_empty(spark):
    rows = []
    p = Decimal("1.00")
    for d, tk, name in [(D(2023, 1, 2), None, None), (D(2023, 1, 3), None, None), (None, "ZZZZ3", None)]:
        rows.append((1, d, 2, tk, 10, name, None, None, "R$", p, p, p, p, p, p, p, 1, 1, p, p, 0, None, 1, 0, "BR0000000099", 1))
    master = mst.build_master(spark.createDataFrame(rows, QUOTES_SCHEMA)).collect()
    assert len(master) == 1
    row = master[0]
    assert row["NOMES_HISTORICOS"] == "" and row["TICKERS_HISTORICOS"] == "ZZZZ3"
    # The latest dated row wins even though the undated row has a ticker; its nulls are copied.
    assert row["ULTIMO_TICKER"] is None and row["ULTIMO_NOME"] is None
