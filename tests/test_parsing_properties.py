"""Field parsers agree with the plain-Python reading rules on random field texts."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from pregao.layout import QUOTE_FIELDS
from pregao.operators.decode import typed_field

ALPHABET = "0123456789" * 4 + "  \t\xa0+-.eE,XAaçÇÃé/#Nnul"

FIELDS = [f for f in QUOTE_FIELDS if f.name in ("DATA_PREGAO", "PREULT", "VOLTOT", "QUATOT", "TOTNEG", "NOMRES", "CODISI")]


def field_texts(width: int):
    digits = st.text(alphabet="0123456789", min_size=width, max_size=width)
    padded = st.integers(min_value=0, max_value=10**min(width, 18) - 1).map(lambda v: str(v).rjust(width))
    anything = st.text(alphabet=ALPHABET, min_size=0, max_size=width).map(lambda s: s.ljust(width)[:width])
    markers = st.sampled_from(["NULL", "N/A", "nan", "None", "#N/A", "", "NA"]).map(lambda s: s.ljust(width)[:width])
    dates = st.dates().map(lambda d: d.strftime("%Y%m%d").rjust(width)[:width])
    return st.one_of(digits, padded, anything, markers, dates)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.large_base_example, HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.data())
def test_typed_fields_match_python_rules(spark, data):
    rows = []
    for _ in range(60):
        line = [" "] * 245
        for f in FIELDS:
            text = data.draw(field_texts(f.width))
            line[f.start - 1 : f.start - 1 + f.width] = list(text)
        rows.append(("".join(line),))
    df = spark.createDataFrame(rows, "value string")
    got = df.select(*[typed_field(F.substring("value", f.start, f.width), f).alias(f.name) for f in FIELDS]).collect()
    for (value,), out in zip(rows, got, strict=True):
        for f in FIELDS:
            assert out[f.name] == brute.field_value(value, f), (f.name, value[f.start - 1 : f.start - 1 + f.width])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.data())
def test_literal_search_matches_python_re(spark, data):
    import re

    from pregao.operators import search as srch

    tickers = st.text(alphabet="ABCQRZ0123459F_.(", min_size=1, max_size=7)
    names = st.text(alphabet="ABÇÃ Ó.*(|", min_size=0, max_size=12)
    rows = []
    for i in range(40):
        hist = " | ".join(sorted(set(data.draw(st.lists(tickers, min_size=0, max_size=3)))))
        nm = " | ".join(sorted(set(data.draw(st.lists(names, min_size=0, max_size=2)))))
        rows.append((f"BR{i:010d}", None, None, None, hist, nm))
    master = spark.createDataFrame(
        rows, "CODISI string, ULTIMO_TICKER string, ULTIMO_NOME string, ULTIMA_ESPECIFICACAO string, TICKERS_HISTORICOS string, NOMES_HISTORICOS string"
    ).cache()
    for _ in range(4):
        q = data.draw(st.one_of(tickers, names, st.sampled_from(["", "BR0000000003", "a", "(", "."])))
        key = q.upper()
        want = {
            r[0]
            for r in rows
            if re.search(r"(?<![\w])" + re.escape(key) + r"(?![\w])", r[4]) or key in r[5] or r[0] == key
        }
        got = {r.CODISI for r in master.where(srch.asset_match(q)).collect()}
        assert got == want, q
