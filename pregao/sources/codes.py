"""The two fixed code tables: BDI categories and market types.

Callers filter quotes by these descriptions, so the exact spelling (including
the mixed case of code 56) is part of the interface. Descriptions are looked up
after upper-casing the caller's text; where several codes share a description,
the greatest code wins, so ``'LEILÃO'`` means 62 and ``'LEILÃO DE AÇÕES'`` 54,
and code 56 can only be reached by number.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# BDI category code and its description, in code order (43 codes).
BDI_CODES: tuple[tuple[int, str], ...] = (
    (2, "LOTE PADRÃO"),
    (5, "SANCIONADAS"),
    (6, "CONCORDATÁRIAS"),
    (7, "RECUPERAÇÃO EXTRAJUDICIAL"),
    (8, "RECUPERAÇÃO JUDICIAL"),
    (9, "REGIME DE ADMINISTRAÇÃO ESPECIAL TEMPORÁRIA"),
    (10, "DIREITOS E RECIBOS"),
    (11, "INTERVENÇÃO"),
    (12, "FUNDOS IMOBILIÁRIOS"),
    (14, "CERTIFICADOS DE INVESTIMENTO"),
    (18, "OBRIGAÇÕES"),
    (22, "BÔNUS (PRIVADOS)"),
    (26, "APÓLICES/BÔNUS/TÍTULOS (PÚBLICOS)"),
    (32, "EXERCÍCIO DE OPÇÕES DE COMPRA DE ÍNDICES"),
    (33, "EXERCÍCIO DE OPÇÕES DE VENDA DE ÍNDICES"),
    (38, "EXERCÍCIO DE OPÇÕES DE COMPRA"),
    (42, "EXERCÍCIO DE OPÇÕES DE VENDA"),
    (46, "LEILÃO DE AÇÕES EM MORA"),
    (48, "LEILÃO DE AÇÕES (ART. 49)"),
    (49, "LEILÃO DE AÇÕES"),
    (50, "LEILÃO DE AÇÕES"),
    (51, "LEILÃO DE AÇÕES"),
    (52, "LEILÃO DE AÇÕES"),
    (53, "LEILÃO DE AÇÕES"),
    (54, "LEILÃO DE AÇÕES"),
    (56, "LEILão DE AÇÕES"),
    (58, "LEILÃO"),
    (60, "LEILÃO"),
    (61, "LEILÃO"),
    (62, "LEILÃO"),
    (66, "DEBÊNTURES COM DATA DE VENCIMENTO ATÉ 3 ANOS"),
    (68, "DEBÊNTURES COM DATA DE VENCIMENTO MAIOR QUE 3 ANOS"),
    (70, "FUTURO COM RETENÇÃO DE GANHOS"),
    (71, "FUTURO COM MOVIMENTAÇÃO DIÁRIA"),
    (74, "OPÇÕES DE COMPRA DE ÍNDICES"),
    (75, "OPÇÕES DE VENDA DE ÍNDICES"),
    (78, "OPÇÕES DE COMPRA"),
    (82, "OPÇÕES DE VENDA"),
    (83, "BOVESPAFIX"),
    (84, "SOMA FIX"),
    (90, "TERMO"),
    (96, "FRACIONÁRIO"),
    (99, "TOTAL"),
)

# Market type code and its description, in code order (10 codes).
MARKET_CODES: tuple[tuple[int, str], ...] = (
    (10, "VISTA"),
    (12, "EXERCÍCIO DE OPÇÕES DE COMPRA"),
    (13, "EXERCÍCIO DE OPÇÕES DE VENDA"),
    (17, "LEILÃO"),
    (20, "FRACIONÁRIO"),
    (30, "TERMO"),
    (50, "FUTURO COM RETENÇÃO DE GANHO"),
    (60, "FUTURO COM MOVIMENTAÇÃO DIÁRIA"),
    (70, "OPÇÕES DE COMPRA"),
    (80, "OPÇÕES DE VENDA"),
)


def codbdi_table(spark: SparkSession) -> DataFrame:
    """The 43-row BDI category table ``(CODBDI int, DESCRICAO_CODBDI string)``."""
    return spark.createDataFrame(list(BDI_CODES), "CODBDI int, DESCRICAO_CODBDI string")


def tpmerc_table(spark: SparkSession) -> DataFrame:
    """The 10-row market type table ``(TPMERC int, DESCRICAO_TPMERC string)``."""
    return spark.createDataFrame(list(MARKET_CODES), "TPMERC int, DESCRICAO_TPMERC string")


def _description_index(codes: Sequence[tuple[int, str]]) -> dict[str, int]:
    index: dict[str, int] = {}
    for code, description in codes:
        index[description] = max(code, index.get(description, code))
    return index


def resolve_codes(values: object, codes: Sequence[tuple[int, str]]) -> list[int]:
    """Resolve codes, digit strings or descriptions (freely mixed) to integer codes.

    A description is upper-cased and looked up; anything else must read as an
    integer, or ``ValueError`` is raised. The code tables are fixed and tiny,
    so this runs once on the driver and the result becomes an ``IN`` list that
    the Parquet scan can push down.
    """
    index = _description_index(codes)
    out: list[int] = []
    for v in as_list(values):
        if isinstance(v, bool):
            raise ValueError(f"not a code: {v!r}")
        if isinstance(v, int):
            out.append(v)
            continue
        text = str(v)
        if text.upper() in index:
            out.append(index[text.upper()])
            continue
        try:
            out.append(int(text))
        except ValueError:
            raise ValueError(f"unknown code or description: {v!r}") from None
    return out


def resolve_bdi(values: object) -> list[int]:
    return resolve_codes(values, BDI_CODES)


def resolve_market(values: object) -> list[int]:
    return resolve_codes(values, MARKET_CODES)


def resolve_column(values: DataFrame, column: str, codes_table: DataFrame, code: str, description: str) -> DataFrame:
    """Add ``resolved_code`` to ``values``: the code a text in ``column`` resolves to.

    The DataFrame form of :func:`resolve_codes`, for values that arrive as
    data: the text is upper-cased and looked up among the descriptions (the
    greatest code per description wins), else read as an integer; text that is
    neither resolves to null. The description index is at most as large as the
    fixed code table, so the join is planned as a broadcast.
    """
    index = codes_table.groupBy(F.col(description).alias("_desc")).agg(F.max(code).alias("_code"))
    v = values.withColumn("_key", F.upper(F.col(column).cast("string")))
    joined = v.join(F.broadcast(index), v["_key"] == index["_desc"], "left")
    return joined.withColumn(
        "resolved_code", F.coalesce(F.col("_code"), F.trim(F.col(column).cast("string")).try_cast("int"))
    ).drop("_key", "_desc", "_code")


def as_list(values: object) -> list:
    """A single value or any sequence as a list; ``None`` as an empty list."""
    if values is None:
        return []
    if isinstance(values, (str, bytes, int)):
        return [values]
    if isinstance(values, Iterable):
        return list(values)
    return [values]
