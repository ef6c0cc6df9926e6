"""Fixed-width record layout of the daily quote files and the typed quote schema.

Every data record of a daily quote file is 245 Latin-1 characters wide. The
table below gives, for each of the 26 fields, its 1-based start position, its
width and how it is typed. Positions and widths are part of the exchange's file
format, so they are stated here once and everything else derives from them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    start: int  # 1-based, inclusive
    width: int
    kind: str  # "int", "bigint", "date", "text", "money"

    @property
    def end(self) -> int:
        return self.start + self.width - 1


# Field name, start position, width and kind of the 26 fields of a quote record.
QUOTE_FIELDS: tuple[Field, ...] = (
    Field("TIPREG", 1, 2, "int"),
    Field("DATA_PREGAO", 3, 8, "date"),
    Field("CODBDI", 11, 2, "int"),
    Field("CODNEG", 13, 12, "text"),
    Field("TPMERC", 25, 3, "int"),
    Field("NOMRES", 28, 12, "text"),
    Field("ESPECI", 40, 10, "text"),
    Field("PRAZOT", 50, 3, "int"),
    Field("MODREF", 53, 4, "text"),
    Field("PREABE", 57, 13, "money"),
    Field("PREMAX", 70, 13, "money"),
    Field("PREMIN", 83, 13, "money"),
    Field("PREMED", 96, 13, "money"),
    Field("PREULT", 109, 13, "money"),
    Field("PREOFC", 122, 13, "money"),
    Field("PREOFV", 135, 13, "money"),
    Field("TOTNEG", 148, 5, "int"),
    Field("QUATOT", 153, 18, "bigint"),
    Field("VOLTOT", 171, 18, "money"),
    Field("PREEXE", 189, 13, "money"),
    Field("INDOPC", 202, 1, "int"),
    Field("DATVEN", 203, 8, "date"),
    Field("FATCOT", 211, 7, "int"),
    Field("PTOEXE", 218, 13, "bigint"),
    Field("CODISI", 231, 12, "text"),
    Field("DISMES", 243, 3, "int"),
)

RECORD_WIDTH = 245

QUOTE_COLUMNS: tuple[str, ...] = tuple(f.name for f in QUOTE_FIELDS)
TEXT_COLUMNS = tuple(f.name for f in QUOTE_FIELDS if f.kind == "text")
DATE_COLUMNS = tuple(f.name for f in QUOTE_FIELDS if f.kind == "date")
MONEY_COLUMNS = tuple(f.name for f in QUOTE_FIELDS if f.kind == "money")
INTEGER_COLUMNS = tuple(f.name for f in QUOTE_FIELDS if f.kind in ("int", "bigint"))

# Value traded has 18 digits; every other money field has 13.
MONEY_PRECISION = {f.name: f.width for f in QUOTE_FIELDS if f.kind == "money"}


def spark_type(f: Field) -> T.DataType:
    if f.kind == "text":
        return T.StringType()
    if f.kind == "date":
        return T.DateType()
    if f.kind == "int":
        return T.IntegerType()
    if f.kind == "bigint":
        return T.LongType()
    return T.DecimalType(f.width, 2)


QUOTES_SCHEMA = T.StructType([T.StructField(f.name, spark_type(f), True) for f in QUOTE_FIELDS])

FIELD_BY_NAME = {f.name: f for f in QUOTE_FIELDS}

# Column that partitions the stored quotes table, and the lineage column that
# records which raw file each stored row came from.
PARTITION_COLUMN = "trade_year"
LINEAGE_COLUMN = "source_file"

# Columns of the security master, in their stored order.
MASTER_COLUMNS = (
    "CODISI",
    "ULTIMO_TICKER",
    "ULTIMO_NOME",
    "ULTIMA_ESPECIFICACAO",
    "TICKERS_HISTORICOS",
    "NOMES_HISTORICOS",
)

# Separator between entries of the ticker and name histories: space, pipe, space.
HISTORY_SEPARATOR = " | "
