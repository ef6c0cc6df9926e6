"""Raw daily quote lines to typed quote rows.

A daily file is a header line, fixed-width data records and a trailer line.
The header and trailer are dropped by position (the record type is never
looked at), blank lines are skipped, and each record is cut into 26 fields and
typed. Every step is a column expression or a filter, so a whole file set is
decoded in one narrow projection; the only shuffle is the small per-file
aggregate that finds each file's first and last line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao.functions.parsing import MISSING_MARKERS, clean_text, is_blank, line_text, parse_date, parse_integer, parse_money
from pregao.layout import (
    INTEGER_COLUMNS,
    LINEAGE_COLUMN,
    MONEY_COLUMNS,
    MONEY_PRECISION,
    QUOTE_COLUMNS,
    QUOTE_FIELDS,
    QUOTES_SCHEMA,
    Field,
)
from pregao.operators.joins import join_small

LINE_KEYS = ("source_file", "line_no")

# Column holding a file's line count when the reader already knows it (archive
# members are counted while they are decompressed).
LINE_COUNT = "line_count"


def text_lines(quote_lines: DataFrame) -> DataFrame:
    """Lines of raw ``.txt`` files as Latin-1 text with file name and line number.

    Input columns: ``source_file``, ``line_no``, ``record`` (bytes). Only file
    names ending in ``.txt`` (any case) are read. ``value`` is the record
    decoded as Latin-1 with one trailing carriage return removed. A
    ``line_count`` column, when the reader provides one, is kept.
    """
    known = [LINE_COUNT] if LINE_COUNT in quote_lines.columns else []
    return quote_lines.where(F.lower(F.col("source_file")).endswith(".txt")).select(
        "source_file", "line_no", *known, line_text(F.col("record")).alias("value")
    )


def drop_header_trailer(lines: DataFrame) -> DataFrame:
    """Drop the first and last line of every file by position.

    Files of one or two lines give nothing; a file without a trailer loses its
    last record. When the lines carry a ``line_count`` column (numbered from 1)
    this is a plain filter. Otherwise the first and last line numbers come from
    a per-file aggregate that is partially combined on the map side and holds
    one row per file. It is broadcast after its row count is checked, so the
    lines themselves are never shuffled; past the limit a shuffle join with
    skew splitting takes over.
    """
    if LINE_COUNT in lines.columns:
        return lines.where((F.col("line_no") > 1) & (F.col("line_no") < F.col(LINE_COUNT)))
    bounds = lines.groupBy("source_file").agg(
        F.min("line_no").alias("_first_line"), F.max("line_no").alias("_last_line")
    )
    return (
        join_small(lines, bounds, "source_file")
        .where((F.col("line_no") > F.col("_first_line")) & (F.col("line_no") < F.col("_last_line")))
        .drop("_first_line", "_last_line")
    )


def raw_field(value: Column, f: Field) -> Column:
    """The untrimmed text of field ``f``: null when the record ends before it starts."""
    return F.when(F.length(value) >= f.start, F.substring(value, f.start, f.width))


def data_records(lines: DataFrame) -> DataFrame:
    """Header and trailer dropped, blank lines skipped."""
    return drop_header_trailer(lines).where(~is_blank(F.col("value")))


def split_fields(records: DataFrame, keep: tuple[str, ...] = LINE_KEYS) -> DataFrame:
    """Cut each record into its 26 raw, untrimmed text fields."""
    v = F.col("value")
    return records.select(*keep, *[raw_field(v, f).alias(f.name) for f in QUOTE_FIELDS])


def typed_field(raw: Column, f: Field) -> Column:
    if f.kind == "text":
        return clean_text(raw)
    if f.kind == "date":
        return parse_date(raw)
    if f.kind == "money":
        return parse_money(raw, MONEY_PRECISION[f.name])
    return parse_integer(raw, "int" if f.kind == "int" else "bigint")


def typed_records(records: DataFrame, keep: tuple[str, ...] = LINE_KEYS, only: tuple[str, ...] = QUOTE_COLUMNS) -> DataFrame:
    """Cut and type the chosen fields straight from the record text in one projection.

    A field beyond the end of a short record cuts to ``''``, which every
    typed reading turns into null, so no length guard is needed here.
    """
    v = F.col("value")
    by_name = {f.name: f for f in QUOTE_FIELDS}
    return records.select(
        *keep, *[typed_field(F.substring(v, by_name[n].start, by_name[n].width), by_name[n]).alias(n) for n in only]
    )


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = LINE_KEYS) -> DataFrame:
    """Decoded text lines to typed quote rows, keeping the ``keep`` columns in front."""
    return typed_records(data_records(lines), keep=keep)


def conform_schema(df: DataFrame) -> DataFrame:
    """Exactly the 26 quote columns, in layout order, with their fixed types."""
    return df.select(*[F.col(c) for c in QUOTE_COLUMNS]).to(QUOTES_SCHEMA)


def quotes_from_lines(quote_lines: DataFrame, with_lineage: bool = False) -> DataFrame:
    """Raw quote lines (``source_file, line_no, record``) to typed quote rows.

    Records repeated in several files stay repeated. With ``with_lineage`` the
    ``source_file`` column is kept after the 26 quote columns.
    """
    rows = parse_lines(text_lines(quote_lines), keep=("source_file",))
    cols = [F.col(c) for c in QUOTE_COLUMNS]
    if with_lineage:
        cols.append(F.col("source_file").alias(LINEAGE_COLUMN))
        return rows.select(*cols)
    return conform_schema(rows)


def money_fields(lines: DataFrame) -> DataFrame:
    return typed_records(data_records(lines), only=MONEY_COLUMNS)


def integer_fields(lines: DataFrame) -> DataFrame:
    return typed_records(data_records(lines), only=INTEGER_COLUMNS)


# ---------------------------------------------------------------- the same decoding in plain SQL
#
# These statements restate the decoding above over a ``quote_lines`` table in
# portable SQL (DuckDB dialect: ``hex`` and ``chr`` turn bytes into Latin-1
# characters). They serve as an independent statement of the rules for tests.

_WS_SQL = " || ".join(f"chr({ord(c)})" for c in " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0")
_MARKERS_SQL = ", ".join("'" + m.replace("'", "''") + "'" for m in MISSING_MARKERS)

LINES_SQL = """
lines AS (
  SELECT source_file, line_no,
         CASE WHEN suffix(v, chr(13)) THEN left(v, length(v) - 1) ELSE v END AS value
  FROM (
    SELECT source_file, line_no,
           array_to_string(list_transform(range(0, octet_length(record)),
             lambda i: chr(('0x' || substr(hex(record), 2 * i + 1, 2))::INTEGER)), '') AS v
    FROM quote_lines WHERE lower(source_file) LIKE '%.txt'
  )
)"""

BODY_SQL = """
body AS (
  SELECT l.source_file, l.line_no, l.value
  FROM lines l JOIN (SELECT source_file, min(line_no) AS lo, max(line_no) AS hi FROM lines GROUP BY source_file) b
    USING (source_file)
  WHERE l.line_no > b.lo AND l.line_no < b.hi
)"""

RECORDS_SQL = f"""
records AS (
  SELECT * FROM body WHERE length(trim(value, {_WS_SQL})) > 0
)"""


def _raw_sql(f: Field) -> str:
    return f"substr(value, {f.start}, {f.width})"


def _typed_sql(f: Field) -> str:
    raw = _raw_sql(f)
    if f.kind == "text":
        t = f"trim({raw}, {_WS_SQL})"
        return f"CASE WHEN {t} IN ({_MARKERS_SQL}) THEN NULL ELSE {t} END"
    t = f"trim({raw}, ' ' || chr(9))"
    if f.kind == "date":
        return (
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') AND {t} BETWEEN '16770922' AND '22620411' "
            f"THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) END"
        )
    digits = f"regexp_full_match({t}, '[0-9]+')"
    if f.kind == "money":
        x = f"(CASE WHEN length({t}) < 3 THEN lpad({t}, 3, '0') ELSE {t} END)"
        return f"CASE WHEN {digits} THEN CAST(left({x}, length({x}) - 2) || '.' || right({x}, 2) AS DECIMAL({f.width}, 2)) END"
    kind = "INTEGER" if f.kind == "int" else "BIGINT"
    return f"CASE WHEN {digits} THEN TRY_CAST({t} AS {kind}) END"


def typed_fields_sql(names: tuple[str, ...] = QUOTE_COLUMNS, keys: str = "source_file, line_no, ") -> str:
    """SELECT of the named typed fields from ``records``."""
    by_name = {f.name: f for f in QUOTE_FIELDS}
    cols = ",\n       ".join(f"{_typed_sql(by_name[n])} AS {n}" for n in names)
    return f"SELECT {keys}{cols}\nFROM records"


RAW_FIELDS_SQL = "SELECT source_file, line_no,\n       " + ",\n       ".join(
    f"CASE WHEN length(value) >= {f.start} THEN {_raw_sql(f)} END AS {f.name}" for f in QUOTE_FIELDS
) + "\nFROM records"

# Typed quote rows of every raw file, as plain SQL over ``quote_lines``.
QUOTES_FROM_LINES_SQL = f"WITH {LINES_SQL},{BODY_SQL},{RECORDS_SQL}\n" + typed_fields_sql(keys="")
