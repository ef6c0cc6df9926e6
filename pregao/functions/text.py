"""Literal text matching helpers for asset searches.

Search text typed by people is matched literally, never as a pattern: regex
characters such as ``(`` or ``.`` stand for themselves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A "word character" for whole-ticker matching: any letter, digit or underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"


def quote_regex(text: str) -> str:
    """Quote ``text`` for a Java regex so that it matches itself literally."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def whole_word_pattern(text: str) -> str:
    """Pattern matching ``text`` with no word character directly before or after."""
    return f"(?<!{WORD_CHAR}){quote_regex(text)}(?!{WORD_CHAR})"


def search_key(query: str) -> str:
    """Search text as compared: upper-cased by Unicode rules, not trimmed."""
    return query.upper()


def whole_word_in(c: Column, key: str) -> Column:
    """``key`` occurs in ``c`` as a whole word, taken literally."""
    return c.rlike(whole_word_pattern(key))


def whole_word_in_column(c: Column, key: Column) -> Column:
    """Like :func:`whole_word_in` with the key coming from a column."""
    pattern = F.concat(
        F.lit(f"(?<!{WORD_CHAR})\\Q"),
        F.replace(key, F.lit(r"\E"), F.lit(r"\E\\E\Q")),
        F.lit(f"\\E(?!{WORD_CHAR})"),
    )
    return F.regexp_like(c, pattern)
