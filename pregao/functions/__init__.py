"""Column-level building blocks: parsing of raw fields and literal text matching."""

from pregao.functions.parsing import (
    MISSING_MARKERS,
    clean_text,
    file_name_of_member,
    is_blank,
    latin1,
    line_text,
    parse_date,
    parse_integer,
    parse_money,
    strip_filler,
    strip_outer,
)
from pregao.functions.text import quote_regex, search_key, whole_word_in, whole_word_in_column, whole_word_pattern

__all__ = [
    "MISSING_MARKERS",
    "clean_text",
    "file_name_of_member",
    "is_blank",
    "latin1",
    "line_text",
    "parse_date",
    "parse_integer",
    "parse_money",
    "quote_regex",
    "search_key",
    "strip_filler",
    "strip_outer",
    "whole_word_in",
    "whole_word_in_column",
    "whole_word_pattern",
]
