"""Column expressions. The parsers and helpers exported here are built-in Spark
expressions, so they stay inside whole-stage code generation and never call back
into Python. ``folding`` holds the one text rule Spark lacks (Unicode NFC), run
through a pandas UDF on distinct values only."""

from aferir.functions.parse import (
    DAY_FIRST_DATE_PATTERN,
    DECIMAL_COMMA_PATTERN,
    INTEGER_PATTERN,
    parse_day_first_date,
    parse_decimal_comma,
    parse_integer,
)
from aferir.functions.periods import half_of, month_start, period_index
from aferir.functions.text import digits_only, fold, is_station

__all__ = [
    "DAY_FIRST_DATE_PATTERN",
    "DECIMAL_COMMA_PATTERN",
    "INTEGER_PATTERN",
    "digits_only",
    "fold",
    "half_of",
    "is_station",
    "month_start",
    "parse_day_first_date",
    "parse_decimal_comma",
    "parse_integer",
    "period_index",
]
