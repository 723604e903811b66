"""Parsers for the locale-specific text of the survey files.

Each parser returns null for text that does not have the expected form, so that
callers can tell an unparseable value (raw not null, parsed null) from a missing
one (raw null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day/month/four-digit year, day and month of one or two digits; nothing else.
# ``\z`` (not ``$``) so that a trailing line break does not slip through.
DAY_FIRST_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

# Optional spaces, optional sign, digits with an optional decimal comma and
# fraction (or a comma and digits), optional spaces. No thousands separator.
DECIMAL_COMMA_PATTERN = r"^ *[+-]?([0-9]+(,[0-9]*)?|,[0-9]+) *\z"

# Optional spaces, optional sign, digits, optional spaces.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def parse_day_first_date(c: Column | str) -> Column:
    """``05/03/2024`` or ``5/3/2024`` -> 2024-03-05; anything else, or an
    impossible calendar date such as ``31/02/2024``, -> null."""
    col = _col(c)
    return F.when(col.rlike(DAY_FIRST_DATE_PATTERN), F.try_to_date(col, "d/M/yyyy"))


def parse_decimal_comma(c: Column | str) -> Column:
    """``5,499`` -> 5.499, ``6`` -> 6.0, ``-0,5`` -> -0.5; ``5.49`` or ``1.234,5`` -> null."""
    col = _col(c)
    return F.when(
        col.rlike(DECIMAL_COMMA_PATTERN),
        F.translate(F.trim(col), ",", ".").try_cast("double"),
    )


def parse_integer(c: Column | str) -> Column:
    """Signed whole number within 64 bits, surrounding spaces allowed; else null."""
    col = _col(c)
    return F.when(col.rlike(INTEGER_PATTERN), F.trim(col).try_cast("bigint"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
