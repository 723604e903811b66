"""Text normalisation expressions."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from aferir.functions import folding

cloudpickle.register_pickle_by_value(folding)
_fold = F.pandas_udf(folding.fold_text, StringType())


def fold(c: Column | str) -> Column:
    """Text without the differences of case, surrounding spaces and Unicode form (see
    ``folding.fold_text``). It runs in Python: apply it to distinct or reduced rows."""
    return _fold(_col(c))


def digits_only(c: Column | str) -> Column:
    """Keep the ASCII digits 0-9 of a tax id, in order, and drop everything else.

    Null stays null; text without any digit becomes the empty string. There is no
    padding, length check or check-digit test, and the rule is idempotent.
    """
    return F.regexp_replace(_col(c), "[^0-9]", "")


def is_station(cnpj: Column | str) -> Column:
    """True when a normalised tax id identifies a station (neither null nor empty)."""
    c = _col(cnpj)
    return c.isNotNull() & (c != F.lit(""))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
