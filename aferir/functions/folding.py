"""Executor-side text folding, used through a pandas UDF.

Spark has no Unicode normalisation function, so this runs in Python on Arrow
batches. The module imports nothing from the rest of the package and is
pickled by value, so executors need no installed copy of this package.
"""

from __future__ import annotations

import unicodedata

import pandas as pd


def fold_text(s: pd.Series) -> pd.Series:
    """Unicode NFC, surrounding white space removed, then upper case."""
    return s.map(
        lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().upper()
    )
