"""Text normal forms for matching dirty names and statuses.

Spark has no Unicode normalisation function, so the two Unicode steps run in
Python's ``unicodedata`` inside Arrow-batched pandas UDFs.  Jobs apply them to
distinct values (statuses, product names) wherever they can, so the Python work
is bounded by the number of distinct texts, not by the number of rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def fold_text(s: str | None) -> str | None:
    """Canonical decomposition, combining marks removed, blanks trimmed and
    collapsed to single spaces, lower case."""
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _collapse(stripped).lower()


def _collapse(s: str) -> str:
    parts = [p for p in s.split(" ") if p != ""]
    return " ".join(parts)


def strip_accents(s: str | None) -> str | None:
    """Canonical decomposition with combining marks removed."""
    if s is None:
        return None
    return "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch))


def compose(s: str | None) -> str | None:
    """Canonical composition (NFC), so decomposed accents compare equal."""
    return None if s is None else unicodedata.normalize("NFC", s)


@pandas_udf(T.StringType())
def _strip_accents_udf(s: pd.Series) -> pd.Series:
    return s.map(strip_accents, na_action="ignore")


@pandas_udf(T.StringType())
def _compose_udf(s: pd.Series) -> pd.Series:
    return s.map(compose, na_action="ignore")


def strip_accents_col(c: Column | str) -> Column:
    return _strip_accents_udf(F.col(c) if isinstance(c, str) else c)


def compose_col(c: Column | str) -> Column:
    return _compose_udf(F.col(c) if isinstance(c, str) else c)


def fold_col(c: Column | str) -> Column:
    """Column form of ``fold_text``: accents off, blanks trimmed and collapsed, lower."""
    no_marks = strip_accents_col(c)
    return F.lower(F.trim(F.regexp_replace(no_marks, " +", " ")))


def status_key(c: Column | str) -> Column:
    """Order status normal form: trimmed, lower case, accents removed."""
    return F.lower(strip_accents_col(F.trim(F.col(c) if isinstance(c, str) else c)))
