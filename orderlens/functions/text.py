"""Text folding for matching people across records.

Spark has no Unicode normalisation function, so folding runs as a vectorised
pandas UDF: Arrow moves whole column batches, and the per-value work is the
standard library's ``unicodedata``. Nulls stay null.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACES = re.compile(r"\s+")


def fold_name(value: str | None, casefold: bool = False) -> str | None:
    """Compatibility decomposition (NFKD), combining marks removed, lower case
    (or full case folding), outer spaces trimmed, inner runs of white space
    made one space."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    bare = bare.casefold() if casefold else bare.lower()
    return _SPACES.sub(" ", bare).strip()


@F.pandas_udf(T.StringType())
def _lower_fold(values: pd.Series) -> pd.Series:
    return values.map(lambda v: fold_name(v, casefold=False), na_action="ignore")


@F.pandas_udf(T.StringType())
def _case_fold(values: pd.Series) -> pd.Series:
    return values.map(lambda v: fold_name(v, casefold=True), na_action="ignore")


def folded(c: Column, casefold: bool = False) -> Column:
    return _case_fold(c) if casefold else _lower_fold(c)
