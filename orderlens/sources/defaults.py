"""Column defaults for inputs that do not supply a column at all.

A default applies only when the column is absent; a supplied null stays
null. Required columns are never defaulted: their absence is an error.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schema as S

ORDER_DEFAULTS = {"discount_percent": Decimal("0.00")}


def apply_defaults(df: DataFrame, schema: T.StructType = S.ORDER_SCHEMA,
                   defaults: dict | None = None) -> DataFrame:
    """All columns of ``schema`` in order and type; absent columns that have a
    default get it on every row."""
    defaults = ORDER_DEFAULTS if defaults is None else defaults
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present and f.name not in defaults]
    if missing:
        raise ValueError(f"input lacks required columns without default: {missing}")
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(defaults[f.name])).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
