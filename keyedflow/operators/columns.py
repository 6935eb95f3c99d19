"""Column-level plan helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """Compute the columns of ``df`` at this point of the plan, once per row.

    The optimizer moves filters below the projection that defines the columns
    they test, substituting each column's expression into the condition. For
    a column derived from a parsed payload that means parsing again in the
    filter for every use. Passing the row through a one-element ``inline``
    keeps the projection where it is, so payloads are parsed a single time and
    later filters work on the computed values.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
