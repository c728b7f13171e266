"""Row-level table changes expressed as DataFrame transformations.

Parquet has no UPDATE or DELETE; each change below returns the changed
table as a new DataFrame, to be written with :mod:`oeeforge.sources.writers`
(usually :func:`~oeeforge.sources.writers.full_refresh` or
:func:`~oeeforge.sources.writers.upsert`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE df SET col = expr, ... WHERE cond``.  Every right-hand side
    sees the old row, as in SQL: all assignments are one projection."""
    hit = F.coalesce(cond, F.lit(False))
    return df.select(
        *[
            F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
            for c in df.columns
        ]
    )


def update_from(df: DataFrame, src: DataFrame, on: list[str], assignments: dict[str, str]) -> DataFrame:
    """``UPDATE df SET col = src.src_col FROM src WHERE keys match``;
    unmatched rows stay as they are.  ``src`` must hold one row per key.
    ``assignments`` maps a column of ``df`` to a column of ``src``."""
    renamed = src.select(
        *on, F.lit(True).alias("_matched"), *[F.col(v).alias(f"_new_{k}") for k, v in assignments.items()]
    )
    j = df.join(renamed, on, "left")
    return j.select(
        *[
            F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
            for c in df.columns
        ]
    )


def delete_using(df: DataFrame, victims: DataFrame, keys: list[str]) -> DataFrame:
    """``DELETE FROM df USING victims WHERE keys match`` (NULL keys never
    match, as in SQL)."""
    v = victims.select(*keys).distinct()
    cond = reduce(lambda a, b: a & b, [df[k] == v[k] for k in keys])
    return df.join(v, cond, "left_anti")


def add_column_if_absent(df: DataFrame, name: str, data_type: str, default=None) -> DataFrame:
    """Additive schema change: ``ADD COLUMN IF NOT EXISTS``."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(default).cast(data_type))
