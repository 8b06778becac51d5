"""Column profile: each column's type and how many of its values are present."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column of ``df`` in column order: position, column_name, data_type, non_null, rows.

    All counts come from one global aggregate (partial counts per task), then
    the single result row is unpivoted; types are read from the schema.  An
    empty input still lists every column, with zero counts.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("_p"), "_rows").select(
        "_p.*", F.col("_rows").alias("rows")
    )
