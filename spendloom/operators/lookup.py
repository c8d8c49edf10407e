"""Lookups: joining a keyed table (matches, a dimension) back to many rows.

The keyed side is written once to the shared folder and counted from the
written files.  Below a bound it is broadcast, so the row side is never
shuffled; above it both sides shuffle on the key and AQE splits hot keys
across tasks.  The bound is a row count, checked on the data.  Writing (not
``checkpoint()``, which computes its input twice) also cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.session import new_run_dir

# Keyed tables up to this many rows are broadcast to the rows.
BROADCAST_LOOKUP_LIMIT = 250_000


def join_back(
    rows: DataFrame, matches: DataFrame, on: Sequence[str], limit: int = BROADCAST_LOOKUP_LIMIT, how: str = "left",
    only: Column | None = None,
) -> DataFrame:
    """Join ``matches`` to ``rows`` on ``on`` (left by default: rows without a match keep nulls).

    ``only`` (for left joins) tells the rows that can have a match; the others are never shuffled.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, "lookup")
    matches.write.parquet(path)
    matches = spark.read.parquet(path)
    if matches.count() <= limit:
        matches = F.broadcast(matches)
    elif only is not None:
        others = rows.where(~F.coalesce(only, F.lit(False)))
        return rows.where(only).join(matches, list(on), how).unionByName(others, allowMissingColumns=True)
    return rows.join(matches, list(on), how)
