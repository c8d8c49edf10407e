"""Intermediate tables in the shared folder: written once, read by every later step.

A written table cuts the lineage: when an executor is lost, later steps read
the files again instead of repeating the work that led to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.session import new_run_dir

FREQUENT_KEYS = 50_000


def written(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written to a new folder below the shared one and read back."""
    path = new_run_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_frequent(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``lookup``, which has one row per ``key`` and says in column ``rows`` how many rows have it.

    Rows of frequent keys stay where they are: a key is frequent if it has more
    than one in FREQUENT_KEYS of all rows, so fewer keys than that are
    broadcast, whatever the data.  ``rows`` is read twice.
    """
    lookup = written(lookup, "lookup")
    bound = rows.count() / FREQUENT_KEYS + 1
    frequent, others = lookup.where(F.col("rows") > bound).drop("rows"), lookup.where(F.col("rows") <= bound).drop("rows")
    rest = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
    return rows.join(F.broadcast(frequent), key).unionByName(rest.join(others, key))
