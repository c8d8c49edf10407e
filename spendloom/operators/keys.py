"""Row keys: occurrence numbers within a file, content hashes, and keyed upserts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_occurrence(rows: DataFrame, identity: Sequence[str], within: str = "source_file",
                    order: str = "source_line") -> DataFrame:
    """occurrence_n = 1 + earlier rows of the same identity in the same file (null read as '')."""
    keys = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in identity]
    w = Window.partitionBy(F.col(within), *keys).orderBy(F.col(order))
    return rows.withColumn("occurrence_n", F.row_number().over(w).cast("long"))


def content_hash(parts: Sequence) -> F.Column:
    """Lower-case hex SHA-256 of the parts joined by '|', null text as ''."""
    cols = [F.coalesce(F.col(p).cast("string") if isinstance(p, str) else p.cast("string"), F.lit("")) for p in parts]
    return F.sha2(F.concat_ws("|", *cols), 256)


def upsert(existing: DataFrame, incoming: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per key: incoming rows replace existing ones.

    Among several rows of one key on the same side the largest ``order``
    wins, then the largest row, so the choice never depends on task order.
    One aggregation over the union (a single shuffle on the key), no
    anti-join.
    """
    cols = list(existing.columns)
    rest = [c for c in cols if c != key]
    both = existing.select(*cols, F.lit(False).alias("from_incoming")).unionByName(
        incoming.select(*cols, F.lit(True).alias("from_incoming"))
    )
    rank = F.struct("from_incoming", *[F.col(o) for o in order], F.struct(*rest))
    best = both.groupBy(key).agg(F.max_by(F.struct(*rest, "from_incoming"), rank).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in rest], F.col("_r.from_incoming"))


def latest(parts: Sequence[DataFrame], key: str, order: Sequence[str]) -> DataFrame:
    """One row per key of tables written one after another: the last table with the key counts.

    Within a table the largest ``order`` wins, then the largest row.  A single
    table is returned as it is.
    """
    if len(parts) == 1:
        return parts[0]
    columns = parts[0].columns
    rest = F.struct(*(c for c in columns if c != key)).alias("rest")
    rows = reduce(DataFrame.unionByName, [part.withColumn("_part", F.lit(i)) for i, part in enumerate(parts)])
    # the row is part of its own rank, so it is shuffled once
    ranks = [F.col(c).alias(f"_{i}") for i, c in enumerate(order)]
    best = rows.groupBy(key).agg(F.max(F.struct("_part", *ranks, rest)).alias("_row"))
    return best.select(key, "_row.rest.*").select(*columns)
