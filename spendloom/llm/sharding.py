"""Dealing rows out to shards by jump consistent hashing.

The shard follows from the key and the number of shards alone: no ring or
table is kept, and appending a shard moves only the rows that the new shard
takes, a share of ``1 / shards``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.llm.written import written
from spendloom.tables import read_table


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key.  A key jumps ahead from shard to shard; its last jump below ``shards`` counts."""
    state = keys.astype(np.uint64)
    shard, following = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = following[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        following[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[following[moving] < shards]
    return shard


def shard_of(shards: int, *key: Column) -> Column:
    """Shard 0 to ``shards - 1`` of the key columns; nulls are keys like any other."""

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(), shards).astype(np.int32))

    return jump(F.xxhash64(*key))


def with_slots(df: DataFrame, shard: str, order: str) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, by ``order`` (rows equal in it in any order).

    The rows are dealt out by ranges, so a large shard is numbered by many
    tasks; what earlier tasks hold of a shard is added from a table with a row
    for each task and shard in it.
    """
    index = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    rows = written(
        df.repartitionByRange(shard, order).sortWithinPartitions(shard, order)
        .withColumns({"_task": F.spark_partition_id(), "_index": index}),
        "slots",
    )
    parts = rows.groupBy(shard, "_task").agg(F.min("_index").alias("_first"), F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(shard).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(shard, "_task", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))
    return (
        rows.join(F.broadcast(parts), [shard, "_task"])
        .withColumn("slot", F.col("_index") + F.col("_shift")).drop("_task", "_index", "_shift")
    )


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot, and its shard once there is one shard more.  A null text has no bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(shards, F.col("doc_id")).alias("shard"),
        shard_of(shards + 1, F.col("doc_id")).alias("grown_shard"),
    )
    return with_slots(docs, "shard", "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
