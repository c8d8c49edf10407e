"""Global 1-based ranking without gathering all rows into one task.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row to a
single task.  Here the rows are range-sorted across partitions and each row
keeps its partition number and index within the partition as columns; the
result is written once to the shared folder, so both passes read the same
numbers.  A row's rank is its index plus the number of rows in earlier
partitions (one small count per partition, broadcast back).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.session import new_run_dir


def with_global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank_no") -> DataFrame:
    """``df`` with a column ``name`` = 1-based position in ``order`` (ties broken by ``order`` only)."""
    spark = df.sparkSession
    path = new_run_dir(spark, "ranked")
    (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .write.parquet(path)
    )
    sorted_rows = spark.read.parquet(path)
    counts = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    ranked = sorted_rows.join(F.broadcast(offsets), "_pid", "left").withColumn(
        name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + 1).cast("int")
    )
    return ranked.drop("_pid", "_idx", "_off").orderBy(name)
