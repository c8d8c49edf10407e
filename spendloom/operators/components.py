"""Connected components of an undirected graph by label spreading with jumps.

Every node starts with its own id as label.  In each round a node takes the
smallest label among itself and its neighbours, and then the label that the
node named by this label has.  The jump doubles the distance that a label
covers, so a long chain needs few rounds.  A round is two joins and a grouped
``min`` (map-side combined, so a huge component does not gather in one task).
Labels are written and read again in each round, and the rounds go on until no
label changes.  A checkpoint would keep what the planner derived about the
columns, which triples with every round and fills the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.session import new_run_dir


def _written(df: DataFrame) -> DataFrame:
    path = new_run_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """nodes: (id); edges: (src, dst).  Returns (id, component) with component = smallest id reached."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = _written(both.where(F.col("src") != F.col("dst")).distinct())
    labels = _written(nodes.select(F.col("id"), F.col("id").alias("label")).distinct())
    changed = True
    while changed:
        offered = both.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), F.col("label").alias("offer")
        )
        spread = labels.join(offered.groupBy("id").agg(F.min("offer").alias("offer")), "id", "left").select(
            "id", F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("label").alias("old")
        )
        ahead = labels.select(F.col("id").alias("label"), F.col("label").alias("ahead"))
        updated = _written(
            spread.join(ahead, "label", "left").select("id", F.least("label", F.coalesce("ahead", "label")).alias("label"), "old")
        )
        changed = not updated.where(F.col("label") != F.col("old")).isEmpty()
        labels = updated.select("id", "label")
    return labels.withColumnRenamed("label", "component")
