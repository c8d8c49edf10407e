"""Merkle manifest: one digest for a whole data set, and a short proof for each row.

Rows are the leaves of a tree per group, in order of their ids, and the roots
of these trees are the leaves of one more tree.  The place of a leaf comes
from a bitmap of its group's ids, which holds a 64-bit word for each run of 64
ids with any row and a directory of the ones before it: the place is the number
of ones before the id's bit.  So rows are never sorted.

Each place is a slot in the arrays from which the levels are built.  A task
builds a few levels over 3 ** depth leaves; what remains is built the same way,
until each tree has one node.  Then the proofs come down the same steps.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.llm.written import written
from spendloom.operators.ranking import with_global_rank

RUN = 3  # nodes under one parent
NO_ID = -(2**63)


def leaf(*columns: str | Column) -> Column:
    """SHA-256 over the columns, each as its UTF-8 length and value, or '-' if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def placed(rows: DataFrame) -> DataFrame:
    """rows: (tree, id, ...).  Adds ``place``, the number of smaller ids in the tree, and ``leaves``, the number of ids in it."""
    rows = rows.withColumns({"word": F.shiftright("id", 6), "bit": F.col("id").bitwiseAND(63).cast("int")})
    words = (
        rows.groupBy("tree", "word").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("bits"))
        .withColumns({"block": F.shiftright("word", 9), "ones": F.bit_count("bits").cast("long")})
    )
    earlier = lambda window: F.coalesce(F.sum("ones").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = words.groupBy("tree", "block").agg(F.sum("ones").alias("ones")).select(
        "tree", "block",
        earlier(Window.partitionBy("tree").orderBy("block")).alias("blocks_before"),
        F.sum("ones").over(Window.partitionBy("tree")).alias("leaves"),
    )
    directory = words.withColumn("before", earlier(Window.partitionBy("tree", "block").orderBy("word"))).join(blocks, ["tree", "block"])
    smaller = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), F.col("bit")))
    place = F.col("blocks_before") + F.col("before") + F.bit_count(F.col("bits").bitwiseAND(smaller))
    return (
        rows.join(directory.select("tree", "word", "bits", "before", "blocks_before", "leaves"), ["tree", "word"])
        .withColumn("place", place).drop("word", "bit", "bits", "before", "blocks_before", "id")
    )


def levels_over(leaves: Column) -> Column:
    """Levels above this many leaves until one node remains."""
    return F.size(F.filter(F.lit([RUN**i for i in range(40)]), lambda n: n < leaves))


def built(nodes: pa.Table, depth: int) -> tuple[np.ndarray, list[list[str]]]:
    """Slot of each row, and the levels built over the slots.  The smallest digest fills a slot that several rows share."""
    slots = nodes["place"].to_numpy() % RUN**depth
    level: list[str] = [""] * (int(slots.max()) + 1)
    for slot, digest in zip(slots.tolist(), nodes["digest"].to_pylist()):
        level[slot] = min(level[slot] or digest, digest)
    levels = [level]
    for _ in range(min(depth, nodes["levels"][0].as_py())):
        level = [hashlib.sha256("".join(level[i : i + RUN]).encode()).hexdigest() for i in range(0, len(level), RUN)]
        levels.append(level)
    return slots, levels


def part(depth: int) -> Column:
    """Which task builds over a node."""
    return F.expr(f"place div {RUN**depth}").alias("part")


def climb(nodes: DataFrame, depth: int) -> list[DataFrame]:
    """nodes: (tree, place, levels, digest).  Tables of nodes ``depth`` levels apart, the last with one node per tree."""
    def top(key: tuple, rows: pa.Table) -> pa.Table:
        left = max(0, rows["levels"][0].as_py() - depth)
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "levels": pa.array([left], pa.int32()), "digest": built(rows, depth)[1][-1]})

    tables = [nodes]
    for _ in range(0, nodes.agg(F.max("levels")).first()[0] or 0, depth):
        below = tables[-1].select("tree", "place", "levels", "digest")
        tables.append(written(below.groupBy("tree", part(depth)).applyInArrow(top, below.schema), "merkle-nodes"))
    return tables


def descend(tables: list[DataFrame], paths: DataFrame, depth: int) -> DataFrame:
    """The first of ``tables`` (from :func:`climb`) with the siblings of each node on the way to the root.

    paths: (tree, place, subroot, root, before, after), the rest of the way for the nodes of the last table.
    """
    def down(rows: pa.Table, above: pa.Table) -> pa.Table:
        slots, levels = built(rows, depth)
        siblings = [
            [("".join(level[i - i % RUN : i]), "".join(level[i + 1 : i - i % RUN + RUN])) for i in range(len(level))] for level in levels[:-1]
        ]
        ways = [[own[slot // RUN**i] for i, own in enumerate(siblings)] for slot in slots.tolist()]
        for side, name in enumerate(("before", "after")):
            rest = above[name][0].as_py()
            rows = rows.append_column(name, pa.array([[step[side] for step in way] + rest for way in ways], pa.list_(pa.string())))
        for name in ("subroot", "root"):
            rows = rows.append_column(name, pa.array([above[name][0].as_py()] * len(rows), pa.string()))
        return rows

    for nodes in tables[-2::-1]:
        schema = nodes.select("*", *(F.lit(None).cast(t).alias(c) for c, t in PATH.items())).schema
        paths = nodes.groupBy("tree", part(depth)).cogroup(paths.groupBy("tree", "place")).applyInArrow(down, schema)
        if nodes is not tables[0]:
            paths = written(paths, "merkle-paths")
    return paths


PATH = {"before": "array<string>", "after": "array<string>", "subroot": "string", "root": "string"}


def manifest(rows: DataFrame, id: str = "doc_id", group: str = "source", digest: str = "leaf", depth: int = 7) -> DataFrame:
    """Every row (as the struct ``row``) with its proof.

    Returns row, subroot, root and the siblings on the way up, one entry for
    each level: ``before`` and ``after`` hold the digests on either side, joined.

    Ids are integers; a null one comes first.  Groups are ordered bytewise, null
    first.  Rows with equal ids in a group share one place, where the smallest
    digest counts: equal rows all pass :func:`folded`, others don't.
    """
    tree = F.coalesce(F.concat(F.lit("1"), F.col(group)), F.lit("0"))  # in the order of the groups
    leaves = rows.select(
        tree.alias("tree"), F.coalesce(F.col(id).cast("long"), F.lit(NO_ID)).alias("id"),
        F.col(digest).alias("digest"), F.struct(*rows.columns).alias("row"),
    )
    leaves = written(placed(leaves).withColumn("levels", levels_over(F.col("leaves"))).drop("leaves"), "merkle-leaves")
    trees = climb(leaves, depth)
    subroots = trees[-1].groupBy("tree").agg(F.min("digest").alias("digest"))
    top = with_global_rank(subroots, [F.col("tree")], "place").select(
        F.lit("").alias("tree"), (F.col("place") - 1).cast("long").alias("place"),
        levels_over(F.lit(subroots.count())).alias("levels"), "digest", F.col("tree").alias("group"),
    )
    tops = climb(written(top, "merkle-top"), depth)
    none = F.array().cast("array<string>")
    root = tops[-1].groupBy("tree").agg(F.min("digest").alias("root")).select(
        "tree", F.lit(0).cast("long").alias("place"), F.lit("").alias("subroot"), "root", none.alias("before"), none.alias("after")
    )
    ways = descend(tops, root, depth) if len(tops) > 1 else tops[0].join(root.drop("place"), "tree")
    ways = written(ways.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "before", "after"), "merkle-ways")
    proofs = descend(trees, ways, depth) if len(trees) > 1 else leaves.join(ways.drop("place"), "tree")
    return proofs.select("row", "subroot", "root", "before", "after")


def folded(digest: str | Column) -> Column:
    """The root that follows from a leaf's digest and the siblings in ``before`` and ``after``."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(F.arrays_zip("before", "after"), start, lambda node, way: F.sha2(F.concat(way["before"], node, way["after"]), 256))


def proof_digest() -> Column:
    """SHA-256 over all siblings of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(F.arrays_zip("before", "after"), lambda way: F.concat(way["before"], way["after"])), ""), 256)
