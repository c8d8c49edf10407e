"""Merkle trees and proofs against a plain tree over sorted ids."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from spendloom.llm import merkle

COLUMNS = "doc_id long, source string, text string, root string, place int"  # the last two clash with inner names


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


def plain_leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("depth", [1, 2, 7])
def test_roots_equal_a_plain_tree_and_proofs_fold_up(spark, depth):
    rng = random.Random(depth)
    sizes = {"a": 40, "b": 1, None: 3, "": 9, "é": 28, "Z": 2}
    rows = [(i, s, rng.choice((None, "", "x\ny", "ü")), "r", 1) for s, n in sizes.items() for i in rng.sample(range(-70_000, 70_000), n)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, COLUMNS).withColumn("leaf", merkle.leaf("doc_id", "source", "text"))
    got = merkle.manifest(docs, depth=depth).select("row.*", F.col("subroot").alias("sub"), F.col("root").alias("top"), merkle.folded("row.leaf").alias("up"), merkle.folded(F.lit("0")).alias("other")).collect()

    of_source = {s: root_of([plain_leaf(i, s, t) for i, own, t, *_ in sorted(rows, key=lambda r: r[0]) if own == s]) for s in sizes}
    top = root_of([of_source[s] for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))])
    assert len(got) == len(rows)
    for r in got:
        assert (r.leaf, r["sub"], r.top, r.up) == (plain_leaf(r.doc_id, r.source, r.text), of_source[r.source], top, top) and r.other != top


def test_repeated_and_null_ids(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", "z"), (2, "a", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("leaf", merkle.leaf("doc_id", "text"))
    got = merkle.manifest(docs).select("row.text", (merkle.folded("row.leaf") == F.col("root")).alias("fits"), "root").collect()
    kept = min(plain_leaf(1, "x"), plain_leaf(1, "y"))
    assert {r.root for r in got} == {root_of([plain_leaf(None, "z"), kept, plain_leaf(2, "w")])}
    assert sorted((r.text, r.fits) for r in got) == sorted((t, i != 1 or plain_leaf(i, t) == kept) for i, _, t in rows)


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(5, None, None)], "doc_id long, source string, text string").withColumn("leaf", merkle.leaf("doc_id"))
    row = merkle.manifest(docs).select("*", merkle.proof_digest().alias("proof")).first()
    assert row.subroot == row.root == plain_leaf(5) and row.before == row.after == [] and row.proof == sha("")
    assert merkle.manifest(docs.limit(0)).count() == 0
