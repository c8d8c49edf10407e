"""Near copies of texts with Order MinHash, verified by banded alignment.

A text is the sequence of its windows of five words, equal ones numbered.  A
sketch takes the few windows with the smallest hashes and keeps them in text
order, so texts with the same passages in another order differ.  Texts that
share a sketch are candidates; two texts are near copies when their aligned
windows make up 80 % of all windows of both.

A group of texts with the same sketch is not compared pair by pair.  All are
compared with its pivot, the text that shares most sketches with others, and
those that match are linked through it.  Only texts that stay apart from the
pivot are then held against the rest of their group, each pair in one of the
groups that it shares.

Before any texts are fetched, a pair must pass a bound on its bits: each window
flips one of BITS bits, so windows in both texts cancel out, and the bits in
which two texts differ are never more than the windows in which they differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm.chunks import runs
from spendloom.llm.shingles import FACTOR, aligned, labelled, mixed, windows, word_hashes
from spendloom.llm.written import join_frequent, written
from spendloom.operators.components import connected_components
from spendloom.tables import read_table

WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16  # two texts with 80 % similarity share none with a chance of 1 in 5,000
SKETCH_WINDOWS = 4
BITS = 512
BROADCAST_IDS = 2_000_000
SHARES = (16, 1)  # texts apart from the pivot meet a sixteenth of their group first, which connects most, then all


def sketches(items: np.ndarray) -> np.ndarray:
    """Hash of the windows with the smallest hashes, in text order, for each of SKETCHES orders of all hashes."""
    seeds = mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64) * FACTOR)
    ranks = mixed(items[None, :] ^ seeds[:, None])
    if len(items) > SKETCH_WINDOWS:
        at = np.sort(np.argpartition(ranks, SKETCH_WINDOWS, axis=1)[:, :SKETCH_WINDOWS], axis=1)
        ranks = np.take_along_axis(ranks, at, axis=1)
    total = seeds.copy()
    for column in ranks.T:
        total = total * FACTOR + column
    return mixed(total)


def flipped(items: np.ndarray) -> np.ndarray:
    """BITS bits, packed in 64-bit numbers; each is set if an odd number of items falls on it."""
    odd = np.bincount((items % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Share of aligned windows among all of both texts; 0 where it can't reach ``least``."""
    n = len(a) + len(b)
    if min(len(a), len(b)) < least * max(len(a), len(b), 1):
        return 0.0
    common = len(aligned(a, b, int((1 - least) / (1 + least) * n) + 1)[0])
    return common / (n - common)


def may_match(a: str, b: str) -> Column:
    """Whether the windows and bits of two texts (columns ending in ``a`` and ``b``) allow SIMILARITY."""
    differ = sum((F.bit_count(F.col(f"bits_{a}")[i].bitwiseXOR(F.col(f"bits_{b}")[i])) for i in range(BITS // 64)), F.lit(0))
    return differ <= (F.col(f"windows_{a}") + F.col(f"windows_{b}")) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6


def columns_as(name: str) -> list[Column]:
    return [F.col("doc_id").alias(name), F.col("windows").alias(f"windows_{name}"), F.col("bits").alias(f"bits_{name}")]


def aligned_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The (a, b) of ``pairs`` whose texts are near copies.  Many pairs may share one ``b``: its text is joined last."""
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, left in runs(batch["text_a"]):
                part = batch.iloc[start : start + len(left)]
                right = part["text_b"].tolist()
                texts = list({*left, *right})
                items = {t: labelled(windows(w, WORDS)) for t, w in zip(texts, word_hashes(texts))}
                near = [similarity(items[a], items[b], SIMILARITY) >= SIMILARITY for a, b in zip(left, right)]
                yield part.loc[near, ["a", "b"]]

    involved = written(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "compared-ids")
    if involved.count() <= BROADCAST_IDS:  # else all texts are shuffled
        involved = F.broadcast(involved)
    texts = written(docs.join(involved, "doc_id").distinct(), "compared-texts")
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return written(joined.mapInPandas(align, "a long, b long").distinct(), "near-pairs")


def linked(signed: DataFrame, docs: DataFrame) -> DataFrame:
    """(id, component) of all texts with near copies.  signed: (doc_id, windows, bits, sketches), docs: (doc_id, text)."""
    members = signed.select("doc_id", F.explode("sketches").alias("sketch")).distinct()
    sizes = members.groupBy("sketch").agg(F.count("*").alias("size")).where("size > 1")
    shared = written(members.join(sizes, "sketch"), "shared-sketches")
    central = shared.join(shared.groupBy("doc_id").agg(F.sum("size").alias("shares")), "doc_id")
    pivots = central.groupBy("sketch").agg(F.max(F.struct("shares", "doc_id"))["doc_id"].alias("pivot"))
    groups = written(shared.join(pivots, "sketch"), "sketch-groups")

    pairs = groups.where("doc_id <> pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct()
    pairs = pairs.join(signed.select(*columns_as("a")), "a").join(signed.select(*columns_as("b")), "b").where(may_match("a", "b"))
    links = aligned_pairs(written(pairs.select("a", "b").distinct(), "pivot-pairs"), docs)
    components = components_of(links)

    larger = written(groups.where("size > 2 and doc_id <> pivot").join(signed, "doc_id"), "larger-groups")
    for share in SHARES:
        named = lambda name: components.select(F.col("id").alias(name), F.col("component").alias(f"{name}_component"))
        placed = larger.join(named("doc_id"), "doc_id", "left").join(named("pivot"), "pivot", "left")
        placed = written(placed.withColumns({"component": F.coalesce("doc_id_component", "doc_id"), "main": F.coalesce("pivot_component", "pivot")}), "placed-groups")
        side = lambda rows, name: rows.select(
            "sketch", "main", F.col("component").alias(f"component_{name}"), F.col("sketches").alias(f"sketches_{name}"), *columns_as(name)
        )
        here = F.array_min(F.array_intersect("sketches_a", "sketches_b")) == F.col("sketch")
        apart = side(placed.where("component <> main"), "a")
        others = side(placed.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0), "b").drop("main")
        across = apart.join(others, "sketch").where("component_a <> component_b").where(may_match("a", "b")).where(here)
        if share == 1:  # each pair of texts that are both apart once
            across = across.where("component_b = main or a < b")
        across = written(across.select("a", "b").distinct(), "pairs-across")
        if not across.isEmpty():
            links = links.union(aligned_pairs(across, docs))
            components = components_of(links)
    return components


def components_of(links: DataFrame) -> DataFrame:
    ends = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    return connected_components(ends, links.toDF("src", "dst"))


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id) of all rows; near copies, also through others, share a class, named by its smallest id.

    docs: (doc_id, text); other columns are ignored.  Equal texts are copies,
    null counts as empty.  Texts without words are copies only if equal.
    Rows with equal ids are one document.  A null id has a class of its own
    kind: its class is that of its equal texts, or null.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digests = written(docs.select("doc_id", F.md5(F.col("text").cast("binary")).alias("digest")), "text-digests")
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
    copies = written(join_frequent(digests, first, "digest").select("doc_id", "first"), "text-copies")

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, texts in runs(batch["text"]):
                items = [labelled(windows(w, WORDS)) for w in word_hashes(texts)]
                some = [len(x) > 0 for x in items]
                items = [x for x in items if len(x)]
                if not items:
                    continue
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[start : start + len(texts)].to_numpy()[some], "windows": [len(x) for x in items],
                    "bits": [flipped(x) for x in items], "sketches": [sketches(x).view(np.int64) for x in items],
                })

    originals = copies.where("doc_id = first").select("doc_id").distinct()
    signed = docs.where("doc_id is not null").mapInPandas(sign, "doc_id long, windows int, bits array<long>, sketches array<long>")
    classes = linked(written(signed.join(originals, "doc_id").distinct(), "signed-texts"), docs)
    # ids shared by different texts tie these together
    return copies.join(classes.withColumnRenamed("id", "first"), "first", "left").select("doc_id", F.coalesce("component", "first").alias("class_id"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One row for each class, that of the document with the smallest id.

    Of several rows with this id, the one with the greatest text stays.  Of
    rows without an id, one for each text stays, and none if a document with
    an id has the same text.
    """
    classes = near_copy_classes(docs)
    spare = written(classes.where("doc_id <> class_id").select(F.col("doc_id").alias("_spare")).distinct(), "spare-copies")
    named, unnamed = docs.where("doc_id is not null"), docs.where("doc_id is null")
    kept = named.join(spare, F.col("doc_id") == F.col("_spare"), "left_anti")

    def one_for_each(rows: DataFrame, key: Column) -> DataFrame:
        row = F.max_by(F.struct(*docs.columns), F.coalesce("text", F.lit("")))
        return rows.groupBy(key.alias("_key")).agg(row.alias("_row")).select("_row.*")

    # few tables have such rows; the texts of all others are not shuffled for them
    repeated = written(named.groupBy(F.col("doc_id").alias("_repeated")).count().where("count > 1").select("_repeated"), "repeated-ids")
    if not repeated.isEmpty():
        same = F.col("doc_id") == F.col("_repeated")
        kept = kept.join(repeated, same, "left_anti").union(one_for_each(kept.join(repeated, same, "left_semi"), F.col("doc_id")))
    if not unnamed.isEmpty():
        digest = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
        with_id = named.select(digest.alias("_digest")).distinct()
        kept = kept.union(one_for_each(unnamed, digest).join(with_id, digest == F.col("_digest"), "left_anti"))
    return kept


def classed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_copy_classes(read_table(spark, tables_dir, "documents"))
