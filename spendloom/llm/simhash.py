"""Near copies by SimHash: every pair of fingerprints is compared, tile by tile, unless bit counts rule it out.

A text's fingerprint has 64 bits, each the majority among the hashes of its
word shingles.  Texts link when few bits differ.  Two fingerprints differ in at
least as many bits as their numbers of ones differ, for the whole and for each
quarter, so most tiles of fingerprints never meet.  The others are compared by
exclusive-or and bit counts, which loses no link.

Equal fingerprints are compared once.  A task passes on enough links to
connect what it found connected, not every pair, so a large group of near
copies stays linear in rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm.written import join_frequent, written
from spendloom.operators.components import connected_components
from spendloom.tables import read_table

BLOCK = 65_536  # fingerprints that a task holds
TILE = 256


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of all runs of ``shingle`` words; 0 without words.

    Words are separated by ASCII white space, and A-Z count as a-z.  A text of
    fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()  # bytes know ASCII letters and white space only
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    hashes = np.fromiter((digest(joined[a : b - 1], 42) for a, b in zip(starts, starts[min(shingle, len(words)) :])), ">u8")
    ones = sum(np.unpackbits(hashes[at : at + 100_000].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64) for at in range(0, len(hashes), 100_000))
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes())


class Tiles:
    """Fingerprints in tiles of neighbours, with the range of ones in each quarter per tile."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        ones = np.bitwise_count(prints.view(np.uint16)).reshape(-1, 4).astype(np.int16)
        starts = np.arange(0, len(prints), TILE)
        self.low, self.high = np.minimum.reduceat(ones, starts), np.maximum.reduceat(ones, starts)

    def links(self, other: Tiles, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of all pairs (here, in ``other``) with at most ``radius`` differing bits."""
        for j in range(len(other.low)):
            apart = np.maximum(np.maximum(other.low[j] - self.high, self.low - other.high[j]), 0).sum(axis=1)
            theirs = other.prints[j * TILE : (j + 1) * TILE]
            for i in np.flatnonzero(apart <= radius).tolist():
                differing = np.bitwise_count(self.prints[i * TILE : (i + 1) * TILE, None] ^ theirs)
                a, b = np.nonzero(differing <= radius)
                if len(a):
                    yield a + i * TILE, b + j * TILE


class Held:
    """The fingerprints that a task holds, and which of them are connected so far."""

    def __init__(self, prints: np.ndarray):
        self.tiles = Tiles(prints)
        self.label = np.arange(len(prints))

    def connect(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            low, high = np.minimum(self.label[a], self.label[b]), np.maximum(self.label[a], self.label[b])
            if (low == high).all():
                return
            np.minimum.at(self.label, high, low)
            while (self.label != self.label[self.label]).any():
                self.label = self.label[self.label]

    def meet(self, prints: np.ndarray, radius: int) -> pd.DataFrame:
        """Compare ``prints`` with those held: one link for each that has any; the rest connects what is held."""
        first = np.full(len(prints), -1)
        for here, there in self.tiles.links(Tiles(prints), radius):
            new = first[there] < 0
            first[there[new]] = here[new]
            self.connect(first[there], here)
        found = np.flatnonzero(first >= 0)
        return links(prints[found], self.tiles.prints[first[found]])

    def connected(self) -> pd.DataFrame:
        return links(self.tiles.prints, self.tiles.prints[self.label])


def links(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"src": a[a != b].view(np.int64), "dst": b[a != b].view(np.int64)})


def near_prints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (src, dst) that connect all fingerprints with at most ``radius`` differing bits.

    prints: distinct (fingerprint).  They are dealt out by their number of
    ones, in blocks of bounded size; each block meets the fingerprints with as
    many ones or up to ``radius`` more.
    """
    prints = prints.select("fingerprint", F.bit_count("fingerprint").alias("ones"))
    sizes = dict(prints.groupBy("ones").count().collect())  # at most 65 rows
    blocks = [-(-sizes.get(ones, 0) // BLOCK) for ones in range(65)]
    blocks_of = lambda ones: F.get(F.lit(blocks), ones)
    quarters = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(0xFFFF)).alias(f"quarter{i}") for i in range(4)]
    rows = prints.select("*", *quarters, F.pmod(F.xxhash64("fingerprint"), blocks_of(F.col("ones"))).cast("int").alias("own"))
    visits = (
        rows.select("*", F.explode(F.sequence(F.greatest(F.col("ones") - radius, F.lit(0)), "ones")).alias("group"))
        .where(blocks_of(F.col("group")) > 0)
        .select("*", F.explode(F.sequence(F.lit(0), blocks_of(F.col("group")) - 1)).alias("block"))
        .where("group < ones or block <= own")
    )
    tile, order = ["group", "block"], ["side", *(f"quarter{i}" for i in range(4))]
    columns = [*tile, *order, "fingerprint"]
    held = rows.withColumns({"group": F.col("ones"), "block": F.col("own"), "side": F.lit(0)}).select(columns)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come block by block, those to hold first."""
        now, parts, block = None, [], None
        for batch in batches:
            for key, rows in batch.groupby([*tile, "side"]):
                if key[:2] != now:
                    if block:
                        yield block.connected()
                    now, parts, block = key[:2], [], None
                own = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
                if key[2] == 0:
                    parts.append(own)
                else:
                    block = block or Held(np.concatenate(parts))
                    yield block.meet(own, radius)
        if block:
            yield block.connected()

    return (
        held.unionByName(visits.withColumn("side", F.lit(1)).select(columns))
        .repartition(max(1, 4 * sum(blocks)), *tile).sortWithinPartitions(*tile, *order)
        .mapInPandas(search, "src long, dst long")
    )


def near_copies(docs: DataFrame, radius: int = 4, shingle: int = 4) -> DataFrame:
    """Every document's fingerprint and component: the smallest id that it reaches over links.

    docs: (doc_id, text); other columns are ignored.  Returns one row per row
    of docs: doc_id, fingerprint (16 hex digits), component_id.  Null, empty
    and blank texts have fingerprint zero and link like any other.  Rows
    without an id link too, but never name a component: component_id is null
    only where none of the rows reached has an id.
    """
    hashed = F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, shingle)).astype(np.uint64).astype(np.int64), "long")
    rows = written(docs.select("doc_id", hashed("text").alias("fingerprint")), "fingerprints")
    prints = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")), "prints")
    found = written(near_prints(prints, radius), "links")
    nodes = found.select(F.explode(F.array("src", "dst")).alias("id"))
    reached = connected_components(nodes, found).withColumnRenamed("id", "fingerprint")
    classes = prints.join(reached, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    return join_frequent(rows, classes.join(smallest, "component").select("fingerprint", "rows", "component_id"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and component of every document, with links at four or fewer differing bits."""
    return near_copies(read_table(spark, tables_dir, "documents"))
