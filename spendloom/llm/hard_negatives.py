"""Hard negatives: for an anchor and one that belongs to it, the closest rows that don't.

Scores are inner products of integer codes.  Vectors are cut into segments, and
each segment keeps its mean and deviation.  The product of two segments lies
within the product of the deviations around the product of the means, so sums
over segments bound a score from both sides.  Rows that no anchor of a block can
need drop out with few segments, more with many, and only the rest is scored.

A task holds a block of anchors and reads a part of the rows past it.  The same
search finds the positives first (same label, any score), then the negatives
(other labels, scores in a window below the positive's).
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.llm.written import written

SEGMENTS = (4, 16)
SCALE = 256


class Codes:
    """Integer codes of vectors, with the means and deviations of their segments, from few to many."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.codes = np.floor(SCALE * np.stack(rows["embedding"].to_list()).astype(np.float64))
        self.norms = np.sqrt((self.codes**2).sum(axis=1))
        self.summaries = []
        size = self.codes.shape[1]
        for n in SEGMENTS:
            starts = np.unique(np.linspace(0, size, min(n, size), endpoint=False).astype(int))
            lengths = np.diff(np.append(starts, size))
            means = np.add.reduceat(self.codes, starts, axis=1) / lengths
            apart = (self.codes - np.repeat(means, lengths, axis=1)) ** 2
            # both times the root of the length, so that products of segments are plain products
            self.summaries.append((means * np.sqrt(lengths), np.sqrt(np.add.reduceat(apart, starts, axis=1))))


class Block:
    """Anchors with a window of scores each, and heaps of (score, -id) with the ``k`` best rows inside it."""

    def __init__(self, rows: pd.DataFrame, k: int, same_label: bool):
        self.rows, self.k, self.same_label = rows, k, same_label
        self.anchors = Codes(rows)
        self.low, self.high = rows["low"].to_numpy() / 100, rows["high"].to_numpy() / 100
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in range(len(rows))]

    def add(self, rows: pd.DataFrame) -> None:
        q, other = self.anchors, Codes(rows.sort_values("vec_id"))
        allowed = (q.labels[:, None] == other.labels) == self.same_label
        allowed &= q.ids[:, None] != other.ids
        least = np.maximum(self.low, [h[0][0] if len(h) == self.k else -np.inf for h in self.heaps])
        left = np.arange(len(other.ids))
        slack = 1e-3 + 1e-12 * q.norms.max() * other.norms.max()
        for (means, deviations), (other_means, other_deviations) in zip(q.summaries, other.summaries):
            middle, reach = means @ other_means[left].T, deviations @ other_deviations[left].T + slack
            needed = allowed[:, left] & (middle + reach >= least[:, None]) & (middle - reach <= self.high[:, None])
            left = left[needed.any(axis=0)]
        scores = q.codes @ other.codes[left].T
        inside = allowed[:, left] & (100 * scores >= 100 * self.low[:, None] - 1e-3) & (100 * scores <= 100 * self.high[:, None] + 1e-3)
        scores = np.where(inside, scores, -np.inf)
        if len(left) > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        tied = scores == least[:, None]  # of equal scores, the first k have the smallest ids
        for i, j in zip(*np.nonzero(np.isfinite(scores) & ((scores > least[:, None]) | tied & (np.cumsum(tied, axis=1) <= self.k)))):
            push = heapq.heappush if len(self.heaps[i]) < self.k else heapq.heappushpop
            push(self.heaps[i], (scores[i, j], -int(other.ids[left[j]])))

    def frame(self) -> pd.DataFrame:
        found = [(i, -own, score) for i, heap in enumerate(self.heaps) for score, own in heap]
        at, ids, scores = zip(*found) if found else ([], [], [])
        own = self.rows.iloc[list(at)]
        return pd.DataFrame({"anchor_id": own["vec_id"].to_numpy(), "positive_id": own["positive_id"].to_numpy(), "vec_id": ids, "score": np.clip(scores, -(2.0**62), 2.0**62)})


def closest(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool, block: int = 16_384) -> DataFrame:
    """The ``k`` rows with the highest scores inside each anchor's window, ties to the smaller id.

    anchors: (vec_id, label, embedding, positive_id, low, high) with the window
    in hundredths; rows: (vec_id, label, embedding).  Returns anchor_id,
    positive_id, vec_id, score, rank.
    """
    parts, blocks = (max(1, math.ceil(df.count() / block)) for df in (rows, anchors))
    dealt = lambda count, *key: F.pmod(F.xxhash64(*key), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    tile = ["size", "part", "block"]
    columns = [*tile, "side", "vec_id", "label", "embedding", "positive_id", "low", "high"]
    held = anchors.withColumns({"size": F.size("embedding"), "block": dealt(blocks, "vec_id", "positive_id"), "side": F.lit(0)}).withColumn("part", every(parts))
    read = rows.withColumns({
        "size": F.size("embedding"), "part": dealt(parts, "vec_id"), "side": F.lit(1),
        "positive_id": F.lit(0).cast("long"), "low": F.lit(0.0), "high": F.lit(0.0),
    }).withColumn("block", every(blocks))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come tile by tile, the anchors of a tile first."""
        now, anchors, found = None, [], None
        for batch in batches:
            for key, part in batch.groupby([*tile, "side"]):
                if key[:3] != now:
                    if found:
                        yield found.frame()
                    now, anchors, found = key[:3], [], None
                if key[3] == 0:
                    anchors.append(part)
                elif anchors:
                    found = found or Block(pd.concat(anchors), k, same_label)
                    for at in range(0, len(part), 1024):
                        found.add(part.iloc[at : at + 1024])
        if found:
            yield found.frame()

    found = (
        held.select(columns).unionByName(read.select(columns))
        .repartition(4 * parts * blocks, *tile).sortWithinPartitions(*tile, "side")
        .mapInPandas(search, "anchor_id long, positive_id long, vec_id long, score double")
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumns({"score": F.col("score").cast("long"), "rank": F.row_number().over(order)}).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """Up to ``negatives`` hard negatives for each anchor and each of its closest rows of the same label.

    vectors: (vec_id, label, embedding); other columns are ignored.  A score is
    the inner product of codes ``floor(256 * x)``, exact up to 2 ** 53.  A
    negative has another label and a score within ``percent`` of the positive's.
    Rows with a null id or label, or a vector that is null, empty or holds a null
    or non-finite number, take no part.  Of rows with the same id, the one with
    the smallest vector counts.  Vectors of different lengths never meet.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & (F.size("embedding") > 0) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    rows = vectors.where(usable).groupBy("vec_id").agg(F.min(F.struct("embedding", "label")).alias("row"))
    rows = written(rows.select("vec_id", F.col("row.label").cast("long").alias("label"), "row.embedding"), "vectors")
    anchors = rows.where(is_anchor)

    window = {"positive_id": F.lit(0).cast("long"), "low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    found = closest(anchors.withColumns(window), rows, positives, same_label=True)
    pairs = written(found.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low, high = ((F.col("positive_score") * p).cast("double") for p in percent)
    asked = pairs.where("positive_score >= 0").withColumns({"low": low, "high": high})  # below 0, the window is empty
    asked = asked.drop("positive_score").withColumnRenamed("anchor_id", "vec_id").join(anchors, "vec_id")
    hard = closest(asked, rows, negatives, same_label=False)
    return hard.join(pairs, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
