"""Nearest neighbours by cosine: a join of blocks with 8-bit products and exact scores for what survives.

Unit vectors are rounded to 8-bit codes.  The product of two code blocks gives
every similarity of a tile with a known error bound; a pair is scored again
from the original vectors, in double precision, only if its upper bound
reaches the lower bound of the query's k-th best.  Heaps keep the k best per
query.  The bounds are exact, so no neighbour is lost.

Queries and candidates are dealt into blocks of about ``block`` rows; a task
holds one block of queries and reads one block of candidates past it.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.tables import read_table


@dataclass
class Codes:
    """Vectors, their 8-bit codes (held as floats, in which the products are exact) and the length of the rounding error."""

    ids: np.ndarray
    vectors: np.ndarray

    def __post_init__(self):
        largest = np.abs(self.vectors).max(axis=1, keepdims=True)
        scaled = self.vectors / largest  # no square under- or overflows
        self.norms = np.sqrt((scaled * scaled).sum(axis=1))
        self.vectors = scaled
        unit = scaled / self.norms[:, None]
        self.scale = np.abs(unit).max(axis=1) / 127
        codes = np.rint(unit / self.scale[:, None])
        self.error = np.sqrt(((unit - codes * self.scale[:, None]) ** 2).sum(axis=1))
        self.codes = codes.astype(np.float32 if codes.shape[1] <= 1040 else np.float64)  # 1040 * 127 ** 2 < 2 ** 24


@dataclass
class Best:
    """The k best candidates of each query in a block: heaps of (score, -id), the worst first."""

    queries: Codes
    k: int
    heaps: list[list[tuple[float, int]]] = field(default_factory=list)

    def __post_init__(self):
        self.heaps = [[] for _ in self.queries.ids]

    def add(self, other: Codes) -> None:
        q = self.queries
        near = (q.codes @ other.codes.T).astype(np.float64) * q.scale[:, None] * other.scale
        bound = q.error[:, None] + other.error * (1 + q.error[:, None]) + 1e-9
        near[q.ids[:, None] == other.ids] = -np.inf
        low = np.array([h[0][0] if len(h) == self.k else -np.inf for h in self.heaps]) - 1e-9
        if near.shape[1] >= self.k:
            low = np.maximum(low, np.partition(near - bound, -self.k, axis=1)[:, -self.k])
        rows, columns = np.nonzero((near + bound >= low[:, None]) & (near > -np.inf))
        for at in range(0, len(rows), 100_000):
            r, c = rows[at : at + 100_000], columns[at : at + 100_000]
            exact = (q.vectors[r] * other.vectors[c]).sum(axis=1) / (q.norms[r] * other.norms[c])
            for i, score, own in zip(r.tolist(), exact.tolist(), other.ids[c].tolist()):
                push = heapq.heappush if len(self.heaps[i]) < self.k else heapq.heappushpop
                push(self.heaps[i], (score, -own))

    def frame(self) -> pd.DataFrame:
        found = [(q, -own, score) for q, heap in zip(self.queries.ids.tolist(), self.heaps) for score, own in heap]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, block: int = 4096) -> DataFrame:
    """The ``k`` nearest other vectors of every query row, by cosine, ties to the smaller id.

    vectors: (vec_id, embedding); other columns are ignored.  Rows with a null
    id, and vectors that are null, empty, zero or hold a null or non-finite
    number, take no part.  Of rows with the same id, the one with the smallest
    vector counts.  Vectors of different lengths are never neighbours.
    Returns query_id, rank (from 1), vec_id, score; a query without
    candidates has no row.
    """
    usable = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")
    rows = (
        vectors.where(usable & F.col("vec_id").isNotNull()).withColumn("is_query", is_query)
        .groupBy("vec_id").agg(F.min_by("is_query", "embedding").alias("is_query"), F.min("embedding").alias("embedding"))
        .withColumn("size", F.size("embedding"))
    )
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    parts, query_parts = max(1, math.ceil(n / block)), max(1, math.ceil(n_queries / block))
    dealt = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries = rows.where("is_query").select("size", every(parts).alias("part"), dealt(query_parts).alias("query_part"), F.lit(0).alias("side"), "vec_id", "embedding")
    others = rows.select("size", dealt(parts).alias("part"), every(query_parts).alias("query_part"), F.lit(1).alias("side"), "vec_id", "embedding")
    tile = ["size", "part", "query_part"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come tile by tile, the queries of a tile first."""
        now, held, best = None, [], None
        for batch in batches:
            for key, rows in batch.groupby([*tile, "side"]):
                if key[:3] != now:
                    if best:
                        yield best.frame()
                    now, held, best = key[:3], [], None
                codes = rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_list()).astype(np.float64)
                if key[3] == 0:
                    held.append(codes)
                elif held:
                    best = best or Best(Codes(*map(np.concatenate, zip(*held))), k)
                    for at in range(0, len(rows), 2048):
                        best.add(Codes(codes[0][at : at + 2048], codes[1][at : at + 2048]))
        if best:
            yield best.frame()

    found = (
        queries.unionByName(others).repartition(*tile).sortWithinPartitions(*tile, "side")
        .mapInPandas(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
