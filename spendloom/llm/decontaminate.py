"""Benchmark passages in training texts, found with spaced-seed hashing.

Fixed masks select a few words of every window; the others may differ.  The
hashes of the benchmark's windows are joined with those of the texts, and each
hit is verified by comparing the passage with the text word by word around it,
where substituted words are tolerated.

Everything on the rows is SQL functions.  Words are runs of letters and
digits, in lower case.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm.written import written
from spendloom.tables import read_table

# Positions compared (1) and ignored (0) in a window of words; all masks have the same length.
MASKS = ("11101001", "11010011", "10110101")
LEAST_SIMILARITY = 0.8
# Passages are judged by their best stretch of this many words, or whole if shorter.
STRETCH = 13
BROADCAST_SEEDS = 2_000_000
LEAST_EVIDENCE = 5  # words; a shorter item does not make a text contaminated


def whole_masks(length: int) -> tuple[str, ...]:
    """Masks for items of ``length`` words: each ignores as many words as may differ, in every combination."""
    differ = math.floor((1 - LEAST_SIMILARITY) * length + 1e-9)
    return tuple("".join("0" if i in ignored else "1" for i in range(length)) for ignored in combinations(range(length), differ))


def words(text: Column) -> Column:
    """The words of a text; the first or last one is empty if the text begins or ends otherwise."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def seeds(texts: DataFrame, *keep: str, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """(at, hash) for every mask and window of the array column ``words``, with the columns ``keep``.

    The windows are built from exploded positions rather than by a function
    over the array: Spark compiles this into one loop, which copies no array.
    """
    at = texts.select(*{*keep, "words"}, F.posexplode("words").alias("at", "_"))
    picked = [[F.get("words", F.col("at") + i) for i, bit in enumerate(mask) if bit == "1"] for mask in masks]
    hashes = F.array(*[F.xxhash64(F.lit(mask), *own) for mask, own in zip(masks, picked)])
    return at.where(F.col("at") <= F.size("words") - len(masks[0])).select(*keep, "at", F.explode(hashes).alias("hash"))


def best_stretch(same: Column, length: Column) -> Column:
    """Most equal words in any ``length`` neighbouring positions of an array of 0 and 1."""
    def step(state: Column, at: Column) -> Column:
        now = state["now"] + F.get(same, at) - F.when(at >= length, F.get(same, at - length)).otherwise(0)
        return F.struct(now.alias("now"), F.greatest(state["most"], now).alias("most"))

    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))
    return F.aggregate(F.sequence(F.lit(0), F.size(same) - 1), start, step, lambda s: s["most"])


def overlaps(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """Benchmark items that ``docs`` contain: doc_id, item_id, word_at (of the item's start in the text), matched, compared.

    docs: (doc_id, text), benchmark: (item_id, text); other columns are
    ignored.  An item counts when, laid over the text at a hit, at least 80 %
    of the words agree in some 13 neighbouring ones (in all, if it has fewer).
    Items shorter than a stretch have masks of their own length, so that none is missed.
    Items without words, null and empty texts match nothing.
    Rows with equal ids are reported once per item and place.
    """
    items = written(benchmark.select("item_id", F.filter(words(F.col("text")), lambda w: w != "").alias("item")).distinct(), "benchmark-items")
    named = items.select("item_id", F.col("item").alias("words"), F.size("item").alias("length"))
    texts = docs.select("doc_id", words(F.col("text")).alias("words"))
    short = [r.length for r in named.where(F.col("length").between(1, STRETCH - 1)).select("length").distinct().collect()]  # fewer than STRETCH
    sorts = [(F.col("length") >= STRETCH, masks), *[(F.col("length") == n, whole_masks(n)) for n in sorted(short)]]

    # The texts pass by a broadcast part of the seeds at a time (one for usual benchmarks), and only
    # the words at a hit go on: no text is shuffled, and no array is copied for a window without a hit.
    found = []
    for chosen, own_masks in sorts:
        planted = seeds(named.where(chosen), "item_id", "length", masks=own_masks).withColumnRenamed("at", "item_at")
        planted = written(planted, "benchmark-seeds")
        parts = math.ceil(planted.count() / BROADCAST_SEEDS)
        for part in range(parts):
            own = F.broadcast(planted.where(F.pmod("hash", F.lit(parts)) == part))
            begin = F.col("at") - F.col("item_at")
            piece = F.slice("words", F.greatest(begin, F.lit(0)) + 1, F.col("length"))
            blank = F.when(F.get("words", F.lit(0)) == "", 1).otherwise(0)  # before a text that begins with other characters
            hits = seeds(texts, "doc_id", "words", masks=own_masks).join(own, "hash")
            found.append(hits.select("doc_id", "item_id", begin.alias("word_at"), piece.alias("piece"), blank.alias("blank")))
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, word_at int, matched int, compared int")
    hits = reduce(DataFrame.union, found).distinct().join(items, "item_id")
    same = F.transform("item", lambda w, i: F.when(w == F.get("piece", i + F.least("word_at", F.lit(0))), 1).otherwise(0))
    return (
        hits.withColumn("same", same).withColumn("compared", F.least(F.size("same"), F.lit(STRETCH)))
        .withColumn("matched", best_stretch(F.col("same"), F.col("compared")))
        .where(F.col("matched") >= LEAST_SIMILARITY * F.col("compared"))
        .select("doc_id", "item_id", (F.col("word_at") - F.col("blank")).alias("word_at"), "matched", "compared").distinct()
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; other rows with the same id, or also without one, stay.

    Items of fewer than LEAST_EVIDENCE words are no reason to remove a text.
    """
    benchmark = benchmark.where(F.size(F.filter(words(F.col("text")), lambda w: w != "")) >= LEAST_EVIDENCE)
    row = F.xxhash64("doc_id", "text")
    found = overlaps(docs.select(row.alias("doc_id"), "text"), benchmark)
    found = written(found.select(F.col("doc_id").alias("_found")).distinct(), "contaminated")
    return docs.join(found, row == F.col("_found"), "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
