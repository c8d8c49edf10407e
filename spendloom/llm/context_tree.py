"""Language-model scores by context-tree weighting over bytes.

A byte is eight binary decisions, each with a context tree over the preceding
bytes.  A tree node predicts with the Krichevsky-Trofimov estimate of its own
counts, and is mixed with its subtree by the weight that the training text
gives to either (half prior weight each).  The trained trees are frozen, so a
text's score does not depend on the other texts scored.

A context becomes a tree node when it occurs ``least`` times, so the model grows
with the training text.  Rarer contexts share one remainder node per parent,
which tells what to expect after contexts never seen; no count is left out.

The trees are a written table, divided by the last BRANCH bytes of the context:
each branch is weighted and evaluated by itself, and only the levels above the
branches, whose size does not depend on the corpus, are sent to all tasks.
Each distinct (context, byte) of the texts is evaluated once, and joined with
the blocks of documents that hold it.

The modelled text is the sequence of words: A-Z in lower case, white space
runs as one space, then an end mark.  A null text counts as an empty one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm.written import written
from spendloom.tables import read_table

END = b"\xff"  # no UTF-8 text holds this byte
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
BLOCK_BYTES = 16 << 20
SLICE_BYTES = 2 << 20
BRANCH = 3
RUN_GRAMS = 500_000  # branches are worked on together up to about this size


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(LOWER).split()


def grams(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every text and its end mark: the ``depth`` bytes before it and the byte, as one number.

    Texts start after ``depth`` end marks.  Also returns where each text's numbers begin.
    """
    pad = END * depth
    data = np.frombuffer(pad + pad.join(t + END for t in texts), np.uint8)
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    starts = np.cumsum(lengths) - lengths
    code = np.zeros(len(data) - depth, np.int64)
    for back in range(depth, -1, -1):
        code <<= 8
        code |= data[depth - back : len(data) - back]
    real = np.ones(len(code), bool)
    for k in range(depth):  # the marks between two texts are context only
        real[(starts + lengths + depth * np.arange(len(texts)))[:-1] + k] = False
    return code[real], starts


def slices(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Runs of whole texts of about SLICE_BYTES; a longer text is a run of its own."""
    run, size = [], 0
    for t in texts:
        if run and size + len(t) > SLICE_BYTES:
            yield run
            run, size = [], 0
        run.append(t)
        size += len(t) + 1
    if run:
        yield run


def kt_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of so many zeros and ones."""

    def log_gamma(x: np.ndarray) -> np.ndarray:
        shift = np.zeros_like(x)
        for _ in range(8):  # the series below is exact to double precision from 8 on
            shift -= np.log(x)
            x = x + 1
        series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
        return shift + (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + series

    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``keys`` in a sorted table, and which of them are there."""
    at = np.searchsorted(table, keys)
    at[at == len(table)] = 0
    return at, (table[at] == keys if len(table) else np.zeros(len(keys), bool))


def binary_counts(context: np.ndarray, byte: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted nodes (context, leading bits after a 1) with their counts of zeros and ones."""
    keys, zeros, ones = [], [], []
    for bit in range(8):
        node, where = np.unique(context << 8 | 1 << bit | byte >> (8 - bit), return_inverse=True)
        is_one = byte >> (7 - bit) & 1
        keys.append(node)
        ones.append(np.bincount(where, weights=n * is_one, minlength=len(node)))
        zeros.append(np.bincount(where, weights=n * (1 - is_one), minlength=len(node)))
    order = np.argsort(key := np.concatenate(keys))
    return key[order], np.concatenate(zeros)[order], np.concatenate(ones)[order]


def suffix_counts(first: int, depth: int, gram: np.ndarray, n: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of (context, byte) for contexts cut to every level from ``first`` to ``depth``, where they occur ``least`` times."""
    levels, grams_, counts = [], [], []
    for d in range(depth, first - 1, -1):
        gram, where = np.unique(gram & (1 << 8 * (d + 1)) - 1, return_inverse=True)
        n = np.bincount(where, weights=n, minlength=len(gram))
        context = gram >> 8  # sorted
        begins = np.flatnonzero(np.diff(context, prepend=-1))
        often = np.repeat(np.add.reduceat(n, begins) >= least, np.diff(np.append(begins, len(gram)))) if len(gram) else np.zeros(0, bool)
        levels.append(np.full(often.sum(), d))
        grams_.append(gram[often])
        counts.append(n[often])
    return np.concatenate(levels), np.concatenate(grams_), np.concatenate(counts)


@dataclass
class ContextTree:
    """Frozen predictions: per depth the known contexts, and per node the chance of a one if no deeper node is known."""

    depth: int
    contexts: list[np.ndarray]
    nodes: list[np.ndarray]
    chance: list[np.ndarray]

    left: np.ndarray  # per node of the deepest level: the weight left for nodes below it,
    so_far: np.ndarray  # and what it and the nodes above it add to the chance
    up: tuple[np.ndarray, ...]  # what the first level adds to its parents: their nodes, zeros, ones, log probability

    @classmethod
    def build(
        cls, depth: int, level: np.ndarray, gram: np.ndarray, n: np.ndarray,
        above: "ContextTree | None" = None, first: int = 0, below: tuple[np.ndarray, ...] | None = None,
    ) -> "ContextTree":
        """From counts of (context of ``level`` bytes, next byte) for every level from ``first`` to ``depth``.

        above: the tree of the levels before ``first``; below: the sum of ``up`` of all trees after ``depth``.
        """
        contexts, tables = [], []
        for d in range(first, depth + 1):
            own = level == d
            contexts.append(np.unique(gram[own] >> 8))
            tables.append(binary_counts(gram[own] >> 8, gram[own] & 255, n[own].astype(float)))
        rest, weight, parent = [], [], []
        for d in range(depth, first - 1, -1):
            key, zeros, ones = tables[d - first]
            log = kt_log(zeros, ones)
            if below is None:
                rest.append((zeros, ones))
                weight.append(np.ones(len(key)))
            else:
                at = np.searchsorted(key, below[0])
                child_zeros, child_ones, child_log = (np.bincount(at, weights=x, minlength=len(key)) for x in below[1:])
                rest.append((zeros - child_zeros, ones - child_ones))
                split = child_log + np.where(rest[-1][0] + rest[-1][1] > 0, kt_log(*rest[-1]), 0.0)
                mixed = np.logaddexp(log, split) - math.log(2)
                weight.append(np.exp(log - math.log(2) - mixed))
                log = mixed
            parent.append((key >> 8 & (1 << 8 * max(d - 1, 0)) - 1) << 8 | key & 255)
            below = parent[-1], zeros, ones, log
        nodes, chance = ([], []) if above is None else (list(above.nodes), list(above.chance))
        left, so_far = (None, None) if above is None else (above.left, above.so_far)
        for (key, zeros, ones), (rest_zeros, rest_ones), own_weight, up in zip(tables, rest[::-1], weight[::-1], parent[::-1]):
            if left is None:
                left, so_far = np.ones(len(key)), np.zeros(len(key))
            else:
                at = np.searchsorted(nodes[-1], up)
                left, so_far = left[at], so_far[at]
            so_far = so_far + left * own_weight * (ones + 0.5) / (zeros + ones + 1)
            left = left * (1 - own_weight)
            nodes.append(key)
            chance.append((so_far + left * (rest_ones + 0.5) / (rest_zeros + rest_ones + 1)).astype(np.float32))
        return cls(depth, [*(above.contexts if above else []), *contexts], nodes, chance, left, so_far, below)

    def known(self, gram: np.ndarray) -> np.ndarray:
        """Cut each context to its longest known suffix; the suffix length goes into the top bits."""
        out = gram & 255
        todo = np.arange(len(gram))
        for d in range(self.depth, 0, -1):
            context = gram[todo] >> 8 & (1 << 8 * d) - 1
            hit = find(self.contexts[d], context)[1]
            out[todo[hit]] = d << 56 | context[hit] << 8 | gram[todo[hit]] & 255
            todo = todo[~hit]
        return out

    def log10(self, known: np.ndarray) -> np.ndarray:
        """Log10 probability of each byte after its (cut) context."""
        level, context, byte = known >> 56, known >> 8 & (1 << 48) - 1, known & 255
        total = np.zeros(len(known))
        for bit in range(8):
            lead, is_one = 1 << bit | byte >> (8 - bit), byte >> (7 - bit) & 1
            one = np.full(len(known), 0.5)
            todo = np.arange(len(known))
            for d in range(self.depth, -1, -1):
                due = level[todo] >= d
                at, hit = find(self.nodes[d], (context[todo] & (1 << 8 * d) - 1) << 8 | lead[todo])
                hit &= due
                one[todo[hit]] = self.chance[d][at[hit]]
                todo = todo[~hit]
            total += np.log10(np.where(is_one == 1, one, 1 - one))
        return total


def gram_scores(grams_of_blocks: DataFrame, depth: int, least: int) -> DataFrame:
    """(gram, score): log10 probability of every distinct gram.  grams_of_blocks: (gram, n), n counts training text only.

    Without training text, every bit has chance 0.5.
    """
    first = min(BRANCH, depth)
    branch = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * first) - 1))
    counted = grams_of_blocks.groupBy("gram").agg(F.sum("n").alias("n")).withColumn("branch", branch)

    def grow(gram: np.ndarray, n: np.ndarray, above: ContextTree | None = None) -> ContextTree:
        return ContextTree.build(depth, *suffix_counts(first, depth, gram[n > 0], n[n > 0], least), above, first)

    def summed(gram: np.ndarray, n: np.ndarray) -> pd.DataFrame:
        up = grow(gram, n).up if (n > 0).any() else (np.zeros(0, np.int64), *[np.zeros(0)] * 3)
        nodes, where = np.unique(up[0], return_inverse=True)
        sums = [np.bincount(where, weights=x, minlength=len(nodes)) for x in up[1:]]
        short, where = np.unique(gram & (1 << 8 * first) - 1, return_inverse=True)
        return pd.DataFrame({
            "gram": [gram], "n": [n], "node": [nodes], "zeros": [sums[0]], "ones": [sums[1]], "log": [sums[2]],
            "short": [short], "short_n": [np.bincount(where, weights=n, minlength=len(short))],
        })

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come by branch; a run of whole branches becomes one row."""
        parts, size = [], 0
        for batch in batches:
            parts.append(batch)
            size += len(batch)
            if size >= RUN_GRAMS:
                rows = pd.concat(parts)
                whole = int(np.searchsorted(rows["branch"].to_numpy(), rows["branch"].iloc[-1]))
                if whole:
                    yield summed(rows["gram"].to_numpy()[:whole], rows["n"].to_numpy()[:whole])
                parts, size = [rows.iloc[whole:]], len(rows) - whole
        if size:
            rows = pd.concat(parts)
            yield summed(rows["gram"].to_numpy(), rows["n"].to_numpy())

    schema = "gram array<long>, n array<long>, node array<long>, zeros array<double>, ones array<double>, log array<double>, short array<long>, short_n array<double>"
    branches = written(counted.repartition("branch").sortWithinPartitions("branch").mapInPandas(gather, schema), "context-branches")

    def added(key: str, *values: str) -> list[np.ndarray]:
        rows = branches.select(F.explode(F.arrays_zip(key, *values)).alias("x")).select("x.*")
        found = rows.groupBy(key).agg(*[F.sum(v).alias(v) for v in values]).toArrow()
        return [found[c].to_numpy() for c in (key, *values)]

    short, n = added("short", "short_n")
    top = ContextTree.build(first - 1, *suffix_counts(0, first - 1, short[n > 0], n[n > 0], least), below=tuple(added("node", "zeros", "ones", "log")))
    top = branches.sparkSession.sparkContext.broadcast(top)

    def evaluate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for gram, n in zip(batch["gram"], batch["n"]):
                tree = grow(gram, n, top.value)
                known, back = np.unique(tree.known(gram), return_inverse=True)
                yield pd.DataFrame({"gram": gram, "score": tree.log10(known)[back]})

    return branches.select("gram", "n").mapInPandas(evaluate, "gram long, score double")


def packed(index: np.ndarray) -> bytes:
    """Word numbers in any order as sorted steps, byte planes apart: it compresses well."""
    return np.diff(np.sort(index), prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel(), dtype=np.int64)


def score_texts(docs: DataFrame, held_out: Column, depth: int = 6, least: int = 2) -> DataFrame:
    """Score every text by a model trained on the rows that are not ``held_out`` (null: not held out).

    docs: (doc_id, text); other columns are ignored, repeated rows are scored
    one by one.  ``depth`` is from 1 to 6.  Returns doc_id, held_out, n_tokens
    (words and the end), n_known (those among the training tokens),
    train_tokens, base_score (log10 probability by smoothed token frequencies),
    score (by the context tree) and bits_per_byte, the tree's code length.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))

    def distinct_grams(texts: list[bytes], held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All distinct grams of the texts, and how often each occurs in those not held out."""
        found, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for own, learn in (([t for t, h in zip(texts, held) if h == out], not out) for out in (False, True)):
            for run in slices(own):
                gram, n = np.unique(grams(run, depth)[0], return_counts=True)
                found.append(gram)
                counts.append(n * learn)
        gram, where = np.unique(np.concatenate(found), return_inverse=True)
        return gram, np.bincount(where, weights=np.concatenate(counts), minlength=len(gram)).astype(np.int64)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Blocks of documents: a row for each document, one for each distinct word with its training count, and one with all grams."""
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ends = np.cumsum([len(t or "") for t in batch["text"]]) // BLOCK_BYTES
            for _, part in batch.groupby(ends):
                words = [words_of(t) for t in part["text"]]
                texts = [b" ".join(w) for w in words]
                index = {w: i for i, w in enumerate(dict.fromkeys(w for ws in words for w in ws))}
                numbers = [np.fromiter(map(index.__getitem__, ws), np.int64, len(ws)) for ws in words]
                learn = [x for x, held in zip(numbers, part["held_out"]) if not held]
                n = np.bincount(np.concatenate(learn), minlength=len(index)) if learn else np.zeros(len(index), int)
                gram, gram_n = distinct_grams(texts, part["held_out"].to_numpy())
                yield pd.DataFrame({
                    "block": block, "doc_id": part["doc_id"].array, "held_out": part["held_out"].array, "text": texts,
                    "words": [packed(x) for x in numbers], "word": None, "at": 0, "n": 0, "gram": None, "gram_n": None,
                })
                yield pd.DataFrame({
                    "block": block, "doc_id": pd.array([None] * len(index), "Int64"), "held_out": False, "text": None,
                    "words": None, "word": list(index), "at": range(len(index)), "n": n, "gram": None, "gram_n": None,
                })
                yield pd.DataFrame({
                    "block": block, "doc_id": pd.array([None], "Int64"), "held_out": False, "text": None,
                    "words": None, "word": None, "at": 0, "n": 0, "gram": [gram], "gram_n": [gram_n],
                })
                block += 1

    schema = "block long, doc_id long, held_out boolean, text binary, words binary, word binary, at long, n long, gram array<long>, gram_n array<long>"
    scanned = written(docs.mapInPandas(scan, schema), "text-blocks")
    rows, words = scanned.where("words is not null"), scanned.where("word is not null").select("block", "word", "at", "n")
    held = scanned.where("gram is not null")
    scores = gram_scores(held.select(F.explode(F.arrays_zip("gram", "gram_n")).alias("x")).select("x.gram", F.col("x.gram_n").alias("n")), depth, least)
    counts = written(words.groupBy("word").agg(F.sum("n").alias("count")).where("count > 0"), "word-counts")
    known = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    ends = rows.where("not held_out").count()
    total, distinct = known[0] + ends, known[1] + (ends > 0)
    log_all = math.log10(total + 0.5 * (distinct + 1))

    def add_up(part: pd.DataFrame, seen: pd.DataFrame) -> pd.DataFrame:
        is_gram = seen["is_gram"].to_numpy()
        at, value = seen["at"].to_numpy(), seen["value"].to_numpy()
        count = np.zeros((~is_gram).sum() + 1)
        count[at[~is_gram]] = value[~is_gram]
        log, is_known = np.log10(count + 0.5), count > 0
        numbers = [unpacked(x) for x in part["words"]]
        order = np.argsort(at[is_gram])
        gram, gram_score = at[is_gram][order], value[is_gram][order]
        score = []
        for run in slices(part["text"].tolist()):
            code, starts = grams(run, depth)
            score.append(np.add.reduceat(gram_score[np.searchsorted(gram, code)], starts))
        score = np.concatenate(score)
        return pd.DataFrame({
            "doc_id": part["doc_id"], "held_out": part["held_out"], "n_tokens": [len(x) + 1 for x in numbers],
            "n_known": [int(is_known[x].sum()) + (ends > 0) for x in numbers], "train_tokens": total,
            "base_score": [log[x].sum() + math.log10(ends + 0.5) - (len(x) + 1) * log_all for x in numbers],
            "score": score, "bits_per_byte": -score / math.log10(2) / [len(t) + 1 for t in part["text"]],
        })

    seen = words.join(counts, "word", "left").select(F.col("block").alias("in_block"), "at", F.coalesce("count", F.lit(0)).cast("double").alias("value"), F.lit(False).alias("is_gram"))
    scored = held.select("block", F.explode("gram").alias("gram")).join(scores, "gram").select("block", "gram", "score", F.lit(True))
    return (
        rows.select("block", "doc_id", "held_out", "text", "words").groupBy("block")
        .cogroup(seen.union(scored).groupBy("in_block"))
        .applyInPandas(add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")
    )


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; a fifth of them, chosen by id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(read_table(spark, tables_dir, "documents"), held_out)
