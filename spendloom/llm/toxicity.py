"""Toxicity scores from class-conditional Kneser-Ney models.

Toxic and ordinary training texts each give a word distribution.  Every count
is discounted, and the mass so freed goes to a backoff that both classes
share: in how many different words' company a word occurs.  A rare word thus
says little about the class, however rare it is in one of them.

The two log-likelihoods of a text are compared per word.  Toxic texts are
mostly ordinary but for some expressions, so besides the mean over the whole
text the mean over its strongest words and the sum beyond a margin count; a
logistic fit turns the three into a probability.  The fit sees every training
text as if the text had not been counted.

The models learn from about ``most`` labelled texts at most, chosen by a hash of the
id; every text is scored whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm.written import written
from spendloom.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
DISCOUNT = 0.75
MARGIN = 2.0
STRONGEST = 3
MOST_LABELLED = 20_000


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


@dataclass
class KneserNey:
    """Texts that hold each word, by class (0 ordinary, 1 toxic), and its shared backoff probability."""

    index: dict[str, int]
    texts: np.ndarray  # class x word; the last word stands for all unknown ones
    backoff: np.ndarray
    weights: np.ndarray | None = None

    def __post_init__(self):
        self.total = np.maximum(self.texts.sum(axis=1), 1)
        self.kinds = np.maximum((self.texts > 0).sum(axis=1), 1)
        self.ratio = self.log_ratio(self.texts, self.backoff)

    def log_ratio(self, texts: np.ndarray, backoff: np.ndarray) -> np.ndarray:
        """Log of toxic against ordinary probability of words held by so many texts."""
        chance = [(np.maximum(texts[c] - DISCOUNT, 0) + DISCOUNT * self.kinds[c] * backoff) / self.total[c] for c in (0, 1)]
        return np.log(chance[1] / chance[0])

    def features(self, text: str | None, own: int | None = None) -> list[float]:
        """What the fit is made of; ``own``: the class under which this text was counted."""
        at = np.array([self.index.get(w, -1) for w in words_of(text)], np.int64)
        if not len(at):
            return [0.0] * 3
        if own is None:
            ratio = self.ratio[at]
        else:
            held = self.texts[:, at].copy()
            held[own] -= 1
            unknown = (held.sum(axis=0) < 2) | (at < 0)  # as rare as the words that the model leaves out
            ratio = np.where(unknown, self.ratio[-1], self.log_ratio(np.maximum(held, 0), self.backoff[at]))
        top = np.sort(ratio)[-STRONGEST:]
        return [ratio.mean(), top.sum() / STRONGEST, np.log1p(np.maximum(ratio - MARGIN, 0).sum())]

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights[1:] + self.weights[0], -30, 30)))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights (the constant first) by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        weights += np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(weights)), slope)
    return weights


def fit(labelled: DataFrame, most: int = MOST_LABELLED) -> KneserNey:
    """Learn from (doc_id, text, toxic); rows with another label than 0 or 1 are left out.

    Without any label every text scores 0.5; equal rows count once each.
    """
    labelled = labelled.where("toxic in (0, 1)").select("doc_id", "text", "toxic")
    share = min(1.0, most / max(1, labelled.count()))
    sample = written(labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))), "labelled-texts")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = words_of(text)
                pairs = set(zip(["", *words], words)) | {(None, w) for w in words}
                before, word = zip(*pairs) if pairs else ((), ())
                yield pd.DataFrame({"before": before, "word": word, "ordinary": 1 - int(toxic), "toxic": int(toxic)})

    counted = sample.repartition(32).mapInPandas(count, "before string, word string, ordinary long, toxic long")
    table = (
        counted.groupBy("word", "before").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
        .groupBy("word").agg(
            F.count("before").alias("company"),
            F.sum(F.when(F.isnull("before"), F.col("ordinary"))).alias("ordinary"),
            F.sum(F.when(F.isnull("before"), F.col("toxic"))).alias("toxic"),
        )
    )
    table = written(table, "word-classes")
    all_company = table.agg(F.coalesce(F.sum("company"), F.lit(0))).first()[0]
    known = table.where("ordinary + toxic > 1").toPandas()
    backoff = np.append(known["company"] / (all_company + 1), 1 / (all_company + 1))
    texts = np.column_stack([known[["ordinary", "toxic"]].to_numpy(float).T, np.zeros(2)])
    model = KneserNey({w: i for i, w in enumerate(known["word"])}, texts, backoff)
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[*shared.value.features(t, int(y)), float(y)] for t, y in zip(batch["text"], batch["toxic"])]
            yield pd.DataFrame(found, columns=["mean", "top", "beyond", "toxic"])

    seen = sample.repartition(32).mapInPandas(look, "mean double, top double, beyond double, toxic double").toPandas()
    model.weights = logistic(seen[["mean", "top", "beyond"]].to_numpy(), seen["toxic"].to_numpy())
    return model


def score(docs: DataFrame, model: KneserNey) -> DataFrame:
    """``docs`` with a column ``toxicity``, the probability of being toxic by ``text`` alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(text: pd.Series) -> pd.Series:
        found = np.array([shared.value.features(t) for t in text]).reshape(-1, 3)
        return pd.Series(shared.value.probability(found))

    return docs.withColumn("toxicity", toxicity("text"))


def labelled_documents(spark: SparkSession, tables_dir: str, learn: Column) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    return docs.join(labels.where(learn), "doc_id")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, chosen by id, is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit(labelled_documents(spark, tables_dir, ~held_out))
    scored = score(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
