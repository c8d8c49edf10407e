"""Multinomial Naive Bayes over description tokens, trained and applied with DataFrame joins.

Features of a row are the words of its clean description plus its bank label
and institution as tokens.  Training counts (category, token) pairs with one
aggregation; scoring joins a description's tokens to the learned weights and
sums per category.  With Laplace smoothing a category's score splits into a
per-category constant (prior and the unseen-token weight times the number of
tokens) and a boost for each token seen with that category, so only
(token, category) pairs that were seen are ever joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALPHA = 1.0


def tokens(description: Column, bank_category: Column, institution: Column) -> Column:
    words = F.filter(F.split(F.upper(description), r"[^\p{L}\p{N}&]+"), lambda w: F.length(w) > 0)
    extra = F.array(
        F.concat(F.lit("bank:"), F.coalesce(F.upper(bank_category), F.lit("-"))),
        F.concat(F.lit("inst:"), F.coalesce(institution, F.lit("-"))),
    )
    return F.array_distinct(F.concat(F.coalesce(words, F.array().cast("array<string>")), extra))


def train(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """rows: (doc_id, tokens, label).  Returns (token weights, per-category constants)."""
    docs = rows.select("doc_id", "tokens", "label").distinct()
    token_rows = docs.select("label", F.explode("tokens").alias("token"))
    counts = token_rows.groupBy("label", "token").agg(F.count(F.lit(1)).alias("n"))
    per_label = token_rows.groupBy("label").agg(F.count(F.lit(1)).alias("total"))
    # two scalars of the whole training set: vocabulary size and document count
    sizes = token_rows.agg(F.count_distinct("token").alias("v")).first()
    n_docs = docs.count()
    priors = docs.groupBy("label").agg(F.count(F.lit(1)).alias("docs"))
    constants = priors.join(per_label, "label").select(
        "label",
        F.log(F.col("docs") / F.lit(n_docs)).alias("log_prior"),
        F.log(F.lit(ALPHA) / (F.col("total") + F.lit(ALPHA * sizes.v))).alias("unseen"),
    )
    weights = counts.select("label", "token", F.log1p(F.col("n") / F.lit(ALPHA)).alias("boost"))
    return weights, constants


def predict(docs: DataFrame, weights: DataFrame, constants: DataFrame) -> DataFrame:
    """docs: (doc_id, tokens).  Returns (doc_id, label, confidence) for the best scoring label.

    Labels considered for a document are those sharing at least one token
    with it; a document sharing none gets the label with the best constant.
    """
    exploded = docs.select("doc_id", F.size("tokens").alias("n_tokens"), F.explode("tokens").alias("token"))
    # exact decimal sums: the same inputs give the same scores whatever the task order
    matched = exploded.join(weights, "token").groupBy("doc_id", "n_tokens", "label").agg(
        F.sum(F.col("boost").cast("decimal(38,18)")).cast("double").alias("boost")
    )
    scored = matched.join(F.broadcast(constants), "label").select(
        "doc_id", "label",
        (F.col("log_prior") + F.col("n_tokens") * F.col("unseen") + F.col("boost")).alias("score"),
    )
    w = Window.partitionBy("doc_id")
    probs = scored.select(
        "doc_id", "label", "score",
        (F.exp(F.col("score") - F.max("score").over(w))).alias("_e"),
    ).select(
        "doc_id", "label", "score",
        (F.col("_e") / F.sum(F.col("_e").cast("decimal(38,18)")).over(w).cast("double")).alias("confidence"),
    )
    best = probs.groupBy("doc_id").agg(F.max_by(F.struct("label", "confidence"), F.struct("score", "label")).alias("b"))
    fallback = constants.orderBy(F.col("log_prior").desc(), F.col("label")).first()
    fallback_label = fallback.label if fallback else None
    return (
        docs.select("doc_id")
        .join(best, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce(F.col("b.label"), F.lit(fallback_label)).alias("label"),
            F.coalesce(F.col("b.confidence"), F.lit(0.0)).alias("confidence"),
        )
    )
