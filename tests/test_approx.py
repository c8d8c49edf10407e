"""Approximate and learned queries checked against exact answers and held-out data."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from spendloom import jobs
from spendloom.operators.classify import predict, train
from spendloom.plans import analytics as an


def test_distinct_counts_within_five_percent(spark, small_dir):
    fact = jobs.fact_transactions(spark, small_dir)
    exact = fact.groupBy("txn_month").agg(F.count_distinct("merchant_name").alias("m"),
                                          F.count_distinct("account_key").alias("a"))
    got = an.merchant_count_approx(fact).join(exact, "txn_month").collect()
    assert got
    for r in got:
        assert abs(r.merchants - r.m) <= 0.05 * r.m
        assert abs(r.accounts - r.a) <= 0.05 * r.a


def test_quantile_ranks_within_tolerance(spark, small_dir):
    fact = jobs.fact_transactions(spark, small_dir)
    values = {}
    for r in fact.where("is_spend AND amount < 0").select("category", (-F.col("amount")).cast("double").alias("v")).collect():
        values.setdefault(r.category, []).append(r.v)
    for r in an.spend_quantiles_approx(fact).collect():
        data = sorted(values[r.category])
        n = len(data)
        assert r.n == n
        tol = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(data) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_category_suggestions_beat_half_on_held_out_descriptions(spark, small_dir):
    rows = an.category_training_rows(jobs.fact_transactions(spark, small_dir))
    held = (F.abs(F.xxhash64("doc_id")) % 5) == 0
    weights, constants = train(rows.where(~held))
    test = rows.where(held)
    guess = predict(test.select("doc_id", "tokens"), weights, constants)
    scored = guess.join(test.select("doc_id", F.col("label").alias("truth")), "doc_id")
    accuracy = scored.agg(F.avg((F.col("label") == F.col("truth")).cast("double"))).first()[0]
    assert accuracy >= 0.5
    first = sorted(jobs.category_suggest(spark, small_dir).collect())
    again = sorted(jobs.category_suggest(spark, small_dir).collect())
    assert first == again
    assert all(0.0 <= r.confidence <= 1.0 and r.suggested != "Uncategorized" for r in first)
