"""Refunds against a plain search over all purchases (all transactions are made up)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from spendloom.operators.refunds import refund_matches

SCHEMA = "txn_id string, account_key string, merchant_name string, txn_date date, amount decimal(12,2), is_spend boolean"


def plain(rows):
    """Every refund in turn looks at every purchase."""
    rest = {r[0]: -r[4] for r in rows if r[5] and r[4] < 0}
    by_id, out = {r[0]: r for r in rows}, set()
    for i, account, merchant, day, amount, _ in sorted((r for r in rows if r[5] and r[4] > 0), key=lambda r: (r[3] or dt.date.min, r[0])):
        fits = [
            (rest[p], -by_id[p][3].toordinal(), p) for p in rest
            if day and merchant and by_id[p][1:3] == (account, merchant) and by_id[p][3] and by_id[p][3] <= day and rest[p] >= amount
        ]
        if not fits:
            out.add((i, amount, None, None, None))
            continue
        chosen = min(fits)[2]
        rest[chosen] -= amount
        out.add((i, amount, chosen, by_id[chosen][3].replace(day=1), rest[chosen]))
    return out


def test_refunds_equal_a_plain_search(spark):
    rng = random.Random(3)
    rows = []
    for k in range(600):
        amount = Decimal(rng.choice([500, 1000, 1000, 1999, rng.randint(1, 4000)])) / 100
        day = None if rng.random() < 0.03 else dt.date(2025, 1, 20) + dt.timedelta(days=rng.randint(0, 30))
        merchant = rng.choice(["Cafe", "cafe", "Market", "Market", None])
        rows.append((f"t{k:03d}", f"a{rng.randint(0, 2)}", merchant, day, amount if rng.random() < 0.4 else -amount, rng.random() < 0.95))
    got = [tuple(r) for r in refund_matches(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows)
    assert len([r for r in got if r[2]]) > 50


def test_no_refunds_give_no_rows(spark):
    bought = [("t1", "a", "Cafe", dt.date(2025, 1, 1), Decimal("-5.00"), True)]
    assert refund_matches(spark.createDataFrame(bought, SCHEMA)).count() == 0
    assert refund_matches(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_purchase_is_paid_back_beyond_its_amount(spark, tiny_dir):
    from spendloom import jobs

    got = jobs.refund_matches(spark, tiny_dir)
    fact = jobs.fact_transactions(spark, tiny_dir)
    assert got.count() == fact.where("is_spend and amount > 0").count()
    paid = got.groupBy(F.col("purchase_txn_id").alias("txn_id")).agg(F.sum("refund_amount").alias("paid"))
    assert paid.join(fact, "txn_id").where("paid > -amount").count() == 0
