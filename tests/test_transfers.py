"""Transfer candidates against a brute-force pairing, and the mutual-first rules."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from spendloom.operators import transfers as tr

SCHEMA = "txn_id string, account_key string, txn_date date, amount decimal(12,2)"


def frame(spark, rows):
    return spark.createDataFrame([(a, b, c, Decimal(str(d))) for a, b, c, d in rows], SCHEMA)


def brute_force(rows, max_days=5):
    out = set()
    for o in rows:
        for i in rows:
            if o[3] < 0 and Decimal(str(i[3])) == -Decimal(str(o[3])) and o[1] != i[1] and abs((i[2] - o[2]).days) <= max_days:
                out.add((o[0], i[0], abs((i[2] - o[2]).days)))
    return out


def test_candidates_match_brute_force_with_hot_amounts(spark):
    rng = random.Random(7)
    base = dt.date(2025, 1, 1)
    rows = []
    for n in range(400):
        amount = rng.choice([500, 500, 500, 12.5, 99.99, rng.randint(1, 3000)])
        sign = rng.choice([-1, 1])
        rows.append((f"t{n:04d}", f"a{rng.randint(0, 6)}", base + dt.timedelta(days=rng.randint(0, 60)),
                     Decimal(str(amount * sign)).quantize(Decimal("0.01"))))
    got = {(r.outflow_txn_id, r.inflow_txn_id, r.day_gap)
           for r in tr.transfer_candidates(frame(spark, rows)).collect()}
    assert got == brute_force(rows)


def test_mutual_first_one_round_and_rounds(spark):
    d = dt.date(2025, 3, 1)
    rows = [
        ("o1", "chk", d, -100), ("o2", "chk", d, -100),      # two equal same-day payments
        ("i1", "card", d, 100), ("i2", "card", d, 100),
        ("o3", "chk", d, -50), ("i3", "card", d + dt.timedelta(days=5), 50),   # 5 days: a pair
        ("o4", "chk", d, -60), ("i4", "card", d + dt.timedelta(days=6), 60),   # 6 days: none
        ("o5", "chk", d, -70), ("i5", "chk", d, 70),                           # same account: none
    ]
    cands = tr.transfer_candidates(frame(spark, rows))
    pairs = {(r.txn_id, r.matched_txn_id) for r in tr.transfer_pairs(cands).collect()}
    assert pairs == {("o1", "i1"), ("i1", "o1"), ("o3", "i3"), ("i3", "o3")}
    rounds = {(r.outflow_txn_id, r.inflow_txn_id, r.round) for r in tr.pair_rounds(cands).collect()}
    assert rounds == {("o1", "i1", 1), ("o3", "i3", 1), ("o2", "i2", 2)}
    direct = {(r.txn_id, r.matched_txn_id) for r in tr.pair_transfers(frame(spark, rows)).collect()}
    assert direct == pairs


def test_pairs_are_symmetric_and_one_to_one(spark, tiny_dir):
    from spendloom import jobs

    pairs = jobs.transfer_pairs(spark, tiny_dir)
    assert pairs.groupBy("txn_id").count().where(F.col("count") > 1).count() == 0
    back = pairs.select(F.col("matched_txn_id").alias("txn_id"), F.col("txn_id").alias("matched_txn_id"))
    assert pairs.exceptAll(back).count() == 0


def random_transfers(spark, seed, n=500):
    rng = random.Random(seed)
    base = dt.date(2025, 1, 1)
    rows = []
    for k in range(n):
        amount = rng.choice([500, 500, 500, 500, 25, rng.randint(1, 200)])
        rows.append((f"t{k:04d}", f"a{rng.randint(0, 4)}", base + dt.timedelta(days=rng.randint(0, 40)),
                     amount * rng.choice([-1, 1])))
    return frame(spark, rows)


def test_linear_pairing_equals_candidate_pairing(spark):
    for seed in (1, 2):
        rows = random_transfers(spark, seed)
        via_candidates = tr.transfer_pairs(tr.transfer_candidates(rows))
        direct = tr.pair_transfers(rows)
        assert direct.count() == via_candidates.count()
        assert direct.exceptAll(via_candidates).count() == 0
        rounds_direct = tr.pair_transfer_rounds(rows)
        rounds_candidates = tr.pair_rounds(tr.transfer_candidates(rows))
        assert rounds_direct.exceptAll(rounds_candidates).count() == 0
        assert rounds_candidates.exceptAll(rounds_direct).count() == 0


def test_repeated_pairing_takes_one_pass_and_goes_on_where_a_date_is_busier(spark):
    """Many equal payments on one day are as many rounds, but not as many passes over the rows."""
    d = dt.date(2025, 3, 1)
    rows = [(f"{side}{n:03d}", f"{side}{n % 50}", d, amount) for n in range(60) for side, amount in (("o", -500), ("i", 500))]
    jobs_before = len(spark.sparkContext.statusTracker().getJobIdsForGroup())
    pairs = tr.pair_transfer_rounds(frame(spark, rows))
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup()) - jobs_before < 20
    assert {tuple(r) for r in pairs.collect()} == {(f"o{n:03d}", f"i{n:03d}", n + 1) for n in range(60)}
    for seed in (3, 4):
        rows = random_transfers(spark, seed, 300)
        whole, in_parts = tr.pair_transfer_rounds(rows), tr.pair_transfer_rounds(rows, at_once=2)
        assert sorted(whole.collect()) == sorted(in_parts.collect())
