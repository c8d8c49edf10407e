"""Description cleaning and pattern categorisation on hand-made rows."""

from __future__ import annotations

import pytest
from builders import ledger
from pyspark.sql import functions as F

from spendloom.functions.text import clean_description, like_ignore_case, like_key, like_keys
from spendloom.plans import categorize as cat
from spendloom.plans import staging


@pytest.mark.parametrize("raw,clean", [
    ("SQ *KESTREL COFFEE", "KESTREL COFFEE"),
    ("HARVESTRY #412", "HARVESTRY"),
    ("Payment to Card ending in 1234 06/25", "PAYMENT TO CARD ENDING IN"),
    ("UBER   *TRIP", "UBER *TRIP"),
    ("WHOLEFDS MKT 10234", "WHOLEFDS MKT"),
    ("ACME CORP PAYROLL PPD ID: 9000000001", "ACME CORP PAYROLL"),
    ("ZELLE PAYMENT TO LANDLORD LLC JPM99A1B2C3", "ZELLE PAYMENT TO LANDLORD LLC"),
    ("ATM WITHDRAWAL 000123 06/15 MAIN ST", "ATM WITHDRAWAL"),
    ("  café münsterstraße ", "CAFÉ MÜNSTERSTRASSE"),
    ("TST*  NOODLE\tBAR", "NOODLE BAR"),
    ("A B", "A B"),
    (None, None),
])
def test_clean_description(spark, raw, clean):
    got = spark.createDataFrame([(raw,)], "d string").select(clean_description(F.col("d")).alias("c")).first().c
    assert got == clean


def _categorize(spark, descriptions, rules, cmap=(), bank_category=None):
    lg = ledger(
        spark,
        card=[{"account_key": "c1", "transaction_date": "01/02/2025", "description": d, "amount": "-1.00",
               "category": bank_category, "txn_hash": f"t{i}"} for i, d in enumerate(descriptions)],
        rules=rules, cmap=cmap,
    )
    canonical = staging.union_accounts(lg.raw_checking, lg.raw_card, lg.raw_amex)
    rows = cat.categorize(staging.with_clean_description(canonical), lg.merchant_rules, lg.category_map)
    return {r.txn_id: r for r in rows.collect()}


def test_rule_ranking(spark):
    rules = [
        ("RIDELY%", "Ridely", "Shopping", 10),
        ("RIDELY%EATS%", "Ridely Eats", "Dining", 10),   # longer pattern, same priority
        ("%EATS", "Eats", "Groceries", 5),               # smaller priority wins over length
        ("AB%", "AB", "Coffee", 10),
        ("A_%", "A_", "Groceries", 10),                  # same length: "AB%" sorts first
    ]
    got = _categorize(spark, ["RIDELY *EATS", "RIDELY *EATS SF", "RIDELY *TRIP", "ABC"], rules)
    assert got["t0"].matched_pattern == "%EATS"
    assert got["t1"].matched_pattern == "RIDELY%EATS%"
    assert got["t2"].matched_pattern == "RIDELY%"
    assert got["t3"].matched_pattern == "AB%"


def test_backslash_and_case(spark):
    rules = [("%\\%", "Backslash", "Shopping", 10), ("kestrel%", "Kestrel", "Coffee", 10)]
    got = _categorize(spark, ["ENDS WITH \\", "Kestrel Coffee", "PLAIN"], rules)
    assert got["t0"].category == "Shopping"
    assert got["t1"].category == "Coffee" and got["t1"].merchant_name == "Kestrel"
    assert (got["t2"].category, got["t2"].category_source, got["t2"].merchant_name) == ("Uncategorized", "none", "PLAIN")


def test_bank_fallback_longest_pattern(spark):
    cmap = [("chase", "Food%", "Dining"), ("chase", "Food & Drink", "Coffee"), ("amex", "%", "Shopping")]
    got = _categorize(spark, ["SOMEWHERE"], [], cmap, bank_category="Food & Drink")
    assert (got["t0"].category, got["t0"].category_source) == ("Coffee", "bank")


def test_null_description_never_matches(spark):
    got = _categorize(spark, [None], [("%", "Any", "Shopping", 1)])
    assert (got["t0"].category, got["t0"].merchant_name, got["t0"].matched_pattern) == ("Uncategorized", None, None)


def test_rows_in_equal_rows_out(spark, tiny_dir):
    from spendloom import jobs

    assert jobs.categorize(spark, tiny_dir).count() == jobs.union_accounts(spark, tiny_dir).count()
    assert jobs.fact_transactions(spark, tiny_dir).count() == jobs.union_accounts(spark, tiny_dir).count()


def test_every_matching_pattern_shares_a_key_with_its_text(spark):
    texts = ["CAFÉ LUNA", "cafe", "AB", "a", "", "100% JUICE", "A_B C", "İSTANBUL", "STRASSE \\ 7", "ΟΔΟΣ"]
    patterns = ["%LUNA", "café%", "%a%", "a_", "A%", "_", "%", "", "%juice", "100%", "%0%_J%", "a_b%", "i%", "İST%", "%\\%", "%SSE \\%", "%οδος", "___", "%zzz%"]
    pairs = spark.createDataFrame([(t, p) for t in texts for p in patterns], "t string, p string")
    got = pairs.select("t", "p", like_ignore_case(F.col("t"), F.col("p")).alias("hit"), F.array_contains(like_keys(F.col("t")), like_key(F.col("p"))).alias("met")).collect()
    assert sum(r.hit for r in got) > 30 and not [r for r in got if r.hit and not r.met]
    assert not [r for r in got if r.p == "%zzz%" and r.met]
