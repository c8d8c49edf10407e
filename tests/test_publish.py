"""Write-audit-publish: a failing build never moves the published pointer."""

from __future__ import annotations

import datetime as dt
import os

from builders import CATEGORIES, ledger

from spendloom import jobs

RULES = [("MARKET%", "Market", "Groceries", 10), ("PAYMENT%", "Card payment", "Transfer", 1)]
ACCOUNTS = [("c1", "chase", "Card", "credit"), ("k1", "chase", "Checking", "checking")]


def clean_ledger(spark):
    d = dt.date(2025, 1, 10)
    card = [
        {"account_key": "c1", "transaction_date": d.strftime("%m/%d/%Y"), "description": "MARKET ONE",
         "amount": "-12.00", "txn_hash": "h1"},
        {"account_key": "c1", "transaction_date": d.strftime("%m/%d/%Y"), "description": "PAYMENT THANK YOU",
         "amount": "12.00", "txn_hash": "h2"},
    ]
    checking = [{"account_key": "k1", "posting_date": d.strftime("%m/%d/%Y"), "description": "PAYMENT TO CARD",
                 "amount": "-12.00", "txn_hash": "h3"}]
    return ledger(spark, card=card, checking=checking, rules=RULES, accounts=ACCOUNTS, categories=CATEGORIES)


def test_a_blocked_rule_change_returns_old_rows_without_their_fact_table(spark, tmp_path, tiny_dir):
    for name in os.listdir(tiny_dir):
        if name != "accounts.parquet":
            os.symlink(os.path.join(tiny_dir, name), tmp_path / name)
    # accounts that transactions refer to are missing, an error that blocks publishing
    spark.read.parquet(os.path.join(tiny_dir, "accounts.parquet")).limit(1).write.parquet(str(tmp_path / "accounts.parquet"))
    cols = ["txn_id", "category", "category_source", "merchant_name", "matched_pattern"]
    kept = jobs.rebuild_after_rule_change(spark, str(tmp_path))
    build = jobs.ledger_build(spark, str(tmp_path))
    assert "fact_transactions" not in build.ready
    assert sorted(kept.collect(), key=str) == sorted(build.fact.select(*cols).collect(), key=str)


def test_saving_drafts_compares_with_rows_before_their_fact_table(spark, tiny_dir):
    jobs.forget_builds()
    changed = {tuple(r) for r in jobs.save_rule_drafts(spark, tiny_dir).select("txn_id", "old_category", "old_merchant").collect()}
    build = jobs.ledger_build(spark, tiny_dir)
    assert "fact_transactions" not in build.ready
    assert changed and changed <= {tuple(r) for r in build.fact.select("txn_id", "category", "merchant_name").collect()}
