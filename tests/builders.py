"""Small hand-made ledgers and statement folders for tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spendloom.sources.layouts import BY_TABLE, raw_columns, raw_schema
from spendloom.tables import Ledger

RULES_SCHEMA = "pattern string, merchant_name string, category string, priority int"
MAP_SCHEMA = "institution string, bank_category string, category string"
CATEGORIES_SCHEMA = "category string, category_group string, is_essential boolean, is_spend boolean"
ACCOUNTS_SCHEMA = "account_key string, institution string, account_name string, account_type string"
LISTING_SCHEMA = "path string, modified_at timestamp, size_bytes bigint, content string"

CATEGORIES = [
    ("Groceries", "Food", True, True),
    ("Dining", "Food", False, True),
    ("Coffee", "Food", False, True),
    ("Subscriptions", "Entertainment", False, True),
    ("Shopping", "Shopping", False, True),
    ("Uncategorized", "Uncategorized", False, True),
    ("Income", "Income", False, False),
    ("Transfer", "Transfer", False, False),
]

STAMP = dt.datetime(2025, 1, 31, 6, 0, 0)


def raw_rows(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A raw table from dicts; missing columns are null, metadata gets simple defaults."""
    layout = BY_TABLE[table]
    full = []
    for i, r in enumerate(rows):
        values = {c: None for c in raw_columns(layout)}
        values.update({"occurrence_n": 1, "source_file": f"{r.get('account_key', 'acct')}/f.csv",
                       "source_line": i + 2, "extracted_at": STAMP, "txn_hash": f"{table}-{i}"})
        values.update(r)
        full.append(tuple(values[c] for c in raw_columns(layout)))
    return spark.createDataFrame(full, raw_schema(layout))


def ledger(
    spark: SparkSession,
    checking: list[dict] = (),
    card: list[dict] = (),
    amex: list[dict] = (),
    rules: list[tuple] = (),
    cmap: list[tuple] = (),
    accounts: list[tuple] = (),
    categories: list[tuple] = tuple(CATEGORIES),
) -> Ledger:
    return Ledger(
        raw_checking=raw_rows(spark, "raw_checking", list(checking)),
        raw_card=raw_rows(spark, "raw_card", list(card)),
        raw_amex=raw_rows(spark, "raw_amex", list(amex)),
        merchant_rules=spark.createDataFrame(list(rules), RULES_SCHEMA),
        category_map=spark.createDataFrame(list(cmap), MAP_SCHEMA),
        categories=spark.createDataFrame(list(categories), CATEGORIES_SCHEMA),
        accounts=spark.createDataFrame(list(accounts), ACCOUNTS_SCHEMA),
    )


def listing(spark: SparkSession, files: list[tuple[str, str]], modified: dt.datetime = STAMP) -> DataFrame:
    """A statements-folder listing: (path, content) pairs."""
    rows = [(p, modified, len(c.encode("utf-8")), c) for p, c in files]
    return spark.createDataFrame(rows, LISTING_SCHEMA)
