"""The transaction fact table: categorised rows with account, category attributes,
transfer match and spend amount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.operators import transfers as tr
from spendloom.operators.lookup import BROADCAST_LOOKUP_LIMIT, join_back
from spendloom.plans.categorize import CATEGORIZED_SQL

FACT_COLUMNS = [
    "txn_id", "txn_date", "txn_month", "account_key", "account_name", "account_type",
    "institution", "raw_description", "clean_description", "merchant_name", "category",
    "category_source", "category_group", "is_essential", "is_spend", "is_transfer",
    "transfer_matched_txn_id", "amount", "spend_amount", "matched_pattern", "bank_type",
    "bank_category", "source_file", "extracted_at",
]


def transfer_rows(categorized: DataFrame) -> DataFrame:
    return categorized.where(F.col("category") == "Transfer").select(
        "txn_id", "account_key", "txn_date", "amount"
    )


def transfer_candidates(categorized: DataFrame, max_days: int = 5) -> DataFrame:
    return tr.transfer_candidates(transfer_rows(categorized), max_days)


def transfer_pairs(categorized: DataFrame, max_days: int = 5) -> DataFrame:
    return tr.pair_transfers(transfer_rows(categorized), max_days)


def fact_transactions(
    categorized: DataFrame, pairs: DataFrame, accounts: DataFrame, categories: DataFrame, limit: int = BROADCAST_LOOKUP_LIMIT
) -> DataFrame:
    """One row per categorised transaction; lookups are left joins, nothing is dropped.

    Each lookup (accounts, categories, transfer matches) is written once and
    counted; small ones (up to ``limit`` rows) are broadcast so the fact rows
    never shuffle, large ones are shuffle-joined, transfer matches with the
    transfers only.  One row per key is kept (the smallest), so a duplicated dimension key never multiplies facts.
    """
    acc = accounts.groupBy("account_key").agg(
        F.min(F.struct("account_name", "account_type")).alias("a")
    ).select("account_key", "a.account_name", "a.account_type")
    cats = categories.groupBy("category").agg(
        F.min(F.struct("category_group", "is_essential", "is_spend")).alias("k")
    ).select("category", "k.category_group", "k.is_essential", "k.is_spend")
    matched = pairs.select("txn_id", F.col("matched_txn_id").alias("transfer_matched_txn_id"))
    rows = join_back(categorized, acc, ["account_key"])
    rows = join_back(rows, cats, ["category"])
    rows = join_back(rows, matched, ["txn_id"], limit, only=F.col("category") == "Transfer")
    return rows.select(
        "txn_id",
        "txn_date",
        F.trunc("txn_date", "month").alias("txn_month"),
        "account_key", "account_name", "account_type", "institution",
        "raw_description", "clean_description", "merchant_name", "category",
        "category_source", "category_group", "is_essential", "is_spend",
        (F.col("category") == "Transfer").alias("is_transfer"),
        "transfer_matched_txn_id",
        "amount",
        F.when(F.col("is_spend"), -F.col("amount")).cast("decimal(12,2)").alias("spend_amount"),
        "matched_pattern", "bank_type", "bank_category", "source_file", "extracted_at",
    )


# Reference SQL (DuckDB) up to the fact table.
FACT_SQL = CATEGORIZED_SQL + r""",
tr_rows AS (SELECT txn_id, account_key, txn_date, amount FROM categorized WHERE category = 'Transfer'),
candidates AS (
  SELECT o.txn_id AS outflow_txn_id, i.txn_id AS inflow_txn_id, i.amount AS amount,
         CAST(abs(i.txn_date - o.txn_date) AS INTEGER) AS day_gap
  FROM tr_rows o JOIN tr_rows i
    ON o.amount < 0 AND i.amount = -o.amount AND i.account_key <> o.account_key
   AND abs(i.txn_date - o.txn_date) <= 5
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY outflow_txn_id ORDER BY day_gap, inflow_txn_id) AS out_rank,
    row_number() OVER (PARTITION BY inflow_txn_id ORDER BY day_gap, outflow_txn_id) AS in_rank
  FROM candidates
),
pairs AS (SELECT outflow_txn_id, inflow_txn_id FROM ranked WHERE out_rank = 1 AND in_rank = 1),
pair_rows AS (
  SELECT outflow_txn_id AS txn_id, inflow_txn_id AS matched_txn_id FROM pairs
  UNION ALL
  SELECT inflow_txn_id, outflow_txn_id FROM pairs
),
cats AS (
  SELECT category, min(struct_pack(g := category_group, e := is_essential, s := is_spend)) AS k
  FROM categories GROUP BY category
),
acc AS (
  SELECT account_key, min(struct_pack(n := account_name, t := account_type)) AS a
  FROM accounts GROUP BY account_key
),
fact AS (
  SELECT c.txn_id, c.txn_date, CAST(date_trunc('month', c.txn_date) AS DATE) AS txn_month,
         c.account_key, acc.a.n AS account_name, acc.a.t AS account_type, c.institution,
         c.raw_description, c.clean_description, c.merchant_name, c.category, c.category_source,
         k.k.g AS category_group, k.k.e AS is_essential, k.k.s AS is_spend, c.category = 'Transfer' AS is_transfer,
         p.matched_txn_id AS transfer_matched_txn_id, c.amount,
         CAST(CASE WHEN k.k.s THEN -c.amount END AS DECIMAL(12,2)) AS spend_amount,
         c.matched_pattern, c.bank_type, c.bank_category, c.source_file, c.extracted_at
  FROM categorized c
  LEFT JOIN acc ON acc.account_key = c.account_key
  LEFT JOIN cats k ON k.category = c.category
  LEFT JOIN pair_rows p ON p.txn_id = c.txn_id
)
"""

TRANSFER_CANDIDATES_SQL = "WITH " + FACT_SQL + " SELECT outflow_txn_id, inflow_txn_id, amount, day_gap FROM candidates"
TRANSFER_PAIRS_SQL = "WITH " + FACT_SQL + " SELECT txn_id, matched_txn_id FROM pair_rows"
FACT_TRANSACTIONS_SQL = "WITH " + FACT_SQL + " SELECT * FROM fact"
