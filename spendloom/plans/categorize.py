"""Categorisation: merchant rules first, then the bank's own label, else Uncategorized."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.operators.lookup import join_back
from spendloom.operators.matching import best_like_match
from spendloom.plans.staging import CANONICAL_SQL

CATEGORIZED_COLUMNS = [
    "txn_id", "account_key", "institution", "txn_date", "raw_description",
    "clean_description", "amount", "matched_pattern", "merchant_name", "category",
    "category_source",
]
CARRIED_COLUMNS = ["bank_type", "bank_category", "source_file", "extracted_at"]  # for the fact table


def rule_matches(cleaned: DataFrame, merchant_rules: DataFrame) -> DataFrame:
    """Best rule per distinct clean_description: smallest priority, longer pattern, smaller text."""
    rules = merchant_rules.select(
        "pattern", "merchant_name", "category", "priority",
    )
    best = best_like_match(
        cleaned,
        "clean_description",
        rules,
        "pattern",
        order=[F.col("priority"), -F.length("pattern"), F.col("pattern")],
        payload=["pattern", "merchant_name", "category"],
    )
    return best.select(
        "clean_description",
        F.col("pattern").alias("matched_pattern"),
        F.col("merchant_name").alias("rule_merchant_name"),
        F.col("category").alias("rule_category"),
    )


def bank_matches(canonical: DataFrame, category_map: DataFrame) -> DataFrame:
    """Mapped category per distinct (institution, bank_category): longest pattern, then smaller text."""
    cmap = category_map.select(
        "institution", F.col("bank_category").alias("map_pattern"), F.col("category").alias("mapped")
    )
    best = best_like_match(
        canonical,
        "bank_category",
        cmap,
        "map_pattern",
        order=[-F.length("map_pattern"), F.col("map_pattern")],
        payload=["mapped"],
        on=["institution"],
    )
    return best.select("institution", "bank_category", F.col("mapped").alias("bank_mapped_category"))


def categorize_rules(cleaned: DataFrame, merchant_rules: DataFrame) -> DataFrame:
    """One row per transaction with its winning rule (nulls when none matches)."""
    matches = rule_matches(cleaned, merchant_rules)
    return join_back(cleaned, matches, ["clean_description"]).select(
        "txn_id", "matched_pattern", "rule_merchant_name", "rule_category"
    )


def categorize_bank(canonical: DataFrame, category_map: DataFrame) -> DataFrame:
    """One row per transaction with the category its bank label maps to (or null)."""
    matches = bank_matches(canonical, category_map)
    return join_back(canonical, matches, ["institution", "bank_category"]).select(
        "txn_id", "bank_mapped_category"
    )


def categorize(cleaned: DataFrame, merchant_rules: DataFrame, category_map: DataFrame) -> DataFrame:
    """Every transaction with one category and its provenance ('rule', 'bank', 'none').

    Both matchers run on distinct keys; their small results join back to the
    rows, so the row side is never compared with a pattern.
    """
    rows = join_back(cleaned, rule_matches(cleaned, merchant_rules), ["clean_description"])
    rows = join_back(rows, bank_matches(cleaned, category_map), ["institution", "bank_category"])
    return rows.select(
        "txn_id", "account_key", "institution", "txn_date", "raw_description",
        "clean_description", "amount", "matched_pattern",
        F.coalesce("rule_merchant_name", "clean_description").alias("merchant_name"),
        F.coalesce("rule_category", "bank_mapped_category", F.lit("Uncategorized")).alias("category"),
        F.when(F.col("rule_category").isNotNull(), "rule")
        .when(F.col("bank_mapped_category").isNotNull(), "bank")
        .otherwise("none")
        .alias("category_source"),
        *CARRIED_COLUMNS,
    )


# Reference SQL (DuckDB): rule and bank matches by ranking every matching pair.
CATEGORIZED_SQL = CANONICAL_SQL + r""",
rule_hit AS (
  SELECT c.txn_id, r.pattern, r.merchant_name, r.category,
         row_number() OVER (PARTITION BY c.txn_id
                            ORDER BY r.priority, length(r.pattern) DESC, r.pattern) AS rn
  FROM cleaned c JOIN merchant_rules r ON c.clean_description ILIKE r.pattern
),
bank_hit AS (
  SELECT c.txn_id, m.category,
         row_number() OVER (PARTITION BY c.txn_id
                            ORDER BY length(m.bank_category) DESC, m.bank_category) AS rn
  FROM cleaned c JOIN category_map m
    ON c.institution = m.institution AND c.bank_category ILIKE m.bank_category
),
categorized AS (
  SELECT c.txn_id, c.account_key, c.institution, c.txn_date, c.raw_description,
         c.clean_description, c.amount, r.pattern AS matched_pattern,
         coalesce(r.merchant_name, c.clean_description) AS merchant_name,
         coalesce(r.category, b.category, 'Uncategorized') AS category,
         CASE WHEN r.category IS NOT NULL THEN 'rule'
              WHEN b.category IS NOT NULL THEN 'bank' ELSE 'none' END AS category_source,
         r.merchant_name AS rule_merchant_name, r.category AS rule_category,
         b.category AS bank_mapped_category,
         c.bank_type, c.bank_category, c.source_file, c.extracted_at
  FROM cleaned c
  LEFT JOIN rule_hit r ON r.txn_id = c.txn_id AND r.rn = 1
  LEFT JOIN bank_hit b ON b.txn_id = c.txn_id AND b.rn = 1
)
"""

CATEGORIZE_RULES_SQL = "WITH " + CATEGORIZED_SQL + """
SELECT txn_id, matched_pattern, rule_merchant_name, rule_category FROM categorized"""
CATEGORIZE_BANK_SQL = "WITH " + CATEGORIZED_SQL + """
SELECT txn_id, bank_mapped_category FROM categorized"""
CATEGORIZE_SQL = "WITH " + CATEGORIZED_SQL + """
SELECT txn_id, account_key, institution, txn_date, raw_description, clean_description, amount,
       matched_pattern, merchant_name, category, category_source
FROM categorized"""
