"""Staging: type each raw layout table into canonical transaction rows.

Canonical row (same columns and order for every layout):
txn_id, account_key, institution, txn_date, description, raw_description,
amount decimal(12,2) (negative = money out), bank_type, bank_category,
source_file, extracted_at.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.dates import us_date
from spendloom.functions.text import clean_description
from spendloom.sources.layouts import BY_NAME, LAYOUTS, Layout

AMOUNT = "decimal(12,2)"
CANONICAL_COLUMNS = [
    "txn_id", "account_key", "institution", "txn_date", "description",
    "raw_description", "amount", "bank_type", "bank_category", "source_file",
    "extracted_at",
]


def merchant_part(description) -> "F.Column":
    """Merchant part of a padded description (text before 2+ blanks)."""
    head = F.regexp_extract(description, r"(?s)^(.*?)\s{2,}", 1)
    return F.coalesce(F.nullif(head, F.lit("")), F.trim(description))


def stage(raw: DataFrame, layout: Layout) -> DataFrame:
    """Canonical rows of one layout's raw table, as the layout declares them."""
    description, amount = F.col(layout.description_column), F.col(layout.amount_column).cast(AMOUNT)
    optional = lambda name: F.col(name) if name else F.lit(None).cast("string")
    return raw.select(
        F.col("txn_hash").alias("txn_id"),
        "account_key",
        F.lit(layout.institution).alias("institution"),
        us_date(F.col(layout.date_column)).alias("txn_date"),
        (merchant_part(description) if layout.padded_description else F.trim(description)).alias("description"),
        description.alias("raw_description"),
        (-amount if layout.money_out_positive else amount).alias("amount"),
        optional(layout.type_column).alias("bank_type"),
        F.nullif(optional(layout.label_column), F.lit("")).alias("bank_category"),
        "source_file",
        "extracted_at",
    )


def stage_checking(raw_checking: DataFrame) -> DataFrame:
    return stage(raw_checking, BY_NAME["chase_checking"])


def stage_card(raw_card: DataFrame) -> DataFrame:
    return stage(raw_card, BY_NAME["chase_card"])


def stage_amex(raw_amex: DataFrame) -> DataFrame:
    return stage(raw_amex, BY_NAME["amex"])


def union_accounts(*raw_tables: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """All canonical rows of the layouts' raw tables, given in the order of the layouts (bag union, nothing merged)."""
    return reduce(DataFrame.unionByName, map(stage, raw_tables, layouts))


def with_clean_description(canonical: DataFrame) -> DataFrame:
    return canonical.withColumn("clean_description", clean_description(F.col("description")))


def clean_descriptions(canonical: DataFrame) -> DataFrame:
    """txn_id, description and its cleaned, matchable form."""
    return with_clean_description(canonical).select("txn_id", "description", "clean_description")


# Reference SQL (DuckDB) for the canonical rows, used to check the Spark plans.
# Views raw_checking, raw_card, raw_amex must exist.
CANONICAL_SQL = r"""
stg_checking AS (
  SELECT txn_hash AS txn_id, account_key, 'chase' AS institution,
         CAST(strptime(posting_date, '%m/%d/%Y') AS DATE) AS txn_date,
         trim(description, ' ') AS description, description AS raw_description,
         CAST(amount AS DECIMAL(12,2)) AS amount, "type" AS bank_type,
         CAST(NULL AS VARCHAR) AS bank_category, source_file, extracted_at
  FROM raw_checking
),
stg_card AS (
  SELECT txn_hash AS txn_id, account_key, 'chase' AS institution,
         CAST(strptime(transaction_date, '%m/%d/%Y') AS DATE) AS txn_date,
         trim(description, ' ') AS description, description AS raw_description,
         CAST(amount AS DECIMAL(12,2)) AS amount, "type" AS bank_type,
         nullif(category, '') AS bank_category, source_file, extracted_at
  FROM raw_card
),
stg_amex AS (
  SELECT txn_hash AS txn_id, account_key, 'amex' AS institution,
         CAST(strptime("date", '%m/%d/%Y') AS DATE) AS txn_date,
         coalesce(nullif(regexp_extract(description, '(?s)^(.*?)\s{2,}', 1), ''),
                  trim(description, ' ')) AS description,
         description AS raw_description,
         -CAST(amount AS DECIMAL(12,2)) AS amount, CAST(NULL AS VARCHAR) AS bank_type,
         nullif(category, '') AS bank_category, source_file, extracted_at
  FROM raw_amex
),
canonical AS (
  SELECT * FROM stg_checking UNION ALL SELECT * FROM stg_card UNION ALL SELECT * FROM stg_amex
),
cleaned AS (
  SELECT *,
    trim(regexp_replace(regexp_replace(regexp_replace(
      regexp_replace(replace(upper(trim(description, ' ')), 'ẞ', 'SS'), '[ \t\r\n\f]+', ' ', 'g'),
      '^(SQ \*|TST\* ?|SP \* ?|PAYPAL \*|PP\*|DD \*)', ''),
      '(?s)\s+(PPD ID:|WEB ID:|CCD ID:|JPM[0-9A-Z]+).*$', ''),
      '(?s)\s+#?[A-Z]*\d{3,}.*$', ''), ' ') AS clean_description
  FROM canonical
)
"""

STAGE_CHECKING_SQL = "WITH " + CANONICAL_SQL + " SELECT * FROM stg_checking"
STAGE_CARD_SQL = "WITH " + CANONICAL_SQL + " SELECT * FROM stg_card"
STAGE_AMEX_SQL = "WITH " + CANONICAL_SQL + " SELECT * FROM stg_amex"
UNION_ACCOUNTS_SQL = "WITH " + CANONICAL_SQL + " SELECT * FROM canonical"
CLEAN_DESCRIPTIONS_SQL = "WITH " + CANONICAL_SQL + " SELECT txn_id, description, clean_description FROM cleaned"
