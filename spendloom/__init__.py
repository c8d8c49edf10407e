"""spendloom: household ledger analytics on Spark.

Reads bank and card statement exports, keys every row by a content hash,
merges overlapping exports without duplicates, categorises transactions by
prioritised pattern rules with a fallback to the bank's own label, pairs the
two sides of transfers and builds a fact table with marts, period analytics,
data tests and a private-data scan.  Every step is a DataFrame plan.
"""

__version__ = "0.1.0"
