"""Finding missing transactions with the running balance that checking exports carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.amounts import canonical_amount
from spendloom.functions.dates import try_us_date


def balance_gaps(raw_checking: DataFrame) -> DataFrame:
    """Transactions whose balance before them is not the balance after any other transaction.

    A bank's balance runs from one transaction to the next, on the same day or
    since the account's latest earlier day.  Where it doesn't, something is missing:
    what came before the first export (kind 'opening') or a transaction in between
    ('gap').  Rows without a readable balance are left out first.
    """
    money = lambda name: canonical_amount(F.col(name)).cast("decimal(22,2)")
    rows = raw_checking.select(
        "txn_hash", "account_key", try_us_date(F.col("posting_date")).alias("txn_date"),
        money("balance").alias("balance"), (money("balance") - money("amount")).cast("decimal(22,2)").alias("balance_before"),
    ).where("balance IS NOT NULL")
    # a row for each account and day with any transaction
    by_day = Window.partitionBy("account_key").orderBy("txn_date")
    days = rows.where("txn_date IS NOT NULL").select("account_key", "txn_date").distinct().withColumn("previous_date", F.lag("txn_date").over(by_day))
    # who left this balance: two names are enough to tell a row from itself
    left = rows.groupBy("account_key", F.col("txn_date").alias("day"), F.col("balance").alias("balance_before")).agg(
        F.min("txn_hash").alias("one"), F.max("txn_hash").alias("other")
    )
    dated = rows.join(days, ["account_key", "txn_date"], "left")
    explained = (
        dated.select("txn_hash", "account_key", "balance_before", F.explode(F.array("txn_date", "previous_date")).alias("day"))
        .join(left, ["account_key", "day", "balance_before"]).where("one <> txn_hash OR other <> txn_hash").select("txn_hash")
    )
    first = F.col("previous_date").isNull() & F.col("txn_date").isNotNull()
    return dated.join(explained, "txn_hash", "left_anti").select(
        "txn_hash", "account_key", "txn_date", "balance_before", "previous_date", F.when(first, "opening").otherwise("gap").alias("kind")
    )
