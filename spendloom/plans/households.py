"""Reports across the accounts of one household.

``account_households`` names the household of an account (account_key,
household_id).  An account without one stands for itself.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.operators.transfers import both_directions, mutual_first_rows
from spendloom.plans.fact import transfer_rows

BUDGET_MONTHS = 3


def known_households(account_households: DataFrame) -> DataFrame:
    """One household for each account that has any (the smallest id, should a key repeat)."""
    known = account_households.where("account_key is not null and household_id is not null")
    return known.groupBy("account_key").agg(F.min("household_id").alias("household_id"))


def transfer_pairs_within_households(categorized: DataFrame, account_households: DataFrame, max_days: int = 5) -> DataFrame:
    """Both sides of transfers between accounts of one household: txn_id, matched_txn_id, household_id.

    Amounts are matched within a household only, so equal amounts of strangers
    neither pair nor keep a household's own transfers from pairing.
    """
    rows = transfer_rows(categorized).join(known_households(account_households), "account_key")

    def side(sign: int) -> DataFrame:
        amount = F.col("amount") * sign
        key = F.struct("household_id", amount.alias("amount")).alias("key_amount")
        return rows.where(amount > 0).select("txn_id", F.col("account_key").alias("account"), F.col("txn_date").alias("date"), key)

    pairs = both_directions(mutual_first_rows(side(-1), side(1), max_days))
    return pairs.join(rows.select("txn_id", "household_id").distinct(), "txn_id").select("txn_id", "matched_txn_id", "household_id")


def household_budget_pace(fact: DataFrame, account_households: DataFrame, as_of: dt.date = dt.date(2025, 10, 20)) -> DataFrame:
    """Spending of the month so far against a budget, for each household and category group.

    The budget is the monthly mean of the three months before.  ``pace`` is
    above 1 where more was spent than the budget allows up to ``as_of``.
    """
    month = as_of.replace(day=1)
    start = F.add_months(F.lit(month), -BUDGET_MONTHS)
    spending = fact.where("is_spend").where(F.col("txn_date").between(start, F.lit(as_of)))
    current = F.col("txn_date") >= F.lit(month)
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("spend_amount"))), F.lit(0))
    # a row for each account and group goes on, however many transactions they have
    accounts = spending.groupBy("account_key", "category_group").agg(total(~current).alias("before"), total(current).alias("now"))
    owner = F.coalesce(F.col("household_id").cast("string"), "account_key").alias("owner")
    owned = accounts.join(known_households(account_households), "account_key", "left").groupBy(owner, "category_group")
    sums = owned.agg((F.sum("before").cast("double") / BUDGET_MONTHS).alias("budget"), F.sum("now").cast("double").alias("spent"))
    expected = F.col("budget") * as_of.day / calendar.monthrange(as_of.year, as_of.month)[1]
    return sums.withColumn("expected", expected).withColumn("pace", F.when(F.col("expected") != 0, F.col("spent") / F.col("expected")))
