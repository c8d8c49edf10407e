"""Matching refunds to the purchases that they pay back."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ["account_key", "merchant_name"]


def _pay_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Refunds with their purchase; rows come by group and date, a day's purchases first.

    Only what is still open of the present group's purchases is kept, in cents and
    in the order of choice: smallest rest, latest date, smallest id.
    """
    group, unpaid = None, []
    for batch in batches:
        found = []
        for account, merchant, day, is_refund, txn_id, cents in batch.itertuples(index=False):
            if group != (account, merchant):
                group, unpaid = (account, merchant), []
            if not is_refund:
                insort(unpaid, (cents, -day, txn_id))
                continue
            at = bisect_left(unpaid, (cents,))
            if at == len(unpaid):
                found.append((txn_id, cents, None, None, None))
                continue
            rest, bought, purchase = unpaid.pop(at)
            found.append((txn_id, cents, purchase, -bought, rest - cents))
            if rest > cents:
                insort(unpaid, (rest - cents, bought, purchase))
        yield pd.DataFrame(found, columns=["refund", "cents", "purchase", "day", "rest"]).astype({"day": "Int64", "rest": "Int64"})


def refund_matches(fact: DataFrame) -> DataFrame:
    """One row per refund with the purchase that it pays back, or nulls if none fits.

    Refunds are taken by date and id.  Each goes to an earlier or same-day purchase
    of the same account and merchant whose open rest covers it: the smallest such
    rest, then the latest purchase, then the smallest id.  Refunds without a date or
    merchant stay unmatched.  Accounts and merchants without refunds are left out
    before the shuffle; a task holds only one group's open purchases at a time.
    """
    rows = fact.where("is_spend and amount <> 0").select(*GROUP, "txn_date", "txn_id", "amount")
    known = F.col("txn_date").isNotNull() & F.col("merchant_name").isNotNull()
    refunds = rows.where("amount > 0")
    purchases = rows.where("amount < 0").join(refunds.where(known).select(*GROUP).distinct(), GROUP, "left_semi")
    ordered = (
        refunds.unionByName(purchases).where(known)
        .select(*GROUP, F.unix_date("txn_date").alias("day"), (F.col("amount") > 0).alias("is_refund"), "txn_id",
                (F.abs("amount") * 100).cast("long").alias("cents"))
        .repartition(*GROUP).sortWithinPartitions(*GROUP, "day", "is_refund", "txn_id")
    )
    matched = ordered.mapInPandas(_pay_back, "refund string, cents long, purchase string, day int, rest long")
    money = lambda cents: (F.col(cents).cast("decimal(14,0)") / 100).cast("decimal(12,2)")
    unmatched = refunds.where(~known).select(
        F.col("txn_id").alias("refund_txn_id"), F.col("amount").alias("refund_amount"), F.lit(None).cast("string").alias("purchase_txn_id"),
        F.lit(None).cast("date").alias("purchase_month"), F.lit(None).cast("decimal(12,2)").alias("rest_after"),
    )
    return matched.select(
        F.col("refund").alias("refund_txn_id"), money("cents").alias("refund_amount"), F.col("purchase").alias("purchase_txn_id"),
        F.trunc(F.date_from_unix_date("day"), "month").alias("purchase_month"), money("rest").alias("rest_after"),
    ).unionByName(unmatched)
