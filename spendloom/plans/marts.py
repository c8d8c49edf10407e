"""Marts over the fact table: monthly spend, merchants, recurring charges, the to-do list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.operators.ranking import with_global_rank
from spendloom.plans.fact import FACT_SQL


def monthly_spend(fact: DataFrame) -> DataFrame:
    """Net spend and count per (txn_month, category_group, category); refunds lower it."""
    agg = (
        fact.where(F.col("is_spend"))
        .groupBy("txn_month", "category_group", "category")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("spend_amount").alias("spend"))
    )
    return agg.select(
        F.concat(F.date_format("txn_month", "yyyy-MM"), F.lit("|"), F.col("category")).alias("spend_key"),
        "txn_month", "category_group", "category", "txn_count",
        F.col("spend").cast("decimal(22,2)").alias("spend"),
    )


def merchant_dim(fact: DataFrame) -> DataFrame:
    """One row per merchant (null is a group): most frequent category, counts, spend, dates."""
    return (
        fact.where(~F.col("is_transfer"))
        .groupBy("merchant_name")
        .agg(
            F.mode("category", True).alias("category"),
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("spend_amount").cast("decimal(22,2)").alias("total_spend"),
            F.min("txn_date").alias("first_seen"),
            F.max("txn_date").alias("last_seen"),
        )
    )


def recurring_groups(fact: DataFrame, keys=("account_key", "merchant_name")) -> DataFrame:
    """Cadence statistics per (account, merchant) over spend charges.

    Gaps need consecutive dates, so charges are first reduced to one row per
    (account, merchant, day); the window then runs over distinct days, which
    a calendar bounds, whatever the number of charges.  A day with two or
    more charges contributes a 0-day gap.
    """
    keys = list(keys)
    charges = fact.where(F.col("is_spend") & (F.col("amount") < 0)).select(
        *keys, "txn_id", "txn_date", "category", (-F.col("amount")).alias("charge")
    )
    stats = charges.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("charge_count"),
        F.count("txn_date").alias("dated_count"),
        F.sum("charge").alias("charge_sum"),
        F.stddev_samp(F.col("charge").cast("double")).alias("charge_sd"),
        F.min("txn_date").alias("first_charged"),
        F.max("txn_date").alias("last_charged"),
        F.mode("category", True).alias("category"),
    )
    days = charges.where(F.col("txn_date").isNotNull()).groupBy(*keys, "txn_date").agg(
        F.count(F.lit(1)).alias("n_day")
    )
    w = Window.partitionBy(*keys).orderBy("txn_date")
    gaps = (
        days.withColumn("gap", F.datediff("txn_date", F.lag("txn_date").over(w)))
        .groupBy(*keys)
        .agg(
            F.min("gap").alias("min_day_gap"),
            F.max("gap").alias("max_day_gap"),
            F.max("n_day").alias("max_per_day"),
        )
        .select(
            *keys,
            F.when(F.col("max_per_day") > 1, F.lit(0)).otherwise(F.col("min_day_gap")).alias("min_gap"),
            F.when(F.col("max_per_day") > 1, F.greatest(F.coalesce("max_day_gap", F.lit(0)), F.lit(0)))
            .otherwise(F.col("max_day_gap"))
            .alias("max_gap"),
        )
    )
    # null merchant names form a group too, so the keys are compared null-safe
    gaps = gaps.select(*[F.col(k).alias(f"_g_{k}") for k in keys], "min_gap", "max_gap")
    joined = stats.join(gaps, [stats[k].eqNullSafe(gaps[f"_g_{k}"]) for k in keys], "left").drop(
        *[f"_g_{k}" for k in keys]
    )
    # the gaps between consecutive dated charges sum to last - first
    return joined.withColumn(
        "mean_gap",
        F.when(
            F.col("dated_count") > 1,
            F.datediff("last_charged", "first_charged") / (F.col("dated_count") - 1),
        ),
    )


def subscriptions(
    fact: DataFrame,
    min_charges: int = 3,
    min_gap: int = 25,
    max_gap: int = 35,
    max_cv: float = 0.05,
) -> DataFrame:
    """Recurring monthly charges per (account, merchant): enough charges, steady cadence and amount."""
    g = recurring_groups(fact)
    mean_charge = F.col("charge_sum") / F.col("charge_count")
    kept = g.where(
        (F.col("charge_count") >= min_charges)
        & (F.col("min_gap") >= min_gap)
        & (F.col("max_gap") <= max_gap)
        & (F.coalesce(F.col("charge_sd"), F.lit(0.0)) / mean_charge.cast("double") < max_cv)
    )
    return kept.select(
        "account_key",
        "merchant_name",
        "category",
        "charge_count",
        F.round(mean_charge, 2).cast("double").alias("avg_amount"),
        F.round(F.col("mean_gap"), 1).alias("avg_gap_days"),
        "first_charged",
        "last_charged",
        F.date_add("last_charged", F.round("mean_gap").cast("int")).alias("next_expected"),
        F.round(mean_charge * 12, 2).cast("double").alias("annualized_cost"),
    )


def uncategorized_todo(fact: DataFrame) -> DataFrame:
    """Descriptions no rule covers, with counts, totals, the bank's guess and an example."""
    rows = fact.where(F.col("category_source") != "rule")
    agg = rows.groupBy("clean_description").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
        F.min("txn_date").alias("first_seen"),
        F.max("txn_date").alias("last_seen"),
        F.mode(F.when(F.col("category_source") == "bank", F.col("category")), True).alias("bank_guess"),
        F.count_if(F.col("category_source") == "none").alias("uncategorized_count"),
        F.array_join(F.array_sort(F.collect_set("account_key")), ", ").alias("account_keys"),
        F.max_by("raw_description", F.struct("txn_date", "txn_id")).alias("example_raw_description"),
    )
    return with_global_rank(
        agg,
        [
            F.col("bank_guess").isNotNull().asc(),
            F.abs("total_amount").desc_nulls_last(),
            F.col("clean_description").asc_nulls_last(),
        ],
    )


MONTHLY_SPEND_SQL = "WITH " + FACT_SQL + r"""
SELECT strftime(txn_month, '%Y-%m') || '|' || category AS spend_key, txn_month, category_group,
       category, count(*) AS txn_count, CAST(sum(spend_amount) AS DECIMAL(22,2)) AS spend
FROM fact WHERE is_spend GROUP BY txn_month, category_group, category
"""

MERCHANT_DIM_SQL = "WITH " + FACT_SQL + r""",
f AS (SELECT * FROM fact WHERE NOT is_transfer),
cat_counts AS (SELECT merchant_name, category, count(*) AS n FROM f GROUP BY ALL),
top_cat AS (
  SELECT merchant_name, arg_min(category, (-n, category)) AS category FROM cat_counts GROUP BY ALL
)
SELECT f.merchant_name, any_value(t.category) AS category, count(*) AS txn_count,
       CAST(sum(spend_amount) AS DECIMAL(22,2)) AS total_spend,
       min(txn_date) AS first_seen, max(txn_date) AS last_seen
FROM f LEFT JOIN top_cat t ON t.merchant_name IS NOT DISTINCT FROM f.merchant_name
GROUP BY f.merchant_name
"""

SUBSCRIPTION_CTES = r""",
charges AS (
  SELECT account_key, merchant_name, txn_id, txn_date, category, -amount AS charge
  FROM fact WHERE is_spend AND amount < 0
),
gapped AS (
  SELECT *, txn_date - lag(txn_date) OVER (PARTITION BY account_key, merchant_name
                                           ORDER BY txn_date, txn_id) AS gap
  FROM charges
),
cat_counts AS (SELECT account_key, merchant_name, category, count(*) AS n FROM charges GROUP BY ALL),
top_cat AS (
  SELECT account_key, merchant_name, arg_min(category, (-n, category)) AS category
  FROM cat_counts GROUP BY ALL
),
g AS (
  SELECT account_key, merchant_name, count(*) AS charge_count,
         sum(charge) AS charge_sum, coalesce(stddev_samp(CAST(charge AS DOUBLE)), 0) AS sd,
         min(gap) AS min_gap, max(gap) AS max_gap, avg(gap) AS mean_gap,
         min(txn_date) AS first_charged, max(txn_date) AS last_charged
  FROM gapped GROUP BY account_key, merchant_name
),
subs AS (
  SELECT g.account_key, g.merchant_name, t.category, charge_count,
         CAST(round(charge_sum / charge_count, 2) AS DOUBLE) AS avg_amount,
         round(mean_gap, 1) AS avg_gap_days, first_charged, last_charged,
         CAST(last_charged + CAST(round(mean_gap) AS INTEGER) AS DATE) AS next_expected,
         CAST(round(charge_sum * 12 / charge_count, 2) AS DOUBLE) AS annualized_cost
  FROM g JOIN top_cat t ON t.account_key = g.account_key
    AND t.merchant_name IS NOT DISTINCT FROM g.merchant_name
  WHERE charge_count >= 3 AND min_gap >= 25 AND max_gap <= 35
    AND sd / CAST(charge_sum / charge_count AS DOUBLE) < 0.05
)
"""

SUBSCRIPTIONS_SQL = "WITH " + FACT_SQL + SUBSCRIPTION_CTES + " SELECT * FROM subs"

SUBSCRIPTION_PRICE_CHANGE_SQL = "WITH " + FACT_SQL + SUBSCRIPTION_CTES + r""",
cadence AS (
  SELECT account_key, merchant_name FROM g WHERE charge_count >= 3 AND min_gap >= 25 AND max_gap <= 35
),
recent AS (
  SELECT *, row_number() OVER (PARTITION BY account_key, merchant_name ORDER BY txn_date DESC, txn_id DESC) AS rn
  FROM charges
),
last_two AS (
  SELECT account_key, merchant_name,
         max(charge) FILTER (WHERE rn = 2) AS previous_amount,
         max(charge) FILTER (WHERE rn = 1) AS latest_amount,
         max(txn_date) FILTER (WHERE rn = 1) AS latest_date
  FROM recent WHERE rn <= 2 GROUP BY ALL
)
SELECT l.account_key, l.merchant_name, CAST(previous_amount AS DECIMAL(12,2)) AS previous_amount,
       CAST(latest_amount AS DECIMAL(12,2)) AS latest_amount, latest_date,
       100.0 * CAST(latest_amount - previous_amount AS DOUBLE) / CAST(previous_amount AS DOUBLE) AS change_pct
FROM last_two l
JOIN cadence c ON c.account_key = l.account_key AND c.merchant_name IS NOT DISTINCT FROM l.merchant_name
WHERE previous_amount IS NOT NULL AND latest_amount <> previous_amount
"""

UNCATEGORIZED_TODO_SQL = "WITH " + FACT_SQL + r""",
f AS (SELECT * FROM fact WHERE category_source <> 'rule'),
bank_counts AS (
  SELECT clean_description, category, count(*) AS n FROM f WHERE category_source = 'bank' GROUP BY ALL
),
guess AS (
  SELECT clean_description, arg_min(category, (-n, category)) AS bank_guess FROM bank_counts GROUP BY ALL
),
agg AS (
  SELECT f.clean_description, count(*) AS txn_count,
         CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
         min(txn_date) AS first_seen, max(txn_date) AS last_seen,
         any_value(g.bank_guess) AS bank_guess,
         count(*) FILTER (WHERE category_source = 'none') AS uncategorized_count,
         string_agg(DISTINCT account_key, ', ' ORDER BY account_key) AS account_keys,
         arg_max_null(raw_description, (txn_date IS NOT NULL, coalesce(txn_date, DATE '0001-01-01'), txn_id))
           AS example_raw_description
  FROM f LEFT JOIN guess g ON g.clean_description IS NOT DISTINCT FROM f.clean_description
  GROUP BY f.clean_description
)
SELECT *, CAST(row_number() OVER (ORDER BY bank_guess IS NOT NULL, abs(total_amount) DESC NULLS LAST,
                                  clean_description ASC NULLS LAST) AS INTEGER) AS rank_no
FROM agg
"""


def subscription_price_change(fact: DataFrame, min_charges: int = 3, min_gap: int = 25, max_gap: int = 35) -> DataFrame:
    """Recurring charges (cadence only) whose latest amount differs from the previous one.

    The last two charges per group come from a ``row_number() <= 2`` filter,
    which Spark evaluates as a per-task top-2 before the shuffle, so a group
    with millions of charges moves two rows per task, not all of them.
    """
    g = recurring_groups(fact).where(
        (F.col("charge_count") >= min_charges) & (F.col("min_gap") >= min_gap) & (F.col("max_gap") <= max_gap)
    ).select("account_key", "merchant_name")
    charges = fact.where(F.col("is_spend") & (F.col("amount") < 0)).select(
        "account_key", "merchant_name", "txn_id", "txn_date", (-F.col("amount")).alias("charge")
    )
    w = Window.partitionBy("account_key", "merchant_name").orderBy(F.col("txn_date").desc(), F.col("txn_id").desc())
    last_two = charges.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    pairs = last_two.groupBy("account_key", "merchant_name").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("charge"))).alias("latest_amount"),
        F.max(F.when(F.col("_rn") == 1, F.col("txn_date"))).alias("latest_date"),
        F.max(F.when(F.col("_rn") == 2, F.col("charge"))).alias("previous_amount"),
    )
    g = g.select(F.col("account_key").alias("_a"), F.col("merchant_name").alias("_m"))
    same = pairs["account_key"].eqNullSafe(g["_a"]) & pairs["merchant_name"].eqNullSafe(g["_m"])
    changed = pairs.join(g, same, "left_semi").where(
        F.col("previous_amount").isNotNull() & (F.col("latest_amount") != F.col("previous_amount"))
    )
    return changed.select(
        "account_key", "merchant_name",
        F.col("previous_amount").cast("decimal(12,2)").alias("previous_amount"),
        F.col("latest_amount").cast("decimal(12,2)").alias("latest_amount"),
        "latest_date",
        (F.lit(100.0) * (F.col("latest_amount") - F.col("previous_amount")).cast("double")
         / F.col("previous_amount").cast("double")).alias("change_pct"),
    )

# Every mart as a named CTE (ms, md, subs, todo), for SQL that reads several of them.
MART_CTES = SUBSCRIPTION_CTES + r""",
ms AS (
  SELECT strftime(txn_month, '%Y-%m') || '|' || category AS spend_key, txn_month, category_group,
         category, count(*) AS txn_count, CAST(sum(spend_amount) AS DECIMAL(22,2)) AS spend
  FROM fact WHERE is_spend GROUP BY txn_month, category_group, category
),
md AS (SELECT merchant_name, count(*) AS txn_count FROM fact WHERE NOT is_transfer GROUP BY merchant_name),
todo AS (SELECT clean_description FROM fact WHERE category_source <> 'rule' GROUP BY clean_description)
"""
