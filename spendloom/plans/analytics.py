"""Period analytics over the fact table and marts: the questions a dashboard asks.

Every function takes DataFrames and parameters and returns a DataFrame; one-row
answers are single aggregations, never values pulled to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.text import like_ignore_case
from spendloom.operators.ranking import with_global_rank
from spendloom.plans.fact import FACT_SQL
from spendloom.plans.marts import SUBSCRIPTION_CTES

DEFAULT_START = "2025-01-01"
DEFAULT_END = "2025-06-30"
MONEY = "decimal(22,2)"


def _d(value) -> F.Column:
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.strftime("%Y-%m-%d")
    return F.lit(value).cast("date")


def _zero(col) -> F.Column:
    return F.coalesce(col, F.lit(0)).cast(MONEY)


def in_range(fact: DataFrame, start, end) -> DataFrame:
    return fact.where(F.col("txn_date").between(_d(start), _d(end)))


def period_bounds(fact: DataFrame) -> DataFrame:
    """Start and end dates of the presets last_3, last_6, last_12, ytd and all."""
    b = fact.agg(F.min("txn_date").alias("lo"), F.max("txn_date").alias("hi"))
    month = F.trunc("hi", "month")
    presets = F.array(
        *[F.struct(F.lit(f"last_{n}").alias("preset"), F.add_months(month, -(n - 1)).alias("s")) for n in (3, 6, 12)],
        F.struct(F.lit("ytd").alias("preset"), F.trunc("hi", "year").alias("s")),
        F.struct(F.lit("all").alias("preset"), F.col("lo").alias("s")),
    )
    return b.select("lo", "hi", F.explode(presets).alias("p")).select(
        F.col("p.preset").alias("preset"),
        F.greatest(F.col("p.s"), F.col("lo")).alias("start_date"),
        F.col("hi").alias("end_date"),
    )


def period_flows(fact: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Spend, income, savings, savings rate and distinct months in [start, end]."""
    rows = in_range(fact, start, end)
    agg = rows.agg(
        _zero(F.sum(F.when(F.col("is_spend"), F.col("spend_amount")))).alias("spend"),
        _zero(F.sum(F.when(F.col("category") == "Income", F.col("amount")))).alias("income"),
        F.greatest(F.count_distinct("txn_month"), F.lit(1)).cast("long").alias("months"),
    )
    savings = (F.col("income") - F.col("spend")).cast("decimal(23,2)")
    return agg.select(
        "spend", "income", "months",
        savings.alias("savings"),
        F.when(F.col("income") != 0, (savings / F.col("income")).cast("double")).alias("savings_rate"),
    )


def subscription_totals(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.coalesce(F.sum("avg_amount"), F.lit(0.0)).alias("per_month"),
        F.coalesce(F.sum("annualized_cost"), F.lit(0.0)).alias("per_year"),
    )


def uncategorized_summary(fact: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    rows = in_range(fact, start, end).where(F.col("category") == "Uncategorized")
    return rows.agg(F.count(F.lit(1)).alias("n"), _zero(F.sum("spend_amount")).alias("spend"))


SOURCES = ("rule", "bank", "none")


def coverage_by_source(fact: DataFrame) -> DataFrame:
    """Spend by category source (always the three sources) with its share of all spend."""
    spend = fact.where(F.col("is_spend"))
    agg = spend.agg(
        *[_zero(F.sum(F.when(F.col("category_source") == s, F.abs("spend_amount")))).alias(s) for s in SOURCES]
    )
    total = sum((F.col(s) for s in SOURCES[1:]), F.col(SOURCES[0]))
    rows = agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("category_source"), F.col(s).alias("spend")) for s in SOURCES])
        ).alias("r"),
        total.alias("total"),
    )
    denominator = F.when(F.col("total") == 0, F.lit(1)).otherwise(F.col("total"))
    return rows.select(
        "r.category_source",
        "r.spend",
        (F.col("r.spend") / denominator).cast("double").alias("share"),
    )


def monthly_range(monthly_spend: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return monthly_spend.where(F.col("txn_month").between(F.trunc(_d(start), "month"), _d(end)))


def monthly_totals(monthly_spend: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return (
        monthly_range(monthly_spend, start, end)
        .groupBy("txn_month")
        .agg(F.sum("spend").cast(MONEY).alias("spend"))
    )


def monthly_highlight(
    monthly_spend: DataFrame, category: str = "Groceries", start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Per month: the total and the chosen category's spend (0 when it has none)."""
    agg = monthly_range(monthly_spend, start, end).groupBy("txn_month").agg(
        F.sum("spend").cast(MONEY).alias("total"),
        _zero(F.sum(F.when(F.col("category") == category, F.col("spend")))).alias("chosen"),
    )
    series = F.array(
        F.struct(F.lit("total").alias("series"), F.col("total").alias("spend")),
        F.struct(F.lit(category).alias("series"), F.col("chosen").alias("spend")),
    )
    return agg.select("txn_month", F.explode(series).alias("s")).select("txn_month", "s.series", "s.spend")


def category_share(
    monthly_spend: DataFrame, fact: DataFrame, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Spend per category with its share of all spend, per-month average and rank."""
    per_cat = monthly_range(monthly_spend, start, end).groupBy("category", "category_group").agg(
        F.sum("spend").cast(MONEY).alias("spend"),
        F.sum("txn_count").cast("long").alias("txn_count"),
    )
    months = period_flows(fact, start, end).select("months")
    # one-row aggregates are attached by union + aggregate, not by a cross join
    totals = per_cat.agg(F.sum("spend").alias("all_spend"))
    shaped = per_cat.withColumn("_kind", F.lit("c")).unionByName(
        months.select(F.lit("m").alias("_kind"), F.col("months")).unionByName(
            totals.select(F.lit("t").alias("_kind"), F.col("all_spend")), allowMissingColumns=True
        ),
        allowMissingColumns=True,
    )
    w = Window.partitionBy(F.lit(1))
    with_scalars = shaped.select(
        "*",
        F.max("months").over(w).alias("_months"),
        F.max("all_spend").over(w).alias("_all"),
    ).where(F.col("_kind") == "c")
    base = with_scalars.select(
        "category", "category_group", "spend", "txn_count",
        F.when(F.col("_all") != 0, (F.col("spend") / F.col("_all")).cast("double")).alias("share"),
        (F.col("spend") / F.col("_months")).cast("double").alias("per_month"),
    )
    positive = with_global_rank(base.where(F.col("spend") > 0), [F.col("spend").desc(), F.col("category").asc()])
    rest = base.where(~(F.col("spend") > 0) | F.col("spend").isNull()).withColumn("rank_no", F.lit(None).cast("int"))
    return positive.unionByName(rest)


def txn_search(
    fact: DataFrame,
    start=DEFAULT_START,
    end=DEFAULT_END,
    search: str = "kestrel",
    accounts: Sequence[str] = (),
    categories: Sequence[str] = (),
    show_transfers: bool = False,
) -> DataFrame:
    """Explorer rows: text, account and category filters; transfers hidden unless asked."""
    rows = in_range(fact, start, end)
    if search:
        needle = F.lower(F.lit(search))
        rows = rows.where(
            F.contains(F.lower("merchant_name"), needle) | F.contains(F.lower("raw_description"), needle)
        )
    if accounts:
        rows = rows.where(F.col("account_name").isin(list(accounts)))
    if categories:
        rows = rows.where(F.col("category").isin(list(categories)))
    if not show_transfers:
        rows = rows.where(~F.col("is_transfer"))
    picked = rows.select(
        "txn_id", "txn_date", "account_name", "merchant_name", "category", "amount", "raw_description"
    )
    return with_global_rank(picked, [F.col("txn_date").desc(), F.col("txn_id").asc()])


def txn_totals(searched: DataFrame) -> DataFrame:
    return searched.agg(
        F.count(F.lit(1)).alias("transactions"),
        _zero(-F.sum(F.when(F.col("amount") < 0, F.col("amount")))).alias("money_out"),
        _zero(F.sum(F.when(F.col("amount") > 0, F.col("amount")))).alias("money_in"),
    )


def spend_by_merchant(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("is_spend"))
        .groupBy("merchant_name", "category")
        .agg(F.count(F.lit(1)).alias("txns"), F.sum("spend_amount").cast(MONEY).alias("spent"))
        .orderBy(F.col("spent").desc_nulls_last(), "merchant_name", "category")
    )


def month_list(first: str, last: str) -> list[dt.date]:
    start = dt.date.fromisoformat(first).replace(day=1)
    stop = dt.date.fromisoformat(last)
    out = []
    while start <= stop:
        out.append(start)
        start = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def pivot_month_category(
    monthly_spend: DataFrame, first_month: str = "2025-01-01", last_month: str = "2025-06-01"
) -> DataFrame:
    """One row per category, one spend column per month of the given list."""
    months = month_list(first_month, last_month)
    labels = [f"m{m:%Y_%m}" for m in months]
    rows = monthly_spend.where(F.col("txn_month").between(_d(months[0]), _d(months[-1])))
    pivoted = (
        rows.withColumn("_label", F.concat(F.lit("m"), F.date_format("txn_month", "yyyy_MM")))
        .groupBy("category")
        .pivot("_label", labels)
        .agg(F.sum("spend"))
    )
    return pivoted.select("category", *[F.col(c).cast(MONEY).alias(c) for c in labels])


def option_lists(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct sorted choices per filter list, with their 1-based position."""
    values = (
        fact.select(F.lit("category").alias("list"), F.col("category").alias("value"))
        .unionByName(fact.select(F.lit("account").alias("list"), F.col("account_name").alias("value")))
        .unionByName(categories.select(F.lit("group").alias("list"), F.col("category_group").alias("value")))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    ranked = with_global_rank(values, [F.col("list").asc(), F.col("value").asc()], "_r")
    first = ranked.groupBy("list").agg(F.min("_r").alias("_first"))
    return ranked.join(F.broadcast(first), "list").select(
        "list", "value", (F.col("_r") - F.col("_first") + 1).cast("int").alias("position")
    )


def top_purchases(fact: DataFrame, as_of="2025-12-31", k: int = 20) -> DataFrame:
    """The k largest purchases since January 1 of the as-of year, transfers excluded."""
    rows = fact.where(
        (F.col("amount") < 0) & ~F.col("is_transfer") & (F.col("txn_date") >= F.trunc(_d(as_of), "year"))
    ).select("txn_id", "txn_date", "merchant_name", "category", (-F.col("amount")).alias("spent"))
    top = rows.orderBy(F.col("spent").desc(), F.col("txn_id").asc()).limit(k)
    w = Window.orderBy(F.col("spent").desc(), F.col("txn_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank_no"),
        "txn_id", "txn_date", "merchant_name", "category",
        F.col("spent").cast("decimal(12,2)").alias("spent"),
    )


def why_categorized(fact: DataFrame, needle: str = "ridely", k: int = 50) -> DataFrame:
    rows = fact.where(like_ignore_case(F.col("raw_description"), F.concat(F.lit("%"), F.lit(needle), F.lit("%"))))
    return (
        rows.select(
            "txn_id", "raw_description", "clean_description", "matched_pattern",
            "merchant_name", "category", "category_source",
        )
        .orderBy("txn_id")
        .limit(k)
    )


def latest_vs_prior(monthly_spend: DataFrame, fact: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Latest month's spend against the mean of up to three preceding months with data."""
    totals = monthly_totals(monthly_spend, start, end)
    w = Window.orderBy("txn_month").rowsBetween(-3, -1)
    months = totals.select(
        "txn_month",
        F.col("spend").cast("double").alias("spend"),
        F.avg(F.col("spend").cast("double")).over(w).alias("prior"),
        F.lit("m").alias("_kind"),
    )
    flows = period_flows(fact, start, end).select(
        F.col("spend").cast("double").alias("flow_spend"), F.lit("f").alias("_kind")
    )
    both = months.unionByName(flows, allowMissingColumns=True)
    agg = both.agg(
        F.count(F.col("txn_month")).alias("n"),
        F.max_by(F.struct("txn_month", "spend", "prior"), F.col("txn_month")).alias("last"),
        F.max("flow_spend").alias("flow_spend"),
    )
    many = F.col("n") >= 2
    return agg.select(
        F.col("last.txn_month").alias("latest_month"),
        F.when(many, F.col("last.spend")).otherwise(F.col("flow_spend")).alias("latest"),
        F.when(many, F.col("last.prior")).alias("prior"),
        F.when(many, F.col("last.spend") - F.col("last.prior")).alias("delta"),
    )


def subscription_status(subscriptions: DataFrame, as_of="2025-12-31") -> DataFrame:
    days = F.datediff("next_expected", _d(as_of))
    rows = subscriptions.select(
        "account_key", "merchant_name", "next_expected",
        days.cast("int").alias("days_until"),
        days.between(0, 7).alias("due_soon"),
        (days < -10).alias("lapsed"),
        "annualized_cost",
    )
    return with_global_rank(
        rows, [F.col("annualized_cost").desc(), F.col("account_key").asc(), F.col("merchant_name").asc()]
    )


def uncategorized_trend(fact: DataFrame) -> DataFrame:
    agg = fact.where(F.col("is_spend")).groupBy("txn_month").agg(
        F.sum("spend_amount").cast(MONEY).alias("total"),
        _zero(F.sum(F.when(F.col("category_source") == "bank", F.col("spend_amount")))).alias("bank"),
        _zero(F.sum(F.when(F.col("category_source") == "none", F.col("spend_amount")))).alias("none"),
    )
    nonzero = F.col("total") != 0
    return agg.select(
        "txn_month", "total", "bank", "none",
        F.when(nonzero, (F.col("bank") / F.col("total")).cast("double")).alias("guessed_share"),
        F.when(nonzero, (F.col("none") / F.col("total")).cast("double")).alias("none_share"),
    )


def account_monthly_flows(fact: DataFrame) -> DataFrame:
    transfer = F.col("is_transfer")
    return fact.groupBy("account_key", "txn_month").agg(
        _zero(F.sum("spend_amount")).alias("spend"),
        _zero(F.sum(F.when(F.col("category") == "Income", F.col("amount")))).alias("income"),
        _zero(-F.sum(F.when(transfer & (F.col("amount") < 0), F.col("amount")))).alias("transfers_out"),
        _zero(F.sum(F.when(transfer & (F.col("amount") > 0), F.col("amount")))).alias("transfers_in"),
        _zero(F.sum("amount")).alias("net"),
        F.count(F.lit(1)).alias("rows"),
    )


def essential_spend(fact: DataFrame) -> DataFrame:
    agg = fact.where(F.col("is_spend")).groupBy("txn_month").agg(
        _zero(F.sum(F.when(F.col("is_essential"), F.col("spend_amount")))).alias("essential"),
        _zero(F.sum(F.when(~F.coalesce(F.col("is_essential"), F.lit(False)), F.col("spend_amount")))).alias(
            "discretionary"
        ),
    )
    total = F.col("essential") + F.col("discretionary")
    return agg.select(
        "txn_month", "essential", "discretionary",
        F.when(total != 0, (F.col("essential") / total).cast("double")).alias("share_essential"),
    )


def merchant_count_approx(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per month; mergeable, so it scales to any history."""
    return fact.groupBy("txn_month").agg(
        F.approx_count_distinct("merchant_name", rsd).cast("double").alias("merchants"),
        F.approx_count_distinct("account_key", rsd).cast("double").alias("accounts"),
    )


def spend_quantiles_approx(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of purchase size per category from mergeable sketches."""
    rows = fact.where(F.col("is_spend") & (F.col("amount") < 0)).select(
        "category", (-F.col("amount")).cast("double").alias("value")
    )
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", 0.5, accuracy).alias("p50"),
        F.percentile_approx("value", 0.9, accuracy).alias("p90"),
    )


def rule_suggestions(todo: DataFrame) -> DataFrame:
    """A rule for each to-do description.  The merchant's words start with a capital, unless they start with a sign or digit."""
    return todo.where(F.col("clean_description").isNotNull()).select(
        "clean_description",
        F.concat(F.col("clean_description"), F.lit("%")).alias("pattern"),
        F.initcap("clean_description").alias("merchant_name"),
        F.col("bank_guess").alias("category"),
        "rank_no",
    )


# Reference SQL (DuckDB) for the analytics above, with their default parameters.

_BASE = "WITH " + FACT_SQL + r""",
ms AS (
  SELECT strftime(txn_month, '%Y-%m') || '|' || category AS spend_key, txn_month, category_group,
         category, count(*) AS txn_count, CAST(sum(spend_amount) AS DECIMAL(22,2)) AS spend
  FROM fact WHERE is_spend GROUP BY txn_month, category_group, category
),
ms_range AS (SELECT * FROM ms WHERE txn_month BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'),
fr AS (SELECT * FROM fact WHERE txn_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'),
flows AS (
  SELECT CAST(coalesce(sum(spend_amount) FILTER (WHERE is_spend), 0) AS DECIMAL(22,2)) AS spend,
         CAST(coalesce(sum(amount) FILTER (WHERE category = 'Income'), 0) AS DECIMAL(22,2)) AS income,
         greatest(count(DISTINCT txn_month), 1) AS months
  FROM fr
),
totals AS (SELECT txn_month, CAST(sum(spend) AS DECIMAL(22,2)) AS spend FROM ms_range GROUP BY txn_month)
"""

PERIOD_BOUNDS_SQL = _BASE + r""",
b AS (SELECT min(txn_date) AS lo, max(txn_date) AS hi FROM fact)
SELECT preset, CAST(greatest(s, lo) AS DATE) AS start_date, hi AS end_date FROM (
  SELECT 'last_3' AS preset, CAST(date_trunc('month', hi) - INTERVAL 2 MONTH AS DATE) AS s, lo, hi FROM b
  UNION ALL SELECT 'last_6', CAST(date_trunc('month', hi) - INTERVAL 5 MONTH AS DATE), lo, hi FROM b
  UNION ALL SELECT 'last_12', CAST(date_trunc('month', hi) - INTERVAL 11 MONTH AS DATE), lo, hi FROM b
  UNION ALL SELECT 'ytd', CAST(date_trunc('year', hi) AS DATE), lo, hi FROM b
  UNION ALL SELECT 'all', lo, lo, hi FROM b
)
"""

PERIOD_FLOWS_SQL = _BASE + r"""
SELECT spend, income, months, CAST(income - spend AS DECIMAL(23,2)) AS savings,
       CASE WHEN income <> 0 THEN CAST((income - spend) AS DOUBLE) / CAST(income AS DOUBLE) END AS savings_rate
FROM flows
"""

UNCATEGORIZED_SUMMARY_SQL = _BASE + r"""
SELECT count(*) AS n, CAST(coalesce(sum(spend_amount), 0) AS DECIMAL(22,2)) AS spend
FROM fr WHERE category = 'Uncategorized'
"""

COVERAGE_BY_SOURCE_SQL = _BASE + r""",
src(category_source) AS (VALUES ('rule'), ('bank'), ('none')),
s AS (
  SELECT src.category_source,
         CAST(coalesce((SELECT sum(abs(spend_amount)) FROM fact f
                        WHERE f.is_spend AND f.category_source = src.category_source), 0) AS DECIMAL(22,2)) AS spend
  FROM src
)
SELECT category_source, spend,
       CAST(spend AS DOUBLE) / CASE WHEN sum(spend) OVER () = 0 THEN 1
                                    ELSE CAST(sum(spend) OVER () AS DOUBLE) END AS share
FROM s
"""

MONTHLY_TOTALS_SQL = _BASE + " SELECT txn_month, spend FROM totals"

MONTHLY_HIGHLIGHT_SQL = _BASE + r"""
SELECT txn_month, 'total' AS series, spend FROM totals
UNION ALL
SELECT t.txn_month, 'Groceries',
       CAST(coalesce((SELECT sum(spend) FROM ms_range m
                      WHERE m.txn_month = t.txn_month AND m.category = 'Groceries'), 0) AS DECIMAL(22,2))
FROM totals t
"""

CATEGORY_SHARE_SQL = _BASE + r""",
c AS (
  SELECT category, category_group, CAST(sum(spend) AS DECIMAL(22,2)) AS spend,
         CAST(sum(txn_count) AS BIGINT) AS txn_count
  FROM ms_range GROUP BY category, category_group
)
SELECT category, category_group, spend, txn_count,
       CASE WHEN sum(spend) OVER () <> 0 THEN CAST(spend AS DOUBLE) / CAST(sum(spend) OVER () AS DOUBLE) END AS share,
       CAST(spend AS DOUBLE) / (SELECT months FROM flows) AS per_month,
       CASE WHEN spend > 0 THEN CAST(row_number() OVER (
         ORDER BY CASE WHEN spend > 0 THEN 0 ELSE 1 END, spend DESC, category) AS INTEGER) END AS rank_no
FROM c
"""

TXN_SEARCH_SQL = _BASE + r"""
SELECT txn_id, txn_date, account_name, merchant_name, category, amount, raw_description,
       CAST(row_number() OVER (ORDER BY txn_date DESC, txn_id) AS INTEGER) AS rank_no
FROM fr
WHERE (contains(lower(merchant_name), 'kestrel') OR contains(lower(raw_description), 'kestrel'))
  AND NOT is_transfer
"""

TXN_TOTALS_SQL = _BASE + r"""
SELECT count(*) AS transactions,
       CAST(coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(22,2)) AS money_out,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(22,2)) AS money_in
FROM fr
WHERE (contains(lower(merchant_name), 'kestrel') OR contains(lower(raw_description), 'kestrel'))
  AND NOT is_transfer
"""

SPEND_BY_MERCHANT_SQL = _BASE + r"""
SELECT merchant_name, category, count(*) AS txns, CAST(sum(spend_amount) AS DECIMAL(22,2)) AS spent
FROM fact WHERE is_spend GROUP BY merchant_name, category
"""

PIVOT_MONTH_CATEGORY_SQL = _BASE + r"""
SELECT category,
""" + ",\n".join(
    f"  CAST(sum(spend) FILTER (WHERE txn_month = DATE '2025-{m:02d}-01') AS DECIMAL(22,2)) AS m2025_{m:02d}"
    for m in range(1, 7)
) + r"""
FROM ms WHERE txn_month BETWEEN DATE '2025-01-01' AND DATE '2025-06-01'
GROUP BY category
"""

OPTION_LISTS_SQL = _BASE + r""",
v AS (
  SELECT DISTINCT 'category' AS list, category AS value FROM fact WHERE category IS NOT NULL
  UNION SELECT DISTINCT 'account', account_name FROM fact WHERE account_name IS NOT NULL
  UNION SELECT DISTINCT 'group', category_group FROM categories WHERE category_group IS NOT NULL
)
SELECT list, value, CAST(row_number() OVER (PARTITION BY list ORDER BY value) AS INTEGER) AS position FROM v
"""

TOP_PURCHASES_SQL = _BASE + r"""
SELECT CAST(row_number() OVER (ORDER BY -amount DESC, txn_id) AS INTEGER) AS rank_no, txn_id, txn_date,
       merchant_name, category, CAST(-amount AS DECIMAL(12,2)) AS spent
FROM fact WHERE amount < 0 AND NOT is_transfer AND txn_date >= DATE '2025-01-01'
ORDER BY rank_no LIMIT 20
"""

WHY_CATEGORIZED_SQL = _BASE + r"""
SELECT txn_id, raw_description, clean_description, matched_pattern, merchant_name, category, category_source
FROM fact WHERE raw_description ILIKE '%ridely%' ORDER BY txn_id LIMIT 50
"""

LATEST_VS_PRIOR_SQL = _BASE + r""",
t AS (
  SELECT txn_month, CAST(spend AS DOUBLE) AS spend,
         avg(CAST(spend AS DOUBLE)) OVER (ORDER BY txn_month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS prior
  FROM totals
),
n AS (SELECT count(*) AS n FROM t),
last AS (SELECT * FROM t ORDER BY txn_month DESC LIMIT 1)
SELECT (SELECT txn_month FROM last) AS latest_month,
       CASE WHEN n >= 2 THEN (SELECT spend FROM last) ELSE (SELECT CAST(spend AS DOUBLE) FROM flows) END AS latest,
       CASE WHEN n >= 2 THEN (SELECT prior FROM last) END AS prior,
       CASE WHEN n >= 2 THEN (SELECT spend - prior FROM last) END AS delta
FROM n
"""

UNCATEGORIZED_TREND_SQL = _BASE + r""",
m AS (
  SELECT txn_month, CAST(sum(spend_amount) AS DECIMAL(22,2)) AS total,
         CAST(coalesce(sum(spend_amount) FILTER (WHERE category_source = 'bank'), 0) AS DECIMAL(22,2)) AS bank,
         CAST(coalesce(sum(spend_amount) FILTER (WHERE category_source = 'none'), 0) AS DECIMAL(22,2)) AS "none"
  FROM fact WHERE is_spend GROUP BY txn_month
)
SELECT txn_month, total, bank, "none",
       CASE WHEN total <> 0 THEN CAST(bank AS DOUBLE) / CAST(total AS DOUBLE) END AS guessed_share,
       CASE WHEN total <> 0 THEN CAST("none" AS DOUBLE) / CAST(total AS DOUBLE) END AS none_share
FROM m
"""

ACCOUNT_MONTHLY_FLOWS_SQL = _BASE + r"""
SELECT account_key, txn_month,
       CAST(coalesce(sum(spend_amount), 0) AS DECIMAL(22,2)) AS spend,
       CAST(coalesce(sum(amount) FILTER (WHERE category = 'Income'), 0) AS DECIMAL(22,2)) AS income,
       CAST(coalesce(-sum(amount) FILTER (WHERE is_transfer AND amount < 0), 0) AS DECIMAL(22,2)) AS transfers_out,
       CAST(coalesce(sum(amount) FILTER (WHERE is_transfer AND amount > 0), 0) AS DECIMAL(22,2)) AS transfers_in,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS net,
       count(*) AS "rows"
FROM fact GROUP BY account_key, txn_month
"""

ESSENTIAL_SPEND_SQL = _BASE + r""",
m AS (
  SELECT txn_month,
         CAST(coalesce(sum(spend_amount) FILTER (WHERE is_essential), 0) AS DECIMAL(22,2)) AS essential,
         CAST(coalesce(sum(spend_amount) FILTER (WHERE NOT coalesce(is_essential, false)), 0) AS DECIMAL(22,2))
           AS discretionary
  FROM fact WHERE is_spend GROUP BY txn_month
)
SELECT txn_month, essential, discretionary,
       CASE WHEN essential + discretionary <> 0
            THEN CAST(essential AS DOUBLE) / CAST(essential + discretionary AS DOUBLE) END AS share_essential
FROM m
"""


def account_coverage(canonical: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account: rows, date range, files and the longest stretch without a transaction.

    Gaps are taken between distinct dates, so the window per account runs
    over at most one row per calendar day, however many rows the account has.
    """
    stats = canonical.groupBy("account_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        F.count_distinct("source_file").alias("files"),
    )
    days = canonical.select("account_key", "txn_date").where(F.col("txn_date").isNotNull()).distinct()
    w = Window.partitionBy("account_key").orderBy("txn_date")
    gaps = (
        days.withColumn("gap", F.datediff("txn_date", F.lag("txn_date").over(w)))
        .groupBy("account_key")
        .agg(F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap_days"))
    )
    names = accounts.groupBy("account_key").agg(F.min("account_name").alias("account_name"))
    return stats.join(gaps, "account_key", "left").join(names, "account_key", "left").select(
        "account_key", "account_name", "rows", "first_date", "last_date", "files",
        F.coalesce("longest_gap_days", F.lit(0)).cast("int").alias("longest_gap_days"),
    )


def restated_months(old: DataFrame, new: DataFrame) -> DataFrame:
    """Monthly spend rows whose count or spend differ between two builds."""
    keys = ["txn_month", "category_group", "category"]
    o = old.select(*keys, F.col("txn_count").alias("old_count"), F.col("spend").alias("old_spend"))
    n = new.select(*[F.col(k).alias(f"_n_{k}") for k in keys],
                   F.col("txn_count").alias("new_count"), F.col("spend").alias("new_spend"))
    cond = [o[k].eqNullSafe(n[f"_n_{k}"]) for k in keys]
    joined = o.join(n, cond, "full_outer")
    return joined.select(
        *[F.coalesce(o[k], n[f"_n_{k}"]).alias(k) for k in keys],
        "old_count", "new_count", "old_spend", "new_spend",
    ).where(
        ~F.col("old_count").eqNullSafe(F.col("new_count")) | ~F.col("old_spend").eqNullSafe(F.col("new_spend"))
    )


def transfer_pairs_rounds(categorized: DataFrame, max_days: int = 5) -> DataFrame:
    """Mutual-first pairing repeated over still unpaired Transfer rows until no pair forms."""
    from spendloom.operators.transfers import pair_transfer_rounds
    from spendloom.plans.fact import transfer_rows

    return pair_transfer_rounds(transfer_rows(categorized), max_days)


def account_links(canonical: DataFrame, pairs: DataFrame) -> DataFrame:
    """Households: accounts joined transitively by transfer pairs, keyed by their smallest account.

    ``canonical`` holds categorised rows (txn_id, account_key, category); every account is a node.
    """
    from spendloom.operators.components import connected_components

    # only Transfer rows can be paired, so only they are looked up
    owner = canonical.where(F.col("category") == "Transfer").select("txn_id", "account_key")
    edges = (
        pairs.join(owner, "txn_id")
        .select("matched_txn_id", F.col("account_key").alias("src"))
        .join(owner.withColumnRenamed("txn_id", "matched_txn_id"), "matched_txn_id")
        .select("src", F.col("account_key").alias("dst"))
        .distinct()
    )
    nodes = canonical.select(F.col("account_key").alias("id")).where(F.col("id").isNotNull()).distinct()
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("account_key"), F.col("component").alias("group_key"), "group_size"
    )


def category_training_rows(fact: DataFrame) -> DataFrame:
    """Rule-labelled rows (one per distinct description, label and features) for the suggester."""
    from spendloom.operators.classify import tokens

    rows = fact.where(
        (F.col("category_source") == "rule") & F.col("clean_description").isNotNull()
        & (F.col("category") != "Uncategorized")
    )
    return rows.select(
        F.col("clean_description").alias("doc_id"),
        tokens(F.col("clean_description"), F.col("bank_category"), F.col("institution")).alias("tokens"),
        F.col("category").alias("label"),
    ).distinct()


def todo_documents(fact: DataFrame, todo: DataFrame) -> DataFrame:
    """Features of each to-do description: its words plus its most frequent bank label and institution."""
    from spendloom.operators.classify import tokens

    rows = fact.join(todo.select("clean_description").where(F.col("clean_description").isNotNull()),
                     "clean_description", "left_semi")
    feats = rows.groupBy("clean_description").agg(
        F.mode("bank_category", True).alias("bank_category"), F.mode("institution", True).alias("institution")
    )
    return feats.select(
        F.col("clean_description").alias("doc_id"),
        tokens(F.col("clean_description"), F.col("bank_category"), F.col("institution")).alias("tokens"),
    )


def category_suggest(fact: DataFrame, todo: DataFrame, categories: DataFrame) -> DataFrame:
    """A category of ``categories`` for every to-do description, learnt from what the rules decide."""
    from spendloom.operators.classify import predict, train

    known = categories.where("category <> 'Uncategorized'").select("category")
    weights, constants = train(category_training_rows(fact.join(known, "category", "left_semi")))
    guess = predict(todo_documents(fact, todo), weights, constants)
    return guess.select(
        F.col("doc_id").alias("clean_description"), F.col("label").alias("suggested"), "confidence"
    )


SUBSCRIPTION_TOTALS_SQL = "WITH " + FACT_SQL + SUBSCRIPTION_CTES + r"""
SELECT count(*) AS subscriptions, coalesce(sum(avg_amount), 0.0) AS per_month,
       coalesce(sum(annualized_cost), 0.0) AS per_year
FROM subs
"""

SUBSCRIPTION_STATUS_SQL = "WITH " + FACT_SQL + SUBSCRIPTION_CTES + r"""
SELECT account_key, merchant_name, next_expected,
       CAST(next_expected - DATE '2025-12-31' AS INTEGER) AS days_until,
       next_expected - DATE '2025-12-31' BETWEEN 0 AND 7 AS due_soon,
       next_expected - DATE '2025-12-31' < -10 AS lapsed,
       annualized_cost,
       CAST(row_number() OVER (ORDER BY annualized_cost DESC, account_key, merchant_name) AS INTEGER) AS rank_no
FROM subs
"""

ACCOUNT_COVERAGE_SQL = "WITH " + FACT_SQL + r""",
days AS (SELECT DISTINCT account_key, txn_date FROM canonical WHERE txn_date IS NOT NULL),
gaps AS (
  SELECT account_key, coalesce(max(gap), 0) AS longest_gap_days FROM (
    SELECT account_key, txn_date - lag(txn_date) OVER (PARTITION BY account_key ORDER BY txn_date) AS gap FROM days
  ) GROUP BY account_key
),
names AS (SELECT account_key, min(account_name) AS account_name FROM accounts GROUP BY account_key)
SELECT c.account_key, n.account_name, count(*) AS "rows", min(txn_date) AS first_date, max(txn_date) AS last_date,
       count(DISTINCT source_file) AS files, CAST(coalesce(any_value(g.longest_gap_days), 0) AS INTEGER) AS longest_gap_days
FROM canonical c LEFT JOIN gaps g ON g.account_key = c.account_key LEFT JOIN names n ON n.account_key = c.account_key
GROUP BY c.account_key, n.account_name
"""


TODO_VIEWS = ("all", "no_guess", "guessed")


def todo_view(todo: DataFrame, view: str = "all") -> DataFrame:
    """The to-do list narrowed for review: descriptions without a bank guess, with one, or all."""
    if view not in TODO_VIEWS:
        raise ValueError(f"view must be one of {TODO_VIEWS}")
    if view == "no_guess":
        return todo.where(F.col("bank_guess").isNull())
    if view == "guessed":
        return todo.where(F.col("bank_guess").isNotNull())
    return todo
