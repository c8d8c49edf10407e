"""Data tests of a build.  Each test returns its failing rows.

Severity 'error' blocks publishing a build, 'warn' does not.  The suite
(:func:`dq_summary`) reads each model once: a row gives one finding for each
test that needs its value, and all findings are counted together.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.plans.fact import FACT_SQL
from spendloom.plans.marts import MART_CTES

NOT_NULL_TESTS = {
    "union_accounts": ["txn_id", "account_key", "txn_date", "amount"],
    "categorize": ["category", "category_source"],
    "fact_transactions": [
        "txn_id", "txn_date", "txn_month", "account_key", "category", "category_source", "amount", "is_transfer",
    ],
    "merchant_dim": ["merchant_name"],
    "subscriptions": ["merchant_name"],
    "monthly_spend": ["spend_key"],
    "accounts": ["account_key", "institution", "account_type"],
    "categories": ["category", "category_group", "is_spend"],
}

# Columns joined by a comma must be unique together.
UNIQUE_TESTS = [
    ("union_accounts", "txn_id"),
    ("fact_transactions", "txn_id"),
    ("transfer_pairs", "txn_id"),
    ("merchant_dim", "merchant_name"),
    ("monthly_spend", "spend_key"),
    ("subscriptions", "account_key,merchant_name"),
    ("uncategorized_todo", "clean_description"),
    ("accounts", "account_key"),
    ("categories", "category"),
    ("merchant_rules", "pattern"),
]

# (child model, child column, parent model, parent column)
RELATIONSHIP_TESTS = [
    ("fact_transactions", "account_key", "accounts", "account_key"),
    ("fact_transactions", "category", "categories", "category"),
    ("merchant_rules", "category", "categories", "category"),
    ("category_map", "category", "categories", "category"),
    ("transfer_pairs", "matched_txn_id", "fact_transactions", "txn_id"),
]

# (model, column, allowed values)
ACCEPTED_VALUES_TESTS = [
    ("accounts", "institution", ("chase", "amex")),
    ("category_map", "institution", ("chase", "amex")),
    ("accounts", "account_type", ("checking", "savings", "credit")),
    ("fact_transactions", "category_source", ("rule", "bank", "none")),
]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dq_not_null(models: Mapping[str, DataFrame]) -> DataFrame:
    """Null counts for every not-null test, zero counts included (one scan per model)."""
    parts = []
    for model, columns in NOT_NULL_TESTS.items():
        counts = models[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns]
        )
        parts.append(
            counts.select(F.lit(model).alias("model"), F.explode(stacked).alias("t")).select(
                "model", "t.column_name", F.col("t.failures").cast("long").alias("failures")
            )
        )
    return _union_all(parts)


def value_of(columns: str) -> Column:
    """Text of one column, or of several joined by '|'; null if any is null."""
    first, *others = columns.split(",")
    return F.concat(F.col(first).cast("string"), *(part for c in others for part in (F.lit("|"), F.col(c).cast("string"))))


def dq_unique(models: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for model, column in UNIQUE_TESTS:
        dup = (
            models[model].groupBy(value_of(column).alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("value").isNotNull() & (F.col("occurrences") > 1))
        )
        parts.append(dup.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "occurrences"))
    return _union_all(parts)


def dq_relationships(models: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for child, ccol, parent, pcol in RELATIONSHIP_TESTS:
        values = (
            models[child].where(F.col(ccol).isNotNull())
            .groupBy(F.col(ccol).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        parents = models[parent].select(F.col(pcol).alias("value")).where(F.col("value").isNotNull()).distinct()
        missing = values.join(parents, "value", "left_anti")
        parts.append(
            missing.select(
                F.lit(f"{child}.{ccol}").alias("child"), F.lit(f"{parent}.{pcol}").alias("parent"),
                F.col("value").cast("string").alias("value"), "rows",
            )
        )
    return _union_all(parts)


def dq_accepted_values(models: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for model, column, allowed in ACCEPTED_VALUES_TESTS:
        bad = (
            models[model].where(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        parts.append(bad.select(F.lit(f"{model}.{column}").alias("test"), "value", "rows"))
    return _union_all(parts)


VIOLATION_COLUMNS = ["txn_id", "account_key", "txn_date", "amount", "raw_description"]


CARD_INFLOW = "category = 'Transfer' AND account_type = 'credit' AND amount <= 0"
UNMATCHED_TRANSFER = "is_transfer AND transfer_matched_txn_id IS NULL"


def dq_card_inflows(fact: DataFrame) -> DataFrame:
    return fact.where(CARD_INFLOW).select(*VIOLATION_COLUMNS)


def dq_unmatched_transfers(fact: DataFrame) -> DataFrame:
    return fact.where(UNMATCHED_TRANSFER).select(*VIOLATION_COLUMNS)


def dq_uncategorized_share(fact: DataFrame, threshold: float = 0.05) -> DataFrame:
    agg = fact.where(F.col("is_spend")).agg(
        F.coalesce(F.sum(F.when(F.col("category") == "Uncategorized", F.col("spend_amount"))), F.lit(0))
        .cast("decimal(22,2)").alias("uncategorized_spend"),
        F.sum("spend_amount").cast("decimal(22,2)").alias("total_spend"),
    )
    ratio = F.when(F.col("total_spend") != 0, F.col("uncategorized_spend") / F.col("total_spend"))
    return agg.where(ratio > threshold).select(
        "uncategorized_spend", "total_spend",
        F.round(F.lit(100) * ratio, 1).cast("double").alias("pct"),
    )


def findings(models: Mapping[str, DataFrame], institutions: Collection[str] = ()) -> DataFrame:
    """(test, value, role): what each row of each model contributes to each test, one scan for each model.

    role 'row' is a failing row; 'unique' and 'value' are values to count and to
    judge; 'child' values need an equal one with role 'parent'.  ``institutions``
    are allowed beside the usual ones.
    """
    found: dict[str, list[Column]] = {}

    def add(model: str, test: str, role: str, value: Column) -> None:
        finding = F.struct(F.lit(test).alias("test"), value.alias("value"), F.lit(role).alias("role"))
        found.setdefault(model, []).append(F.when(value.isNotNull(), finding))

    failing = lambda condition: F.when(condition, F.lit(""))
    for model, columns in NOT_NULL_TESTS.items():
        for c in columns:
            add(model, f"not_null:{model}.{c}", "row", failing(F.col(c).isNull()))
    for model, columns in UNIQUE_TESTS:
        add(model, f"unique:{model}.{columns}", "unique", value_of(columns))
    for child, column, parent, key in RELATIONSHIP_TESTS:
        add(child, f"relationships:{child}.{column}", "child", F.col(column))
        add(parent, f"relationships:{child}.{column}", "parent", F.col(key))
    for model, column, allowed in ACCEPTED_VALUES_TESTS:
        allowed = {*allowed, *institutions} if column == "institution" else allowed
        add(model, f"accepted_values:{model}.{column}", "value", F.when(~F.col(column).isin(list(allowed)), F.col(column)))
    add("fact_transactions", "dq_card_inflows", "row", failing(F.expr(CARD_INFLOW)))
    add("fact_transactions", "dq_unmatched_transfers", "row", failing(F.expr(UNMATCHED_TRANSFER)))
    return _union_all([models[m].select(F.explode(F.array_compact(F.array(*own))).alias("f")).select("f.*") for m, own in found.items()])


def severities() -> dict[str, str]:
    """Every test of the suite with its severity."""
    errors = [f"not_null:{m}.{c}" for m, columns in NOT_NULL_TESTS.items() for c in columns]
    errors += [f"unique:{m}.{c}" for m, c in UNIQUE_TESTS]
    errors += [f"relationships:{m}.{c}" for m, c, _, _ in RELATIONSHIP_TESTS]
    errors += [f"accepted_values:{m}.{c}" for m, c, _ in ACCEPTED_VALUES_TESTS]
    return dict.fromkeys([*errors, "dq_card_inflows"], "error") | dict.fromkeys(["dq_unmatched_transfers", "dq_uncategorized_share"], "warn")


def dq_summary(models: Mapping[str, DataFrame], fact: DataFrame, institutions: Collection[str] = ()) -> DataFrame:
    """Failures per test with severity; the last row '_all' sums them and says whether to block."""
    has = lambda role: F.count_if(F.col("role") == role)
    # values are told apart by 16 bytes each, as the ids of all rows are among them
    found = findings({**models, "fact_transactions": fact}, institutions).withColumn("value", F.unhex(F.md5("value")))
    values = found.groupBy("test", "value").agg(
        has("row").alias("rows"),
        ((has("unique") > 1) | (has("value") > 0) | (has("child") > 0) & (has("parent") == 0)).cast("long").alias("bad"),
    )
    counted = values.groupBy("test").agg(F.sum(F.col("rows") + F.col("bad")).alias("failures"))
    share = dq_uncategorized_share(fact).agg(F.lit("dq_uncategorized_share").alias("test"), F.count("*").alias("failures"))
    names = fact.sparkSession.createDataFrame(list(severities().items()), "test string, severity string").coalesce(1)
    tests = names.join(counted.unionByName(share), "test", "left").withColumn("failures", F.coalesce("failures", F.lit(0)))
    tests = tests.withColumn("blocks", (F.col("severity") == "error") & (F.col("failures") > 0))
    # each test counts for itself and for '_all'
    both = tests.withColumn("test", F.explode(F.array("test", F.lit("_all"))))
    failures = F.sum("failures")
    overall = F.when(F.max("blocks"), "error").when(failures > 0, "warn").otherwise("pass")
    return both.groupBy("test").agg(
        F.when(F.col("test") == "_all", overall).otherwise(F.max("severity")).alias("severity"),
        failures.alias("failures"),
        F.when(failures == 0, "pass").otherwise("fail").alias("status"),
        F.max("blocks").alias("blocks"),
    ).orderBy(F.col("test") == "_all", "test")


# Reference SQL (DuckDB) for the data tests, generated from the same test lists.
_CTE = {
    "union_accounts": "canonical", "categorize": "categorized", "fact_transactions": "fact",
    "merchant_dim": "md", "subscriptions": "subs", "monthly_spend": "ms", "uncategorized_todo": "todo",
    "transfer_pairs": "pair_rows", "accounts": "accounts", "categories": "categories",
    "merchant_rules": "merchant_rules", "category_map": "category_map",
}
_MODELS_SQL = "WITH " + FACT_SQL + MART_CTES

DQ_NOT_NULL_SQL = _MODELS_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {_CTE[m]}"
    for m, cols in NOT_NULL_TESTS.items() for c in cols
)

DQ_UNIQUE_SQL = _MODELS_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, value, count(*) AS occurrences "
    f"FROM (SELECT CAST({c.replace(',', " || '|' || ")} AS VARCHAR) AS value FROM {_CTE[m]}) t "
    "WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1"
    for m, c in UNIQUE_TESTS
)

DQ_RELATIONSHIPS_SQL = _MODELS_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{ch}.{cc}' AS child, '{p}.{pc}' AS parent, CAST({cc} AS VARCHAR) AS value, count(*) AS \"rows\" "
    f"FROM {_CTE[ch]} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {_CTE[p]} WHERE {pc} IS NOT NULL) "
    f"GROUP BY {cc}"
    for ch, cc, p, pc in RELATIONSHIP_TESTS
)

DQ_ACCEPTED_VALUES_SQL = _MODELS_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}.{c}' AS test, {c} AS value, count(*) AS \"rows\" FROM {_CTE[m]} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in allowed)}) GROUP BY {c}"
    for m, c, allowed in ACCEPTED_VALUES_TESTS
)

DQ_CARD_INFLOWS_SQL = _MODELS_SQL + """
SELECT txn_id, account_key, txn_date, amount, raw_description FROM fact
WHERE """ + CARD_INFLOW

DQ_UNMATCHED_TRANSFERS_SQL = _MODELS_SQL + """
SELECT txn_id, account_key, txn_date, amount, raw_description FROM fact
WHERE """ + UNMATCHED_TRANSFER

DQ_UNCATEGORIZED_SHARE_SQL = _MODELS_SQL + """
SELECT uncategorized_spend, total_spend,
       round(100 * CAST(uncategorized_spend AS DOUBLE) / CAST(total_spend AS DOUBLE), 1) AS pct
FROM (
  SELECT CAST(coalesce(sum(spend_amount) FILTER (WHERE category = 'Uncategorized'), 0) AS DECIMAL(22,2))
           AS uncategorized_spend,
         CAST(sum(spend_amount) AS DECIMAL(22,2)) AS total_spend
  FROM fact WHERE is_spend
) t
WHERE total_spend <> 0 AND CAST(uncategorized_spend AS DOUBLE) / CAST(total_spend AS DOUBLE) > 0.05"""
