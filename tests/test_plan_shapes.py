"""Physical plans keep the properties the design relies on at scale."""

from __future__ import annotations

import datetime as dt

from spendloom import jobs
from spendloom.operators import transfers as tr
from spendloom.plans import categorize as cat
from spendloom.plans import fact as fct
from spendloom.plans import ingest, marts, quality, staging
from spendloom.plans.build import Build


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_categorize_never_shuffles_the_rows(spark, tiny_dir):
    lg = jobs.ledger(spark, tiny_dir)
    cleaned = staging.with_clean_description(staging.union_accounts(lg.raw_checking, lg.raw_card, lg.raw_amex))
    plan = plan_of(cat.categorize(cleaned, lg.merchant_rules, lg.category_map))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "Exchange hashpartitioning" not in plan


def test_pairing_and_last_charges_limit_before_the_shuffle(spark, tiny_dir):
    b = jobs.ledger_build(spark, tiny_dir)
    pairing = plan_of(tr.pair_transfers(fct.transfer_rows(b.categorized_full)))
    assert "WindowGroupLimit" in pairing
    prices = plan_of(marts.subscription_price_change(b.fact))
    assert "WindowGroupLimit" in prices


def test_scans_read_only_needed_columns(spark, tiny_dir):
    fact = jobs.fact_transactions(spark, tiny_dir)
    plan = plan_of(marts.monthly_spend(fact))
    read_schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0] if "ReadSchema: " in plan else plan
    assert "raw_description" not in read_schema


def test_only_transfers_are_shuffled_to_their_matches(spark, tiny_dir):
    b = jobs.ledger_build(spark, tiny_dir)
    given = b.categorized_full, b.transfer_pairs, b.ledger.accounts, b.ledger.categories
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, -1)  # as if there were very many matches
    try:
        large = fct.fact_transactions(*given, limit=0)
        plan = large._jdf.queryExecution().optimizedPlan().toString()
        joined = plan[plan.index("Join LeftOuter, (txn_id") :]
        assert "SortMergeJoin [txn_id" in plan_of(large) and "= Transfer)" in joined.split("Relation")[0]
    finally:
        spark.conf.unset(threshold)
    assert sorted(large.collect(), key=str) == sorted(fct.fact_transactions(*given).collect(), key=str)


def test_data_tests_shuffle_digests_of_long_values(spark, tiny_dir):
    b = jobs.ledger_build(spark, tiny_dir)
    plan = quality.dq_summary(b.models(), b.fact)._jdf.queryExecution().optimizedPlan().toString()
    assert "unhex(md5(" in plan


def test_files_are_numbered_for_their_own_layout_only(spark, tiny_dir):
    rows = ingest.incoming_raw(jobs.statement_files(spark, tiny_dir), "amex", dt.datetime(2025, 1, 1))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    window = plan.index("Window [")
    assert "= amex)" in plan[window:] and "= amex)" not in plan[:window]


def test_merged_rows_are_counted_without_merging_again(spark, tiny_dir):
    loaded = ingest.ingest_statements(spark, jobs.statement_files(spark, tiny_dir), jobs.ledger(spark, tiny_dir), strict=False).ledger
    build = Build(spark, loaded)
    assert build.raw_counts() == {name: loaded.table(name).count() for name in loaded.raw_tables}
    assert "Exchange" not in plan_of(build.staged)
