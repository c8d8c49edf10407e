"""The lasting warehouse: versions, concurrent writers, loads that add only their rows, lasting seeds."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import listing
from test_publish import clean_ledger

from spendloom import jobs
from spendloom.plans.build import Build
from spendloom.plans.ingest import ingest_statements
from spendloom.plans.warehouse import WAREHOUSE_CONF, PublishConflict, Warehouse
from spendloom.session import new_run_dir

HEADER = "Details,Posting Date,Description,Amount,Type,Balance,Check or Slip #"


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, new_run_dir(spark, "warehouse-test"))


@pytest.fixture
def lasting(spark):
    """A session whose jobs share one warehouse."""
    spark.conf.set(WAREHOUSE_CONF, new_run_dir(spark, "warehouse-test"))
    yield
    spark.conf.unset(WAREHOUSE_CONF)


def purchase(day: str, text: str, amount: str = "-5.00") -> str:
    """A made-up statement line."""
    return f"DEBIT,{day},{text},{amount},DEBIT_CARD,1.00,,\n"


def test_a_version_is_claimed_once(warehouse):
    first = warehouse.publish(None, {"t": ["a"]}, kept="yes")
    warehouse.publish(first, {"t": ["b"]})
    with pytest.raises(PublishConflict):
        warehouse.publish(first, {"t": ["c"]})
    assert warehouse.current().tables == {"t": ["b"]} and warehouse.current().notes == {"kept": "yes"}


def test_loads_are_merged_once_for_all_models(spark):
    files = listing(spark, [("/s/k1/feb.csv", HEADER + "\n" + purchase("02/03/2025", "MARKET TWO"))])
    build = Build(spark, ingest_statements(spark, files, clean_ledger(spark)).ledger)
    assert build.fact.count() == build.canonical.count() > 1
    assert "Exchange" not in build.cleaned._jdf.queryExecution().executedPlan().toString()


def test_accounts_and_rules_last(spark, tiny_dir, lasting):
    given = jobs.ledger(spark, tiny_dir)
    proposed = jobs.register_accounts(spark, tiny_dir)
    warehouse, version = jobs.published(spark)
    assert version.number == 1
    assert warehouse.read("accounts").count() == proposed.count()
    assert {r.status for r in jobs.register_accounts(spark, tiny_dir).collect()} == {"kept"}

    changed = jobs.save_rule_drafts(spark, tiny_dir)
    now = {r.txn_id: r for r in jobs.fact_transactions(spark, tiny_dir).collect()}
    assert changed.count() > 0
    for r in changed.collect():
        assert (r.new_category, r.new_merchant) == (now[r.txn_id].category, now[r.txn_id].merchant_name)
    assert jobs.save_rule_drafts(spark, tiny_dir).count() == 0
    assert jobs.ledger(spark, tiny_dir).merchant_rules.count() > given.merchant_rules.count()

    added = jobs.rebuild_after_rule_change(spark, tiny_dir)
    assert added.where("category = 'Pets'").count() == jobs.fact_transactions(spark, tiny_dir).where("category = 'Pets'").count() > 0
