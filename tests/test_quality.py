"""The test suite's summary against the separate tests, and against hand-worked failures."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import ledger

from spendloom import jobs
from spendloom.plans import quality as dq
from spendloom.plans.build import Build


def counts(frame, *name):
    found = {}
    for r in frame.collect():
        key = "".join(r[part] if part in frame.columns else part for part in name)
        found[key] = found.get(key, 0) + (r["failures"] if "failures" in frame.columns else 1)
    return found


@pytest.mark.parametrize("broken", [False, True])
def test_summary_counts_what_the_tests_report(spark, tiny_dir, broken):
    build = jobs.ledger_build(spark, tiny_dir)
    models, fact = build.models(), build.fact
    if broken:  # made-up faults
        fact = fact.unionByName(fact.limit(3).selectExpr(*(
            {"account_key": "NULL AS account_key", "category_source": "'guess' AS category_source"}.get(c, c) for c in fact.columns
        )))
        models = {**models, "fact_transactions": fact, "accounts": models["accounts"].where("account_type <> 'credit'")}
    want = dict.fromkeys(dq.severities(), 0)
    want |= counts(dq.dq_not_null(models), "not_null:", "model", ".", "column_name")
    want |= counts(dq.dq_unique(models), "unique:", "model", ".", "column_name")
    want |= counts(dq.dq_relationships(models), "relationships:", "child")
    want |= counts(dq.dq_accepted_values(models), "accepted_values:", "test")
    for test in (dq.dq_card_inflows, dq.dq_unmatched_transfers, dq.dq_uncategorized_share):
        want[test.__name__] = test(fact).count()
    rows = {r.test: r for r in dq.dq_summary(models, fact).collect()}
    total = rows.pop("_all")
    assert {t: r.failures for t, r in rows.items()} == want
    assert total.failures == sum(want.values())
    assert total.blocks == any(n and dq.severities()[t] == "error" for t, n in want.items())


def test_merchant_of_two_accounts_is_no_duplicate(spark):
    charges = [
        {"account_key": a, "transaction_date": d.strftime("%m/%d/%Y"), "description": "RENT", "amount": "-900.00", "txn_hash": f"{a}{d}"}
        for a in ("c1", "c2") for d in (dt.date(2025, m, 1) for m in range(1, 6))
    ]
    build = Build(spark, ledger(spark, card=charges, accounts=[("c1", "chase", "A", "credit"), ("c2", "chase", "B", "credit")]))
    assert build.subscriptions.count() == 2
    assert dq.dq_unique(build.models()).isEmpty()
    assert not dq.dq_summary(build.models(), build.fact).where("blocks").collect()


def test_each_model_is_read_at_most_twice(spark, tiny_dir):
    build = jobs.ledger_build(spark, tiny_dir)
    models, fact = build.models(), build.fact
    plan = dq.dq_summary(models, fact)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") <= len(models) + 1 + 2  # the canonical rows come from three raw tables
