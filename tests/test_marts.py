"""Marts and period analytics on hand-made ledgers."""

from __future__ import annotations

import datetime as dt

from builders import ledger

from spendloom.plans import analytics as an
from spendloom.plans.build import Build

RULES = [("SUB %", "Sub", "Subscriptions", 10), ("MARKET%", "Market", "Groceries", 10)]


def card_row(i, date, description, amount, account="c1"):
    return {"account_key": account, "transaction_date": date.strftime("%m/%d/%Y"), "description": description,
            "amount": amount, "txn_hash": f"h{i:03d}"}


def charges(start, gaps, description, amount="-10.00"):
    rows, day = [], start
    rows.append((day, description, amount))
    for g in gaps:
        day = day + dt.timedelta(days=g)
        rows.append((day, description, amount))
    return rows


def build(spark, rows, **kw):
    card = [card_row(i, d, desc, amt) for i, (d, desc, amt) in enumerate(rows)]
    return Build(spark, ledger(spark, card=card, rules=RULES, **kw))


def test_subscriptions_per_merchant(spark):
    d0 = dt.date(2025, 1, 1)
    rules = [(f"SUB {c}%", f"Sub {c}", "Subscriptions", 10) for c in "ABCDE"]
    rows = (charges(d0, [25, 35], "SUB A") + charges(d0, [24, 30], "SUB B") + charges(d0, [30, 36], "SUB C")
            + charges(d0, [30], "SUB D") + charges(d0, [0, 30, 30], "SUB E"))
    card = [card_row(i, d, desc, amt) for i, (d, desc, amt) in enumerate(rows)]
    b = Build(spark, ledger(spark, card=card, rules=rules))
    subs = {r.merchant_name: r for r in b.subscriptions.collect()}
    assert set(subs) == {"Sub A"}
    a = subs["Sub A"]
    assert (a.charge_count, a.avg_amount, a.avg_gap_days, a.annualized_cost) == (3, 10.0, 30.0, 120.0)
    assert a.next_expected == dt.date(2025, 3, 2) + dt.timedelta(days=30)


def test_refund_lowers_month_spend_and_zero_spend_shares(spark):
    d = dt.date(2025, 2, 3)
    b = build(spark, [(d, "MARKET ONE", "-50.00"), (d, "MARKET ONE", "20.00")])
    ms = b.monthly_spend.collect()
    assert [(r.category, float(r.spend), r.txn_count) for r in ms] == [("Groceries", 30.0, 2)]
    empty = build(spark, [(d, "PAYROLL", "100.00")], categories=[("Uncategorized", "U", False, False)])
    cov = {r.category_source: (float(r.spend), r.share) for r in an.coverage_by_source(empty.fact).collect()}
    assert cov == {"rule": (0.0, 0.0), "bank": (0.0, 0.0), "none": (0.0, 0.0)}
    flows = an.period_flows(empty.fact, "2025-01-01", "2025-12-31").first()
    assert flows.savings_rate is None or flows.income != 0


def test_latest_vs_prior_uses_present_months(spark):
    rows = [(dt.date(2025, m, 5), "MARKET ONE", f"-{m}0.00") for m in (1, 2, 4, 6)]
    b = build(spark, rows)
    got = an.latest_vs_prior(b.monthly_spend, b.fact, "2025-01-01", "2025-06-30").first()
    assert got.latest_month == dt.date(2025, 6, 1)
    assert (got.latest, got.prior) == (60.0, (10 + 20 + 40) / 3)
    one = an.latest_vs_prior(b.monthly_spend, b.fact, "2025-06-01", "2025-06-30").first()
    assert (one.latest_month, one.latest, one.prior) == (dt.date(2025, 6, 1), 60.0, None)
    none = an.latest_vs_prior(b.monthly_spend, b.fact, "2026-01-01", "2026-06-30").first()
    assert (none.latest_month, none.latest) == (None, 0.0)


def test_marts_sum_to_fact(spark, tiny_dir):
    from pyspark.sql import functions as F

    from spendloom import jobs

    fact = jobs.fact_transactions(spark, tiny_dir)
    total = fact.where("is_spend").agg(F.sum("spend_amount")).first()[0]
    assert jobs.monthly_spend(spark, tiny_dir).agg(F.sum("spend")).first()[0] == total
    assert jobs.spend_by_merchant(spark, tiny_dir).agg(F.sum("spent")).first()[0] == total


def test_todo_views_split_the_list(spark, tiny_dir):
    from spendloom import jobs

    todo = jobs.uncategorized_todo(spark, tiny_dir)
    parts = [an.todo_view(todo, v).count() for v in ("no_guess", "guessed")]
    assert sum(parts) == an.todo_view(todo).count() == todo.count()
    first_guessed = an.todo_view(todo, "guessed").agg({"rank_no": "min"}).first()[0]
    assert first_guessed is None or first_guessed > parts[0]
