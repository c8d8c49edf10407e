"""Household reports against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from spendloom.plans.households import household_budget_pace, transfer_pairs_within_households

HOUSEHOLDS = [("a1", 1), ("a2", 1), ("b1", 2), ("b2", 2), ("x", None)]


@pytest.fixture(scope="module")
def households(spark):
    return spark.createDataFrame(HOUSEHOLDS, "account_key string, household_id long")


def test_strangers_with_equal_amounts_never_pair(spark, households):
    day = dt.date(2025, 3, 10)
    rows = [
        ("t1", "a1", day, "-500.00"), ("t2", "b1", day, "500.00"),  # same day, but strangers
        ("t3", "a2", day + dt.timedelta(2), "500.00"),
        ("t4", "b2", day + dt.timedelta(9), "-500.00"),  # too late for t2
        ("t5", "x", day, "-70.00"), ("t6", "y", day, "70.00"),  # no household
    ]
    table = spark.createDataFrame(
        [(i, a, d, Decimal(n), "Transfer") for i, a, d, n in rows],
        "txn_id string, account_key string, txn_date date, amount decimal(12,2), category string",
    )
    got = transfer_pairs_within_households(table, households).collect()
    assert sorted(map(tuple, got)) == [("t1", "t3", 1), ("t3", "t1", 1)]


def test_pace_compares_the_month_so_far_with_the_budget(spark, households):
    rows = [
        ("a1", "Food", dt.date(2025, 7, 1), "200.00", True), ("a2", "Food", dt.date(2025, 9, 30), "100.00", True),
        ("a1", "Food", dt.date(2025, 10, 1), "70.00", True), ("a2", "Food", dt.date(2025, 10, 20), "-8.00", True),
        ("a1", "Food", dt.date(2025, 6, 30), "999.00", True), ("a1", "Food", dt.date(2025, 10, 21), "999.00", True),
        ("a1", "Food", dt.date(2025, 10, 2), None, False),
        ("x", "Fun", dt.date(2025, 10, 3), "5.00", True),
    ]
    fact = spark.createDataFrame(
        [(a, g, d, n and Decimal(n), s) for a, g, d, n, s in rows],
        "account_key string, category_group string, txn_date date, spend_amount decimal(12,2), is_spend boolean",
    )
    got = {(r.owner, r.category_group): r for r in household_budget_pace(fact, households, dt.date(2025, 10, 20)).collect()}
    assert set(got) == {("1", "Food"), ("x", "Fun")}
    food, fun = got["1", "Food"], got["x", "Fun"]
    assert (food.budget, food.spent) == (100, 62) and food.expected == pytest.approx(2000 / 31)
    assert food.pace == pytest.approx(62 * 31 / 2000)
    assert (fun.budget, fun.spent, fun.expected, fun.pace) == (0, 5, 0, None)
