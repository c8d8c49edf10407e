"""Previews and suggestions for rules, against hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import ledger

from spendloom.plans import analytics as an


def test_suggested_merchants_keep_their_signs(spark):
    todo = spark.createDataFrame([("RIDELY *TRIP", "Rideshare", 1), ("ÉCLAIR 7TH ST", None, 2), (None, None, 3)], "clean_description string, bank_guess string, rank_no int")
    assert sorted(map(tuple, an.rule_suggestions(todo).collect())) == [
        ("RIDELY *TRIP", "RIDELY *TRIP%", "Ridely *trip", "Rideshare", 1), ("ÉCLAIR 7TH ST", "ÉCLAIR 7TH ST%", "Éclair 7th St", None, 2),
    ]
