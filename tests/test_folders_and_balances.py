"""Loading a folder from disk, and gaps in running balances."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import raw_rows

from spendloom import jobs
from spendloom.plans.balances import balance_gaps
from spendloom.sources.statements import account_exports


def test_gaps_in_the_running_balance(spark):
    rows = [  # account, day, amount, balance
        ("a", "01/02/2025", "-10.00", "90.00"),  # opening: 100.00 before
        ("a", "1/2/2025", "5.00", "95.00"),
        ("a", "01/05/2025", "-5.00", "90.00"),
        ("a", "01/09/2025", "-1.00", "80.00"),  # gap: 81.00 before
        ("a", "01/09/2025", "0.00", "80.00"),  # explained by the other 80.00
        ("a", "01/12/2025", "0.00", "70.00"),  # gap: only its own balance fits
        ("a", "01/15/2025", "-5.00", "90.00"),  # gap: 95.00 was too long ago
        ("a", "01/15/2025", "-1.00", None), ("a", "01/16/2025", "-1.00", "n/a"),
        ("b", "01/15/2025", "-4.00", "1,086.00"),  # opening
    ]
    raw = raw_rows(spark, "raw_checking", [dict(account_key=a, posting_date=d, amount=x, balance=b) for a, d, x, b in rows])
    got = sorted((r.txn_hash, r.txn_date.day, r.balance_before, r.previous_date, r.kind) for r in balance_gaps(raw).collect())
    day = lambda d: dt.date(2025, 1, d)
    assert got == [
        ("raw_checking-0", 2, Decimal("100.00"), None, "opening"), ("raw_checking-3", 9, Decimal("81.00"), day(5), "gap"),
        ("raw_checking-5", 12, Decimal("70.00"), day(9), "gap"), ("raw_checking-6", 15, Decimal("95.00"), day(12), "gap"),
        ("raw_checking-9", 15, Decimal("1090.00"), None, "opening"),
    ]


def test_job_loads_all_statements_first(spark, tiny_dir):
    rows = jobs.balance_gaps(spark, tiny_dir)
    assert rows.select("txn_hash").distinct().count() == rows.count() > 0
