"""Statement parsing: layouts, CSV dialect, canonical amounts, occurrence numbers and hashes.

Every statement below is made up for the test.
"""

from __future__ import annotations

import hashlib

import pytest
from builders import ledger, listing
from pyspark.sql import functions as F

from spendloom.plans import ingest as ing
from spendloom.sources import statements as st

CHECKING_HEADER = "Details,Posting Date,Description,Amount,Type,Balance,Check or Slip #"
CARD_HEADER = "Transaction Date,Post Date,Description,Category,Type,Amount,Memo"
AMEX_BASIC = "Date,Description,Amount"
ROOT = "/statements"


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_layouts_and_unknown_header(spark):
    files = listing(spark, [
        (f"{ROOT}/chk/a.csv", CHECKING_HEADER + "\nDEBIT,01/02/2025,SHOP,-1.00,ACH,10.00,,\n"),
        (f"{ROOT}/crd/b.CSV", CARD_HEADER + "\n01/02/2025,01/03/2025,SHOP,Food,Sale,-1.00,\n"),
        (f"{ROOT}/amx/c.csv", "﻿" + AMEX_BASIC + "\r\n01/02/2025,SHOP,1.00\r\n"),
        (f"{ROOT}/chk/d.csv", "When,What,How Much\n01/02/2025,X,1\n"),
        (f"{ROOT}/chk/e.csv", ""),
        (f"{ROOT}/chk/notes.txt", "not a statement"),
    ])
    got = {r.path.rsplit("/", 1)[1]: (r.header, r.layout) for r in st.layout_detect(files).collect()}
    assert got["a.csv"][1] == "chase_checking"
    assert got["b.CSV"][1] == "chase_card"
    assert got["c.csv"] == ("Date,Description,Amount", "amex")
    assert got["d.csv"][1] is None
    assert got["e.csv"] == ("", None)
    assert "notes.txt" not in got


def test_drift_names_layout_and_column(spark):
    files = listing(spark, [(f"{ROOT}/crd/x.csv", CARD_HEADER + ",Merchant Code\n01/02/2025,01/02/2025,A,B,Sale,-1.00,,5411\n")])
    assert rows_of(st.schema_drift(files), "layout", "column_name") == [("chase_card", "merchant_code")]
    with pytest.raises(ing.IngestRejected, match="merchant_code"):
        ing.ingest_statements(spark, files, ledger(spark), strict=True)


def test_csv_dialect(spark):
    content = (
        AMEX_BASIC + "\n"
        + '01/05/2025,"CAFE ""LUNA"", DOWNTOWN",12.5\n'
        + "\n"
        + '01/06/2025,"MULTI\nLINE SHOP",  7  \n'
        + "01/07/2025,   ,3.00\n"
        + "01/08/2025,EMPTY AMOUNT,\n"
        + "01/09/2025,AFTER,1\n"
    )
    files = listing(spark, [(f"{ROOT}/amx/s.csv", content)])
    rows = rows_of(st.parse_statement_rows(files), "source_line", "description", "amount_text")
    assert rows == [
        (2, 'CAFE "LUNA", DOWNTOWN', "12.5"),
        (3, "MULTI\nLINE SHOP", "7"),
        (4, "", "3.00"),
        (6, "AFTER", "1"),
    ]


def test_checking_extra_trailing_field_is_ignored(spark):
    files = listing(spark, [(f"{ROOT}/chk/a.csv", CHECKING_HEADER + "\nDEBIT,1/2/2025,SHOP,-1.5,ACH,9.00,,\n")])
    raw = ing.incoming_raw(files, "chase_checking", ing.dt.datetime(2025, 1, 1))
    row = raw.collect()[0]
    assert (row.posting_date, row.amount, row.balance, row.check_or_slip) == ("1/2/2025", "-1.50", "9.00", None)


@pytest.mark.parametrize("text,expected", [
    ("1.005", "1.00"), ("1.015", "1.02"), ("-0.00", "-0.00"), ("-0", "-0.00"), ("1,204.5", "1204.50"),
    ("10.125", "10.12"), ("+7", "7.00"), ("$12.00", None), ("-3.10 CR", None), ("abc", None),
    ("1.0050000000000000001", "1.01"), ("123456789012345678901.00", "123456789012345678901.00"), ("-99995e-3", "-100.00"),
    ("1e25", "1" + "0" * 25 + ".00"), ("-1e-30", "-0.00"),
])
def test_canonical_amount(spark, text, expected):
    files = listing(spark, [(f"{ROOT}/amx/a.csv", AMEX_BASIC + f'\n01/02/2025,X,"{text}"\n')])
    row = st.normalize_amount(files).collect()[0]
    assert row.amount == expected
    assert row.valid == (expected is not None)


def test_repeats_get_occurrence_numbers_and_distinct_hashes(spark):
    line = "01/02/2025,01/02/2025,COFFEE,Food,Sale,-4.00,\n"
    files = listing(spark, [(f"{ROOT}/crd/a.csv", CARD_HEADER + "\n" + line + line)])
    rows = rows_of(ing.hashed_rows(files), "source_line", "occurrence_n", "txn_hash")
    assert [r[1] for r in rows] == [1, 2]
    assert rows[0][2] != rows[1][2]
    payload = "crd|01/02/2025|COFFEE|-4.00|1"
    assert rows[0][2] == hashlib.sha256(payload.encode()).hexdigest()


def test_same_record_two_files_one_folder_one_row_other_folder_other_hash(spark):
    body = AMEX_BASIC + "\n06/19/2026,AUTOPAY PAYMENT - THANK YOU,-388.2\n"
    files = listing(spark, [(f"{ROOT}/gold/a.csv", body), (f"{ROOT}/gold/b.csv", body), (f"{ROOT}/other/a.csv", body)])
    result = ing.ingest_statements(spark, files, ledger(spark), strict=False)
    merged = result.merged.collect()
    assert len(merged) == 2
    hashes = {r.account_key: r.txn_hash for r in merged}
    assert hashes["gold"] == hashlib.sha256(b"gold|06/19/2026|AUTOPAY PAYMENT - THANK YOU|-388.20|1").hexdigest()
    assert hashes["gold"] != hashes["other"]


def test_layout_without_files_gives_empty_table_with_all_columns(spark):
    files = listing(spark, [(f"{ROOT}/amx/a.csv", AMEX_BASIC + "\n01/02/2025,X,1\n")])
    result = ing.ingest_statements(spark, files, ledger(spark), strict=False)
    assert result.ledger.raw_checking.count() == 0
    assert "check_or_slip" in result.ledger.raw_checking.columns
    assert result.ledger.raw_amex.where(F.col("card_member").isNull()).count() == 1


def test_quarantine_and_strict(spark):
    files = listing(spark, [(f"{ROOT}/amx/a.csv", AMEX_BASIC + "\n13/40/2025,X,1\n01/02/2025,Y,$5\n01/03/2025,Z,2\n")])
    bad = rows_of(ing.quarantine_bad_rows(files), "source_line", "reason")
    assert bad == [(2, "date"), (3, "amount")]
    with pytest.raises(ing.IngestRejected):
        ing.ingest_statements(spark, files, ledger(spark), strict=True)
    loaded = ing.ingest_statements(spark, files, ledger(spark), strict=False)
    assert [r.amount for r in loaded.merged.collect()] == ["2.00"]
    assert loaded.quarantine.count() == 2


def test_merge_is_idempotent_and_incoming_wins(spark):
    body = AMEX_BASIC + "\n01/02/2025,SHOP,1\n01/03/2025,CAFE,2\n"
    files = listing(spark, [(f"{ROOT}/amx/a.csv", body)])
    first = ing.ingest_statements(spark, files, ledger(spark), strict=False)
    again = ing.ingest_statements(spark, files, first.ledger, strict=False)
    cols = ("layout", "txn_hash", "account_key", "occurrence_n", "amount")
    assert rows_of(first.merged, *cols) == rows_of(again.merged, *cols)
    assert first.merged.count() == 2


def test_statement_folder_on_disk(spark, tmp_path):
    # made-up exports written to a temporary folder
    (tmp_path / "amx").mkdir()
    (tmp_path / "amx" / "jan.csv").write_text(AMEX_BASIC + "\n01/02/2025,SHOP,1.5\n", encoding="utf-8")
    (tmp_path / "amx" / "notes.txt").write_text("nothing here", encoding="utf-8")
    files = st.read_statement_folder(spark, str(tmp_path))
    assert files.count() == 2
    listed = st.discover_files(files).collect()
    assert [(r.rel_path, r.account_key, r.size) for r in listed] == [("amx/jan.csv", "amx", 44)]
    assert rows_of(st.normalize_amount(files), "amount") == [("1.50",)]
