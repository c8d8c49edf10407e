"""Private-data scan on made-up texts (none of the numbers or addresses is real)."""

from __future__ import annotations

from builders import listing

from spendloom.operators import privacy as pv


def texts(spark, content):
    return pv.scan_texts(listing(spark, [("/statements/a/notes.txt", content)]),
                         spark.createDataFrame([], "txn_hash string, memo string"),
                         spark.createDataFrame([], "txn_hash string, extended_details string"))


def test_cards_stand_alone_luhn_runs(spark):
    # made up for the test: 4111111111111111 is a well-known test number that passes Luhn
    content = "\n".join([
        "card 4111111111111111 on file",
        "ref 4111111111111112 fails luhn",
        "word4111111111111111 glued to a letter",
        "4111111111111111.5 followed by a dot",
        "twenty digits 41111111111111111111",
        "quoted '4111111111111111'\r",
    ])
    got = sorted((r.line_no, r.digits) for r in pv.scan_cards(texts(spark, content)).collect())
    assert got == [(1, "4111111111111111"), (6, "4111111111111111")]


def test_emails_outside_allow_list(spark):
    # made-up addresses
    content = "ask ops@example.com or ana.r+x@mail5.example.com\nor DESK@EXAMPLE.COM, bob@test.invalid."
    got = sorted((r.line_no, r.address) for r in pv.scan_emails(texts(spark, content)).collect())
    assert got == [(1, "ana.r+x@mail5.example.com"), (2, "bob@test.invalid")]


def test_binary_files_are_skipped_and_flagged(spark):
    files = listing(spark, [("/statements/a/s.pdf", "%PDF\x00 4111111111111111"),
                            ("/x/fixtures/big.csv", "a" * 9000)])
    rules = sorted((r.path, r.rule) for r in pv.scan_paths(files).collect())
    assert rules == [("/statements/a/s.pdf", "binary"), ("/statements/a/s.pdf", "blocked_extension"),
                     ("/x/fixtures/big.csv", "oversized")]
    empty = spark.createDataFrame([], "txn_hash string, memo string")
    assert pv.scan_cards(pv.scan_texts(files, empty, empty.withColumnRenamed("memo", "extended_details"))).count() == 0


def test_report_counts_findings_by_source_and_kind(spark):
    files = listing(spark, [("/s/a.txt", "4111111111111111\n4111111111111111 bob@test.invalid"), ("/s/b.pdf", "clean"), ("/s/c.csv", "clean")])  # made up
    memos = spark.createDataFrame([("h1", "for eve@test.invalid, ann@test.invalid")], "txn_hash string, memo string")
    found = pv.scan_texts(files, memos, spark.createDataFrame([], "txn_hash string, extended_details string"))
    report = pv.scan_report(pv.scan_cards(found), pv.scan_emails(found), pv.scan_paths(files))
    assert sorted(map(tuple, report.collect())) == [
        ("/s/a.txt", "card", 2), ("/s/a.txt", "email", 1), ("/s/b.pdf", "blocked_extension", 1), ("raw_card.memo:h1", "email", 2),
    ]
