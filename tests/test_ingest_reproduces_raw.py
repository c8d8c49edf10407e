"""Parsing the statement files reproduces the loaded raw tables exactly (values and hashes)."""

from __future__ import annotations

import datetime as dt

from spendloom import jobs
from spendloom.plans import ingest as ing
from spendloom.sources.layouts import LAYOUTS


def test_loaded_files_reproduce_raw_rows(spark, small_dir):
    files = jobs.statement_files(spark, small_dir)
    current = jobs.ledger(spark, small_dir)
    for layout in LAYOUTS:
        raw = getattr(current, layout.table)
        incoming = ing.incoming_raw(files, layout.name, dt.datetime(2025, 1, 1))
        loaded = incoming.join(raw.select("source_file").distinct(), "source_file", "left_semi")
        cols = [c for c in raw.columns if c not in ("extracted_at", "source_file", "source_line")]
        parsed = loaded.select(*cols).distinct()
        assert parsed.count() > 0
        assert parsed.join(raw.select("txn_hash"), "txn_hash", "left_anti").count() == 0
        assert parsed.exceptAll(raw.select(*cols)).count() == 0
