"""The command line lists every job and runs one over a tables folder."""

from __future__ import annotations

from spendloom.__main__ import job_names, main


def test_lists_jobs(capsys):
    names = job_names()
    assert {"monthly_spend", "fact_transactions", "refresh_publish", "scan_report"} <= set(names)
    assert "ledger" not in names and "ledger_build" not in names
    main(["list"])
    assert "monthly_spend" in capsys.readouterr().out.split()


def test_runs_a_job_to_parquet(spark, tiny_dir, tmp_path):
    out = tmp_path / "bounds"
    main(["run", "period_bounds", "--tables", tiny_dir, "--out", str(out)])
    assert spark.read.parquet(str(out)).count() == 5
