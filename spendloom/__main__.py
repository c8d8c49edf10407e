"""Command line: run a refresh or any job over a folder of ledger tables.

    python -m spendloom refresh --tables /data/ledger [--no-ingest] [--rebuild] [--lenient]
    python -m spendloom run monthly_spend --tables /data/ledger [--out /data/out/monthly_spend]
    python -m spendloom load --tables /data/ledger --folder /data/statements --warehouse /data/warehouse
    python -m spendloom list

With --warehouse, a command goes on from what is published there and publishes there itself.
On a cluster, submit this file with spark-submit, which chooses the master.
"""

from __future__ import annotations

import argparse
import inspect

from spendloom import jobs
from spendloom.plans.warehouse import WAREHOUSE_CONF


def job_names() -> list[str]:
    """Every public job of ``spendloom.jobs`` that takes (spark, tables_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        sig = inspect.signature(fn)
        needed = [p.name for p in sig.parameters.values() if p.default is p.empty]
        if needed == ["spark", "tables_dir"] and sig.return_annotation in ("DataFrame",):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spendloom", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="build, test and publish a new version")
    refresh.add_argument("--tables", required=True)
    refresh.add_argument("--no-ingest", action="store_true")
    refresh.add_argument("--rebuild", action="store_true")
    refresh.add_argument("--lenient", action="store_true", help="set bad files and rows aside instead of failing")
    run = sub.add_parser("run", help="run one job and show or write its result")
    run.add_argument("job", choices=job_names())
    run.add_argument("--tables", required=True)
    run.add_argument("--out", help="write the result as parquet here instead of showing it")
    load = sub.add_parser("load", help="load the exports in a folder that holds one folder for each account")
    load.add_argument("--tables", required=True)
    load.add_argument("--folder", required=True)
    for command in (refresh, run, load):
        command.add_argument("--warehouse", help="folder of the published tables that all commands share")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return
    from spendloom.session import build_session

    spark = build_session()
    if args.warehouse:
        spark.conf.set(WAREHOUSE_CONF, args.warehouse)
    if args.command == "refresh":
        summary = jobs.refresh_publish(
            spark, args.tables, ingest=not args.no_ingest, rebuild=args.rebuild, strict=not args.lenient
        )
        summary.show(200, truncate=False)
    elif args.command == "load":
        jobs.load_statement_folder(spark, args.tables, args.folder).groupBy("layout", "in_folder").count().show()
    else:
        result = getattr(jobs, args.job)(spark, args.tables)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(50, truncate=False)


if __name__ == "__main__":
    main()
