"""Loading statement files into the raw layout tables.

discover -> layout -> drift -> records -> canonical amount -> occurrence ->
content hash -> rows of the load, merged into the raw tables on reading.  With
``strict`` any unknown header, undeclared column or unreadable amount or date
stops the run before anything is written; without it such files are left out
and such rows set aside in a quarantine table.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.operators.keys import content_hash, latest, upsert, with_occurrence
from spendloom.plans import build as bld
from spendloom.sources import statements as st
from spendloom.sources.statements import STATEMENTS_SQL
from spendloom.sources.layouts import BY_NAME, LAYOUTS, Layout, raw_columns, raw_schema
from spendloom.session import new_run_dir, shared_dir
from spendloom.tables import Ledger

RETURNED = ["layout", "txn_hash", "account_key", "occurrence_n", "amount"]


class IngestRejected(RuntimeError):
    """A strict load found statements or rows it cannot take; nothing was written."""


def checked_rows(statement_files: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Records with non-empty amounts, their canonical amount and validity flags.

    ``records`` (from ``judged_records``) may be passed when it is already
    materialised, so several steps share one parse of the files.
    """
    rows = records if records is not None else judged_records(statement_files)
    return rows.where(F.coalesce(F.col("amount_text"), F.lit("")) != "")


def judged_records(statement_files: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    return st.with_date_check(st.with_amount(st.parsed_records(statement_files, layouts)))


def hashed_rows(statement_files: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Rows with a valid amount, numbered within their file and keyed by content hash."""
    rows = checked_rows(statement_files, records).where(F.col("valid"))
    rows = with_occurrence(rows, ["date_text", "description", "amount"])
    return rows.withColumn(
        "txn_hash", content_hash(["account_key", "date_text", "description", "amount", "occurrence_n"])
    )


def occurrence_number(statement_files: DataFrame) -> DataFrame:
    return hashed_rows(statement_files).select("source_file", "source_line", "occurrence_n")


def txn_hash(statement_files: DataFrame) -> DataFrame:
    return hashed_rows(statement_files).select("source_file", "source_line", "account_key", "txn_hash")


def quarantine_bad_rows(statement_files: DataFrame, records: DataFrame | None = None) -> DataFrame:
    rows = checked_rows(statement_files, records).where(~F.col("valid") | ~F.col("date_ok"))
    reason = F.concat_ws(
        ",", F.when(~F.col("valid"), F.lit("amount")), F.when(~F.col("date_ok"), F.lit("date"))
    )
    return rows.select("source_file", "source_line", "layout", "amount_text", "date_text", reason.alias("reason"))


def incoming_raw(
    statement_files: DataFrame,
    layout: str | Layout,
    extracted_at: dt.datetime,
    require_date: bool = True,
    records: DataFrame | None = None,
) -> DataFrame:
    """Good rows of one layout shaped as its raw table (amount in canonical form)."""
    layout = BY_NAME[layout] if isinstance(layout, str) else layout
    records = judged_records(statement_files) if records is None else records
    rows = hashed_rows(statement_files, records.where(F.col("layout") == layout.name))  # a file has one layout
    if require_date:
        rows = rows.where(F.col("date_ok"))
    values = [
        F.col("amount").alias(c) if c == layout.amount_column else st.column_value(c).alias(c) for c in layout.columns
    ]
    return rows.select(
        "txn_hash", "account_key", *values, "occurrence_n", "source_file", "source_line",
        # without a zone, Python's times would be taken for the driver's local ones
        F.lit(extracted_at if extracted_at.tzinfo else extracted_at.replace(tzinfo=dt.timezone.utc)).alias("extracted_at"),
    )


RAW_ORDER = ("txn_hash", ["source_file", "source_line"])


def changes(existing: DataFrame, incoming: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Incoming rows whose key is new or whose bank columns differ from the existing row's."""
    values = F.struct("account_key", "occurrence_n", *columns)
    known = existing.select("txn_hash", values.alias("_values"))
    return incoming.withColumn("_now", values).join(known, "txn_hash", "left").where("NOT _values <=> _now").select(*existing.columns)


def merge_dedup(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert on txn_hash; incoming wins, the latest (source_file, source_line) among incoming copies."""
    return upsert(existing, incoming, "txn_hash", ["source_file", "source_line"])


def problems(statement_files: DataFrame, records: DataFrame | None = None, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """What a strict load refuses: unknown headers, undeclared columns, unreadable rows."""
    files = st.with_layout(statement_files, layouts)
    unknown = files.where(F.col("layout").isNull()).select(
        "path", F.lit("unknown_layout").alias("problem"), F.lit(None).cast("string").alias("detail")
    )
    drift = st.schema_drift(statement_files, layouts).select(
        "path", F.lit("drift").alias("problem"), F.concat_ws(".", "layout", "column_name").alias("detail")
    )
    bad = quarantine_bad_rows(statement_files, records).select(
        F.col("source_file").alias("path"), F.concat(F.lit("bad_"), F.col("reason")).alias("problem"),
        F.col("source_line").cast("string").alias("detail"),
    )
    return unknown.unionByName(drift).unionByName(bad)


@dataclass
class IngestResult:
    ledger: Ledger  # inputs with the load merged into the raw tables
    loads: dict[str, str]  # folders with the rows of this load, the rows set aside and the files left out
    merged: DataFrame  # returned rows: layout, txn_hash, account_key, occurrence_n, amount
    out_dir: str
    quarantine: DataFrame | None


def ingest_statements(
    spark: SparkSession,
    statement_files: DataFrame,
    current: Ledger,
    strict: bool = True,
    out_dir: str | None = None,
    extracted_at: dt.datetime | None = None,
    mode: str = "errorifexists",
    only_changes: bool = False,
) -> IngestResult:
    """Load every statement file on top of the raw tables.

    Only the rows of the load are written, one per key; the raw tables in the
    result merge them with the earlier ones when they are read.  With
    ``only_changes``, rows that the raw tables hold already, with equal values
    in all bank columns, are not part of the load.
    """
    # parse every file once; the check, the three layouts and the quarantine read the written records
    shared_dir(spark)
    records = judged_records(statement_files, current.layouts).checkpoint()
    if strict:
        rejected = bld.write_table(problems(statement_files, records, current.layouts), new_run_dir(spark, "rejected"))
        found = rejected.groupBy("problem").agg(F.count("*").alias("n"), F.max("detail").alias("detail")).orderBy("problem").collect()
        if found:
            counts = "; ".join(f"{r.n} {r.problem}{f' (such as {r.detail})' if r.detail else ''}" for r in found)
            raise IngestRejected(f"statements rejected, no raw table written: {counts}; all in {rejected.inputFiles()[0].rpartition('/')[0]}")
    out_dir = out_dir or new_run_dir(spark, "raw")
    stamp = extracted_at or dt.datetime.now(dt.timezone.utc)
    tables, loads = {}, {}
    for layout in current.layouts:
        existing = current.table(layout.table)
        existing = existing.select(*[
            F.col(c) if c in existing.columns else F.lit(None).cast("string").alias(c) for c in raw_columns(layout)
        ])
        incoming = incoming_raw(statement_files, layout, stamp, records=records)
        if only_changes:
            incoming = changes(existing, incoming, layout.columns)
        load = latest([existing.limit(0), incoming], *RAW_ORDER)
        loads[layout.table] = os.path.join(out_dir, layout.table)
        tables[layout.table] = latest([existing, bld.write_table(load, loads[layout.table], mode=mode)], *RAW_ORDER)
    quarantine = None
    if not strict:
        loads["quarantine"] = os.path.join(out_dir, "quarantine")
        quarantine = bld.write_table(quarantine_bad_rows(statement_files, records), loads["quarantine"], mode=mode)
        left_out = problems(statement_files, records, current.layouts).where("problem IN ('unknown_layout', 'drift')")
        loads["left_out"] = os.path.join(out_dir, "left_out")
        bld.write_table(left_out, loads["left_out"], mode=mode)
    new_ledger = current.with_(**tables, merged=True)
    return IngestResult(new_ledger, loads, merged_rows(new_ledger), out_dir, quarantine)


def merged_rows(ledger: Ledger) -> DataFrame:
    """Keys, identity and amount of all raw rows, with their layout."""
    return reduce(DataFrame.unionByName, [
        ledger.table(own.table).select(F.lit(own.name).alias("layout"), *RETURNED[1:-1], F.col(own.amount_column).alias("amount")) for own in ledger.layouts
    ])


def without_rows(ledger: Ledger) -> Ledger:
    """The ledger with empty raw tables that have every declared column (for a rebuild from nothing)."""
    spark = ledger.accounts.sparkSession
    return ledger.with_(**{own.table: spark.createDataFrame([], raw_schema(own)) for own in ledger.layouts})


def loaded_sources(raw_tables: list[DataFrame]) -> DataFrame:
    parts = [t.select("source_file", "extracted_at") for t in raw_tables]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("source_file").isNotNull())
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.max("extracted_at").alias("last_extracted_at")
    )


def new_files(statement_files: DataFrame, loaded: DataFrame, built_at: str = "2025-11-08 06:00:00") -> DataFrame:
    files = st.discover_files(statement_files)
    known = loaded.select(F.col("source_file").alias("rel_path")).distinct().withColumn("_known", F.lit(True))
    flagged = files.join(known, "rel_path", "left")
    reason = F.when(F.col("_known").isNull(), "new").when(
        F.col("mtime") > F.lit(built_at).cast("timestamp"), "modified"
    )
    return flagged.select("path", "rel_path", "mtime", reason.alias("reason")).where(F.col("reason").isNotNull())


def ingest_summary(statement_files: DataFrame, current: Ledger) -> DataFrame:
    """Per statement file: layout, status and record counts of one non-strict load."""
    shared_dir(statement_files.sparkSession)
    files = st.with_layout(statement_files).select("path", "rel_path", "layout")
    drift = st.schema_drift(statement_files).select("path").distinct().withColumn("_drift", F.lit(True))
    # the files are parsed once; every count below reads the written records
    recs = judged_records(statement_files).drop("_fields", "_cols").checkpoint()
    per_file = recs.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.coalesce(F.col("amount_text"), F.lit("")) == "").alias("dropped"),
    )
    checked = checked_rows(statement_files, recs)
    bad = checked.where(~F.col("valid") | ~F.col("date_ok")).groupBy("path").agg(F.count(F.lit(1)).alias("bad"))
    hashes = hashed_rows(statement_files, recs).where(F.col("date_ok")).select("path", "txn_hash").distinct()
    existing = (
        current.raw_checking.select("txn_hash")
        .unionByName(current.raw_card.select("txn_hash"))
        .unionByName(current.raw_amex.select("txn_hash"))
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    keys = hashes.join(existing, "txn_hash", "left").groupBy("path").agg(
        F.count_if(F.col("_known").isNull()).alias("new_keys"),
        F.count_if(F.col("_known")).alias("known_keys"),
    )
    status = (
        F.when(F.col("layout").isNull(), "unknown_layout").when(F.col("_drift"), "drift").otherwise("loaded")
    )
    loaded = status == "loaded"

    def count(c):
        return F.when(loaded, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("long").alias(c)

    joined = (
        files.join(drift, "path", "left").join(per_file, "path", "left").join(bad, "path", "left").join(keys, "path", "left")
    )
    return joined.select(
        "path", "layout", status.alias("status"),
        count("records"), count("dropped"), count("bad"), count("new_keys"), count("known_keys"),
    )


def staged_dates(ledger: Ledger) -> DataFrame:
    """(account_key, txn_date) of every raw row, dated as staging dates it."""
    from spendloom.functions.dates import us_date

    parts = [
        ledger.raw_checking.select("account_key", us_date(F.col("posting_date")).alias("txn_date")),
        ledger.raw_card.select("account_key", us_date(F.col("transaction_date")).alias("txn_date")),
        ledger.raw_amex.select("account_key", us_date(F.col("date")).alias("txn_date")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def late_rows(statement_files: DataFrame, current: Ledger) -> DataFrame:
    """Incoming rows not loaded yet but dated on or before their account's latest loaded date."""
    from spendloom.functions.dates import try_us_date

    loaded_max = staged_dates(current).groupBy("account_key").agg(F.max("txn_date").alias("loaded_max"))
    existing = (
        current.raw_checking.select("txn_hash")
        .unionByName(current.raw_card.select("txn_hash"))
        .unionByName(current.raw_amex.select("txn_hash"))
    )
    incoming = (
        hashed_rows(statement_files).where(F.col("date_ok"))
        .select("txn_hash", "account_key", try_us_date(F.col("date_text")).alias("txn_date"))
        .distinct()
        .join(existing, "txn_hash", "left_anti")
    )
    return incoming.join(loaded_max, "account_key", "inner").where(F.col("txn_date") <= F.col("loaded_max")).select(
        "txn_hash", "account_key", "txn_date", "loaded_max",
        F.datediff("loaded_max", "txn_date").cast("int").alias("days_late"),
    )


def duplicate_exports(statement_files: DataFrame) -> DataFrame:
    """Groups of files with byte-identical content.

    Candidates are found by (SHA-256, length) so only 64-character digests
    are shuffled; the few candidate files are then grouped by their content
    itself, which keeps the answer exact.
    """
    digest = statement_files.select(
        "path", F.sha2(F.encode(F.col("content"), "UTF-8"), 256).alias("_h"), F.length("content").alias("_n")
    )
    groups = digest.groupBy("_h", "_n").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
    candidates = digest.join(groups, ["_h", "_n"], "left_semi").select("path")
    with_content = statement_files.join(candidates, "path", "left_semi")
    dup = with_content.groupBy("content").agg(
        F.min("path").alias("first_path"),
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("path")).alias("paths"),
    )
    return dup.where(F.col("copies") > 1).select("first_path", "copies", "paths")


def same_day_repeats(ledger: Ledger) -> DataFrame:
    parts = []
    for layout in LAYOUTS:
        raw = getattr(ledger, layout.table)
        parts.append(
            raw.groupBy("account_key", F.col(layout.date_column).alias("date_text"), "description", "amount")
            .agg(F.count(F.lit(1)).alias("repeats"), F.max("occurrence_n").alias("max_occurrence"))
            .where(F.col("repeats") >= 2)
            .select(F.lit(layout.name).alias("layout"), "account_key", "date_text", "description", "amount",
                    "repeats", "max_occurrence")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])



# Reference SQL (DuckDB) for the load queries, over the raw tables and statement_files views.

_RAW_UNION = r"""
raw_all AS (
  SELECT 'chase_checking' AS layout, txn_hash, account_key, posting_date AS date_text, description, amount,
         occurrence_n, source_file, extracted_at FROM raw_checking
  UNION ALL
  SELECT 'chase_card', txn_hash, account_key, transaction_date, description, amount,
         occurrence_n, source_file, extracted_at FROM raw_card
  UNION ALL
  SELECT 'amex', txn_hash, account_key, "date", description, amount,
         occurrence_n, source_file, extracted_at FROM raw_amex
)
"""

LOADED_SOURCES_SQL = "WITH " + _RAW_UNION + r"""
SELECT source_file, count(*) AS "rows", max(extracted_at) AS last_extracted_at
FROM raw_all WHERE source_file IS NOT NULL GROUP BY source_file
"""

NEW_FILES_SQL = "WITH " + STATEMENTS_SQL + "," + _RAW_UNION + r"""
SELECT path, rel_path, mtime,
       CASE WHEN rel_path NOT IN (SELECT source_file FROM raw_all WHERE source_file IS NOT NULL) THEN 'new'
            ELSE 'modified' END AS reason
FROM files
WHERE rel_path NOT IN (SELECT source_file FROM raw_all WHERE source_file IS NOT NULL)
   OR mtime > TIMESTAMPTZ '2025-11-08 06:00:00+00'
"""

DUPLICATE_EXPORTS_SQL = r"""
SELECT min(path) AS first_path, count(*) AS copies, list_sort(list(path)) AS paths
FROM statement_files GROUP BY content HAVING count(*) > 1
"""

SAME_DAY_REPEATS_SQL = "WITH " + _RAW_UNION + r"""
SELECT layout, account_key, date_text, description, amount, count(*) AS repeats, max(occurrence_n) AS max_occurrence
FROM raw_all GROUP BY layout, account_key, date_text, description, amount HAVING count(*) >= 2
"""

LATE_ROWS_SQL = "WITH " + STATEMENTS_SQL + "," + _RAW_UNION + r""",
loaded_max AS (
  SELECT account_key, max(CAST(strptime(date_text, '%m/%d/%Y') AS DATE)) AS loaded_max FROM raw_all GROUP BY account_key
),
incoming AS (
  SELECT DISTINCT txn_hash, account_key, CAST(strptime(date_text, '%m/%d/%Y') AS DATE) AS txn_date
  FROM hashed WHERE date_ok AND txn_hash NOT IN (SELECT txn_hash FROM raw_all)
)
SELECT i.txn_hash, i.account_key, i.txn_date, m.loaded_max, CAST(m.loaded_max - i.txn_date AS INTEGER) AS days_late
FROM incoming i JOIN loaded_max m USING (account_key) WHERE i.txn_date <= m.loaded_max
"""

MERGE_DEDUP_SQL = "WITH " + STATEMENTS_SQL + r""",
incoming AS (
  SELECT txn_hash, arg_max(struct_pack(account_key := account_key, description := description, amount := amount,
                                       occurrence_n := occurrence_n), (source_file, source_line)) AS r
  FROM hashed WHERE layout = 'chase_card' GROUP BY txn_hash
)
SELECT txn_hash, r.account_key, r.description, r.amount, CAST(r.occurrence_n AS BIGINT) AS occurrence_n,
       true AS from_incoming
FROM incoming
UNION ALL
SELECT txn_hash, account_key, description, amount, occurrence_n, false
FROM raw_card WHERE txn_hash NOT IN (SELECT txn_hash FROM incoming)
"""

INGEST_SUMMARY_SQL = "WITH " + STATEMENTS_SQL + "," + _RAW_UNION + r""",
per_file AS (
  SELECT path, count(*) AS records, count(*) FILTER (WHERE coalesce(amount_text, '') = '') AS dropped
  FROM cells GROUP BY path
),
bad AS (SELECT path, count(*) AS bad FROM normalized WHERE NOT valid OR NOT date_ok GROUP BY path),
keys AS (
  SELECT path, count(*) FILTER (WHERE NOT known) AS new_keys, count(*) FILTER (WHERE known) AS known_keys
  FROM (SELECT DISTINCT path, txn_hash, txn_hash IN (SELECT txn_hash FROM raw_all) AS known
        FROM hashed WHERE date_ok)
  GROUP BY path
),
status AS (
  SELECT path, layout,
         CASE WHEN layout IS NULL THEN 'unknown_layout'
              WHEN path IN (SELECT path FROM drift) THEN 'drift' ELSE 'loaded' END AS status
  FROM detected
)
SELECT s.path, s.layout, s.status,
       CAST(CASE WHEN s.status = 'loaded' THEN coalesce(p.records, 0) ELSE 0 END AS BIGINT) AS records,
       CAST(CASE WHEN s.status = 'loaded' THEN coalesce(p.dropped, 0) ELSE 0 END AS BIGINT) AS dropped,
       CAST(CASE WHEN s.status = 'loaded' THEN coalesce(b.bad, 0) ELSE 0 END AS BIGINT) AS bad,
       CAST(CASE WHEN s.status = 'loaded' THEN coalesce(k.new_keys, 0) ELSE 0 END AS BIGINT) AS new_keys,
       CAST(CASE WHEN s.status = 'loaded' THEN coalesce(k.known_keys, 0) ELSE 0 END AS BIGINT) AS known_keys
FROM status s LEFT JOIN per_file p USING (path) LEFT JOIN bad b USING (path) LEFT JOIN keys k USING (path)
"""
