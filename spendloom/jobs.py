"""Jobs over a folder of ledger tables: each takes (spark, tables_dir) and returns a DataFrame.

Builds are shared within a session: the first job that needs the categorised
rows, the fact table or a mart writes it under the shared folder, later jobs
on the same unchanged tables read it back.

With ``spark.spendloom.warehouse`` set to a folder, jobs that load, register or
edit publish there, and all jobs read and go on from what is published; the
tables in ``tables_dir`` only supply what the warehouse lacks.  Without it, each
job starts from these tables and publishes to a warehouse of its own.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.operators import privacy as pv
from spendloom.operators import refunds as rf
from spendloom.plans import analytics as an
from spendloom.plans import balances as bal
from spendloom.plans import categorize as cat
from spendloom.plans import households as hh
from spendloom.plans import ingest as ing
from spendloom.plans import marts as mt
from spendloom.plans import accounts as ac
from spendloom.plans import history as hist
from spendloom.plans import publish as pub
from spendloom.plans import quality as dq
from spendloom.plans import rules as rl
from spendloom.plans import staging
from spendloom.plans.build import Build, write_table
from spendloom.plans.incremental import RETURNED, incremental_refresh as refresh_months
from spendloom.plans.warehouse import WAREHOUSE_CONF, Version, Warehouse, hadoop_path, session_warehouse
from spendloom.session import new_run_dir
from spendloom.sources import statements as stm
from spendloom.sources.layouts import OTHER_BANK, Layout
from spendloom.streaming import ingest as stream_ingest
from spendloom.streaming import monthly_spend as stream_spend
from spendloom.tables import RAW_TABLES, SEED_TABLES, Ledger, read_table, table_path

_BUILDS: dict[tuple, Build] = {}


def _fingerprint(spark: SparkSession, tables_dir: str) -> tuple:
    """Modification time and size of every input table, so changed tables get a new build."""
    stamp = []
    for name in RAW_TABLES + SEED_TABLES:
        fs, path = hadoop_path(spark, table_path(tables_dir, name))
        if fs.exists(path):
            status = fs.getFileStatus(path)
            stamp.append((name, status.getModificationTime(), status.getLen()))
        else:
            stamp.append((name, None, None))
    return tuple(stamp)


def published(spark: SparkSession) -> tuple[Warehouse, Version | None]:
    """The session's warehouse and its current version; none where the session names no warehouse."""
    warehouse = session_warehouse(spark)
    return warehouse, warehouse.current() if spark.conf.get(WAREHOUSE_CONF, None) else None


def ledger_build(spark: SparkSession, tables_dir: str) -> Build:
    """The published models, or else the session's build for ``tables_dir`` (made on first use)."""
    warehouse, version = published(spark)
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"), _fingerprint(spark, tables_dir))
    if version:
        key = (*key, warehouse.root, version.number)
    if key not in _BUILDS:
        given = Ledger.read(spark, tables_dir)
        _BUILDS[key] = warehouse.build(given, version) if version else Build(spark, given)
    return _BUILDS[key]


def forget_builds() -> None:
    """Drop the per-session build memo so the next job rebuilds from the tables."""
    _BUILDS.clear()


def ledger(spark: SparkSession, tables_dir: str) -> Ledger:
    """The raw tables and seeds as published, or else those in ``tables_dir``."""
    warehouse, version = published(spark)
    return warehouse.ledger(Ledger.read(spark, tables_dir), version)


# --- staging and categorisation ---------------------------------------------------------

def stage_checking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_checking(ledger(spark, tables_dir).raw_checking)


def stage_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_card(ledger(spark, tables_dir).raw_card)


def stage_amex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_amex(ledger(spark, tables_dir).raw_amex)


def union_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = ledger(spark, tables_dir)
    return staging.union_accounts(lg.raw_checking, lg.raw_card, lg.raw_amex)


def clean_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.clean_descriptions(union_accounts(spark, tables_dir))


def categorize_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = ledger(spark, tables_dir)
    cleaned = staging.with_clean_description(staging.union_accounts(lg.raw_checking, lg.raw_card, lg.raw_amex))
    return cat.categorize_rules(cleaned, lg.merchant_rules)


def categorize_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = ledger(spark, tables_dir)
    return cat.categorize_bank(staging.union_accounts(lg.raw_checking, lg.raw_card, lg.raw_amex), lg.category_map)


def categorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_build(spark, tables_dir).categorized


def transfer_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_build(spark, tables_dir).transfer_candidates


def transfer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_build(spark, tables_dir).transfer_pairs


def fact_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_build(spark, tables_dir).fact


def monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_build(spark, tables_dir).monthly_spend


def merchant_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_build(spark, tables_dir).merchant_dim


def subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_build(spark, tables_dir).subscriptions


def uncategorized_todo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_build(spark, tables_dir).uncategorized_todo


# --- period analytics ---------------------------------------------------------------------



def period_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.period_bounds(ledger_build(spark, tables_dir).fact)


def period_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.period_flows(ledger_build(spark, tables_dir).fact)


def subscription_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.subscription_totals(ledger_build(spark, tables_dir).subscriptions)


def uncategorized_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.uncategorized_summary(ledger_build(spark, tables_dir).fact)


def coverage_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.coverage_by_source(ledger_build(spark, tables_dir).fact)


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.monthly_totals(ledger_build(spark, tables_dir).monthly_spend)


def monthly_highlight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.monthly_highlight(ledger_build(spark, tables_dir).monthly_spend)


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = ledger_build(spark, tables_dir)
    return an.category_share(b.monthly_spend, b.fact)


def txn_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.txn_search(ledger_build(spark, tables_dir).fact)


def txn_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.txn_totals(an.txn_search(ledger_build(spark, tables_dir).fact))


def spend_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.spend_by_merchant(ledger_build(spark, tables_dir).fact)


def pivot_month_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.pivot_month_category(ledger_build(spark, tables_dir).monthly_spend)


def option_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = ledger_build(spark, tables_dir)
    return an.option_lists(b.fact, b.ledger.categories)


def top_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.top_purchases(ledger_build(spark, tables_dir).fact)


def why_categorized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.why_categorized(ledger_build(spark, tables_dir).fact)


def latest_vs_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = ledger_build(spark, tables_dir)
    return an.latest_vs_prior(b.monthly_spend, b.fact)


def subscription_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.subscription_status(ledger_build(spark, tables_dir).subscriptions)


def uncategorized_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.uncategorized_trend(ledger_build(spark, tables_dir).fact)


def account_monthly_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.account_monthly_flows(ledger_build(spark, tables_dir).fact)


def essential_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.essential_spend(ledger_build(spark, tables_dir).fact)


def merchant_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.merchant_count_approx(ledger_build(spark, tables_dir).fact)


def spend_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.spend_quantiles_approx(ledger_build(spark, tables_dir).fact)


def rule_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.rule_suggestions(ledger_build(spark, tables_dir).uncategorized_todo)


# --- rules ----------------------------------------------------------------------------------

def rule_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = ledger(spark, tables_dir)
    return rl.rule_conflicts(read_table(spark, tables_dir, "rule_drafts"), lg.merchant_rules, lg.categories)


def rule_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.rule_preview(ledger_build(spark, tables_dir).fact, read_table(spark, tables_dir, "rule_drafts"))


def rule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    build = ledger_build(spark, tables_dir)
    return rl.rule_audit(build.fact, build.ledger.merchant_rules)


def refund_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rf.refund_matches(ledger_build(spark, tables_dir).fact)


# --- data tests -----------------------------------------------------------------------------

def dq_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq.dq_not_null(ledger_build(spark, tables_dir).models())


def dq_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq.dq_unique(ledger_build(spark, tables_dir).models())


def dq_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq.dq_relationships(ledger_build(spark, tables_dir).models())


def dq_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq.dq_accepted_values(ledger_build(spark, tables_dir).models())


def dq_card_inflows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq.dq_card_inflows(ledger_build(spark, tables_dir).fact)


def dq_unmatched_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq.dq_unmatched_transfers(ledger_build(spark, tables_dir).fact)


def dq_uncategorized_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq.dq_uncategorized_share(ledger_build(spark, tables_dir).fact)


def dq_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = ledger_build(spark, tables_dir)
    return dq.dq_summary(b.models(), b.fact)


# --- statements and ingest ------------------------------------------------------------------



def statement_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "statement_files")


def discover_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stm.discover_files(statement_files(spark, tables_dir))


def layout_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stm.layout_detect(statement_files(spark, tables_dir))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stm.schema_drift(statement_files(spark, tables_dir))


def parse_statement_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stm.parse_statement_rows(statement_files(spark, tables_dir))


def normalize_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stm.normalize_amount(statement_files(spark, tables_dir))


def occurrence_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.occurrence_number(statement_files(spark, tables_dir))


def txn_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.txn_hash(statement_files(spark, tables_dir))


def merge_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    import datetime as dt

    lg = ledger(spark, tables_dir)
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    incoming = ing.incoming_raw(statement_files(spark, tables_dir), "chase_card", stamp, require_date=False)
    merged = ing.merge_dedup(lg.raw_card, incoming)
    return merged.select("txn_hash", "account_key", "description", "amount", "occurrence_n", "from_incoming")


def loaded_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = ledger(spark, tables_dir)
    return ing.loaded_sources([lg.raw_checking, lg.raw_card, lg.raw_amex])


def new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.new_files(statement_files(spark, tables_dir), loaded_sources(spark, tables_dir))


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    bad = ing.quarantine_bad_rows(statement_files(spark, tables_dir))
    return write_table(bad, os.path.join(new_run_dir(spark, "quarantine"), "quarantine"))


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.ingest_summary(statement_files(spark, tables_dir), ledger(spark, tables_dir))


def load_statement_folder(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Load the exports below ``folder`` (one folder for each account) and publish the raw tables.

    Returns every key of the merged tables; ``in_folder`` tells those that the
    folder holds.  The version's tables ``left_out`` and ``quarantine`` list what
    wasn't loaded.
    """
    loaded = pub.load(spark, session_warehouse(spark), Ledger.read(spark, tables_dir), stm.account_exports(spark, folder))
    parts = []
    for layout in loaded.ledger.layouts:
        own = spark.read.parquet(loaded.loads[layout.table]).select("txn_hash", F.lit(True).alias("_here"))
        parts.append(loaded.ledger.table(layout.table).join(own, "txn_hash", "left").select(
            F.lit(layout.name).alias("layout"), "txn_hash", "account_key", "occurrence_n", "amount",
            F.coalesce("_here", F.lit(False)).alias("in_folder"), "source_file",
        ))
    return reduce(DataFrame.unionByName, parts)


def balance_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in the checking accounts' running balance, once all statement files are loaded."""
    loaded = ing.ingest_statements(spark, statement_files(spark, tables_dir), ledger(spark, tables_dir), strict=False)
    return bal.balance_gaps(loaded.ledger.raw_checking)


def ingest_statements(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    result = ing.ingest_statements(spark, statement_files(spark, tables_dir), ledger(spark, tables_dir), strict)
    return result.merged


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.late_rows(statement_files(spark, tables_dir), ledger(spark, tables_dir))


def duplicate_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.duplicate_exports(statement_files(spark, tables_dir))


def same_day_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.same_day_repeats(ledger(spark, tables_dir))


def account_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = ledger_build(spark, tables_dir)
    return an.account_coverage(b.canonical, b.ledger.accounts)


def restated_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    old = ledger_build(spark, tables_dir)
    loaded = ing.ingest_statements(spark, statement_files(spark, tables_dir), old.ledger, strict=False)
    new = Build(spark, loaded.ledger)
    return an.restated_months(old.monthly_spend, new.monthly_spend)


# --- private-data scan ----------------------------------------------------------------------



def _scan_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = ledger(spark, tables_dir)
    return pv.scan_texts(statement_files(spark, tables_dir), lg.raw_card, lg.raw_amex)


def scan_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.scan_cards(_scan_texts(spark, tables_dir))


def scan_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.scan_emails(_scan_texts(spark, tables_dir))


def scan_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.scan_paths(statement_files(spark, tables_dir))


def scan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = _scan_texts(spark, tables_dir)
    return pv.scan_report(pv.scan_cards(texts), pv.scan_emails(texts), scan_paths(spark, tables_dir))


# --- refresh, rule changes, exports ----------------------------------------------------------


DEFAULT_NEW_RULE = ("PAWPANTRY%", "Pawpantry", "Pets", 10)


def refresh_publish(
    spark: SparkSession, tables_dir: str, ingest: bool = True, rebuild: bool = False, strict: bool = False
) -> DataFrame:
    return pub.refresh(
        spark, session_warehouse(spark), Ledger.read(spark, tables_dir), statement_files(spark, tables_dir),
        ingest=ingest, rebuild=rebuild, strict=strict,
    ).summary


def rebuild_after_rule_change(
    spark: SparkSession,
    tables_dir: str,
    rule: tuple = DEFAULT_NEW_RULE,
    new_category: tuple | None = None,
) -> DataFrame:
    """Add one rule (and optionally a category), rebuild without ingest, keep the old result on failure."""
    cols = ["txn_id", "category", "category_source", "merchant_name", "matched_pattern"]
    proposal = spark.createDataFrame([rule], "pattern string, merchant_name string, category string, priority int")

    def extended(lg: Ledger) -> Ledger | None:
        """The ledger with the new rule and category; None if they have a problem."""
        categories = lg.categories
        if new_category is not None:
            if not categories.where(F.col("category") == new_category[0]).isEmpty():
                return None
            categories = categories.unionByName(spark.createDataFrame([new_category], categories.schema))
        if not rl.rule_conflicts(proposal, lg.merchant_rules, categories).isEmpty():
            return None
        return lg.with_(merchant_rules=lg.merchant_rules.unionByName(proposal.select(*lg.merchant_rules.columns)), categories=categories)

    if extended(ledger(spark, tables_dir)) is not None:
        result = pub.refresh(
            spark, session_warehouse(spark), Ledger.read(spark, tables_dir), ingest=False, change=lambda lg: extended(lg) or lg
        )
        if result.published:
            return result.build.fact.select(*cols)
    # the categorised rows have these columns already, so the old fact table isn't built for them
    return ledger_build(spark, tables_dir).categorized_full.select(*cols)


def register_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete the accounts table and publish it with the data that follow from it."""
    files = statement_files(spark, tables_dir)
    proposed = write_table(ac.completed_accounts(ledger(spark, tables_dir), files), os.path.join(new_run_dir(spark, "accounts"), "accounts"))
    pub.refresh(
        spark, session_warehouse(spark), Ledger.read(spark, tables_dir), ingest=False, change=lambda lg: ac.with_all_accounts(lg, files)
    )
    return proposed


def save_rule_drafts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save all sound rule drafts for good; returns the transactions whose category or merchant changed.

    Drafts that aren't saved are listed with their problems in the table
    ``judged_drafts`` of the published version.
    """
    files, drafts = statement_files(spark, tables_dir), read_table(spark, tables_dir, "rule_drafts")
    before = ledger_build(spark, tables_dir)  # its models are built only if they are compared

    def change(lg: Ledger) -> Ledger:
        judged = rl.judged_drafts(drafts, lg.merchant_rules, lg.categories)
        return ac.with_all_accounts(lg, files).with_(merchant_rules=rl.saved_rules(lg.merchant_rules, judged))

    result = pub.refresh(spark, session_warehouse(spark), Ledger.read(spark, tables_dir), ingest=False, change=change)
    after = result.build.fact
    if not result.published:
        return rl.changed_categories(after, after).limit(0)
    return rl.changed_categories(before.categorized_full, after)


def add_bank_format(spark: SparkSession, tables_dir: str, layout: Layout = OTHER_BANK) -> DataFrame:
    """Load and publish the exports of one more layout; returns its categorised transactions.

    The version's table ``left_out`` lists statement files with an unknown header
    or an undeclared column.
    """
    files = statement_files(spark, tables_dir)
    result = pub.refresh(
        spark, session_warehouse(spark), Ledger.read(spark, tables_dir).with_layout(layout), files, strict=False,
        change=lambda lg: ac.with_all_accounts(lg, files),
    )
    ids = result.build.ledger.table(layout.table).select(F.col("txn_hash").alias("txn_id"))
    return result.build.categorized.join(ids, "txn_id", "left_semi").select(
        "txn_id", "account_key", "institution", "txn_date", F.trim("raw_description").alias("description"),
        "amount", "merchant_name", "category", "category_source",
    )


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all statements month by month, as they arrived; one row for each month's version."""
    given, files, warehouse = Ledger.read(spark, tables_dir), statement_files(spark, tables_dir), session_warehouse(spark)
    hist.load_history(spark, warehouse, ac.with_all_accounts(given, files), files)
    return hist.history(warehouse)


def rules_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = ledger(spark, tables_dir)
    edited = rl.edited_rules(lg.merchant_rules, read_table(spark, tables_dir, "rule_drafts"))
    has_duplicates = not rl.duplicate_rules(edited).isEmpty()
    result = rl.rules_cleaned(edited, has_duplicates)
    if not has_duplicates:
        saved = write_table(result.drop("status"), os.path.join(new_run_dir(spark, "rules"), "merchant_rules"))
        return saved.withColumn("status", F.lit("ok"))
    return result


def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = an.txn_search(ledger_build(spark, tables_dir).fact)
    out = pub.export_csv(rows, new_run_dir(spark, "export"))
    return pub.read_exported_csv(spark, out)


# --- further operators -------------------------------------------------------------------------



def subscription_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.subscription_price_change(ledger_build(spark, tables_dir).fact)


def transfer_pairs_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.transfer_pairs_rounds(ledger_build(spark, tables_dir).categorized_full)


def account_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = ledger_build(spark, tables_dir)
    return an.account_links(b.categorized, b.transfer_pairs)


def transfer_pairs_within_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = ledger_build(spark, tables_dir)
    return hh.transfer_pairs_within_households(b.categorized_full, read_table(spark, tables_dir, "account_households"))


def household_budget_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hh.household_budget_pace(ledger_build(spark, tables_dir).fact, read_table(spark, tables_dir, "account_households"))


def category_suggest(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = ledger_build(spark, tables_dir)
    return an.category_suggest(b.fact, b.uncategorized_todo, b.ledger.categories)


# --- streaming --------------------------------------------------------------------------------



def stream_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = {name: table_path(tables_dir, name) for name in RAW_TABLES}
    return stream_spend.run(spark, paths, ledger(spark, tables_dir), new_run_dir(spark, "stream-spend"))


def incremental_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing = stream_spend.file_stream(spark, table_path(tables_dir, "statement_files"), stream_ingest.LISTING_SCHEMA)
    return stream_ingest.run(spark, listing, ledger(spark, tables_dir), new_run_dir(spark, "stream-ingest"))


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = refresh_months(spark, session_warehouse(spark), Ledger.read(spark, tables_dir), statement_files(spark, tables_dir))
    return result.fact.select(*RETURNED)
