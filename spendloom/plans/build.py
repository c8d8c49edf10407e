"""One build of the ledger's models over a set of input tables.

Staging and cleaning stay lazy views.  The categorised rows are written once
(both the fact table and the transfer pairing read them), the fact table is
written partitioned by ``txn_month`` and each mart is written as its own
table; later steps read the written tables back, which cuts the lineage and
lets a lost executor recompute from files, not from the raw exports.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.plans import categorize as cat
from spendloom.plans import fact as fct
from spendloom.plans import marts
from spendloom.plans import staging
from spendloom.session import new_run_dir
from spendloom.tables import Ledger

def fact_partitions(spark: SparkSession) -> int:
    """Write tasks for the fact table: the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


MART_NAMES = ("monthly_spend", "merchant_dim", "subscriptions", "uncategorized_todo")


def write_table(df: DataFrame, path: str, partition_by: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the table read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


class Build:
    """Models of one ledger, materialised under ``out_dir`` as they are first needed.

    ``ready`` holds models that exist already, with the folders of the fact table.
    """

    def __init__(
        self, spark: SparkSession, ledger: Ledger, out_dir: str | None = None, max_days: int = 5,
        ready: Mapping[str, DataFrame] | None = None, fact_folders: Sequence[str] = (),
    ):
        self.spark = spark
        self.ledger = ledger
        self.out_dir = out_dir or new_run_dir(spark, "build")
        self.max_days = max_days
        self.ready = dict(ready or {})
        self.fact_folders = fact_folders or [self.path("fact_transactions")]

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def table(self, name: str, make: Callable[[], DataFrame], partition_by: str | None = None) -> DataFrame:
        """The model ``name``, written the first time it is needed."""
        if name not in self.ready:
            self.ready[name] = write_table(make(), self.path(name), partition_by)
        return self.ready[name]

    @cached_property
    def staged(self) -> DataFrame:
        """Canonical rows with the name of their raw table."""
        lg = self.ledger
        rows = reduce(DataFrame.unionByName, [
            staging.stage(lg.table(own.table), own).withColumn("raw_table", F.lit(own.table)) for own in lg.layouts
        ])
        # several steps read these rows; loads are merged only once for all of them
        return self.table("union_accounts", lambda: rows) if lg.merged else rows

    @cached_property
    def canonical(self) -> DataFrame:
        return self.staged.drop("raw_table")

    def raw_counts(self) -> dict[str, int]:
        """Rows of each raw table, with its loads merged."""
        found = {r.raw_table: r["count"] for r in self.staged.groupBy("raw_table").count().collect()}
        return {name: found.get(name, 0) for name in self.ledger.raw_tables}

    @cached_property
    def cleaned(self) -> DataFrame:
        return staging.with_clean_description(self.canonical)

    @cached_property
    def categorized_full(self) -> DataFrame:
        return self.table("categorized", lambda: cat.categorize(self.cleaned, self.ledger.merchant_rules, self.ledger.category_map))

    @cached_property
    def categorized(self) -> DataFrame:
        return self.categorized_full.select(*cat.CATEGORIZED_COLUMNS)

    @cached_property
    def transfer_candidates(self) -> DataFrame:
        return fct.transfer_candidates(self.categorized_full, self.max_days)

    @cached_property
    def transfer_pairs(self) -> DataFrame:
        return self.table("transfer_pairs", lambda: fct.transfer_pairs(self.categorized_full, self.max_days))

    @cached_property
    def fact(self) -> DataFrame:
        return self.table("fact_transactions", self._fact_rows, partition_by="txn_month").select(*fct.FACT_COLUMNS)

    def _fact_rows(self) -> DataFrame:
        rows = fct.fact_transactions(
            self.categorized_full, self.transfer_pairs, self.ledger.accounts, self.ledger.categories
        )
        # range partitions on (month, id): balanced tasks, each writing files for one or two months
        return rows.repartitionByRange(fact_partitions(self.spark), "txn_month", "txn_id")

    def mart(self, name: str) -> DataFrame:
        return self.table(name, lambda: getattr(marts, name)(self.fact))

    @property
    def monthly_spend(self) -> DataFrame:
        return self.mart("monthly_spend")

    @property
    def merchant_dim(self) -> DataFrame:
        return self.mart("merchant_dim")

    @property
    def subscriptions(self) -> DataFrame:
        return self.mart("subscriptions")

    @property
    def uncategorized_todo(self) -> DataFrame:
        return self.mart("uncategorized_todo")

    def models(self) -> dict[str, DataFrame]:
        """Every model and seed by name, as the data tests address them."""
        lg = self.ledger
        return {
            "union_accounts": self.canonical,
            "categorize": self.categorized,
            "transfer_pairs": self.transfer_pairs,
            "fact_transactions": self.fact,
            "monthly_spend": self.monthly_spend,
            "merchant_dim": self.merchant_dim,
            "subscriptions": self.subscriptions,
            "uncategorized_todo": self.uncategorized_todo,
            "accounts": lg.accounts,
            "categories": lg.categories,
            "merchant_rules": lg.merchant_rules,
            "category_map": lg.category_map,
        }
