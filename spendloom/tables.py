"""Reading the ledger's tables from a folder of parquet files.

A ledger folder holds one parquet table per name: the three raw layout
tables, the statement listing, the accounts and the four seed tables.
Reads are lazy; Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace

from pyspark.sql import DataFrame, SparkSession

from spendloom.session import ensure_utc
from spendloom.sources.layouts import LAYOUTS, Layout, raw_schema

RAW_TABLES = ("raw_checking", "raw_card", "raw_amex")
SEED_TABLES = ("merchant_rules", "category_map", "categories", "accounts")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Ledger:
    """The input tables of one ledger, read lazily from parquet."""

    raw_checking: DataFrame
    raw_card: DataFrame
    raw_amex: DataFrame
    merchant_rules: DataFrame
    category_map: DataFrame
    categories: DataFrame
    accounts: DataFrame

    layouts: tuple[Layout, ...] = LAYOUTS
    added: Mapping[str, DataFrame] = field(default_factory=dict)  # raw tables of further layouts
    merged: bool = False  # whether reading a raw table merges several loads

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Ledger":
        return cls(**{n: read_table(spark, folder, n) for n in RAW_TABLES + SEED_TABLES})

    @property
    def raw_tables(self) -> tuple[str, ...]:
        return tuple(layout.table for layout in self.layouts)

    def table(self, name: str) -> DataFrame:
        return self.added[name] if name in self.added else getattr(self, name)

    def with_(self, **changes) -> "Ledger":
        """This ledger with some tables replaced."""
        own = {f.name for f in fields(self)}
        added = {n: table for n, table in changes.items() if n not in own}
        return replace(self, **{n: table for n, table in changes.items() if n in own}, added={**self.added, **added})

    def with_layout(self, layout: Layout) -> "Ledger":
        """This ledger with one more layout, tried after all others, and its raw table, still empty."""
        empty = self.accounts.sparkSession.createDataFrame([], raw_schema(layout))
        return replace(self, layouts=(*self.layouts, layout), added={**self.added, layout.table: empty})
