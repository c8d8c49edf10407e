"""The warehouse: all tables of a ledger, published version by version.

A version is one small file that names the folders of every table.  Folders are
written once and never changed, so versions share what they have in common: a
load adds a folder with its rows to each raw table, and a month that didn't
change stays where it is.  Readers take the last version and see all of it.

Version files are numbered.  A writer claims the number after the version it
started from; if somebody else has published meanwhile, the claim fails and
:class:`PublishConflict` tells the writer to start again from there.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators.keys import latest
from spendloom.plans.build import Build
from spendloom.plans.categorize import CARRIED_COLUMNS, CATEGORIZED_COLUMNS
from spendloom.plans.fact import FACT_COLUMNS
from spendloom.plans.ingest import RAW_ORDER
from spendloom.session import new_run_dir
from spendloom.tables import SEED_TABLES, Ledger

WAREHOUSE_CONF = "spark.spendloom.warehouse"
MODELS = ("categorized", "transfer_pairs", "fact_transactions", "monthly_spend", "merchant_dim", "subscriptions", "uncategorized_todo")


class PublishConflict(RuntimeError):
    """Another writer published a version first; nothing was changed."""


@dataclass(frozen=True)
class Version:
    number: int
    tables: Mapping[str, Sequence[str]]  # folders of each table, oldest first
    notes: Mapping[str, str] = field(default_factory=dict)  # kept by later versions, unless they change them


def hadoop_path(spark: SparkSession, path: str):
    """(file system, path) through Hadoop's FileSystem API, so local, HDFS and object stores work alike."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def names_in(spark: SparkSession, folder: str) -> list[str]:
    fs, path = hadoop_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Write a whole small file, or return False if it exists.

    Atomic on local disks and HDFS.  Object stores without an exclusive rename
    need writers that take turns.
    """
    fs, target = hadoop_path(spark, path)
    fs.mkdirs(target.getParent())
    draft = hadoop_path(spark, os.path.join(os.path.dirname(path), f".{uuid.uuid4().hex}"))[1]
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if fs.getScheme() != "file":
        made = not fs.exists(target) and fs.rename(draft, target)
    else:  # a rename would replace the file
        try:
            os.link(draft.toUri().getPath(), target.toUri().getPath())
            made = True
        except FileExistsError:
            made = False
    if fs.exists(draft):
        fs.delete(draft, False)
    return made


def read_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """All rows of some folders; those named ``column=value`` are partitions of the folder they lie in."""
    roots: dict[str, list[str]] = {}
    for folder in folders:
        root = os.path.dirname(folder) if "=" in os.path.basename(folder) else folder
        roots.setdefault(root, []).append(folder)
    return reduce(DataFrame.unionByName, [spark.read.option("basePath", root).parquet(*own) for root, own in roots.items()])


class Warehouse:
    """Versions of a ledger's tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_dir(self) -> str:
        """A new folder for the tables that one run writes."""
        return os.path.join(self.root, "data", f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}")

    def _file(self, number: int) -> str:
        return os.path.join(self.root, "versions", f"{number:010d}")

    def numbers(self) -> list[int]:
        return sorted(int(name) for name in names_in(self.spark, os.path.join(self.root, "versions")) if name.isdigit())

    def version(self, number: int) -> Version:
        fs, path = hadoop_path(self.spark, self._file(number))
        stream = fs.open(path)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return Version(number, **json.loads(text))

    def current(self) -> Version | None:
        numbers = self.numbers()
        return self.version(numbers[-1]) if numbers else None

    def publish(self, after: Version | None, tables: Mapping[str, Sequence[str]], **notes: str) -> Version:
        """Make ``tables`` the version that follows ``after``, in one step."""
        number = after.number + 1 if after else 1
        notes = {**(after.notes if after else {}), **notes}
        if not create_once(self.spark, self._file(number), json.dumps({"tables": tables, "notes": notes}, indent=1)):
            raise PublishConflict(f"version {number} of {self.root} exists already")
        return Version(number, tables, notes)

    def read(self, table: str, version: Version | None = None) -> DataFrame:
        """A table of the current (or another) version.  Of raw rows with the same key, the last load's counts."""
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        if table.startswith("raw_"):
            return latest([self.spark.read.parquet(f) for f in version.tables[table]], *RAW_ORDER)
        if table == "categorized":  # the fact table has all its rows and columns, each row once
            return self.read("fact_transactions", version).select(*CATEGORIZED_COLUMNS, *CARRIED_COLUMNS)
        rows = read_folders(self.spark, version.tables[table])
        return rows.select(*FACT_COLUMNS) if table == "fact_transactions" else rows

    def ledger(self, given: Ledger, version: Version | None) -> Ledger:
        """The version's raw tables and seeds; ``given`` where it has none."""
        held = [n for n in given.raw_tables + SEED_TABLES if version and n in version.tables]
        merged = any(len(version.tables[n]) > 1 for n in held)
        return given.with_(**{n: self.read(n, version) for n in held}, merged=merged or given.merged)

    def build(self, given: Ledger, version: Version) -> Build:
        """The version's models, to read or to go on from."""
        ready = {name: self.read(name, version) for name in MODELS}
        return Build(self.spark, self.ledger(given, version), ready=ready, fact_folders=version.tables["fact_transactions"])


def session_warehouse(spark: SparkSession) -> Warehouse:
    """The warehouse that WAREHOUSE_CONF names, which all jobs of a ledger share; a new one where it is unset."""
    return Warehouse(spark, spark.conf.get(WAREHOUSE_CONF, None) or new_run_dir(spark, "warehouse"))
