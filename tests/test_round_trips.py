"""Statement records against Python's csv module, exports read back, and long chains of accounts."""

from __future__ import annotations

import csv
import io
import random

from pyspark.sql import functions as F

from spendloom.operators.components import connected_components
from spendloom.sources.statements import FIELD, RECORD, _unquote


def test_records_equal_the_csv_module(spark):
    rng = random.Random(11)
    cells = ["", "a", 'TV 55" SCREEN', 'PIPE 5" X', '"quoted, cell"', '"two\nlines"', '"say ""hi"""', " b "]
    texts = ["\n".join("x," + ",".join(rng.choices(cells, k=3)) for _ in range(6)) + "\n" for _ in range(60)]
    records = F.regexp_extract_all("text", F.lit(RECORD), F.lit(0))
    fields = F.transform(records, lambda r: F.transform(F.regexp_extract_all(F.concat(F.lit(","), r), F.lit(FIELD), F.lit(1)), _unquote))
    got = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", fields.alias("rows")).collect()
    for r in got:
        assert r.rows == list(csv.reader(io.StringIO(texts[r.i], newline="")))


def test_a_long_chain_is_one_component(spark):
    nodes = spark.range(150)
    got = connected_components(nodes, spark.range(149).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst")))
    assert got.where("component = 0").count() == 150


def test_components_leave_no_derived_constraints_to_the_planner(spark):
    """What the planner knows about the labels must not grow from round to round."""
    links = spark.createDataFrame([(f"a{k:03d}", f"a{k + 1:03d}") for k in range(40)], "src string, dst string")
    nodes = links.select(F.col("src").alias("id")).union(links.select("dst")).where("id is not null")
    found = connected_components(nodes, links)
    assert {r.component for r in found.collect()} == {"a000"}
    assert found._jdf.queryExecution().optimizedPlan().constraints().size() == 0
