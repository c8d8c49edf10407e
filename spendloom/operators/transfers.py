"""Pairing the two sides of transfers between own accounts.

Candidates join an outflow to an inflow of exactly the opposite amount on
another account within ``max_days``.  Amount alone is a poor join key (card
payments of 500.00 are everywhere), so the join key is (amount, day bin):
bins are ``max_days + 1`` days wide, so two dates at most ``max_days`` apart
fall in the same or adjacent bins; each outflow is sent to its bin and both
neighbours, each inflow only to its own, so every pair meets exactly once.

Pairing is mutual first choice.  Listing every candidate is quadratic in a
busy (amount, bin), so pairing does not go through the candidate list: each
side's first choice is found by probing the dates around it against a
per-(amount, date) summary of the two smallest ids on different accounts,
which is exact and linear in the rows (see ``first_choices``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from heapq import heapify, heappop, heappush
from itertools import chain, count, groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.session import new_run_dir, shared_dir


def _day_bin(date_col, width: int):
    return F.floor(F.unix_date(date_col) / F.lit(width)).cast("long")


def transfer_candidates(transfers: DataFrame, max_days: int = 5) -> DataFrame:
    """All (outflow, inflow) pairs that could be one move of money.

    ``transfers`` holds txn_id, account_key, txn_date, amount of Transfer rows.
    """
    width = max_days + 1
    rows = transfers.select("txn_id", "account_key", "txn_date", "amount")
    out = rows.where(F.col("amount") < 0).select(
        F.col("txn_id").alias("outflow_txn_id"),
        F.col("account_key").alias("out_account"),
        F.col("txn_date").alias("out_date"),
        (-F.col("amount")).alias("key_amount"),
        F.explode(F.sequence(_day_bin(F.col("txn_date"), width) - 1, _day_bin(F.col("txn_date"), width) + 1)).alias("bin"),
    )
    inflow = rows.where(F.col("amount") > 0).select(
        F.col("txn_id").alias("inflow_txn_id"),
        F.col("account_key").alias("in_account"),
        F.col("txn_date").alias("in_date"),
        F.col("amount").alias("key_amount"),
        _day_bin(F.col("txn_date"), width).alias("bin"),
    )
    joined = out.join(inflow, ["key_amount", "bin"], "inner").where(
        (F.col("out_account") != F.col("in_account"))
        & (F.abs(F.datediff("in_date", "out_date")) <= max_days)
    )
    return joined.select(
        "outflow_txn_id",
        "inflow_txn_id",
        F.col("key_amount").cast("decimal(12,2)").alias("amount"),
        F.abs(F.datediff("in_date", "out_date")).cast("int").alias("day_gap"),
    )


def mutual_first(candidates: DataFrame) -> DataFrame:
    """Pairs (outflow_txn_id, inflow_txn_id) where each is the other's first choice."""
    out_first = candidates.groupBy("outflow_txn_id").agg(
        F.min(F.struct("day_gap", "inflow_txn_id")).alias("c")
    ).select("outflow_txn_id", F.col("c.inflow_txn_id").alias("inflow_txn_id"))
    in_first = candidates.groupBy("inflow_txn_id").agg(
        F.min(F.struct("day_gap", "outflow_txn_id")).alias("c")
    ).select("inflow_txn_id", F.col("c.outflow_txn_id").alias("outflow_txn_id"))
    return out_first.join(in_first, ["outflow_txn_id", "inflow_txn_id"], "inner")


def both_directions(pairs: DataFrame) -> DataFrame:
    """Each pair as two rows: (txn_id, matched_txn_id) and the reverse."""
    sides = F.array(
        F.struct(F.col("outflow_txn_id").alias("txn_id"), F.col("inflow_txn_id").alias("matched_txn_id")),
        F.struct(F.col("inflow_txn_id").alias("txn_id"), F.col("outflow_txn_id").alias("matched_txn_id")),
    )
    return pairs.select(F.explode(sides).alias("s")).select("s.txn_id", "s.matched_txn_id")


def transfer_pairs(candidates: DataFrame) -> DataFrame:
    return both_directions(mutual_first(candidates))


def _best_per_date(targets: DataFrame) -> DataFrame:
    """Per (amount, date): the two smallest ids among targets, on two different accounts.

    Whatever account a seeker has, its best target on that date is one of
    these two (the smallest, or the smallest on another account).  The
    per-account minimum is a map-side combined aggregation and the top-2 a
    row_number filter that Spark limits per task before the shuffle, so a
    date with a third of all rows sends two rows per task.
    """
    per_account = targets.groupBy("key_amount", "date", "account").agg(F.min("txn_id").alias("txn_id"))
    w = Window.partitionBy("key_amount", "date").orderBy("txn_id")
    return per_account.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2).drop("_rn")


def first_choices(seekers: DataFrame, targets: DataFrame, max_days: int) -> DataFrame:
    """For every seeker, its first choice among targets: same key_amount, other account,
    at most ``max_days`` apart, smallest (day gap, target id).  Returns (seeker_id, target_id).

    Each seeker probes the 2 * max_days + 1 dates around its own against the
    per-date summary, so the work is linear in the rows, however many
    targets share an amount and a day.
    """
    best = _best_per_date(targets).select(
        "key_amount", F.col("date").alias("_t_date"), F.col("account").alias("_t_account"),
        F.col("txn_id").alias("target_id"),
    )
    probes = seekers.select(
        F.col("txn_id").alias("seeker_id"), "account", "key_amount",
        F.explode(F.sequence(F.lit(-max_days), F.lit(max_days))).alias("_offset"), "date",
    ).select("seeker_id", "account", "key_amount", F.date_add("date", F.col("_offset")).alias("_t_date"),
             F.abs("_offset").alias("day_gap"))
    hits = probes.join(best, ["key_amount", "_t_date"], "inner").where(F.col("account") != F.col("_t_account"))
    return hits.groupBy("seeker_id").agg(F.min(F.struct("day_gap", "target_id")).alias("c")).select(
        "seeker_id", F.col("c.target_id").alias("target_id")
    )


def _sides(transfers: DataFrame):
    rows = transfers.select("txn_id", F.col("account_key").alias("account"), F.col("txn_date").alias("date"), "amount")
    out = rows.where(F.col("amount") < 0).select("txn_id", "account", "date", (-F.col("amount")).alias("key_amount"))
    inflow = rows.where(F.col("amount") > 0).select("txn_id", "account", "date", F.col("amount").alias("key_amount"))
    return out, inflow


def mutual_first_rows(out: DataFrame, inflow: DataFrame, max_days: int) -> DataFrame:
    """Mutual first choices between outflow and inflow rows, without listing all candidates."""
    out_first = first_choices(out, inflow, max_days).select(
        F.col("seeker_id").alias("outflow_txn_id"), F.col("target_id").alias("inflow_txn_id")
    )
    in_first = first_choices(inflow, out, max_days).select(
        F.col("seeker_id").alias("inflow_txn_id"), F.col("target_id").alias("outflow_txn_id")
    )
    return out_first.join(in_first, ["outflow_txn_id", "inflow_txn_id"], "inner")


def pair_transfers(transfers: DataFrame, max_days: int = 5) -> DataFrame:
    """Transfer pairs (both directions) straight from Transfer rows (txn_id, account_key, txn_date, amount)."""
    out, inflow = _sides(transfers)
    return both_directions(mutual_first_rows(out, inflow, max_days))


class _Queue:
    """The waiting rows of one direction on one date: (smallest id, account) for each account, and its later ids."""

    def __init__(self, rows: list[tuple[str, str]], cut: bool):
        self.cut = cut  # more rows wait than are known here
        self.later: dict[str, list[str]] = {}
        for txn_id, account in reversed(rows):
            self.later.setdefault(account, []).append(txn_id)
        self.heads = [(ids.pop(), account) for account, ids in self.later.items()]
        heapify(self.heads)

    def best(self) -> list[tuple[str, str]]:
        """The two smallest ids on different accounts: one of them is any seeker's choice on this date."""
        return [self.heads[0], min(self.heads[1:3])] if len(self.heads) > 1 else self.heads[:1]

    def remove(self, row: tuple[str, str]) -> None:
        passed = []
        while (head := heappop(self.heads)) != row:
            passed.append(head)
        if self.later[row[1]]:
            passed.append((self.later[row[1]].pop(), row[1]))
        for head in passed:
            heappush(self.heads, head)


def _choice(date: int, account: str, targets: dict[int, _Queue], max_days: int) -> tuple[int, tuple[str, str]] | None:
    """First choice among the waiting targets, with its date: nearest date, then smallest id."""
    for gap in range(max_days + 1):
        found = [(row, day) for day in {date - gap, date + gap} if day in targets for row in targets[day].best() if row[1] != account]
        if found:
            row, day = min(found)
            return day, row
    return None


def rounds_of_amount(
    out: dict[int, _Queue], inflow: dict[int, _Queue], max_days: int, done: int = 0
) -> Iterator[tuple[str | None, str | None, int]]:
    """Pairs of one amount (outflow id, inflow id, round), round by round after ``done``.

    In each round only the best rows of a date can be anyone's first choice, and
    only dates near the last round's pairs can give new ones.  If a queue that was
    cut runs short, a last row without ids tells the rounds that are complete.
    """
    dates, cut = set(out), [queue for side in (out, inflow) for queue in side.values() if queue.cut]
    for round_no in count(done + 1):
        if any(len(queue.heads) < 2 for queue in cut):
            yield None, None, round_no - 1
            return
        pairs = []
        for date in dates:
            for row in out[date].best():
                met = _choice(date, row[1], inflow, max_days)
                if met and _choice(met[0], met[1][1], out, max_days) == (date, row):
                    pairs.append((date, row, *met))
        if not pairs:
            return
        for date, row, in_date, in_row in pairs:
            out[date].remove(row)
            inflow[in_date].remove(in_row)
            yield row[0], in_row[0], round_no
        near = {date + days for date, *_ in pairs for days in range(-2 * max_days, 2 * max_days + 1)}
        dates = near & out.keys()


def pair_transfer_rounds(transfers: DataFrame, max_days: int = 5, at_once: int = 1000) -> DataFrame:
    """Repeated mutual-first pairing among unpaired rows until a round adds no pair.

    Amounts don't affect each other, so a task goes through all rounds of an amount.
    It gets the first ``at_once`` rows of each date and direction, which bounds what
    it holds; amounts with busier dates go on from there in another pass.
    """
    spark = transfers.sparkSession
    place = ["key_amount", "day", "is_out"]
    waiting = transfers.where("amount <> 0 and txn_id is not null and account_key is not null and txn_date is not null").select(
        "txn_id", F.col("account_key").alias("account"), F.unix_date("txn_date").alias("day"), (F.col("amount") < 0).alias("is_out"),
        F.abs("amount").cast("string").alias("key_amount"), F.lit(0).alias("done"),
    )

    def rounds(batches: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(
            zip(*(b[c].tolist() for c in ("key_amount", "day", "is_out", "txn_id", "account", "done"))) for b in batches
        )
        found = []
        for amount, own in groupby(rows, itemgetter(0)):
            sides, done = ({}, {}), 0
            for (_, day, is_out), cell in groupby(own, itemgetter(0, 1, 2)):
                cell = list(cell)
                done = cell[0][5]
                sides[not is_out][day] = _Queue(list(dict.fromkeys(r[3:5] for r in cell[:most])), len(cell) > most)
            if all(sides):
                found += [(amount, *pair) for pair in rounds_of_amount(*sides, max_days, done)]
            if len(found) >= 10_000:
                yield pd.DataFrame(found, columns=columns)
                found = []
        yield pd.DataFrame(found, columns=columns)

    columns = ["key_amount", "outflow_txn_id", "inflow_txn_id", "round"]
    parts = []
    while True:
        first = waiting.withColumn("_n", F.row_number().over(Window.partitionBy(*place).orderBy("txn_id"))).where(F.col("_n") <= at_once + 1)
        path = new_run_dir(spark, "transfer-rounds")
        first.drop("_n").repartition("key_amount").sortWithinPartitions(*place, "txn_id").mapInPandas(
            partial(rounds, most=at_once), "key_amount string, outflow_txn_id string, inflow_txn_id string, round int"
        ).write.parquet(path)
        found = spark.read.parquet(path)
        pairs, unfinished = found.where("outflow_txn_id is not null"), found.where("outflow_txn_id is null")
        parts.append(pairs.select("outflow_txn_id", "inflow_txn_id", "round"))
        if unfinished.isEmpty():
            return reduce(DataFrame.unionByName, parts)
        if pairs.join(unfinished, "key_amount", "left_semi").isEmpty():
            at_once *= 2  # one account fills the start of a queue
        path = new_run_dir(spark, "transfer-rounds")
        waiting.drop("done").join(unfinished.select("key_amount", F.col("round").alias("done")), "key_amount").join(
            both_directions(pairs).select("txn_id"), "txn_id", "left_anti"
        ).write.parquet(path)
        waiting = spark.read.parquet(path)


def pair_rounds(candidates: DataFrame) -> DataFrame:
    """Repeat mutual-first pairing among still unpaired candidates until no pair forms.

    Each round is a few aggregations and anti-joins over the remaining
    candidates; the remaining set is checkpointed every round so the plan
    does not grow with the number of rounds.
    """
    spark = candidates.sparkSession
    shared_dir(spark)
    remaining = candidates.select("outflow_txn_id", "inflow_txn_id", "day_gap").checkpoint()
    found = []
    for round_no in count(1):
        pairs = mutual_first(remaining).checkpoint()
        if pairs.isEmpty():
            break
        found.append(pairs.withColumn("round", F.lit(round_no)))
        remaining = (
            remaining.join(pairs.select("outflow_txn_id"), "outflow_txn_id", "left_anti")
            .join(pairs.select("inflow_txn_id"), "inflow_txn_id", "left_anti")
            .checkpoint()
        )
    if not found:
        return spark.createDataFrame([], "outflow_txn_id string, inflow_txn_id string, round int")
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result.select("outflow_txn_id", "inflow_txn_id", F.col("round").cast("int"))
