"""Best-match join of texts against LIKE patterns.

A theta join on ``text ILIKE pattern`` cannot use a hash key, so three things
keep it cheap at scale:

* the caller matches *distinct* texts only (a few thousand descriptions stand
  for billions of rows) and joins the winners back on the text;
* each pattern is keyed by three of its fixed letters, wherever they stand, and
  each text looks up all its own runs of three, so the join is an equi-join plus
  a residual LIKE, also for patterns that start with a wildcard;
* the pattern side is broadcast when the planner's size estimate for it is
  below ``spark.sql.autoBroadcastJoinThreshold`` (rule tables are small);
  above it the join is shuffled like any equi-join (AQE splits hot buckets).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.text import like_ignore_case, like_key, like_keys



def best_like_match(
    texts: DataFrame,
    text_col: str,
    patterns: DataFrame,
    pattern_col: str,
    order: Sequence[Column],
    payload: Sequence[str],
    on: Sequence[str] = (),
) -> DataFrame:
    """For each distinct (on..., text) that some pattern matches, the best pattern row.

    ``order`` ranks matching patterns (smallest wins) and may use the pattern
    table's columns; ``payload`` names the pattern columns to return.  Texts
    that match nothing are absent: callers left-join the result back.
    """
    keys = list(on) + [text_col]
    distinct_texts = (
        texts.select(*keys)
        .where(F.col(text_col).isNotNull())
        .distinct()
        .withColumn("_bucket", F.explode(like_keys(F.col(text_col))))
    )
    pat = patterns.select(
        *[F.col(c).alias(f"_p_{c}") for c in on],
        *[F.col(c).alias(f"_r_{c}") for c in set(payload) | {pattern_col}],
        F.struct(*order).alias("_rank"),
        like_key(F.col(pattern_col)).alias("_pbucket"),
    ).where(F.col(f"_r_{pattern_col}").isNotNull())
    cond = [F.col(c) == F.col(f"_p_{c}") for c in on]
    cond += [
        F.col("_bucket") == F.col("_pbucket"),
        like_ignore_case(F.col(text_col), F.col(f"_r_{pattern_col}")),
    ]
    joined = distinct_texts.join(pat, cond, "inner")
    best = joined.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(f"_r_{c}").alias(c) for c in payload]), F.col("_rank")).alias("_best")
    )
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])

