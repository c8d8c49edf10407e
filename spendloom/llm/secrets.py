"""Secret scanning through a trigram index.

Each rule's regular expression is turned into a Boolean trigram query: texts
that match hold all trigrams of at least one alternative.  The postings
(trigram to text) of these trigrams are intersected per alternative, and only
the candidates so found are verified by the expression.  A rule whose
expression can match without any fixed trigram scans every text.

Everything on the rows is SQL functions.  Offsets are code points, ends are
exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.llm.written import written
from spendloom.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``pattern`` and the least length of its group ``group`` (0: the match).  Shorter matches are dropped.

    The pattern must mean the same in Java and Python.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
FURTHER_RULES = (
    Rule("forge", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + FURTHER_RULES

BREAK = "\0"  # between two parts of a match that need not be adjacent
MOST_ALTERNATIVES = 64


def literals(parsed) -> list[str]:
    """What every match of a parsed expression holds: one of these strings, each a run of fixed parts between breaks."""
    found = [""]
    for kind, value in parsed:
        if kind is op.LITERAL:
            own = [chr(value)]
        elif kind is op.SUBPATTERN:
            own = literals(value[3])
        elif kind is op.BRANCH:
            own = [x for branch in value[1] for x in literals(branch)]
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            own = [chr(c) for _, c in value]
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            own = ["", *literals(value[2])]
        elif kind is op.MAX_REPEAT and value[0] > 0:
            own = [x + BREAK for x in literals(value[2])]
        else:
            own = [BREAK]
        if len(own) * len(found) > MOST_ALTERNATIVES:
            own = [BREAK]
        found = [a + b for a, b in product(found, own)]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams; a text that matches has all of one of them.  Empty: no trigram is certain."""
    sets = set()
    for text in literals(_parser.parse(pattern)):
        runs = text.lower().split(BREAK)
        sets.add(frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2)))
    return [] if frozenset() in sets else sorted((s for s in sets if not any(o < s for o in sets)), key=sorted)


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(key, kinds) of the texts that satisfy the trigram query of a rule.  docs: (key, text)."""
    terms = [(r.kind, i, len(q), t) for r in rules for i, q in enumerate(trigram_query(r.pattern)) for t in sorted(q)]
    wanted = F.array(*[F.lit(t) for t in sorted({t[3] for t in terms})])
    held = F.filter(wanted, lambda t: F.contains(F.col("text"), t))
    postings = docs.select("key", F.lower("text").alias("text")).select("key", F.explode(held).alias("trigram"))
    query = docs.sparkSession.createDataFrame(terms, "kind string, alternative int, needed int, trigram string")
    return (
        postings.join(F.broadcast(query), "trigram")  # as many rows as the rules have trigrams
        .groupBy("key", "kind", "alternative", "needed").agg(F.count_distinct("trigram").alias("held"))
        .where("held = needed").groupBy("key").agg(F.collect_set("kind").alias("kinds"))
    )


def lengths(text: Column, rule: Rule, number: int) -> Column:
    """Array of (rule number, place, lengths) of a rule's matches, leftmost first: of the text since the previous one, the match, and its value.

    The pieces between matches come from splitting the text by the same expression.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("before"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("whole"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"),
    )
    hits = F.transform(found, lambda hit, at: F.struct(F.lit(number).alias("rule"), at.alias("place"), hit["before"].alias("before"), hit["whole"].alias("whole"), hit["value"].alias("value")))
    return F.when(F.regexp_like(text, pattern), hits)


def row_key() -> Column:
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("doc_id", "text")])


def spans_of(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(_key, _spans) of the rows with secrets, by ``row_key``.

    Offsets are running sums over the matches of a text, each a row of its own, so
    the time grows with their number, also where one text holds very many.
    """
    docs = docs.select(row_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    indexed = written(candidates(docs, rules), "secret-candidates")
    joined = docs.join(indexed, "key", "left")
    none = F.array().cast("array<struct<rule:int,place:int,before:int,whole:int,value:int>>")
    found = []
    for number, rule in enumerate(rules):
        hits = lengths(F.col("text"), rule, number)
        found.append(F.coalesce(F.when(F.array_contains("kinds", rule.kind), hits) if trigram_query(rule.pattern) else hits, none))
    each = joined.select("key", F.inline(F.concat(*found))).where("whole is not null")  # no match follows the last piece
    each = each.repartition("key").dropDuplicates(["key", "rule", "place"])  # of repeated rows
    end = F.sum(F.col("before") + F.col("whole")).over(Window.partitionBy("key", "rule").orderBy("place")).cast("int")
    least = F.get(F.array(*[F.lit(r.least) for r in rules]), F.col("rule"))
    placed = each.withColumn("end", end).where(F.col("value") >= least).withColumn("start", F.col("end") - F.col("whole"))
    earlier = Window.partitionBy("key").orderBy("start", "rule").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("covered", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    spans = F.array_sort(F.collect_list(F.struct("start", "rule", "end", "covered")))
    return written(placed.groupBy(F.col("key").alias("_key")).agg(spans.alias("_spans")), "secret-spans")


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with a column ``secrets``: an array of (start, rule, end, covered), by start, then by the rule's place in ``rules``.

    ``covered`` is where the secrets before this one end.  A null text counts as
    empty.  Rows stay as they are; equal rows are found alike.  A column
    ``secrets`` of ``docs`` is replaced.
    """
    spans = F.coalesce("_spans", F.array().cast("array<struct<start:int,rule:int,end:int,covered:int>>"))
    found = docs.withColumn("_key", row_key()).join(spans_of(docs, rules), "_key", "left")
    return found.withColumn("secrets", spans).drop("_key", "_spans")


def listed(spans: Column, rules: tuple[Rule, ...]) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping secrets become one mask.

    Null texts stay null, and all other columns stay as they are.  Pieces are cut
    from four bytes a character, where any place is found at once.
    """
    order = F.lit(bytearray(b"\0\0\xfe\xff"))  # says that the greatest byte comes first
    cut = lambda wide, start, size: F.decode(F.concat(order, F.substring(wide, start * 4 + 1, size * 4)), "UTF-32")

    def joined(wide: Column) -> Column:
        piece = lambda s: F.when(s["start"] >= s["covered"], F.concat(cut(wide, s["covered"], s["start"] - s["covered"]), F.lit(mask))).otherwise("")
        end = F.array_max(F.transform("_spans", lambda s: s["end"]))
        return F.concat(F.array_join(F.transform("_spans", piece), ""), cut(wide, end, F.length("text")))

    masked = F.get(F.transform(F.array(F.encode("text", "UTF-32")), joined), F.lit(0))  # encoded once for all pieces
    found = docs.withColumn("_key", row_key()).join(spans_of(docs, rules), "_key", "left")
    return found.withColumn("text", F.when(F.col("_spans").isNotNull(), masked).otherwise(F.col("text"))).drop("_key", "_spans")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per base kind, a digest of the base spans, and all spans."""
    docs = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda number: F.size(F.filter("secrets", lambda s: s["rule"] == number)).cast("long")
    base = F.filter("secrets", lambda s: s["rule"] < len(BASE_RULES))
    return docs.select(
        "doc_id", *[count(i).alias(f"n_{r.kind}") for i, r in enumerate(BASE_RULES)],
        F.sha2(listed(base, RULES), 256).alias("base_sha256"), listed(F.col("secrets"), RULES).alias("spans"),
    )
