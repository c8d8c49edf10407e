"""Private-data scan: card numbers and e-mail addresses in free text, and file rules.

Texts are split into lines and searched with JVM regular expressions; card
candidates are confirmed with the built-in Luhn check.  Each text is one row,
so the scan spreads over files and rows like any projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A stand-alone run of 13-19 ASCII digits: no letter (any script), digit, '_' or '.' on either side.
CARD_RUN = r"(?<![\p{L}\p{Nd}_.])[0-9]{13,19}(?![\p{L}\p{Nd}_.])"
# local part, '@', dot-separated labels, a final label of two or more letters
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]+@(?:[\p{L}\p{N}-]+\.)+\p{L}{2,}"
ALLOWED_EMAIL = r"(?i)@example\.com$"
BLOCKED_EXTENSIONS = (".pdf", ".xlsx", ".xls", ".ofx", ".qfx", ".qbo")
BINARY_PROBE_CHARS = 8000
FIXTURE_SIZE_LIMIT = 8000


def is_binary(content) -> F.Column:
    return F.instr(F.substring(content, 1, BINARY_PROBE_CHARS), "\u0000") > 0


def scan_texts(statement_files: DataFrame, raw_card: DataFrame, raw_amex: DataFrame) -> DataFrame:
    """(source, text) of every text the scan reads."""
    files = statement_files.where(~is_binary(F.col("content"))).select(
        F.col("path").alias("source"), F.col("content").alias("text")
    )
    memos = raw_card.where(F.col("memo").isNotNull()).select(
        F.concat(F.lit("raw_card.memo:"), F.col("txn_hash")).alias("source"), F.col("memo").alias("text")
    )
    details = raw_amex.where(F.col("extended_details").isNotNull()).select(
        F.concat(F.lit("raw_amex.extended_details:"), F.col("txn_hash")).alias("source"),
        F.col("extended_details").alias("text"),
    )
    return files.unionByName(memos).unionByName(details)


def text_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select("source", F.posexplode(F.split(F.col("text"), "\n")).alias("pos", "line"))
    return lines.select("source", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def scan_cards(texts: DataFrame) -> DataFrame:
    found = text_lines(texts).select(
        "source", "line_no", F.explode(F.regexp_extract_all(F.col("line"), F.lit(CARD_RUN), 0)).alias("digits")
    )
    return found.where(F.call_function("luhn_check", F.col("digits")))


def scan_emails(texts: DataFrame) -> DataFrame:
    found = text_lines(texts).select(
        "source", "line_no", F.explode(F.regexp_extract_all(F.col("line"), F.lit(EMAIL), 0)).alias("address")
    )
    return found.where(~F.col("address").rlike(ALLOWED_EMAIL))


def scan_paths(statement_files: DataFrame) -> DataFrame:
    lower = F.lower(F.col("path"))
    blocked = F.lit(False)
    for ext in BLOCKED_EXTENSIONS:
        blocked = blocked | lower.endswith(ext)
    rules = F.array(
        F.when(blocked, F.lit("blocked_extension")),
        F.when(is_binary(F.col("content")), F.lit("binary")),
        F.when(
            (F.col("size_bytes") > FIXTURE_SIZE_LIMIT) & F.col("path").contains("/fixtures/"), F.lit("oversized")
        ),
    )
    return statement_files.select("path", F.explode(rules).alias("rule")).where(F.col("rule").isNotNull())


def scan_report(cards: DataFrame, emails: DataFrame, paths: DataFrame) -> DataFrame:
    parts = (
        cards.select("source", F.lit("card").alias("kind"))
        .unionByName(emails.select("source", F.lit("email").alias("kind")))
        .unionByName(paths.select(F.col("path").alias("source"), F.col("rule").alias("kind")))
    )
    return parts.groupBy("source", "kind").agg(F.count(F.lit(1)).alias("findings"))


# Reference SQL (DuckDB) for the file rules.
SCAN_PATHS_SQL = r"""
SELECT path, rule FROM (
  SELECT path, 'blocked_extension' AS rule FROM statement_files
  WHERE regexp_matches(lower(path), '\.(pdf|xlsx|xls|ofx|qfx|qbo)$')
  UNION ALL
  SELECT path, 'binary' FROM statement_files WHERE strpos(substr(content, 1, 8000), chr(0)) > 0
  UNION ALL
  SELECT path, 'oversized' FROM statement_files WHERE size_bytes > 8000 AND contains(path, '/fixtures/')
)
"""
