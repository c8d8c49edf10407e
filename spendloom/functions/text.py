"""Text expressions: description cleaning, trimming, pattern matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Card processors put these in front of the merchant name.
PROCESSOR_PREFIX = r"^(SQ \*|TST\* ?|SP \* ?|PAYPAL \*|PP\*|DD \*)"
# ACH trace ids and Zelle confirmation codes run to the end of the text.
TRACE_TAIL = r"(?s)\s+(PPD ID:|WEB ID:|CCD ID:|JPM[0-9A-Z]+).*$"
# A store or reference number (optional '#', optional capitals, 3+ digits) and all after it.
STORE_NUMBER_TAIL = r"(?s)\s+#?[A-Z]*\d{3,}.*$"
# White space collapsed by cleaning; the no-break space is deliberately not in it.
SPACE_RUN = "[ \t\r\n\f]+"
# Unicode white space trimmed from CSV cells and header names (the same class in every engine).
WHITE = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
TRIM_WHITE = f"^{WHITE}+|{WHITE}+$"
KEY_LETTERS = 3  # fixed letters by which texts find LIKE patterns


def clean_description(description: Column) -> Column:
    """Reduce a bank description to matchable merchant text.

    Trim, upper-case (full Unicode mapping), collapse white space, drop one
    processor prefix, cut trace ids and store numbers, trim again.
    """
    text = F.upper(F.trim(description))
    text = F.regexp_replace(text, SPACE_RUN, " ")
    text = F.regexp_replace(text, PROCESSOR_PREFIX, "")
    text = F.regexp_replace(text, TRACE_TAIL, "")
    text = F.regexp_replace(text, STORE_NUMBER_TAIL, "")
    return F.trim(text)


def like_ignore_case(text: Column, pattern: Column) -> Column:
    """``text ILIKE pattern`` with '%' and '_' as wildcards and no escape character.

    Spark's LIKE escapes with a backslash; doubling every backslash in the
    pattern makes each one a literal, which is plain SQL LIKE without ESCAPE.
    """
    return F.ilike(text, F.replace(pattern, F.lit("\\"), F.lit("\\\\")))


def _runs(text: Column) -> Column:
    """Every KEY_LETTERS letters in a row; all of a shorter text."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - KEY_LETTERS + 1, F.lit(1)))
    return F.transform(starts, lambda at: text.substr(at, F.lit(KEY_LETTERS)))


def like_key(pattern: Column) -> Column:
    """The key under which texts find a LIKE pattern: some of its fixed letters, lower-cased.

    These are KEY_LETTERS letters without a wildcard, from anywhere in the pattern.
    They are chosen by hash, so that patterns with a common word spread over
    their other letters.  A pattern without such a run has its first letter as
    key, or the empty key if it starts with a wildcard.
    """
    low = F.lower(pattern)
    fixed = F.filter(F.split(low, "[%_]"), lambda part: F.length(part) >= KEY_LETTERS)
    runs = F.flatten(F.transform(fixed, _runs))
    chosen = F.array_min(F.transform(runs, lambda run: F.struct(F.xxhash64(run).alias("hash"), run.alias("run"))))["run"]
    first = F.substring(low, 1, 1)
    return F.coalesce(chosen, F.when(first.isin("%", "_"), F.lit("")).otherwise(first))


def like_keys(text: Column) -> Column:
    """The keys (see ``like_key``) of all patterns that can match a text, each once."""
    low = F.lower(text)
    return F.array_distinct(F.concat(_runs(low), F.array(F.substring(low, 1, 1), F.lit(""))))


def trim_white(text: Column) -> Column:
    """Trim Unicode white space at both ends (not just spaces)."""
    return F.regexp_replace(text, TRIM_WHITE, "")


def snake_case(name: Column) -> Column:
    """Header name to column name: lower case, non [a-z0-9] runs to '_', edges stripped."""
    return F.regexp_replace(
        F.regexp_replace(F.lower(name), "[^a-z0-9]+", "_"), "^_+|_+$", ""
    )


def title_words(text: Column) -> Column:
    """First letter of each white-space separated word upper case, the rest lower."""
    return F.initcap(text)
