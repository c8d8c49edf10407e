"""Canonical amount text: the form hashed into every transaction key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendloom.functions.text import trim_white

# optional sign, digits with an optional fraction (or a bare fraction), optional exponent
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# numbers that decimal(38,18) holds exactly
SHORT_NUMBER = r"^[+-]?([0-9]{1,18}(\.[0-9]{0,18})?|\.[0-9]{1,18})$"


def amount_number_text(text: Column) -> Column:
    """The amount text without thousands separators and surrounding white space."""
    return trim_white(F.regexp_replace(text, ",", ""))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def rounded_digits(number: Column) -> Column:
    """A number of any length, without its sign, rounded half to even on its digits."""
    part = lambda pattern: F.regexp_extract(number, pattern, 1)
    exponent = F.coalesce(part(r"[eE]([+-]?[0-9]+)$").try_cast("int"), F.lit(0))
    parts = F.struct(part(r"^[+-]?([0-9]*)").alias("whole"), part(r"\.([0-9]*)").alias("fraction"), exponent.alias("exponent"))
    return let(parts, lambda n: let(_aligned(n), lambda d: let(_cut(d), _rounded)))


def _aligned(n: Column) -> Column:
    """All digits, and how many stand before the point.  Zeros in front leave room for a carry and for a point left of all digits."""
    front = F.greatest(F.lit(0), -F.length(n["whole"]) - n["exponent"]) + 2
    digits = F.concat(F.repeat(F.lit("0"), front), n["whole"], n["fraction"])
    return F.struct(digits.alias("digits"), (front + F.length(n["whole"]) + n["exponent"]).alias("point"))


def _cut(d: Column) -> Column:
    """The digits up to the cents, and the rest."""
    digits, end = d["digits"], d["point"] + 2
    digits = F.rpad(digits, F.greatest(F.length(digits), end), "0")
    return F.struct(F.substring(digits, F.lit(1), end).alias("kept"), F.substring(digits, end + 1, F.length(digits)).alias("rest"))


def _rounded(c: Column) -> Column:
    kept, rest = c["kept"], c["rest"]
    up = rest.rlike("^(5.*[1-9]|[6-9])") | (rest.rlike("^50*$") & kept.rlike("[13579]$"))
    before_nines = F.regexp_extract(kept, "^(.*[0-8])9*$", 1)
    last = (F.right(before_nines, F.lit(1)).cast("int") + 1).cast("string")
    raised = F.rpad(F.concat(F.substring(before_nines, F.lit(1), F.length(before_nines) - 1), last), F.length(kept), "0")
    cents = F.when(up, raised).otherwise(kept)
    return F.regexp_replace(F.regexp_replace(cents, "^0+(?=[0-9]{3})", ""), "([0-9]{2})$", ".$1")


def canonical_amount(text: Column) -> Column:
    """Two-decimal text rounded half to even; '-' kept on negative zero; null if not a number.

    ``1.005`` -> ``1.00``, ``1.015`` -> ``1.02``, ``1,204.5`` -> ``1204.50``, ``-0`` -> ``-0.00``.
    """
    return let(amount_number_text(text), _canonical)


def _canonical(cleaned: Column) -> Column:
    rounded = F.bround(cleaned.try_cast("decimal(38,18)"), 2).cast("decimal(38,2)")
    short = F.when(cleaned.startswith("-") & (rounded == 0), F.lit("-0.00")).otherwise(rounded.cast("string"))
    sign = F.when(cleaned.startswith("-"), "-").otherwise("")
    return F.when(cleaned.rlike(SHORT_NUMBER), short).when(cleaned.rlike(NUMBER), F.concat(sign, rounded_digits(cleaned)))
