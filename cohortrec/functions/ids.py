"""Buyer ids that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortrec.functions.labels import strip_outer

# An optional sign followed by ASCII decimal digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
MISSING_ID_TEXT = "null"


def has_id_text(c: Column) -> Column:
    """Not NULL and not the literal text the apps send for a missing id."""
    return c.isNotNull() & (c != F.lit(MISSING_ID_TEXT))


def parse_id(c: Column) -> Column:
    """The 64-bit integer held by the text after stripping white space, else NULL."""
    trimmed = strip_outer(c)
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("bigint"))


def is_integer_text(c: Column) -> Column:
    """Whether the text is a decimal integer of any size, outer white space aside."""
    return strip_outer(c).rlike(INTEGER_TEXT)
