"""Array expressions for evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def share_found(reference: Column, found_in: Column) -> Column:
    """Distinct elements of ``reference`` that occur in ``found_in``, over distinct
    elements of ``reference``; 0 when ``reference`` is empty or NULL."""
    ref = F.array_distinct(reference)
    found = F.size(F.array_intersect(ref, or_empty(found_in)))
    return F.coalesce(F.try_divide(found.cast("double"), F.size(ref).cast("double")), F.lit(0.0))


def hits(reference: Column, found_in: Column) -> Column:
    """Number of distinct elements of ``reference`` found in ``found_in``."""
    return F.coalesce(F.size(F.array_intersect(F.array_distinct(reference), or_empty(found_in))), F.lit(0))


def empty_ids() -> Column:
    return F.array().cast("array<bigint>")


def or_empty(c: Column) -> Column:
    return F.coalesce(c, empty_ids())
