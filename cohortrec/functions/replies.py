"""Parsing stored replies of the similar-item service.

A good reply is a JSON object whose ``recommendedItems`` field is a *text*
holding a bracketed list, such as ``"[1, 2]"`` or ``"['1', '2']"``. Anything
else (failed status, NULL, empty, truncated or other-shaped body) yields an
empty list, so one bad reply never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortrec.functions.arrays import empty_ids

ITEMS_FIELD = "recommendedItems"
# A bracketed list; group 1 is its inside.
_LIST_TEXT = r"(?s)^\s*\[(.*)\]\s*$"
# One element: an integer, bare or in matching single or double quotes.
_ELEMENT = r"""^\s*(['"]?)\s*([+-]?[0-9]+)\s*\1\s*$"""


def parse_item_list(text: Column) -> Column:
    """Integers of a bracketed list text, in listed order; non-integers dropped."""
    inner = F.regexp_extract(text, _LIST_TEXT, 1)
    parts = F.split(inner, ",")
    values = F.transform(parts, lambda x: F.regexp_extract(x, _ELEMENT, 2).try_cast("bigint"))
    return F.when(text.rlike(_LIST_TEXT), F.array_compact(values)).otherwise(empty_ids())


def items_field(body: Column) -> Column:
    """The text of the top-level field; NULL unless the whole body is one JSON object
    and the field a JSON string. As the only element of an array, an object followed
    by anything else does not parse or does not stand alone."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    field = F.try_variant_get(wrapped, f"$[0].{ITEMS_FIELD}", "variant")
    alone = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    return F.when(alone & (F.schema_of_variant(field) == "STRING"), F.try_variant_get(field, "$", "string"))


def reply_items(status: Column, body: Column) -> Column:
    """Item list of one reply; [] unless status is 200 and the body is well formed."""
    field = items_field(body)
    ok = (status == F.lit(200)) & field.isNotNull()
    return F.when(ok, parse_item_list(field)).otherwise(empty_ids())


def reply_outcome(status: Column, body: Column) -> Column:
    """'failed' (status other than 200), 'malformed' (200 but no bracketed list
    text in the field, NULL body included), 'empty' (a well-formed list without
    integers) or 'ok'. The same rules decide what ``reply_items`` returns."""
    field = items_field(body)
    well_formed = F.coalesce(field.rlike(_LIST_TEXT), F.lit(False))
    return (
        F.when(F.coalesce(status != F.lit(200), F.lit(True)), F.lit("failed"))
        .when(~well_formed, F.lit("malformed"))
        .when(F.size(parse_item_list(field)) == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
