"""Label cleaning: outer white space, case, deny lists and aliases."""

from __future__ import annotations

from itertools import chain
from typing import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as outer white space: ASCII spaces and controls (tab, line
# feed, vertical tab, form feed, carriage return, file/group/record/unit
# separators), next line, no-break space and the Unicode space separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_outer(c: Column) -> Column:
    """Remove leading and trailing white space; NULL stays NULL."""
    return F.btrim(c, F.lit(WHITESPACE))


def normalize_label(c: Column) -> Column:
    """Lower-case (full Unicode) and strip outer white space; NULL stays NULL."""
    return F.lower(strip_outer(c))


def in_list(c: Column, values: Iterable[str]) -> Column:
    """Exact membership that is false, not NULL, for a NULL value."""
    values = list(values)
    if not values:
        return F.lit(False)
    return F.coalesce(c.isin(values), F.lit(False))


def apply_aliases(c: Column, aliases: Mapping[str, str]) -> Column:
    """Replace labels found in ``aliases`` by their target; others pass unchanged."""
    if not aliases:
        return c
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(aliases.items())])
    return F.coalesce(F.try_element_at(lookup, c), c)


def lookup(c: Column, mapping: Mapping, default: Column | None = None) -> Column:
    """Map a value through a literal map; unmatched values give ``default`` (NULL)."""
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    found = F.try_element_at(m, c)
    return found if default is None else F.coalesce(found, default)
