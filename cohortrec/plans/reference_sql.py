"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<name>.sql`` file defines one result over the source tables,
registered as views under their own names, and may read other definitions by
name after FROM or JOIN. ``statement(name)`` inlines those as CTEs, so the
text runs on its own. The texts serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

from cohortrec.config import DEFAULT
from cohortrec.functions.labels import WHITESPACE

SQL_DIR = Path(__file__).with_name("sql")

# Definitions that only serve other statements.
HELPERS = frozenset({"similarity_baskets", "latest_parsed_replies"})

_ELEMENT = r"""'^\s*(?:''\s*([+-]?[0-9]+)\s*''|"\s*([+-]?[0-9]+)\s*"|([+-]?[0-9]+))\s*$'"""
_LIST = r"'(?s)^\s*\[(.*)\]\s*$'"
_FIELD = "json_extract_string(body, '$.recommendedItems')"


def _reply_items() -> str:
    element = " , ".join(f"nullif(regexp_extract(x, {_ELEMENT}, {g}), '')" for g in (1, 2, 3))
    return (
        "CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'"
        f" AND json_type(body, '$.recommendedItems') = 'VARCHAR' AND regexp_matches({_FIELD}, {_LIST})"
        f" THEN list_filter(list_transform(string_split(regexp_extract({_FIELD}, {_LIST}, 1), ','),"
        f" lambda x: TRY_CAST(coalesce({element}) AS BIGINT)), lambda x: x IS NOT NULL)"
        " ELSE CAST([] AS BIGINT[]) END"
    )


def _whitespace() -> str:
    return "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def _aliases(expr: str) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in DEFAULT.segment_alias_map().items())
    return f"(CASE {expr} {cases} ELSE {expr} END)"


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def query_names() -> list[str]:
    return [n for n in names() if n not in HELPERS]


@lru_cache(maxsize=None)
def definition(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text().strip()
    text = text.replace("__WS__", _whitespace()).replace("__REPLY_ITEMS__", _reply_items())
    return re.sub(r"__ALIAS\((\w+)\)__", lambda m: _aliases(m.group(1)), text)


def dependencies(name: str) -> list[str]:
    known = set(names())
    found = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definition(name), flags=re.IGNORECASE)
    return sorted({f for f in found if f in known and f != name})


def statement(name: str) -> str:
    """A self-contained query: dependencies as CTEs in dependency order."""
    order: list[str] = []
    visiting: set[str] = set()

    def visit(n: str) -> None:
        if n in order:
            return
        if n in visiting:
            raise ValueError(f"cyclic reference through {n}")
        visiting.add(n)
        for d in dependencies(n):
            visit(d)
        visiting.discard(n)
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{definition(n)}\n)" for n in order[:-1]]
    body = definition(name)
    return ("WITH " + ",\n".join(ctes) + "\n" + body) if ctes else body
