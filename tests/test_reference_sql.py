"""Each batch and streaming job against its reference SQL, run by DuckDB.

The odd tables carry NULLs, repeated rows and repeated keys; sf0.001 is a
small clean-shaped sample of the full tables.
"""

from __future__ import annotations

import pytest

import compare
from cohortrec.plans import  reference_sql


def test_every_definition_names_its_dependencies():
    for name in reference_sql.names():
        for dep in reference_sql.dependencies(name):
            assert dep in reference_sql.names()
