"""Every report with a DuckDB statement gives the same rows as that statement."""

import importlib
import os
import pkgutil

import pytest

import shoplens.operators as ops
from shoplens.plans import queries
from tests.oracle import diff, duckdb_rows


def _statements() -> dict[str, str]:
    found = {}
    for mod in pkgutil.iter_modules(ops.__path__):
        if not mod.name.endswith("_sql") or mod.name == "common_sql":
            continue
        module = importlib.import_module(f"shoplens.operators.{mod.name}")
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and not attr.startswith("_"):
                found[attr[:-4].lower()] = value
    return found


STATEMENTS = _statements()


def test_every_statement_names_a_query():
    assert STATEMENTS and all(hasattr(queries, name) for name in STATEMENTS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = getattr(queries, name)(spark, data_dir)
    cols, want = duckdb_rows(data_dir, STATEMENTS[name])
    assert list(df.columns) == list(cols)
    problem = diff([tuple(r) for r in df.collect()], want)
    assert not problem, problem
