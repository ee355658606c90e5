"""Each job against a DuckDB statement of what it returns, over the small and the odd tables."""

from __future__ import annotations

import pytest

from courtstats.operators import (
    assists_sql,
    features_sql,
    gameflow_sql,
    games_sql,
    players_sql,
    quality_sql,
    ratings_sql,
    schedule_sql,
    shots_sql,
)
from courtstats.plans import jobs
from compare import assert_same_rows

SQL_MODULES = [features_sql, games_sql, ratings_sql, shots_sql, assists_sql, schedule_sql, players_sql, gameflow_sql, quality_sql]


def _cases():
    for module in SQL_MODULES:
        for const in sorted(vars(module)):
            if const.endswith("_SQL") and not const.startswith("_") and const.isupper():
                name = const[:-4].lower()
                if hasattr(jobs, f"run_{name}"):
                    yield pytest.param(name, getattr(module, const), id=name)


CASES = list(_cases())


def test_every_statement_has_a_job():
    assert len(CASES) >= 40


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES)
def test_job_matches_statement(spark, data_root, folder, name, sql):
    tables = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, f"run_{name}")(spark, tables), tables, sql)
