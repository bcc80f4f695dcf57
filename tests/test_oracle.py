"""Each report with reference SQL gives the same rows as DuckDB running that SQL on the same tables."""

from __future__ import annotations

import pytest

from genoframe.oracle import ORACLE_SQL
from genoframe.plans import jobs, workflow

from compare import assert_same, data_dir, duck


def job(name):
    return getattr(jobs, name, None) or getattr(workflow, name)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql(spark, name, sf):
    folder = data_dir(sf)
    assert_same(job(name)(spark, folder), duck(folder), ORACLE_SQL[name])
