"""Every query with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from fleetmart import jobs
from fleetmart import sql as reference_sql
from tests.oracle import assert_same

CASES = sorted(reference_sql.all_queries().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, sf001, sql)
