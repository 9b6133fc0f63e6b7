"""Each job with reference SQL returns exactly what the SQL states (sf0.01)."""

from __future__ import annotations

import pytest

from cardwright import runs
from cardwright.plans import sql as reference_sql
from tests.helpers import df_rows, duck, explain_diff, rows


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, sf001, con, name):
    got = df_rows(getattr(runs, name)(spark, sf001))
    want = rows(con.execute(reference_sql.text(name)).fetchall())
    assert got == want, explain_diff(got, want)
