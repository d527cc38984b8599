"""Every job with an exact result equals its reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from oracle_cases import CASES, compare


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sf001(spark, sf001, name):
    job, sql = CASES[name]
    assert compare(job(spark, sf001), sf001, sql) == []
