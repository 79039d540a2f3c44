"""Every query with a SQL statement gives the same rows in Spark and in DuckDB."""

import pytest

from mailwatch.operators import  ledger
from mailwatch.plans import ledger as ledger_jobs
from oracle import assert_same, duck


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


def test_ledger_stage_matches_one_pass(spark, sf_small):
    con = duck(sf_small)
    assert_same(ledger_jobs.ip_ledger_update(spark, sf_small), con, ledger.IP_LEDGER_UPDATE_SQL)
