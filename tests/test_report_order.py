"""Ranking of report rows by threat score, with the expected order written out."""

import pytest

from mailwatch.operators import report


@pytest.mark.parametrize("ascending,expected", [(False, [3, 1, 2, 4, 5]), (True, [4, 1, 2, 3, 5])])
def test_rows_rank_in_either_direction_with_missing_scores_last(spark, ascending, expected):
    rows = [(5, "10.0.0.5", None, None), (2, "10.0.0.2", 40.0, "MEDIUM"), (1, "10.0.0.1", 40.0, "MEDIUM"),
            (3, "10.0.0.3", 90.5, "CRITICAL"), (4, "10.0.0.4", 0.0, "CLEAN")]
    flat = spark.createDataFrame(rows, "report_id bigint, ip string, threat_score double, risk_level string")
    ranked = report.sort_by_threat(flat, ascending).collect()
    assert [r.report_id for r in sorted(ranked, key=lambda r: r.pos)] == expected
    assert sorted(r.pos for r in ranked) == [1, 2, 3, 4, 5]
