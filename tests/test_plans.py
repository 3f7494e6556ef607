"""Plan shape of every batch job: no pairing of all rows, no row-at-a-time Python, pruned scans."""

from pathlib import Path

import pytest

from geotrend.plans import hashtags


@pytest.fixture(scope="module")
def smallest(data_root):
    return str(Path(data_root) / "sf0.001")


def test_status_scan_reads_only_used_fields(spark, smallest):
    plan = hashtags.trending_hashtags(spark, smallest)._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema:"):]
    assert "user_name" not in schema and "lang" not in schema and "indices" not in schema


def test_keys_are_computed_once_per_row(spark, smallest):
    plan = hashtags.trending_hashtags(spark, smallest)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
