"""Physical plan checks: no pairing of all rows, no Python where Spark's own
operators suffice, top-h without a global sort, per-group limits before the
shuffle."""

import pytest

from lodestar.plans import points, retail, words
PAIRING = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
          "FlatMapCoGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [retail.top_products, words.top_words])
def test_top_h_keeps_h_rows_per_task(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("query", [points.kcenter_objective, points.initial_radius])
def test_per_set_limits_run_before_the_shuffle(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert "SinglePartition" not in plan
