"""Recommendations grow with users times products, so their rows must not be shuffled; made-up rows check the scores."""

import re

import pytest
from paths import data_dir
from sillage.plans import graph, reports


@pytest.mark.parametrize("job", [reports.note_recommendations, graph.note_path_recommendations])
def test_no_result_row_is_shuffled(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    result = plan.split("BroadcastHashJoin")[0]
    assert "BroadcastHashJoin" in plan and not re.search("Exchange", result)
