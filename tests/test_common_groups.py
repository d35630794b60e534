"""Groups that two items share: equal to a plain self-join, and made without shuffling the pairs."""

import numpy as np
import pytest
from paths import data_dir
from sillage.plans import graph


def test_user_pairs_are_not_shuffled(spark):
    plan = graph.shared_purchases(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("FlatMapGroupsInArrow")[0]
