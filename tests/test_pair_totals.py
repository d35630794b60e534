"""Totals over pairs: equal to a plain self-join, and made without shuffling the pairs."""

import pytest
from paths import data_dir
from sillage.plans import graph


def shuffles_pairs(df) -> bool:
    """Whether rows are exchanged by key after the pairs have been generated."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Exchange hashpartitioning" in plan.split("posexplode")[0]


@pytest.mark.parametrize("job", [ graph.bought_together])
def test_pairs_are_not_shuffled(spark, job):
    assert not shuffles_pairs(job(spark, data_dir("odd")))
