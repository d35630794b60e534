"""Jobs whose result is many times larger than what is known of the users: the result is not shuffled."""

import pytest
from paths import data_dir
from sillage.plans import patterns


def test_cross_sell_candidates_are_not_shuffled(spark):
    plan = patterns.same_brand_cross_sell(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    before_shuffles = plan.split("Exchange hashpartitioning")[0]
    assert "explode" in before_shuffles


def test_purchases_go_straight_to_their_ratings(spark):
    plan = patterns.bought_and_loved(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    purchases = [line for line in plan.splitlines() if "Exchange" in line and "purchase_id" in line]
    assert not purchases
