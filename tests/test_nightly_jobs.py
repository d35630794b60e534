"""Communities, bundles, stored recommendation lists and repeat buyers against plain versions of the same rules."""

import datetime as dt
import random

import duckdb
import pytest

from paths import data_dir
from sillage.operators.components import components
from sillage.plans.nightly import list_of_user, nightly_recommendations, recommendation_lists
from sillage.plans.repeat_buyers import predict_repeat_buyers
from sillage.sources.tables import SCHEMAS


def smallest_reachable(nodes, links):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_components_follow_long_chains_and_hubs(spark, tmp_path):
    pick = random.Random(5)
    chain = list(range(100, 400))
    pick.shuffle(chain)
    links = [*zip(chain, chain[1:]), *((500, n) for n in range(501, 700)), (700, 701), (701, 700), (702, 702), (None, 3)]
    found = components(spark.createDataFrame(links, "a long, b long"), str(tmp_path / "rounds")).collect()
    expected = smallest_reachable([*range(100, 400), *range(500, 702)], links[:-2])
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected


def write_purchases(spark, folder, rows):
    """``rows`` of (user, product, day), each bought once and loaded the same day."""
    made = [(i, u, f, day, None, 50, dt.datetime.combine(day, dt.time(12))) for i, (u, f, day) in enumerate(rows)]
    spark.createDataFrame(made, SCHEMAS["purchases"]).write.parquet(f"{folder}/purchases.parquet")
    return str(folder)


def test_one_stored_list_is_read_alone(spark, tmp_path):
    lists = nightly_recommendations(spark, data_dir("odd"), k=4, out_dir=str(tmp_path / "lists"))
    user = lists.selectExpr("max(user_id)").first()[0]
    one = list_of_user(spark, str(tmp_path / "lists"), user)
    assert one.collect() == lists.filter(lists.user_id == user).orderBy("position").collect()
    assert [r.position for r in one.collect()] == [1, 2, 3, 4]
    assert len(one.inputFiles()) > 1 and len({r[0] for r in one.selectExpr("input_file_name()").collect()}) == 1


def test_repeat_buyers_are_ranked_and_rated_right(spark, tmp_path):
    folder, out = data_dir("sf0.01"), str(tmp_path / "model")
    found = {r.user_id: r.probability for r in predict_repeat_buyers(spark, folder, out_dir=out).collect()}
    truth = dict(duckdb.sql(f"""
        SELECT user_id, coalesce(bool_or(purchase_date BETWEEN '2025-07-01' AND DATE '2025-07-01' + 89), false)
        FROM '{folder}/purchases.parquet' WHERE user_id IS NOT NULL GROUP BY 1
        HAVING bool_or(purchase_date < '2025-07-01' AND loaded_at < '2025-07-01')""").fetchall())
    assert found.keys() == truth.keys() and all(0 < p < 1 for p in found.values())
    again, not_again = ([p for u, p in found.items() if truth[u] is x] for x in (True, False))
    assert sum((a > b) + (a == b) / 2 for a in again for b in not_again) / len(again) / len(not_again) >= 0.74
    order = sorted(found, key=found.get)
    for k in range(5):
        fifth = order[k * len(order) // 5 : (k + 1) * len(order) // 5]
        assert abs(sum(found[u] for u in fifth) - sum(truth[u] for u in fifth)) / len(fifth) <= 0.1
    assert spark.read.parquet(f"{out}/quality").count() == 5


def test_later_purchases_do_not_change_a_prediction(spark, tmp_path):
    pick = random.Random(3)
    rows = [(u, 1, dt.date(2024, 6, 1) + dt.timedelta(days=pick.randrange(560))) for u in range(60) for _ in range(u % 7 + 1)]
    whole = write_purchases(spark, tmp_path / "whole", rows)
    past = write_purchases(spark, tmp_path / "past", [r for r in rows if r[2] < dt.date(2025, 7, 1)])
    a, b = ({r.user_id: r.probability for r in predict_repeat_buyers(spark, d).collect()} for d in (whole, past))
    assert a and a == pytest.approx(b)


def test_lists_of_readers_who_share_large_owners_equal_all_products_tried(spark):
    # made-up shop: users 0 to 2 own many of the 30 products and most others follow some of them
    pick = random.Random(11)
    country = {u: pick.choice(["FR", "IT", None]) for u in range(25)}
    owns = {u: set(pick.sample(range(30), 18 if u < 3 else pick.randint(0, 4))) for u in country}
    links = {(u, v) for u in country for v in pick.sample(range(25), 4) + pick.sample(range(3), pick.randint(0, 3)) if u != v}
    rated = {(u, pick.randrange(30)) for u in country}
    expected = []
    for u in country:
        def figures(p):
            owners = [v for v in country if p in owns[v]]
            return (sum((u, v) in links for v in owners), sum(country[v] == country[u] is not None for v in owners), len(owners))

        left = [p for p in range(30) if p not in owns[u] and (u, p) not in rated]
        best = sorted(left, key=lambda p: ([-n for n in figures(p)], p))[:10]
        expected += [(u, i, p, *figures(p)) for i, p in enumerate(best, 1)]
    tables = [(list(country.items()), "user_id long, country string"), ([(p,) for p in range(30)], "fragrance_id long"),
              ([(u, p) for u in owns for p in owns[u]], "user_id long, fragrance_id long"),
              (list(rated), "user_id long, fragrance_id long"), (list(links), "src_user_id long, dst_user_id long")]
    frames = [spark.createDataFrame(rows, schema) for rows, schema in tables]
    assert sorted(map(tuple, recommendation_lists(*frames, large_owner=10).collect())) == expected
