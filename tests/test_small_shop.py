"""Hand-worked answers on a tiny shop, invented for this test: three brands, four products, three buyers.

The rows below are written by the test; the expected figures were worked out
by hand from them (as of 2025-06-01), so each job is checked against numbers
that do not come from the code under test.
"""

import datetime as dt
import json
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sillage.plans import  documents, graph, patterns, reports

AS_OF = "2025-06-01"
T0 = dt.datetime(2025, 6, 1)

PRICES = [40, 60, 25, 80]
BRANDS = [1, 1, 2, 3]
PURCHASES = [(1, 1, "2025-02-03"), (1, 3, "2025-02-20"), (2, 1, "2025-02-11"), (2, 3, "2025-04-02"),
             (3, 2, "2025-03-09"), (3, 4, "2025-03-30")]
RATINGS = [(1, 1, 9), (2, 3, 6)]
WISHES = [(1, 2, 1), (3, 1, 2)]


def _write(folder, name, schema, rows):
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
    pq.write_table(table, folder / f"{name}.parquet")


@pytest.fixture(scope="module")
def seed(tmp_path_factory):
    d = tmp_path_factory.mktemp("seed")
    money = pa.decimal128(10, 2)
    _write(d, "brands", pa.schema([("brand_id", pa.int64()), ("name", pa.string()), ("country", pa.string()),
                                   ("founded_year", pa.int32()), ("tier", pa.string())]),
           [(i, f"brand {i}", "France", 1900, None) for i in range(1, 4)])
    _write(d, "fragrances", pa.schema([("fragrance_id", pa.int64()), ("name", pa.string()), ("brand_id", pa.int64()),
                                       ("concentration", pa.string()), ("release_year", pa.int32()),
                                       ("price_usd", money), ("gender_target", pa.string())]),
           [(i + 1, f"product {i + 1}", BRANDS[i], "EDP", 2010, Decimal(PRICES[i]), "Male") for i in range(4)])
    _write(d, "users", pa.schema([("user_id", pa.int64()), ("username", pa.string()), ("email", pa.string()),
                                  ("age", pa.int32()), ("country", pa.string()), ("joined_date", pa.date32()),
                                  ("collector_level", pa.string())]),
           [(u, f"user{u}", f"u{u}@shop.example", 25, c, T0.date(), None)
            for u, c in zip(range(1, 4), ["Chile", "Japan", "Norway"])])
    _write(d, "purchases", pa.schema([("purchase_id", pa.int64()), ("user_id", pa.int64()),
                                      ("fragrance_id", pa.int64()), ("purchase_date", pa.date32()),
                                      ("price_paid", money), ("bottle_size_ml", pa.int32()),
                                      ("loaded_at", pa.timestamp("us"))]),
           [(i + 1, u, f, dt.date.fromisoformat(day), Decimal(PRICES[f - 1]), 100, dt.datetime.fromisoformat(day))
            for i, (u, f, day) in enumerate(PURCHASES)])
    _write(d, "ratings", pa.schema([("rating_id", pa.int64()), ("user_id", pa.int64()), ("fragrance_id", pa.int64()),
                                    ("score", pa.int32()), ("review_text", pa.string()),
                                    ("rated_at", pa.timestamp("us"))]),
           [(i + 1, u, f, s, None, T0) for i, (u, f, s) in enumerate(RATINGS)])
    _write(d, "wishlists", pa.schema([("wishlist_id", pa.int64()), ("user_id", pa.int64()),
                                      ("fragrance_id", pa.int64()), ("added_at", pa.timestamp("us")),
                                      ("priority", pa.int32())]),
           [(i + 1, u, f, T0, p) for i, (u, f, p) in enumerate(WISHES)])
    _write(d, "notes", pa.schema([("note_id", pa.int64()), ("name", pa.string()), ("category", pa.string()),
                                  ("family", pa.string())]), [(1, "fig", "Base", "Green")])
    _write(d, "fragrance_note_map", pa.schema([("map_id", pa.int64()), ("fragrance_id", pa.int64()),
                                               ("note_id", pa.int64()), ("note_type", pa.string())]), [(1, 4, 1, "Top")])
    _write(d, "graph_links", pa.schema([("link_id", pa.int64()), ("kind", pa.string()), ("src_user_id", pa.int64()),
                                        ("dst_user_id", pa.int64()), ("src_fragrance_id", pa.int64()),
                                        ("dst_fragrance_id", pa.int64()), ("reason", pa.string()),
                                        ("score", pa.float64())]),
           [])
    return str(d)


def test_spend_is_not_fanned_out(spark, seed):
    rows = {r.user_id: r for r in reports.user_activity(spark, seed).collect()}
    assert rows[1].total_spent == Decimal("65.00")
    assert (rows[1].n_purchases, rows[1].n_ratings, rows[1].n_wishes) == (2, 1, 1)


def test_monthly_revenue(spark, seed):
    got = {r.month: float(r.revenue) for r in reports.monthly_trend(spark, seed).collect()}
    assert [got[k] for k in sorted(got)] == [105, 140, 25]


def test_buyers_of_one_product_are_two_steps_apart(spark, seed):
    rows = graph.shortest_path(spark, seed, ("User", 1), ("User", 2)).collect()
    assert len(rows) == 1 and rows[0].hops == 2


@pytest.fixture(scope="module")
def with_strangers(seed, tmp_path_factory):
    """The same shop, where an unknown user 9 bought, rated and wished products too."""
    d = tmp_path_factory.mktemp("strangers")
    for file in Path(seed).iterdir():
        table = pq.read_table(file)
        if file.name in ("purchases.parquet", "ratings.parquet", "wishlists.parquet"):
            rows = table.to_pylist()
            table = pa.Table.from_pylist(rows + [r | {table.column_names[0]: 100 + i, "user_id": 9} for i, r in enumerate(rows)],
                                         schema=table.schema)
        pq.write_table(table, d / file.name)
    return str(d)


def test_facts_of_unknown_users_do_not_count(spark, with_strangers):
    pairs = {(r.product_a, r.product_b): (r.n_paths, r.buyers) for r in graph.bought_together(spark, with_strangers).collect()}
    assert pairs == {(1, 3): (2, [1, 2]), (2, 4): (1, [3])}
    degree = {r.fragrance_id: (r.purchases, r.ratings, r.wishes, r.total) for r in graph.product_degree(spark, with_strangers).collect()}
    assert degree == {1: (2, 1, 1, 4), 2: (1, 0, 1, 2), 3: (2, 1, 0, 3), 4: (1, 0, 0, 1)}
    scores = {r.fragrance_id: r.score for r in graph.centrality_score(spark, with_strangers).collect()}
    assert scores == pytest.approx({1: 3.9, 2: 0.0, 3: 2.7, 4: 0.0})


def test_means_of_very_large_and_very_fine_values(spark, tmp_path):
    # sessions made up for this test
    bodies = [{"user_id": 1, "fragrance_id": f, "date": "2025-01-01", "weather": "Hot", "duration_hours": h}
              for f, h in ((1, 1e10), (1, 2), (2, 0.0004), (2, 0.0296), (3, 1e300))]
    _write(tmp_path, "wear_sessions", pa.schema([("doc_id", pa.int64()), ("received_at", pa.timestamp("us")), ("body", pa.string())]),
           [(i, T0, json.dumps(b | {"compliments_received": 0})) for i, b in enumerate(bodies)])
    got = {r.fragrance_id: r.score for r in documents.weather_performance(spark, str(tmp_path)).collect()}
    assert got == pytest.approx({1: 0.3 * 5000000001 + 0.4, 2: 0.4, 3: 3e299})
    assert documents.session_time_series(spark, str(tmp_path)).first().avg_duration == pytest.approx(2e299)


def test_brand_pairs_have_a_row_per_buyer(spark, seed):
    rows = patterns.brands_together(spark, seed).collect()
    assert {tuple(r) for r in rows} == {("brand 1", "brand 2", 1, 1), ("brand 1", "brand 2", 2, 1), ("brand 1", "brand 3", 3, 1)}
