"""Document validation against a plain-Python reading of the same rules.

The Python checker parses each body with ``json`` and applies the rules one
by one; the Spark job must count the same number of broken rules for every
document, on the odd tables and on hand-made documents.
"""

import json
import re

import pandas as pd
import pytest

from paths import data_dir
from sillage.plans import validation as V

_ABSENT = object()


def _is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def _is_num(x):
    return (isinstance(x, (int, float))) and not isinstance(x, bool)


def _str_ok(x, test):
    return isinstance(x, str) and test(x)


def _count(body, required, checks, object_rule=True):
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        doc = None
    if not isinstance(doc, dict):
        return 1 if object_rule else len(required)
    n = sum(1 for f in required if f not in doc)
    for field, ok in checks:
        v = doc.get(field, _ABSENT)
        if v is not _ABSENT and not ok(v):
            n += 1
    return n


DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def wear_violations(body):
    checks = [
        ("user_id", lambda v: _is_int(v) and v >= 1),
        ("fragrance_id", lambda v: _is_int(v) and v >= 1),
        ("username", lambda v: _str_ok(v, lambda s: 1 <= len(s) <= 100)),
        ("fragrance_name", lambda v: _str_ok(v, lambda s: len(s) >= 1)),
        ("date", lambda v: _str_ok(v, lambda s: DATE.match(s) is not None)),
        ("occasion", lambda v: v in V.OCCASIONS),
        ("weather", lambda v: v in V.WEATHERS),
        ("temperature_celsius", lambda v: _is_int(v) and -20 <= v <= 55),
        ("duration_hours", lambda v: _is_num(v) and 0 <= v <= 24),
        ("compliments_received", lambda v: _is_int(v) and 0 <= v <= 50),
        ("notes", lambda v: _str_ok(v, lambda s: len(s) <= 1000)),
        ("mood", lambda v: isinstance(v, str)),
        ("extra_data", lambda v: isinstance(v, dict)),
    ]
    req = ["user_id", "username", "fragrance_id", "fragrance_name", "date", "occasion"]
    return _count(body, req, checks)


def _str_list(v):
    return isinstance(v, list) and all(isinstance(e, str) and len(e) > 0 for e in v)


def _budget(v):
    return (isinstance(v, dict) and "min" in v and "max" in v and _is_num(v["min"]) and _is_num(v["max"])
            and v["min"] >= 0 and v["max"] >= 0)


def preference_violations(body):
    checks = [
        ("user_id", lambda v: _is_int(v) and v >= 1),
        ("username", lambda v: _str_ok(v, lambda s: len(s) >= 1)),
        ("logged_at", lambda v: _str_ok(v, lambda s: DATE.match(s) is not None)),
        ("favorite_notes", _str_list),
        ("disliked_notes", _str_list),
        ("preferred_occasions", _str_list),
        ("preferred_concentration", lambda v: v in V.CONCENTRATIONS),
        ("budget_range_usd", _budget),
        ("current_collection_size", lambda v: _is_int(v) and 0 <= v <= 10000),
    ]
    return _count(body, ["user_id", "username", "logged_at"], checks)


def _categories(v):
    return isinstance(v, list) and all(
        isinstance(e, dict) and isinstance(e.get("category"), str) and len(e["category"]) > 0
        and _is_num(e.get("market_share_percent", None)) and 0 <= e["market_share_percent"] <= 100 for e in v)


def market_violations(body):
    checks = [
        ("region", lambda v: v in V.REGIONS),
        ("country", lambda v: _str_ok(v, lambda s: len(s) >= 2)),
        ("period", lambda v: _str_ok(v, lambda s: re.match(r"^Q[1-4]-\d{4}$", s) is not None)),
        ("market_size_usd_millions", lambda v: _is_num(v) and v >= 0),
        ("yoy_growth_percent", lambda v: _is_num(v) and -100 <= v <= 200),
        ("avg_spend_per_customer_usd", lambda v: _is_num(v) and v >= 0),
        ("top_selling_categories", _categories),
        ("data_quality", lambda v: v in V.DATA_QUALITY),
    ]
    req = ["region", "country", "period", "market_size_usd_millions", "yoy_growth_percent"]
    return _count(body, req, checks, object_rule=False)


CASES = [
    (V.validate_wear_sessions, "wear_sessions", wear_violations),
    (V.validate_preference_logs, "preference_logs", preference_violations),
    (V.validate_market_trends, "market_trends", market_violations),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,table,python_rule", CASES, ids=[c[1] for c in CASES])
def test_validation_matches_python(spark, job, table, python_rule, folder):
    d = data_dir(folder)
    raw = pd.read_parquet(f"{d}/{table}.parquet")
    expected = {int(r.doc_id): python_rule(r.body) for r in raw.itertuples()}
    got = {r.doc_id: (r.n_violations, r.valid) for r in job(spark, d).collect()}
    assert set(got) == set(expected)
    bad = [(k, got[k], expected[k]) for k in expected if got[k][0] != expected[k] or got[k][1] != (expected[k] == 0)]
    assert not bad, bad[:5]


def test_hand_made_wear_sessions(spark):
    # made-up documents for the test: one clean, one with each kind of fault
    docs = [
        (1, '{"user_id": 1, "username": "a", "fragrance_id": 2, "fragrance_name": "b", "date": "2024-01-02",'
            ' "occasion": "Gym", "weather": "Hot", "duration_hours": 2}'),
        (2, '{"user_id": null, "username": "", "fragrance_id": 2.0, "fragrance_name": "b", "date": "2024/01/02",'
            ' "occasion": "gym", "weather": "hot", "temperature_celsius": 200, "duration_hours": "5",'
            ' "compliments_received": null, "extra": 1}'),
        (3, '[1, 2]'),
        (4, 'not json'),
        (5, '{}'),
        (6, '{"user_id": 1, "username": "a", "fragrance_id": 2, "fragrance_name": "%s", "date": "2024-01-02",'
            ' "occasion": "Gym", "mood": 7, "extra_data": "{}"}' % ("long " * 40)),
    ]
    raw = spark.createDataFrame(docs, "doc_id bigint, body string")
    got = {r.doc_id: r.n_violations for r in V.tag_result(V.broken_rules(raw, V.wear_session_rules())).collect()}
    assert got == {i: wear_violations(b) for i, b in docs}
    assert (got[1], got[5], got[6]) == (0, 6, 2)


def test_error_mode_quarantines_failures(spark, tmp_path):
    raw = spark.read.parquet(f"{data_dir('odd')}/wear_sessions.parquet")
    checked = V.broken_rules(raw, V.wear_session_rules())
    passed = V.split_valid(checked, str(tmp_path / "quarantine"))
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    assert passed.count() + quarantined.count() == raw.count()
    assert quarantined.filter("size(broken_rules) = 0").count() == 0


def test_error_mode_job_returns_only_valid_documents(spark, tmp_path):
    folder = str(tmp_path / "q")
    passed = V.validate_market_trends(spark, data_dir("odd"), mode="error", quarantine_dir=folder)
    tagged = V.validate_market_trends(spark, data_dir("odd"))
    assert passed.count() == tagged.filter("valid").count()
    assert spark.read.parquet(folder).count() == tagged.filter("NOT valid").count()
