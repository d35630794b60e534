"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "brands", "fragrances", "notes", "fragrance_note_map", "users", "purchases", "ratings",
    "wishlists", "wear_sessions", "preference_logs", "market_trends", "graph_links",
]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return pd.DataFrame(rel.fetchall(), columns=cols, dtype=object)


def _norm(v):
    if isinstance(v, np.ndarray) and v.ndim == 0:
        v = v.item()
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        s = pd.Timestamp(v).isoformat(sep=" ")
        return s[:-9] if s.endswith(" 00:00:00") else s
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        if (len(v) and isinstance(v, list) and isinstance(v[0], tuple) and len(v[0]) == 2
                and not hasattr(v[0], "asDict")):
            # map rendered as a list of key/value pairs
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    def one(x):
        if x is None:
            return (0, 0.0, "")
        if isinstance(x, (int, float)) and not isinstance(x, bool):
            return (1, round(float(x), 3), "")
        return (2, 0.0, str(x))
    return tuple(one(x) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _unit(values) -> float:
    """The last decimal place that any of ``values`` uses, if they are rounded to eight places or fewer, else 0."""
    floats = [x for x in values if isinstance(x, float) and math.isfinite(x)]
    for places in range(9):
        if all(math.isclose(x, round(x, places), rel_tol=1e-14, abs_tol=1e-14) for x in floats):
            return 10.0 ** -places if places else 0.0
    return 0.0


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)]


def compare(spark_df, duck_df: pd.DataFrame, max_report: int = 5) -> list[str]:
    """Return a list of differences (empty when the results agree).

    Numbers agree to nine digits; in a column that either side rounds, the
    last rounded place may differ by one.  Numbers inside arrays and structs
    may differ by 0.01.
    """
    problems = []
    s_cols = list(spark_df.columns)
    d_cols = list(duck_df.columns)
    if s_cols != d_cols:
        return [f"columns differ: spark={s_cols} duck={d_cols}"]
    s_rows = sorted(rows_of(spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df), key=_sort_key)
    d_rows = sorted(rows_of(duck_df), key=_sort_key)
    if len(s_rows) != len(d_rows):
        problems.append(f"row count spark={len(s_rows)} duck={len(d_rows)}")
    units = [max(_unit(s), _unit(d)) for s, d in zip(zip(*s_rows), zip(*d_rows))]
    bad = 0
    for a, b in zip(s_rows, d_rows):
        if not all(_close(x, y, 0.0100001 if isinstance(x, tuple) else unit * 1.00001)
                   for x, y, unit in zip(a, b, units)):
            bad += 1
            if bad <= max_report:
                problems.append(f"spark={a}\n   duck={b}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
