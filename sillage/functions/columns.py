"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2026-01-01"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ladder(branches: Sequence[tuple[Column, object]], otherwise: object = None) -> Column:
    """First-match-wins label: ``[(condition, value), ...]`` then a default."""
    expr = None
    for cond, value in branches:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    default = otherwise if isinstance(otherwise, Column) else F.lit(otherwise)
    return default if expr is None else expr.otherwise(default)


def floor_tier(c: str | Column, bounds: Sequence[int], null_value: int | None = None) -> Column:
    """Largest bound that is <= the value; bounds ascending, first one the floor."""
    c = col(c)
    branches = [(c >= b, b) for b in reversed(bounds[1:])]
    expr = ladder(branches, bounds[0])
    if null_value is not None:
        expr = F.when(c.isNull(), F.lit(null_value)).otherwise(expr)
    return expr.cast("int")


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Half-up rounding (Spark ``round``) returned as a double."""
    return F.round(col(c), places).cast("double")


def round_half_even(c: str | Column, places: int = 2) -> Column:
    return F.bround(col(c), places).cast("double")


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def decimal_ratio(num: str | Column, den: str | Column) -> Column:
    """Exact decimal division, NULL on a zero denominator."""
    return F.try_divide(col(num), col(den))


def as_date(value: str | _dt.date) -> Column:
    return F.lit(value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value)))


def as_timestamp(value: str | _dt.datetime) -> Column:
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime.fromisoformat(str(value))
    return F.lit(value).cast("timestamp_ntz")


def days_since(c: str | Column, as_of: str | _dt.date) -> Column:
    """Whole days from a date column to ``as_of`` (negative for future dates)."""
    return F.datediff(as_date(as_of), col(c))


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def month_text(c: str | Column) -> Column:
    return F.date_format(col(c), "yyyy-MM")


def quarter_text(c: str | Column) -> Column:
    """``YYYY-Qn`` label of the half-open calendar quarter holding a date."""
    c = col(c)
    return F.concat(F.year(c).cast("string"), F.lit("-Q"), F.quarter(c).cast("string"))


def sorted_set(c: str | Column) -> Column:
    return F.array_sort(F.collect_set(col(c)))


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0))


def cast_all(df, types: Iterable[tuple[str, str]]):
    """Select columns in order with their declared output types."""
    return df.select(*[F.col(name).cast(t).alias(name) for name, t in types])


def least_of(*cols: Column | float) -> Column:
    return F.least(*[c if isinstance(c, Column) else F.lit(c) for c in cols])


def dec(x: float | int | str) -> Column:
    """Exact decimal literal, so weighted sums round on their true value."""
    from decimal import Decimal

    return F.lit(Decimal(str(x)))


def exact_mean(total: str | Column, count: str | Column) -> Column:
    """``total / count`` in decimal arithmetic (18 places), NULL on 0 count."""
    return F.try_divide(col(total).cast("decimal(20,0)"), col(count).cast("decimal(20,0)"))


def exact_money_mean(total: str | Column, count: str | Column) -> Column:
    """Mean of a money sum in decimal arithmetic, NULL on 0 count."""
    return F.try_divide(col(total).cast("decimal(22,2)"), col(count).cast("decimal(20,0)"))
