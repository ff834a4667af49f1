"""Column expressions shared across operators.

Spark runs in ANSI mode, where a bad cast or a division by zero raises. The
helpers here spell out the lenient behaviour the analytics need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column, default: float | None = 0.0) -> Column:
    """num / den as a double, ``default`` when den is 0 or null."""
    result = F.try_divide(col(num).cast("double"), col(den).cast("double"))
    return result if default is None else F.coalesce(result, F.lit(float(default)))


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Half-even rounding of the double value itself, as NumPy rounds.

    ``bround`` rounds the shortest decimal form instead, so 0.575 (stored a
    little below 0.575) would go up to 0.58 there but down to 0.57 here.
    """
    scale = float(10 ** digits)
    return F.rint(col(c).cast("double") * scale) / scale if digits else F.rint(col(c).cast("double"))


def ieee_div(num: str | Column, den: str | Column) -> Column:
    """num / den as a double with IEEE results for a zero divisor: +inf, -inf, or NaN for 0 / 0."""
    n, d = col(num).cast("double"), col(den).cast("double")
    return F.when(d == 0, n * F.lit(float("inf"))).otherwise(F.try_divide(n, d))


def nan_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def valid_probability(c: str | Column) -> Column:
    """True for a non-null, non-NaN value in [0, 1]."""
    x = col(c)
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (x >= 0.0) & (x <= 1.0), F.lit(False))


def finite(c: str | Column) -> Column:
    """True for a non-null finite double."""
    x = col(c).cast("double")
    return F.coalesce(
        x.isNotNull() & ~F.isnan(x) & (x != float("inf")) & (x != float("-inf")), F.lit(False))


def first_match(cases: list[tuple[Column, object]], default: object = None) -> Column:
    """CASE WHEN chain where the first true condition wins."""
    expr = None
    for cond, value in cases:
        value_col = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value_col) if expr is None else expr.when(cond, value_col)
    default_col = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(default_col)


def zoned_iso_time(c: str | Column) -> Column:
    """Parse ISO-8601 text that carries an explicit zone (Z or +hh:mm); else null."""
    x = F.trim(col(c))
    zoned = x.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$")
    return F.when(zoned, F.try_to_timestamp(x))


def ceil_day(ts: Column) -> Column:
    day = F.date_trunc("day", ts)
    return F.when(day == ts, ts).otherwise(day + F.expr("INTERVAL 1 DAY"))


def correlation(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both sides are set; null if either side is constant.

    A spread within rounding noise of the values counts as none.
    """
    both = a.isNotNull() & b.isNotNull()
    x, y = F.when(both, a.cast("double")), F.when(both, b.cast("double"))
    spread = [F.stddev_pop(v) for v in (x, y)]
    varies = [s > 1e-12 * F.max(F.abs(v)) for s, v in zip(spread, (x, y))]
    return F.when(varies[0] & varies[1], F.covar_pop(x, y) / F.when(varies[0] & varies[1], spread[0] * spread[1]))
