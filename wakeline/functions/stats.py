"""Statistical column builders with the null rules wakeline features follow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so aggregates skip it instead of propagating it."""
    c = col_(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def guard_zero(c: Column | str, replacement: float = 1e-3) -> Column:
    """A zero divisor replaced by ``replacement`` (null stays null)."""
    c = col_(c)
    return F.when(c == 0, F.lit(replacement)).otherwise(c)


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, null when ``den`` is 0 or null; never raises or gives inf."""
    return F.when(den != 0, num / den)


def adjusted_skewness(c: Column | str) -> Column:
    """Bias-corrected sample skewness ``G1 = sqrt(n(n-1))/(n-2) * g1``.

    Null for fewer than three values, 0 when all values are equal. Built from
    algebraic aggregates, so it combines map-side like a sum.
    """
    c = col_(c)
    n = F.count(c).cast("double")  # n squared exceeds whole numbers beyond 3e9 rows
    g1 = F.skewness(c)
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(F.max(c) == F.min(c), F.lit(0.0))
            .otherwise(F.sqrt(n * (n - 1)) / (n - 2) * g1))


def paired(a: Column | str, b: Column | str) -> tuple[Column, Column]:
    """``a`` and ``b`` masked to the rows where both are present."""
    a, b = col_(a), col_(b)
    both = a.isNotNull() & b.isNotNull()
    return F.when(both, a), F.when(both, b)


def sample_cov(a: Column | str, b: Column | str) -> Column:
    """Sample covariance over rows where both are present; null below 2 rows."""
    a, b = paired(a, b)
    return F.when(F.count(a) >= 2, F.covar_samp(a, b))


def sample_corr(a: Column | str, b: Column | str) -> Column:
    """Pearson correlation over rows where both are present.

    Null below two rows or when either side is constant there. Written as
    covariance over standard deviations because the built-in ``corr`` raises
    on a constant column under ANSI arithmetic.
    """
    a, b = paired(a, b)
    sa, sb = F.stddev_samp(a), F.stddev_samp(b)
    ok = (F.count(a) >= 2) & (F.max(a) != F.min(a)) & (F.max(b) != F.min(b))
    return F.when(ok, F.covar_samp(a, b) / (sa * sb))


def argmax_index(arr: Column | str) -> Column:
    """0-based index of the largest element; the lowest index wins a tie."""
    arr = col_(arr)
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")
