"""Vector expressions over ``array<float>`` columns, evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxomatch.functions.text import _col


def is_finite_vector(c, dim) -> Column:
    """True for a non-null vector of exactly ``dim`` finite elements."""
    v = _col(c)
    finite = F.forall(v, lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return v.isNotNull() & (F.size(v) == F.lit(dim)) & F.coalesce(finite, F.lit(False))


def norm(c) -> Column:
    """Euclidean norm in double precision."""
    return F.sqrt(F.aggregate(_col(c), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def l2_normalize(c) -> Column:
    """Unit vector as floats; a zero vector stays all zeros.

    The norm is computed once per vector and repeated into an array that
    the element-wise division zips with, so it is never re-evaluated per
    element inside the lambda.
    """
    v = _col(c)
    n = norm(v)
    safe = F.when(n == 0, F.lit(1.0)).otherwise(n)
    return F.zip_with(v, F.array_repeat(safe, F.size(v)), lambda x, d: (x.cast("double") / d).cast("float"))


def dot(a, b) -> Column:
    """Dot product in double precision, summed left to right."""
    products = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


def zeros(dim: int) -> Column:
    """A constant vector of ``dim`` float zeros."""
    return F.array_repeat(F.lit(0.0).cast("float"), dim)


def round_score(c) -> Column:
    """Round a similarity half up to six decimals.

    Exact decimal rounding is slow and only needed next to a half.
    """
    v = _col(c)
    millionths = v * F.lit(1e6) + F.lit(0.5)
    whole = F.floor(millionths)
    clear = (F.abs(v) < 1000) & (millionths - whole).between(1e-4, 1 - 1e-4)
    return F.when(clear, whole / F.lit(1e6)).otherwise(F.round(v, 6))
