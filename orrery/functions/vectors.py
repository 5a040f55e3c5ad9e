"""Dense vector arithmetic on ``array<double>`` columns with higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def array_sum(col) -> Column:
    """Sum of an array's elements (0.0 for an empty array)."""
    return F.aggregate(_c(col), F.lit(0.0), lambda acc, x: acc + x)


def dot(a, b) -> Column:
    """Dot product of two equally long arrays."""
    return array_sum(F.zip_with(_c(a), _c(b), lambda x, y: x * y))


def l2_norm(a) -> Column:
    """Euclidean norm of an array."""
    return F.sqrt(F.aggregate(_c(a), F.lit(0.0), lambda acc, x: acc + x * x))


def cosine(a, b) -> Column:
    """Cosine similarity ``a·b / (|a||b|)``; null when either vector is zero."""
    denom = l2_norm(a) * l2_norm(b)
    return F.when(denom > 0, dot(a, b) / denom)


def mat_vec(vec, matrix_rows: list[list[float]]) -> Column:
    """Row vector times a small d×k matrix given as d rows of k literals.

    Each output position is a dot product with a literal column of the matrix, so the
    matrix travels inside the expression rather than as broadcast data.
    """
    d = len(matrix_rows)
    k = len(matrix_rows[0]) if d else 0
    v = _c(vec)
    cols = []
    for j in range(k):
        weights = F.array(*[F.lit(float(matrix_rows[i][j])) for i in range(d)])
        cols.append(dot(v, weights))
    return F.array(*cols)
