"""Distributed linear algebra on row tables and coordinate entries.

Row matrices are ``(key, array<double>)`` tables; sparse matrices are entry lists
``(row, col, value)``. Only model-sized results (d×k bases, k×k Gram matrices,
spectra) reach the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Long vectors are turned into a matrix so many at a time, however many rows a batch has.
ROWS_AT_ONCE = 512
#: Vectors that a search for eigenvectors keeps; more of them save passes over the matrix.
BASIS = 24
ENTRIES_AT_ONCE = 1_000_000
#: Long sums are put together in pieces of so many values.
PIECE = 65_536


def sign_fix(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so its entry of largest magnitude is positive (ties: earlier position)."""
    v = vectors.copy()
    for j in range(v.shape[1]):
        i = int(np.argmax(np.abs(v[:, j])))
        if v[i, j] < 0:
            v[:, j] = -v[:, j]
    return v


def project_rows(df: DataFrame, vec_col: str, matrix: np.ndarray, out_col: str) -> DataFrame:
    """Append ``out_col = vec × matrix`` (d×k NumPy matrix) with one matrix product per ``ROWS_AT_ONCE`` rows."""
    mat = np.asarray(matrix, dtype=np.float64)
    fields = df.schema.fields + [T.StructField(out_col, T.ArrayType(T.DoubleType()))]
    schema = T.StructType(fields)

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                pdf[out_col] = pd.Series([], dtype=object)
                yield pdf
                continue
            for start in range(0, len(pdf), ROWS_AT_ONCE):
                part = pdf.iloc[start:start + ROWS_AT_ONCE]
                x = np.stack([np.asarray(v, dtype=np.float64) for v in part[vec_col]])
                yield part.assign(**{out_col: list(x @ mat)})
    return df.mapInPandas(run, schema)


def centre(df: DataFrame, vec_col: str, out_col: str) -> tuple[DataFrame, np.ndarray]:
    """Subtract each position's mean over all rows; returns the centred table and the mean vector."""
    v = df.withColumn("_v", array_to_vector(vec_col))
    scaler = StandardScaler(inputCol="_v", outputCol="_c", withMean=True, withStd=False).fit(v)
    out = scaler.transform(v).withColumn(out_col, vector_to_array("_c")).drop("_v", "_c")
    return out, scaler.mean.toArray()


def principal_basis(df: DataFrame, vec_col: str, k: int, centred: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Top-k principal directions (d×k, signed) and their covariance eigenvalues.

    The d×d Gram matrix is summed on the executors; only its eigendecomposition
    runs on the driver, which is cheap for a fixed feature width d. With
    ``centred=False`` the rows are centred through the column sums first.
    """
    g = gram_matrix(df, vec_col)
    n = df.count()
    if not centred:
        v = df.select(array_to_vector(vec_col).alias("_v"))
        mean = v.select(Summarizer.mean(F.col("_v"))).first()[0].toArray()
        g = g - n * np.outer(mean, mean)
    cov = g / max(n - 1, 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    return sign_fix(vecs[:, order]), vals[order]


def gram_matrix(df: DataFrame, vec_col: str) -> np.ndarray:
    """``XᵀX`` (d×d) of a row table, summed in the JVM (``RowMatrix.computeGramianMatrix``)."""
    from pyspark.mllib.linalg.distributed import RowMatrix
    from pyspark.mllib.util import MLUtils
    v = MLUtils.convertVectorColumnsFromML(df.select(array_to_vector(vec_col).alias("v")), "v")
    return RowMatrix(v).computeGramianMatrix().toArray()


def right_singular_basis(df: DataFrame, vec_col: str, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Top-k singular values and right singular vectors (``RowMatrix.computeSVD``)."""
    from pyspark.mllib.linalg.distributed import RowMatrix
    from pyspark.mllib.util import MLUtils
    v = MLUtils.convertVectorColumnsFromML(df.select(array_to_vector(vec_col).alias("v")), "v")
    svd = RowMatrix(v).computeSVD(k, computeU=False)
    return svd.s.toArray(), svd.V.toArray()


def largest_eigenpairs(multiply, n: int, k: int, basis: int = BASIS, tol: float = 1e-10) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric n×n matrix without negative ones, and their vectors (n×k).

    ``multiply(x)`` returns the matrix times ``x``. This is Lanczos iteration that keeps up to ``basis`` vectors; when they
    are full, it goes on from the best half. If what a start vector reaches is used up, a new one is drawn, up to k times,
    as equal eigenvalues show only once per start.
    """
    k, basis = min(k, n), min(n, max(basis, 2 * k + 2))
    draw = np.random.default_rng(0)
    q, h, size, starts = np.zeros((basis, n)), np.zeros((basis, basis)), 0, 0

    def apart(x: np.ndarray) -> np.ndarray:
        for _ in range(2):
            x = x - (q[:size] @ x) @ q[:size]
        return x

    new = draw.normal(size=n)
    while True:
        q[size] = new / np.linalg.norm(new)
        product = multiply(q[size])
        size += 1
        h[size - 1, :size] = h[:size, size - 1] = q[:size] @ product
        new = apart(product)
        rest = np.linalg.norm(new)
        values, vectors = np.linalg.eigh(h[:size, :size])
        values, vectors = values[::-1], vectors[:, ::-1]
        exhausted = rest <= 1e-13 * max(values[0], 1e-300)
        if size == n or (size >= k and (starts >= k if exhausted else (rest * np.abs(vectors[-1, :k]) <= tol * values[:k]).all())):
            return values[:k], q[:size].T @ vectors[:, :k]
        if size == basis:
            size = max(k, basis // 2)
            q[:size] = vectors[:, :size].T @ q
            h[:] = np.diag(np.pad(values[:size], (0, basis - size)))
        if exhausted:
            new, starts = apart(draw.normal(size=n)), starts + 1


def _row_blocks(batches):
    """Entries ``i, j, value`` sorted by ``i`` as blocks of whole rows, about ``ENTRIES_AT_ONCE`` each."""
    held, n = [], 0

    def packed(part: pd.DataFrame) -> pd.DataFrame:
        row = np.unique(part["i"].to_numpy(), return_inverse=True)[1]
        return pd.DataFrame({"i": [row.astype("<i4").tobytes()], "j": [part["j"].to_numpy("<i4").tobytes()],
                             "value": [part["value"].to_numpy("<f8").tobytes()]})

    for pdf in batches:
        held.append(pdf)
        n += len(pdf)
        if n >= ENTRIES_AT_ONCE:
            entries = pd.concat(held)
            cut = int(np.searchsorted(entries["i"].to_numpy(), entries["i"].iloc[-1]))
            if cut:
                yield packed(entries.iloc[:cut])
            held, n = [entries.iloc[cut:]], 0
    if sum(map(len, held)):
        yield packed(pd.concat(held))


def _gram_times(blocks: DataFrame, x: np.ndarray) -> np.ndarray:
    """``AᵀA·x`` for the matrix whose rows lie in ``blocks``; pieces of the result are summed up on the executors."""
    n = len(x)

    def run(batches):
        total = np.zeros(n)
        for pdf in batches:
            for i, j, value in zip(pdf["i"], pdf["j"], pdf["value"]):
                i, j, value = np.frombuffer(i, "<i4"), np.frombuffer(j, "<i4"), np.frombuffer(value)
                total += np.bincount(j, value * np.bincount(i, value * x[j])[i], minlength=n)
        for start in range(0, n, PIECE):
            yield pd.DataFrame({"start": [start], "piece": [total[start:start + PIECE].tobytes()]})

    def add(pieces: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(p) for p in pieces["piece"]], axis=0)
        return pd.DataFrame({"start": pieces["start"].iloc[:1], "piece": [total.tobytes()]})

    kind = "start long, piece binary"
    pieces = blocks.mapInPandas(run, kind).groupBy("start").applyInPandas(add, kind).collect()
    return np.concatenate([np.frombuffer(r["piece"]) for r in sorted(pieces, key=lambda r: r["start"])])


def truncated_svd_entries(entries: DataFrame, row: str, col: str, value: str, k: int = 3) -> tuple[np.ndarray, DataFrame]:
    """Top-k singular values and right singular vectors of a sparse matrix given as entries.

    Rows and columns are densely re-indexed and the entries cached as NumPy blocks of whole rows. The Lanczos iteration
    on the driver only sees ``AᵀA·v`` products summed on the executors. It keeps ``BASIS`` vectors with one value per
    column, so that it needs few passes. The right singular vectors come back as ``(col, component, loading)`` rows, each
    component signed so its entry of largest magnitude is positive (ties: smaller column key). Singular values that
    are zero but for rounding are left out.
    """
    from orrery.operators.indexing import dense_index
    ri = dense_index(entries, row, "_i")
    ci = dense_index(entries, col, "_j").cache()
    n = ci.count()
    blocks = (entries.join(ri, row).join(ci, col)
              .select(F.col("_i").alias("i"), F.col("_j").alias("j"), F.col(value).cast("double").alias("value"))
              .repartition("i").sortWithinPartitions("i")
              .mapInPandas(_row_blocks, "i binary, j binary, value binary").persist(StorageLevel.MEMORY_AND_DISK))
    squares, v = largest_eigenpairs(lambda x: _gram_times(blocks, x), n, k) if n else (np.zeros(0), np.zeros((0, 0)))
    blocks.unpersist()
    sigma = np.sqrt(np.clip(squares, 0.0, None))
    sigma = sigma[sigma > 1e-9 * sigma.max(initial=0.0)]
    v = sign_fix(v[:, :len(sigma)])
    loadings = entries.sparkSession.createDataFrame(pa.table({
        "_j": np.repeat(np.arange(n, dtype=np.int32), len(sigma)),
        "component": np.tile(np.arange(1, len(sigma) + 1, dtype=np.int32), n), "loading": v.ravel()}))
    return sigma, loadings.join(ci, "_j").select(col, "component", "loading")


def spectrum_from_gram(g: np.ndarray, m: int) -> np.ndarray:
    """The m largest singular values from a Gram matrix's eigenvalues (negatives clipped to 0)."""
    vals = np.sort(np.linalg.eigvalsh(g))[::-1][:m]
    return np.sqrt(np.clip(vals, 0.0, None))


def count_agreeing(df: DataFrame, a: str, b: str, tol: float) -> DataFrame:
    """Rows where every position satisfies ``| |a_j| - |b_j| | ≤ tol·max(1, |a_j|)``."""
    ok = F.forall(F.zip_with(F.col(a), F.col(b),
                             lambda x, y: F.abs(F.abs(x) - F.abs(y)) <= F.lit(tol) * F.greatest(F.lit(1.0), F.abs(x))),
                  lambda t: t)
    return df.agg(F.count(F.lit(1)).alias("n_images"), F.count_if(ok).alias("n_agree"))


def transpose_entries(entries: DataFrame, i: str = "i", j: str = "j") -> DataFrame:
    """Swap the row and column index of every entry."""
    return entries.select(F.col(j).alias(i), F.col(i).alias(j), *[c for c in entries.columns if c not in (i, j)])


def multiply_entries(a: DataFrame, b: DataFrame, value: str = "v") -> DataFrame:
    """Product of two sparse matrices given as ``(i, j, v)`` entries: join on the inner index, sum per cell.

    Duplicate entries in either input add up, as in a tiled product.
    """
    left = a.select(F.col("i"), F.col("j").alias("_k"), F.col(value).alias("_a"))
    right = b.select(F.col("i").alias("_k"), F.col("j"), F.col(value).alias("_b"))
    return left.join(right, "_k").groupBy("i", "j").agg(F.sum(F.col("_a") * F.col("_b")).alias(value))
