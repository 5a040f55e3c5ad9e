"""Nearest neighbours by multi-index hashing over learned binary codes.

Vectors are rotated so that the signs of their coordinates lose least, and the signs form a code. Codes are cut into
bytes, each with an index from byte value to rows. A code within a given Hamming radius must be close in at least one
byte, so probing near byte values finds every such code. Those rows are ranked again by their true distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.llm.text import bounded_sample
from orrery.operators.indexing import top_k_per_group

_VALUES = np.arange(256, dtype=np.uint8)
_BYTE_DISTANCE = np.bitwise_count(_VALUES[:, None] ^ _VALUES[None, :])


@dataclass
class BinaryCodes:
    """Learned rotations and the radius that holds most true neighbours."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int = 0

    @classmethod
    def learn(cls, sample: np.ndarray, k: int, rotations: int = 2, steps: int = 20, coverage: float = 0.98,
              probes: int = 200, seed: int = 5) -> BinaryCodes:
        """Fit on a sample; ``radius`` covers that share of the ``k`` true neighbours of some sampled vectors."""
        centre, draw, found = sample.mean(0), np.random.default_rng(seed), []
        x = sample - centre
        for _ in range(rotations):
            turn = np.linalg.qr(draw.normal(size=(x.shape[1], x.shape[1])))[0]
            for _ in range(steps):
                u, _, v = np.linalg.svd(np.where(x @ turn > 0, 1.0, -1.0).T @ x)
                turn = (u @ v).T
            found.append(turn)
        codes = cls(centre, np.concatenate(found, 1))
        all_codes, some = codes.encode(sample), range(min(probes, len(sample)))
        far = []
        for i in some:
            distance = ((sample - sample[i]) ** 2).sum(1)
            near = np.argsort(distance, kind="stable")[:k + 1]
            far.append(np.bitwise_count(all_codes[near] ^ all_codes[i]).sum(1))
        codes.radius = int(np.ceil(np.quantile(np.concatenate(far), coverage)))
        return codes

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


class ByteIndexes:
    """Rows of some codes, indexed by the value of each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = [np.searchsorted(codes[rows, j], np.arange(257)) for j, rows in enumerate(self.order.T)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs from ``code`` in at most ``radius`` bits.

        With m bytes and radius m*a + b, one of the first b + 1 bytes is within a, or another within a - 1.
        """
        a, b = divmod(radius, len(code))
        seen = np.zeros(len(self.codes), bool)
        for j, value in enumerate(code):
            values = np.flatnonzero(_BYTE_DISTANCE[value] <= (a if j <= b else a - 1))
            for start, end in zip(self.starts[j][values], self.starts[j][values + 1]):
                seen[self.order[start:end, j]] = True
        rows = np.flatnonzero(seen)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1) <= radius]


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Id and vector of the rows that can take part.

    Left out: null vectors, those with a null, infinite or undefined component, zero vectors, and vectors whose
    length is not the table's most frequent one.
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(v.isNotNull() & F.col("id").isNotNull() & (F.size(v) > 0))
            .where(finite & F.exists(v, lambda x: x != 0)))
    common = rows.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(v) == (common["n"] if common else 0))


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _search_block(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, codes: BinaryCodes, k: int) -> DataFrame:
    """The ``k`` nearest rows of each partition to each query of one block."""
    shared = rows.sparkSession.sparkContext.broadcast((ids, queries, codes))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, codes = shared.value
        probes = codes.encode(queries)
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(ids)
        for batch in batches:
            if not batch.num_rows:
                continue
            own, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1))
            index = ByteIndexes(codes.encode(vectors))
            for q in range(len(ids)):
                near = index.within(probes[q], codes.radius)
                if len(near) <= k:  # too few in the radius: no row of this batch is ruled out
                    near = np.arange(len(own))
                near = near[own[near] != ids[q]]
                distance = np.concatenate([best[q][0], np.sqrt(((vectors[near] - queries[q]) ** 2).sum(1))])
                found = np.concatenate([best[q][1], own[near]])
                top = np.lexsort((found, distance))[:k]
                best[q] = distance[top], found[top]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(ids, [len(b[0]) for b in best])), pa.array(np.concatenate([b[1] for b in best])),
             pa.array(np.concatenate([b[0] for b in best]))], ["query_id", "vec_id", "score"])

    return rows.mapInArrow(search, "query_id long, vec_id long, score double")


def nearest_vectors(vectors: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10,
                    max_sample: int = 4_000, block: int = 4_096) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row matching ``is_query``, its ``k`` nearest other rows found.

    ``score`` is the Euclidean distance in double precision, ties going to the smaller id. Codes are learned from at
    most ``max_sample`` vectors and every vector is searched. Queries go out in blocks of about ``block``. Rows that
    ``usable_vectors`` leaves out take no part; without any, the result is empty.
    """
    rows = usable_vectors(vectors, id_col, vector_col)
    sample = bounded_sample(rows, "id", max_sample).select("vector").toArrow().column(0)
    wanted = usable_vectors(vectors.where(is_query), id_col, vector_col).withColumnRenamed("id", "query")
    blocks = max(1, -(-wanted.count() // block))
    found = []
    codes = BinaryCodes.learn(_matrix(sample), k) if len(sample) else None
    for n in range(blocks if codes else 0):
        part = wanted.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == n).toArrow()
        if len(part):
            found.append(_search_block(rows, part.column(0).to_numpy(), _matrix(part.column(1)), codes, k))
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    ranked = top_k_per_group(reduce(DataFrame.union, found), ["query_id"], [F.col("score"), F.col("vec_id")], k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
