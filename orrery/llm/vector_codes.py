"""Vector compression: each vector becomes one byte per part, the number of the closest entry of the part's codebook.

The codebooks are fitted by k-means on whole numbers, so that results don't depend on the order of sums. Between two
rounds entries move little, and most parts stay with theirs. Each part therefore keeps its closest entries in order,
each with a lower bound on the distance to it and to all after it. The last one holds for every entry not listed.
Bounds shrink by as much as entries moved. A part whose own entry is closer than the first bound needs no further look.
If some bounds don't exclude, the listed entries are measured anew; if none does, all entries are. How many entries
are kept follows from how many were needed. Measuring is exact, and equal distances go to the lower entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.session import reliable_checkpoint

SCALE = 256
#: Whole components below this bound have squared distances that doubles hold exactly.
LARGEST = 2 ** 21
ROWS = 2_000  # rows measured at once: 16 parts of 64 entries take 16 MB
STATE = "id long, label string, point binary, near binary, bounds binary, used int, error long"


@dataclass
class Nearest:
    """For parts x vectors: the closest entries, nearest first, the bounds behind them, and the exact distance."""

    near: np.ndarray    # entry numbers
    bounds: np.ndarray  # i-th: no entry after the i-th listed is closer than this
    error: np.ndarray   # squared distance to the first
    used: int           # how many bounds failed to exclude, at most


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """parts x vectors x entries, exact: all values are whole and below 2**53."""
    return ((points ** 2).sum(-1)[:, :, None] - 2 * points @ entries.transpose(0, 2, 1)
            + (entries ** 2).sum(-1)[:, None, :])


def _sorted(distances: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distances in ascending order with their entry numbers; equal ones by number."""
    joint = np.sort(distances.astype(np.int64) * SCALE + numbers, axis=-1)
    return joint // SCALE, joint % SCALE


def _below(squares: np.ndarray) -> np.ndarray:
    """Square roots as single-precision numbers, rounded down."""
    return np.nextafter(np.sqrt(squares).astype(np.float32), np.float32(-1))


def measure_all(points: np.ndarray, entries: np.ndarray, keep: int) -> Nearest:
    """Rank all entries of every part and keep the first ``keep``."""
    distances, numbers = _sorted(squared_distances(points, entries), np.arange(entries.shape[1]))
    bounds = _below(distances[..., 1:keep + 1])
    if bounds.shape[-1] < keep:  # every entry is listed
        bounds = np.concatenate([bounds, np.full((*bounds.shape[:2], 1), np.inf, np.float32)], -1)
    return Nearest(numbers[..., :keep], bounds, distances[..., 0], 0)


def reassign(points: np.ndarray, entries: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray
             ) -> Nearest:
    """Closest entries after each moved by at most ``moved``, measuring only where the bounds leave it open."""
    part, keep = np.arange(len(points))[:, None], near.shape[-1]
    error = ((points - entries[part, near[..., 0]]) ** 2).sum(-1)
    shrunk = bounds.astype(float)
    shrunk[..., :-1] -= moved[part[..., None], near[..., 1:]]
    shrunk[..., -1] -= moved.max(axis=1)[:, None]
    shrunk = np.minimum.accumulate(shrunk[..., ::-1], axis=-1)[..., ::-1]
    near, bounds = near.copy(), np.nextafter(shrunk.astype(np.float32), np.float32(-np.inf))
    open_bounds = (bounds <= np.sqrt(error)[..., None]).sum(-1)
    for p in range(len(points)):
        some = np.flatnonzero((open_bounds[p] > 0) & (open_bounds[p] < keep))
        if len(some):
            listed = near[p, some]
            distances = ((points[p, some, None] - entries[p, listed]) ** 2).sum(-1)
            distances, near[p, some] = _sorted(distances, listed)
            error[p, some] = distances[:, 0]
            exact = np.concatenate([_below(distances[:, 1:]), bounds[p, some, -1:]], -1)
            bounds[p, some] = np.minimum.accumulate(exact[:, ::-1], axis=-1)[:, ::-1]
        every = np.flatnonzero(open_bounds[p] == keep)
        if len(every):
            found = measure_all(points[p:p + 1, every], entries[p:p + 1], keep)
            near[p, every], bounds[p, every], error[p, every] = found.near[0], found.bounds[0], found.error[0]
    return Nearest(near, bounds, error, int(open_bounds.max(initial=0)))


def _points(column: pd.Series, parts: int) -> np.ndarray:
    """parts x vectors x components"""
    flat = np.frombuffer(b"".join(column), np.int32).reshape(len(column), parts, -1)
    return flat.transpose(1, 0, 2).astype(float)


def _lists(column: pd.Series, parts: int, kind: type) -> np.ndarray:
    flat = np.frombuffer(b"".join(column), kind).reshape(len(column), parts, -1)
    return flat.transpose(1, 0, 2)


def _bytes(values: np.ndarray, kind: type) -> list[bytes]:
    return [row.tobytes() for row in np.ascontiguousarray(values.transpose(1, 0, 2), dtype=kind)]


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            yield batch.iloc[start:start + ROWS]


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label: Column) -> DataFrame:
    """id, label, vector of whole numbers, for vectors that consist of finite numbers."""
    vector = F.col(vector_col)
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fine = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    return vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), label.cast("string").alias("label"),
                                        fine.alias("vector"))


def updated_entries(state: DataFrame, entries: np.ndarray) -> np.ndarray:
    """The mean of each entry's parts, rounded down; entries without parts stay. Sums are taken where the rows are."""
    parts, count, width = entries.shape

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((parts, count, width + 1), np.int64)
        for batch in _pieces(batches):
            points, own = _points(batch["point"], parts), _lists(batch["near"], parts, np.uint8)[..., 0]
            for p in range(parts):
                np.add.at(sums[p, :, :width], own[p], points[p].astype(np.int64))
                sums[p, :, width] += np.bincount(own[p], minlength=count)
        place = np.flatnonzero(sums)
        yield pd.DataFrame({"place": place, "total": sums.ravel()[place]})

    totals = state.select("point", "near").mapInPandas(add, "place long, total long")
    sums = np.zeros(parts * count * (width + 1), np.int64)
    for place, total in totals.groupBy("place").agg(F.sum("total")).collect():
        sums[place] = total
    sums = sums.reshape(parts, count, width + 1)
    members = sums[..., width:]
    return np.where(members > 0, sums[..., :width] // np.maximum(members, 1), entries)


def compress(vectors: DataFrame, label: Column, id_col: str = "vec_id", vector_col: str = "embedding",
             parts: int = 16, size: int = 64, rounds: int = 2) -> DataFrame:
    """id_col, code, error, label_error, codebooks_sha256 of every usable vector.

    ``code`` has two hex digits per part, ``error`` is the squared distance to the coded vector in units of 1/256, and
    ``label_error`` its sum over equal labels. Each codebook starts from the ``size`` vectors with the smallest ids.

    Vectors that are null, empty or hold a null or non-finite component are left out. A repeated row is coded as often
    as it occurs. A vector whose length differs from the first one's, or with a component of 8,192 or more, raises an
    error, as does a length that ``parts`` doesn't divide. An empty table gives no rows.
    """
    whole = whole_vectors(vectors, id_col, vector_col, label)
    first = [r.vector for r in whole.orderBy("id", "vector").limit(size).collect()]
    if not first:
        return whole.select(F.col("id").alias(id_col), F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                            F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    length = len(first[0])
    if length % parts:
        raise ValueError(f"{parts} parts don't divide a length of {length}")
    entries = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    keep = max(1, len(first) // 16)

    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _pieces(batches):
            flat = np.stack(batch["vector"].to_numpy()) if len(batch) else np.zeros((0, length))
            if flat.shape[1] != length or np.abs(flat).max(initial=0) >= LARGEST:
                raise ValueError(f"vectors need {length} components below {LARGEST // SCALE}")
            points = flat.reshape(len(flat), parts, -1).transpose(1, 0, 2).astype(float)
            found = measure_all(points, entries.astype(float), keep)
            yield _state(batch["id"], batch["label"], points, found)

    state = reliable_checkpoint(whole.mapInPandas(start, STATE))
    for number in range(rounds):
        updated = updated_entries(state, entries)
        moved = np.nextafter(np.sqrt(((updated - entries) ** 2).sum(-1)), np.inf)
        entries = updated
        if number:
            keep = min(keep, max(state.agg(F.max("used")).first()[0], 1))
        state = state.mapInPandas(_follow(entries.astype(float), moved, keep), STATE)
        if number < rounds - 1:  # of the last round only the codes are needed
            state = reliable_checkpoint(state)
    code = F.concat(*(F.lower(F.hex(F.substring("near", part * keep + 1, 1))) for part in range(parts)))
    coded = reliable_checkpoint(state.select("id", "label", code.alias("code"), "error"))
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    books = hashlib.sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(books).alias("codebooks_sha256"))


def _follow(entries: np.ndarray, moved: np.ndarray, keep: int):
    """A task that carries the stored state over to moved entries, listing ``keep`` of them."""
    parts = len(entries)

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _pieces(batches):
            points = _points(batch["point"], parts)
            near, bounds = _lists(batch["near"], parts, np.uint8), _lists(batch["bounds"], parts, np.float32)
            found = reassign(points, entries, moved, near[..., :keep].astype(int), bounds[..., :keep])
            yield _state(batch["id"], batch["label"], points, found)

    return follow


def _state(ids: pd.Series, labels: pd.Series, points: np.ndarray, found: Nearest) -> pd.DataFrame:
    return pd.DataFrame({"id": ids.to_numpy(), "label": labels.to_numpy(), "point": _bytes(points, np.int32),
                         "near": _bytes(found.near, np.uint8), "bounds": _bytes(found.bounds, np.float32),
                         "used": found.used, "error": found.error.sum(axis=0).astype(np.int64)})
