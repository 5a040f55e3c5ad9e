"""The largest inner products between two tables of vectors, without scoring every pair.

An inner product is at most the product of the two lengths. Targets are therefore taken longest first, in blocks. Once a
query has ``k`` targets, a block can only matter to it if the query's length times that of the block's longest target
reaches the k-th best score. The same bound ends the search inside a block. Later blocks thus see ever fewer queries.

Queries are dealt into slices and targets into blocks of bounded size. A task gets one slice and one block, so neither
table passes through the driver or has to fit into one executor.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.functions import l2_norm
from orrery.operators.indexing import global_row_number, top_k_per_group
from orrery.session import reliable_checkpoint

#: Products of rounded numbers can exceed the exact bound by a little.
SLACK = 1 + 1e-9
CHUNK = 128
#: Each query is sent to every block that matters to it and each target to every slice, so large ones save shuffles.
BLOCK_ROWS = 262_144
#: A task scores so many queries of its slice at once, which bounds its memory.
QUERIES_AT_ONCE = 32_768
#: Fewer queries than fill a slice for each core are spread over all cores, if so many are left to each.
LEAST_ROWS = 4096
FOUND = "query long, target long, score double"


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products, summed in the order of components so that equal vectors score exactly alike."""
    total = np.zeros((len(left), len(right)))
    for n in range(left.shape[1]):
        total += left[:, n, None] * right[None, :, n]
    return total


def _first_k(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of each query, ties by target."""
    ordered = found.sort_values(["query", "score", "target"], ascending=[True, False, True])
    return ordered[ordered.groupby("query").cumcount() < k]


def search_block(queries: pd.DataFrame, targets: pd.DataFrame, k: int) -> tuple[pd.DataFrame, int]:
    """The k best targets of each query among those reaching its ``least`` score, and the number of pairs scored."""
    targets = targets.sort_values(["length", "id"], ascending=[False, True])
    ids, lengths, vectors = (targets["id"].to_numpy(), targets["length"].to_numpy(),
                             np.array(targets["features"].tolist()))
    reach, wanted = queries["length"].to_numpy() * SLACK, np.array(queries["features"].tolist())
    least = queries["least"].to_numpy(float, copy=True)
    best = np.full((len(queries), k), -np.inf)
    names, scored, found = queries["id"].to_numpy(), 0, []
    for start in range(0, len(ids), CHUNK):
        open_ = np.flatnonzero(reach * lengths[start] >= least)
        if not len(open_):
            break
        scores = products(wanted[open_], vectors[start:start + CHUNK])
        scored += scores.size
        best[open_] = np.partition(np.concatenate([best[open_], scores], axis=1), -k, axis=1)[:, -k:]
        least[open_] = np.maximum(least[open_], best[open_, 0])
        row, column = np.nonzero(scores >= least[open_, None])
        found.append(pd.DataFrame({"query": names[open_[row]], "target": ids[start + column], "score": scores[row, column]}))
        if sum(map(len, found)) > 4 * k * len(queries) + 1_000_000:  # many equal scores
            found = [_first_k(pd.concat(found), k)]
    return (_first_k(pd.concat(found), k) if found else pd.DataFrame({"query": [], "target": [], "score": []})), scored


def top_products(queries: DataFrame, targets: DataFrame, k: int, block_rows: int = BLOCK_ROWS,
                 slice_rows: int = BLOCK_ROWS) -> DataFrame:
    """query, target, score, rank: for each query the ``k`` targets of largest inner product, ties by smaller target.

    Both tables have a unique ``id`` and ``features``, an array of doubles. Each query gets ``min(k, targets)`` rows.
    """
    queries = reliable_checkpoint(queries.select("id", "features", l2_norm("features").alias("length")))
    by_length = global_row_number(targets.select("id", "features", l2_norm("features").alias("length")),
                                  [F.desc("length"), F.col("id")], "place")
    blocks = reliable_checkpoint(by_length.withColumn("block", (F.col("place") / block_rows).cast("int")).drop("place"))
    longest = blocks.groupBy("block").agg(F.max("length").alias("longest"))
    n_blocks = (blocks.agg(F.max("block")).first()[0] or 0) + 1
    n_queries, cores = queries.count(), queries.sparkSession.sparkContext.defaultParallelism
    slices = max(1, -(-n_queries // slice_rows), min(cores, -(-n_queries // LEAST_ROWS)))
    dealt = queries.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int"))
    every_slice = F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query": [], "target": [], "score": []})
        return pd.concat([search_block(left[n:n + QUERIES_AT_ONCE], right, k)[0] for n in range(0, len(left), QUERIES_AT_ONCE)])

    ranked, first, width = None, 0, 1
    while first < n_blocks:
        last = min(first + width, n_blocks) - 1
        asked = dealt.withColumn("least", F.lit(float("-inf")))
        if ranked is not None:
            full = ranked.where(F.col("rank") == k).select(F.col("query").alias("id"), F.col("score").alias("_least"))
            asked = dealt.join(full, "id", "left").withColumn("least", F.coalesce("_least", F.lit(float("-inf"))))
        asked = asked.select("id", "features", "length", "least", "slice",
                             F.explode(F.sequence(F.lit(first), F.lit(last))).alias("block"))
        asked = asked.join(longest, "block").where(F.col("length") * F.col("longest") * SLACK >= F.col("least"))
        offered = blocks.where(F.col("block").between(first, last)).select("id", "features", "length", "block", every_slice)
        found = asked.groupBy("slice", "block").cogroup(offered.groupBy("slice", "block")).applyInPandas(search, FOUND)
        if ranked is not None:
            found = found.unionByName(ranked.drop("rank"))
        ranked = reliable_checkpoint(top_k_per_group(found, ["query"], [F.desc("score"), F.col("target")], k))
        first, width = last + 1, 4 * width
    return ranked
