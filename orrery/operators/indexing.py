"""Dense numbering and global order without a single-task window.

An unpartitioned ``row_number()`` moves every row to one task. The helpers here
cut the key range into buckets, number rows inside each bucket in parallel, and
add each bucket's offset, taken from a bucket-count table of bounded size.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orrery.session import reliable_checkpoint

DEFAULT_ROWS_PER_BUCKET = 2_000_000


def _offsets(spark, counts: list[tuple[int, int]]):
    running = 0
    rows = []
    for bucket, n in sorted(counts):
        rows.append((int(bucket), running))
        running += int(n)
    return spark.createDataFrame(rows, "_b int, _offset long")


def dense_index(df: DataFrame, key: str, index_col: str = "idx",
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Number the distinct non-null values of numeric ``key`` from 0 in ascending order.

    Returns ``(key, index_col)``. Bucket bounds come from approximate quantiles of
    the distinct keys, so bucket sizes stay near ``rows_per_bucket`` however the
    keys are spread; because the bounds are literals the numbering is the same on
    every recomputation.
    """
    spark = df.sparkSession
    ids = df.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    n = ids.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    if buckets == 1:
        bucketed = ids.withColumn("_b", F.lit(0))
    else:
        probs = [i / buckets for i in range(1, buckets)]
        bounds = ids.select(F.col(key).cast("double").alias("_k")).approxQuantile(
            "_k", probs, 1.0 / (4 * buckets))
        splits = [-math.inf] + sorted(set(bounds)) + [math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol="_k", outputCol="_bd")
        bucketed = (bucketizer.transform(ids.withColumn("_k", F.col(key).cast("double")))
                    .select(key, F.col("_bd").cast("int").alias("_b")))
    counts = [(r["_b"], r["count"]) for r in bucketed.groupBy("_b").count().collect()]
    offsets = _offsets(spark, counts)
    w = Window.partitionBy("_b").orderBy(F.col(key))
    numbered = bucketed.withColumn("_r", F.row_number().over(w))
    return (numbered.join(F.broadcast(offsets), "_b")
            .select(key, (F.col("_offset") + F.col("_r") - 1).cast("int").alias(index_col)))


def global_row_number(df: DataFrame, order: list, index_col: str = "i",
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``index_col``, the 0-based position of each row in the total order ``order``.

    ``order`` is a list of sort Columns that orders the rows totally. Rows are range
    partitioned on the full sort key (its sample splits a hot leading value across
    partitions), sorted within partitions, and written to the checkpoint folder so
    the sampled bounds cannot change between the counting pass and the numbering
    pass. Positions inside a partition come from ``monotonically_increasing_id``,
    which needs no further shuffle.
    """
    spark = df.sparkSession
    n = df.count()
    parts = max(1, math.ceil(n / rows_per_bucket))
    if parts == 1:  # one range has no bounds to fix and no rows before it
        return df.repartition(1).sortWithinPartitions(*order).withColumn(index_col, F.monotonically_increasing_id())
    ranged = reliable_checkpoint(df.repartitionByRange(parts, *order).sortWithinPartitions(*order))
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    positioned = ranged.withColumn("_b", pid).withColumn("_l", local)
    counts = [(r["_b"], r["count"]) for r in positioned.groupBy("_b").count().collect()]
    offsets = _offsets(spark, counts)
    return (positioned.join(F.broadcast(offsets), "_b")
            .withColumn(index_col, F.col("_offset") + F.col("_l"))
            .drop("_b", "_l", "_offset"))


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list, k: int,
                    rank_col: str = "rank", salts: int = 64) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` and number them 1..k.

    ``order`` must order rows totally within a group. For ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark adds a partial
    per-partition limit before the shuffle, so every input partition sends at most
    ``k`` rows per group and a group holding a large share of all rows never reaches
    one task in full. Beyond that threshold a salted first pass does the same cut
    explicitly across ``salts`` slices.
    """
    threshold = int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    w = Window.partitionBy(*group_cols).orderBy(*order)
    if k <= threshold:
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    salt = F.abs(F.xxhash64(*[F.col(c) for c in df.columns])) % salts
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    first = (df.withColumn("_salt", salt).withColumn("_r1", F.row_number().over(w1))
             .where(F.col("_r1") <= k).drop("_r1", "_salt"))
    return first.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
