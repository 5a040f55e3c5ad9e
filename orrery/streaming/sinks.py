"""A replay-safe sink for streaming aggregations in update mode.

Spark's file sink only supports append mode, which would force a watermark that
drops late events. This sink takes each micro-batch of updated rows through
``foreachBatch``: the rows go to a fresh folder, then a commit record names the
batch. A batch that is already committed (a replay after a restart) is skipped, so
no batch is counted twice and no earlier file is ever deleted. The current table
is the newest committed version of every key.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


COMMIT = "batch_id long, path string"


class VersionedSink:
    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.commits = f"{self.path}/_commits"

    def committed(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.schema(COMMIT).parquet(self.commits)
        except AnalysisException:
            return None

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        done = self.committed(spark)
        if done is not None and done.where(F.col("batch_id") == batch_id).collect():
            return
        data = f"{self.path}/data/batch-{batch_id:08d}-{uuid.uuid4().hex}"
        df.withColumn("_batch", F.lit(int(batch_id)).cast("long")).write.mode("errorifexists").parquet(data)
        spark.createDataFrame([(int(batch_id), data)], COMMIT).coalesce(1).write.mode("append").parquet(self.commits)

    def current(self, spark: SparkSession, keys: list[str]) -> DataFrame | None:
        """The newest committed row of each key, or None before the first commit."""
        done = self.committed(spark)
        if done is None:
            return None
        paths = [r["path"] for r in done.groupBy("batch_id").agg(F.min("path").alias("path")).collect()]
        if not paths:
            return None
        rows = spark.read.parquet(*paths)
        value_cols = [c for c in rows.columns if c not in keys and c != "_batch"]
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), "_batch").alias("_v"))
        return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
