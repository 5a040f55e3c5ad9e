"""Streaming aggregations that keep revising their rows as late events arrive.

Both jobs read a folder of parquet files as a stream and drop exact repeats before
they aggregate. There is no watermark: files may arrive in any order and no event is
ever too late. What has been seen is kept by the RocksDB state store, on disk and in
the checkpoint folder rather than in memory; a restart resumes from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orrery.sources.ratings import RATING_COLUMNS, is_valid_rating
from orrery.sources.tables import SCHEMAS
from orrery.streaming.sinks import VersionedSink

ITEM_DAY_KEYS = ["item_id", "day"]
STATION_DAY_KEYS = ["station_id", "dteday"]
#: State lives on disk. A batch adds its changes to the checkpoint instead of all files it touched, and rows are not
#: looked up once more just to count them.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def daily_item_counts(events: DataFrame) -> DataFrame:
    """Count and sum of valid ratings per item and day of rating (streaming or batch)."""
    distinct = events.where(is_valid_rating() & F.col("rated_at").isNotNull()).dropDuplicates(RATING_COLUMNS)
    return distinct.groupBy("item_id", F.to_date("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating"))


def station_daily_totals(hours: DataFrame) -> DataFrame:
    """Hours with a count and the summed counts per station and day (streaming or batch)."""
    distinct = hours.dropDuplicates(["instant", "loaded_at"])
    has = F.col("cnt").isNotNull()
    return distinct.groupBy("station_id", "dteday").agg(
        F.count("cnt").alias("n_hours"),
        F.coalesce(F.sum(F.when(has, F.col("cnt"))), F.lit(0)).cast("long").alias("total_cnt"),
        F.coalesce(F.sum(F.when(has, F.col("casual"))), F.lit(0)).cast("long").alias("total_casual"),
        F.coalesce(F.sum(F.when(has, F.col("registered"))), F.lit(0)).cast("long").alias("total_registered"))


def _start(spark: SparkSession, table: str, source_dir: str, transform, checkpoint_dir: str, sink_dir: str,
           max_files_per_trigger: int) -> StreamingQuery:
    stream = (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", max_files_per_trigger)
              .option("recursiveFileLookup", "true").parquet(source_dir))
    sink = VersionedSink(sink_dir)
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    return (transform(stream).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(sink.write_batch).trigger(availableNow=True).start())


def run_daily_item_counts(spark: SparkSession, source_dir: str, checkpoint_dir: str, sink_dir: str,
                          max_files_per_trigger: int = 1) -> DataFrame:
    """Process every file now in ``source_dir`` (resuming from the checkpoint) and return the sink table."""
    q = _start(spark, "ratings", source_dir, daily_item_counts, checkpoint_dir, sink_dir, max_files_per_trigger)
    q.awaitTermination()
    return read_daily_item_counts(spark, sink_dir)


def read_daily_item_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    cur = VersionedSink(sink_dir).current(spark, ITEM_DAY_KEYS)
    return cur.select("item_id", "day", "n_ratings", "sum_rating",
                      (F.col("sum_rating") / F.col("n_ratings")).alias("mean_rating"))


def run_station_daily(spark: SparkSession, source_dir: str, checkpoint_dir: str, sink_dir: str,
                      max_files_per_trigger: int = 1) -> DataFrame:
    """Process every file now in ``source_dir`` (resuming from the checkpoint) and return the sink table."""
    q = _start(spark, "bike_hours", source_dir, station_daily_totals, checkpoint_dir, sink_dir,
               max_files_per_trigger)
    q.awaitTermination()
    return read_station_daily(spark, sink_dir)


def read_station_daily(spark: SparkSession, sink_dir: str) -> DataFrame:
    cur = VersionedSink(sink_dir).current(spark, STATION_DAY_KEYS)
    return cur.select("station_id", "dteday", "n_hours", "total_cnt", "total_casual", "total_registered")
