"""Batch-by-batch merge of rating events into a table of current ratings per pair.

The state folder holds every valid event merged so far, the current-rating table in
buckets of pairs, and a commit log. A batch adds only events that were never merged, so
it does not matter how events are cut into batches, in which order they come or how
often. Only buckets that the new events touch are written again, each merge to folders
of its own, and the commit record comes last: a crash before it leaves no trace.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.sources.ratings import RATING_COLUMNS, currency_key, is_valid_rating
from orrery.sources.tables import SCHEMAS

KEYS = ["user_id", "item_id"]


COMMIT = ("seq long, batch_id string, first timestamp_ntz, last timestamp_ntz, events string, table string, "
          "buckets array<int>")


class Batch(NamedTuple):
    """Valid events in a folder: the first and last ``loaded_at``, and the buckets of the table that they touch."""

    name: str
    folder: str
    first: object
    last: object
    buckets: list[int]


class CurrentRatings:
    def __init__(self, spark: SparkSession, state_dir: str, buckets: int = 16):
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.log = f"{self.root}/_commits"
        self.buckets = buckets

    def commits(self) -> list:
        try:
            return sorted(self.spark.read.schema(COMMIT).parquet(self.log).collect(), key=lambda r: r["seq"])
        except AnalysisException:
            return []

    def table(self, only: set[int] | None = None, done: list | None = None) -> DataFrame | None:
        """The current table or some of its buckets; None when nothing was merged there.

        ``done`` are the commits, read if not given.
        """
        commits = self.commits() if done is None else done
        latest = {b: r["table"] for r in commits for b in r["buckets"] if only is None or b in only}
        return self.spark.read.parquet(*[f"{path}/bucket={b}" for b, path in latest.items()]) if latest else None

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*KEYS), F.lit(self.buckets)).cast("int").alias("bucket")

    def _events(self, *folders: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["ratings"]).parquet(*folders).select(*RATING_COLUMNS)

    def store(self, events: DataFrame, name: Column) -> list[Batch]:
        """Write the valid events to a folder for each ``name``, reading them once; returns these batches, oldest first.

        A task writes one file for each batch that it meets, so events in order of arrival make few files.
        """
        root = f"{self.root}/events/{uuid.uuid4().hex}"
        valid = events.select(*RATING_COLUMNS, name.alias("batch")).where(is_valid_rating())
        valid.write.partitionBy("batch").parquet(root)
        found = self.spark.read.schema(valid.schema).parquet(root).groupBy("batch").agg(
            F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"), F.collect_set(self._bucket()).alias("buckets"))
        batches = [Batch(r["batch"], f"{root}/batch={r['batch']}", r["first"], r["last"], sorted(r["buckets"]))
                   for r in found.collect() if r["first"] is not None]
        return sorted(batches, key=lambda batch: batch.first)

    def _store_one(self, events: DataFrame) -> Batch | None:
        return next(iter(self.store(events, F.lit("all"))), None)

    def _unseen(self, batch: Batch, done: list) -> Batch | None:
        """The batch without events that an earlier merge has counted; None when nothing is left.

        Equal events share ``loaded_at``, so only merges whose period overlaps the batch's can have seen them.
        """
        overlapping = [r["events"] for r in done if r["first"] <= batch.last and r["last"] >= batch.first]
        if not overlapping:
            return batch
        known = self._events(*overlapping).where(F.col("loaded_at").between(batch.first, batch.last))
        return self._store_one(self._events(batch.folder).subtract(known))

    def merge(self, batch_id: str, events: DataFrame | Batch) -> bool:
        """Merge one batch, raw events or a stored batch; returns False when it holds nothing new."""
        batch = events if isinstance(events, Batch) else self._store_one(events)
        done, run = self.commits(), uuid.uuid4().hex
        fresh = batch and self._unseen(batch, done)
        if not fresh:
            return False
        rows = self._events(fresh.folder).distinct().select(
            self._bucket(), *KEYS, currency_key().alias("cur"), F.lit(1).alias("n"), F.col("loaded_at").alias("last"))
        current = self.table(set(fresh.buckets), done)
        if current is not None:
            before = F.struct(F.col("rated_at").isNotNull().alias("has_rated_at"), "rated_at",
                              F.col("current_loaded_at").alias("loaded_at"), "rating")
            rows = rows.union(current.select(self._bucket(), *KEYS, before, "n_events", "last_loaded_at"))
        parts = rows.groupBy("bucket", *KEYS).agg(F.max("cur").alias("cur"), F.sum("n").alias("n"), F.max("last").alias("last"))
        out = parts.select("bucket", *KEYS, "cur.rating", "cur.rated_at", F.col("n").alias("n_events"),
                           F.col("last").alias("last_loaded_at"), F.col("cur.loaded_at").alias("current_loaded_at"))
        out.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.root}/tables/{run}")
        self.spark.createDataFrame(
            [(len(done) + 1, batch_id, fresh.first, fresh.last, fresh.folder, f"{self.root}/tables/{run}", fresh.buckets)],
            COMMIT).coalesce(1).write.mode("append").parquet(self.log)
        return True


def merge_in_batches(spark: SparkSession, events: DataFrame, state_dir: str, batch_format: str = "yyyy") -> DataFrame:
    """Merge ``events`` batch by batch (batches are ``loaded_at`` formatted by ``batch_format``).

    Calling this again, after a crash or with more events, merges what is new. The events are read once, however many
    batches they make: each merge reads the folder of its own batch.
    """
    target = CurrentRatings(spark, state_dir)
    name = F.regexp_replace(F.date_format("loaded_at", batch_format), r"[^\w-]", "_")  # it names a folder
    for batch in target.store(events.where(F.col("loaded_at").isNotNull()), name):
        target.merge(batch.name, batch)
    return current_table(target)


def current_table(target: CurrentRatings) -> DataFrame:
    t = target.table()
    return t.select("user_id", "item_id", "rating", "rated_at", "n_events", "last_loaded_at")
