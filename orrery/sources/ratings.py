"""Rating events: validation, quarantine, de-duplication and the current rating per pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orrery.sources.readers import read_delimited

RATING_COLUMNS = ["user_id", "item_id", "rating", "rated_at", "loaded_at"]
VALID_STARS = [1.0, 2.0, 3.0, 4.0, 5.0]


def is_valid_rating(col: str = "rating"):
    """A rating is valid when it is exactly one of the whole stars 1..5."""
    return F.col(col).isin(*VALID_STARS)


def valid_events(raw: DataFrame) -> DataFrame:
    """Distinct valid rating events; exact repeats (nulls equal) appear once.

    The filter runs before the de-duplication so the shuffle only carries valid
    rows, and the de-duplication hashes all five columns, so a heavily rated item
    does not concentrate in one partition.
    """
    return raw.select(*RATING_COLUMNS).where(is_valid_rating()).distinct()


def split_ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(clean, quarantine)``; the quarantine carries a ``reason`` column."""
    reason = (F.when(F.col("rating").isNull(), F.lit("null_rating"))
              .when(~is_valid_rating(), F.lit("out_of_range")))
    tagged = raw.select(*RATING_COLUMNS).withColumn("reason", reason)
    quarantine = tagged.where(F.col("reason").isNotNull())
    clean = tagged.where(F.col("reason").isNull()).drop("reason").distinct()
    return clean, quarantine


def currency_key():
    """Ordering key of a pair's events: latest rated_at (null oldest), then loaded_at, then rating."""
    return F.struct(F.col("rated_at").isNotNull().alias("has_rated_at"), F.col("rated_at"),
                    F.col("loaded_at"), F.col("rating"))


def current_ratings(events: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): the current event's rating and rated_at.

    ``events`` are valid events. The current event is the greatest by
    :func:`currency_key`; a single aggregation with partial (map-side) combining.
    """
    agg = events.groupBy("user_id", "item_id").agg(F.max(currency_key()).alias("cur"))
    return agg.select("user_id", "item_id", F.col("cur.rating").alias("rating"),
                      F.col("cur.rated_at").alias("rated_at"))


def load_rating_files(spark: SparkSession, path: str) -> DataFrame:
    """Ratings from headerless tab-separated text: user, item, rating and seconds since 1970; empty fields are null."""
    return read_delimited(spark, path, "\t", T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()), T.StructField("rated_s", T.LongType())]))
