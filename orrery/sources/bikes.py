"""Hourly bike-hire records: de-duplication, quarantine and the labelled feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BIKE_FEATURES = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit",
                 "temp", "atemp", "hum", "windspeed"]


def distinct_hours(raw: DataFrame) -> DataFrame:
    """One row per ``instant``; rows with equal instant are copies."""
    return raw.dropDuplicates(["instant"])


def usable_condition():
    cond = F.col("cnt").isNotNull()
    for c in BIKE_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return cond


def split_ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(labelled, quarantine)``: usable rows as feature arrays and the rest."""
    hours = distinct_hours(raw).withColumn("_ok", usable_condition())
    labelled = hours.where("_ok").select(
        "instant", "station_id", F.array(*[F.col(c).cast("double") for c in BIKE_FEATURES]).alias("features"),
        F.col("cnt").cast("double").alias("label"))
    quarantine = hours.where(~F.col("_ok")).drop("_ok")
    return labelled, quarantine
