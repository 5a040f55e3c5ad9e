"""Labelled web pages: raw text fields cleaned into typed features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions import clean_number, strip_quotes_trim
from orrery.sources.readers import read_quoted
from orrery.sources.tables import PAGE_MEASURES, SCHEMAS

PAGE_FEATURES = ["alchemy_category_score"] + PAGE_MEASURES


def distinct_pages(raw: DataFrame) -> DataFrame:
    """One row per urlid. Rows with equal urlid are copies, so de-duplicating on the key suffices."""
    return raw.dropDuplicates(["urlid"])


def clean_pages(raw: DataFrame) -> DataFrame:
    """``(urlid, url, alchemy_category, features, label)`` with the 22 page features as doubles.

    Quotes and blanks are removed; '?', empty or unparseable text becomes 0.0;
    negative values stay. The boilerplate text is not read.
    """
    pages = distinct_pages(raw.drop("boilerplate"))
    return pages.select(
        "urlid", "url", strip_quotes_trim("alchemy_category").alias("alchemy_category"),
        F.array(*[clean_number(c) for c in PAGE_FEATURES]).alias("features"), "label")


def measures_only(features_col: str = "features"):
    """The 21 page measures (the features without the category score)."""
    return F.slice(F.col(features_col), 2, len(PAGE_MEASURES))


def clamp_negative(col):
    """Negative values set to 0.0, as multinomial naive Bayes needs; nulls stay null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(c, lambda x: F.when(x < 0, F.lit(0.0)).otherwise(x))


def load_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Labelled pages from headed, quoted, tab-separated text; columns are found by name and text stays as written."""
    raw = read_quoted(spark, path)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in SCHEMAS["page_samples"]])
