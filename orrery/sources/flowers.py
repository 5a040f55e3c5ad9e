"""Flower measurements: species normalisation, class label and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
# Class labels of the normalised species names; any other species is class 2.
SPECIES_LABELS = {"iris-aurora": 0.0, "iris-nimbus": 1.0}


def normalised_species():
    return F.lower(F.regexp_replace(F.col("species"), r"^\s+|\s+$", ""))


def species_label(species_col: str = "species"):
    s = F.col(species_col)
    expr = F.when(s.isNull(), F.lit(None).cast("double"))
    for name, label in SPECIES_LABELS.items():
        expr = expr.when(s == F.lit(name), F.lit(label))
    return expr.otherwise(F.lit(2.0))


def clean_flowers(raw: DataFrame) -> DataFrame:
    """One row per specimen: measures as given, species normalised, label 0/1/2 or null."""
    return (raw.dropDuplicates(["specimen_id"])
            .select("specimen_id", *MEASURES, normalised_species().alias("species"))
            .withColumn("label", species_label()))


def complete(df: DataFrame, with_species: bool = False) -> DataFrame:
    cond = F.lit(True)
    for c in MEASURES:
        cond = cond & F.col(c).isNotNull()
    if with_species:
        cond = cond & F.col("species").isNotNull()
    return df.where(cond)
