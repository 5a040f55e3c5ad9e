"""Face-image jobs over ``face_images``: pixels, eigenfaces, singular spectrum, PCA-SVD agreement.

Pictures become 2,500 grey values (50×50). Every job centres the pixel vectors by
their mean over all decodable images before any decomposition.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.operators import linalg as la
from orrery.operators.neighbours import nearest_other
from orrery.sources import faces as fsrc
from orrery.sources.tables import read_table
from orrery.sources.writers import save_table

N_PIXELS = fsrc.SIZE * fsrc.SIZE


def load_images(spark: SparkSession, base_dir: str) -> DataFrame:
    return fsrc.split_images(read_table(spark, base_dir, "face_images"))[0]


def face_pixels(spark: SparkSession, base_dir: str, table: str = "face_pixels",
                quarantine_table: str = "face_quarantine") -> DataFrame:
    """Decoded pictures as 2,500 grey values; undecodable files quarantined with their path."""
    images, quarantine = fsrc.split_images(read_table(spark, base_dir, "face_images"))
    save_table(quarantine, quarantine_table)
    return save_table(images, table)


def _centred(spark, base_dir):
    images = load_images(spark, base_dir).select("path", "person", "pixels").cache()
    centred, _ = la.centre(images, "pixels", "x")
    return centred.select("path", "person", "x").cache()


def eigenfaces(spark: SparkSession, base_dir: str, k: int = 10, table: str = "eigenface_components") -> DataFrame:
    """Ten principal components of the centred pixels and one code per image; writes the components."""
    x = _centred(spark, base_dir)
    basis, _ = la.principal_basis(x, "x", k)
    comps = spark.createDataFrame([(j + 1, basis[:, j].tolist()) for j in range(basis.shape[1])],
                                  "component int, loadings array<double>")
    save_table(comps, table)
    return la.project_rows(x, "x", basis, "code").select("path", "person", "code")


def face_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recognise faces: every picture's nearest other picture by eigenface code, and whether the person agrees."""
    found = nearest_other(eigenfaces(spark, base_dir), "path", "code")
    person, match_person = folder_name("path"), folder_name("match_path")
    return found.select("path", person.alias("person"), "match_path", match_person.alias("match_person"), "distance",
                        (person == match_person).alias("same_person"))


def folder_name(path: str):
    """The last folder of a path."""
    return F.try_element_at(F.split(path, "/"), F.lit(-2))


def face_singular_spectrum(spark: SparkSession, base_dir: str, k: int = 300) -> DataFrame:
    """Descending singular values of the centred images × pixels matrix, m = min(k, images, 2500)."""
    x = _centred(spark, base_dir)
    n = x.count()
    m = min(k, n, N_PIXELS)
    sigma = la.spectrum_from_gram(la.gram_matrix(x, "x"), m)
    return spark.createDataFrame([(r + 1, float(s)) for r, s in enumerate(sigma)], "rank int, sigma double")


def face_pca_svd_agreement(spark: SparkSession, base_dir: str, k: int = 10, tol: float = 1e-6) -> DataFrame:
    """Images whose k-component PCA projection equals ``U·diag(s)`` of the centred matrix up to sign.

    ``U·diag(s) = X·V`` for the right singular vectors V, so both sides are
    projections of the centred rows; the basis of one comes from the covariance
    eigenvectors and of the other from the singular value decomposition.
    """
    x = _centred(spark, base_dir)
    pca_basis, _ = la.principal_basis(x, "x", k)
    _, v_svd = la.right_singular_basis(x, "x", k)
    both = la.project_rows(x, "x", np.hstack([pca_basis, v_svd]), "ab").select(
        F.slice("ab", 1, pca_basis.shape[1]).alias("a"), F.slice("ab", pca_basis.shape[1] + 1, v_svd.shape[1]).alias("b"))
    return la.count_agreeing(both, "a", "b", tol).select(F.col("n_images").cast("long"), F.col("n_agree").cast("long"))
