import math

import numpy as np
import pytest

from orrery.plans import bikes as B, bikes_sql as BS
from orrery.plans import flowers as FL, flowers_sql as FS
from orrery.plans import svm as V, svm_sql as VS
from tests.oracle import assert_same_rows, duck

CASES = [
    ("bike_ingest", B.bike_ingest, BS.BIKE_INGEST),
    ("station_day_profile", B.station_day_profile, BS.STATION_DAY_PROFILE),
    ("bike_correlation_matrix", B.bike_correlation_matrix, BS.BIKE_CORRELATION_MATRIX),
    ("flower_ingest", FL.flower_ingest, FS.FLOWER_INGEST),
    ("flower_summary", FL.flower_summary, FS.FLOWER_SUMMARY),
    ("flower_correlations", FL.flower_correlations, FS.FLOWER_CORRELATIONS),
    ("flower_kde", FL.flower_kde, FS.FLOWER_KDE),
    ("stratified_flower_sample", FL.stratified_flower_sample, FS.STRATIFIED_FLOWER_SAMPLE),
    ("stratified_flower_sample_exact", FL.stratified_flower_sample_exact, FS.STRATIFIED_FLOWER_SAMPLE_EXACT),
    ("flower_ks_custom_cdf", FL.flower_ks_custom_cdf, FS.FLOWER_KS_CUSTOM_CDF),
    ("svm_ingest", V.svm_ingest, VS.SVM_INGEST),
    ("svm_row_projection", V.svm_row_projection, VS.SVM_ROW_PROJECTION),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_jobs_match_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_jobs_on_odd_rows(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_goodness_of_fit(spark, sf001):
    got = FL.species_goodness_of_fit(spark, sf001).first()
    counts = duck(sf001, FS.SPECIES_COUNTS)["n"].to_numpy(dtype=float)
    e = counts.sum() / len(counts)
    assert math.isclose(got["statistic"], float(((counts - e) ** 2 / e).sum()), rel_tol=1e-9)
    assert got["dof"] == len(counts) - 1 and 0 <= got["p_value"] <= 1


def test_goodness_of_fit_example():
    from orrery.operators.stats import chi2_goodness_of_fit
    stat, dof, p = chi2_goodness_of_fit([10, 20, 30])
    assert math.isclose(stat, 10.0) and dof == 2 and math.isclose(p, 0.006738, abs_tol=1e-6)


def test_kolmogorov_p_value_small_and_large():
    from orrery.operators.stats import kolmogorov_p_value
    assert kolmogorov_p_value(100, 0.0001) == 1.0
    assert kolmogorov_p_value(100, 0.5) < 1e-10


def test_pca_matches_numpy(spark, sf001):
    rows = FL.flower_pca_components(spark, sf001).orderBy("component").collect()
    pdf = FL.load_flowers(spark, sf001).toPandas().dropna(subset=FL.MEASURES)
    c = np.cov(pdf[FL.MEASURES].to_numpy().T, ddof=1)
    vals = np.sort(np.linalg.eigvalsh(c))[::-1][:3]
    assert np.allclose([r["eigenvalue"] for r in rows], vals, rtol=1e-8)
    v = np.array([r["loadings"] for r in rows])
    assert np.allclose(v @ v.T, np.eye(3), atol=1e-8)
    for r in rows:
        assert r["loadings"][int(np.argmax(np.abs(r["loadings"])))] > 0
    pcs = FL.flower_pca(spark, sf001).toPandas()
    got_var = np.var(np.array(pcs["pcs"].tolist()), axis=0, ddof=1)
    assert np.allclose(got_var, vals, rtol=1e-6)


def test_kmeans_laws(spark, sf001):
    assign = V.svm_kmeans_assign(spark, sf001).toPandas()
    report = V.svm_kmeans_report(spark, sf001).toPandas()
    rows, _ = V.load_rows(spark, sf001)
    n = rows.count()
    assert len(assign) == n and report["size"].sum() == n
    assert assign["cluster"].nunique() <= 10
    x = np.array(rows.toPandas()["features"].tolist())
    total = ((x - x.mean(axis=0)) ** 2).sum()
    assert report["wssse"].sum() <= total + 1e-6


@pytest.mark.parametrize("job", [FL.flower_tree_classifier, FL.flower_multinomial])
def test_flower_classifiers_reach_quality(spark, sf01, job):
    assert job(spark, sf01).first()["accuracy"] >= 0.8


@pytest.mark.parametrize("job", [B.bike_linear_regression, B.bike_tree_regression, B.bike_forest_regression,
                                 B.bike_gbt_regression])
def test_regressors_beat_mean(spark, sf01, job):
    from pyspark.sql import functions as F
    got = job(spark, sf01).first()
    train, test = B._split(spark, sf01)
    mean = train.agg(F.avg("label")).first()[0]
    base = math.sqrt(test.agg(F.avg((F.col("label") - mean) ** 2)).first()[0])
    assert got["rmse"] < base


def test_glm_report_and_feature_index(spark, sf01):
    rep = B.bike_glm_report(spark, sf01).toPandas()
    assert len(rep) == 13 and rep["p_value"].between(0, 1).all()
    idx = B.bike_feature_index(spark, sf01).toPandas()
    arr = np.array(idx["indexed"].tolist())
    assert (arr[:, 0] < 4).all() and set(np.unique(arr[:, 0])) <= {0.0, 1.0, 2.0, 3.0}


def test_ks_normal(spark, sf01):
    got = FL.flower_ks_normal(spark, sf01).first()
    assert 0 < got["statistic"] <= 1 and 0 <= got["p_value"] <= 1
