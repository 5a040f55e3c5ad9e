import math

import numpy as np
import pytest

from orrery.plans import pages as P
from orrery.plans import pages_sql as S
from tests.oracle import assert_same_rows, duck

CASES = [
    ("page_ingest", P.page_ingest, S.PAGE_INGEST),
    ("unknown_category_pages", P.unknown_category_pages, S.UNKNOWN_CATEGORY_PAGES),
    ("page_category_features", P.page_category_features, S.PAGE_CATEGORY_FEATURES),
    ("page_standardize", P.page_standardize, S.PAGE_STANDARDIZE),
    ("page_measure_summary", P.page_measure_summary, S.PAGE_MEASURE_SUMMARY),
    ("page_category_index", P.page_category_index, S.PAGE_CATEGORY_INDEX),
    ("page_category_one_hot", P.page_category_one_hot, S.PAGE_CATEGORY_ONE_HOT),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_page_jobs_match_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_page_jobs_on_odd_rows(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_category_label_independence(spark, sf001):
    got = P.category_label_independence(spark, sf001).first()
    want = duck(sf001, S.CATEGORY_LABEL_CONTINGENCY).iloc[0]
    assert math.isclose(got["statistic"], want["statistic"], rel_tol=1e-9)
    assert got["dof"] == want["dof"] and got["n_pages"] == want["n_pages"]
    assert 0.0 <= got["p_value"] <= 1.0


def test_clean_number_cases(spark):
    from orrery.functions import clean_number
    from orrery.sources.pages import clamp_negative
    from pyspark.sql import functions as F
    df = spark.createDataFrame([('"1.5"',), ("?",), (None,), ("-2",)], "v string")
    vals = [r[0] for r in df.select(clean_number("v")).collect()]
    assert vals == [1.5, 0.0, 0.0, -2.0]
    clamped = df.select(clamp_negative(F.array(clean_number("v")))).collect()
    assert [r[0][0] for r in clamped] == [1.5, 0.0, 0.0, 0.0]


def _numpy_trace(x, y, steps=10, step=1.0, reg=0.0):
    w = np.zeros(x.shape[1])
    out = []
    for t in range(1, steps + 1):
        g = ((1 / (1 + np.exp(-x @ w)) - y)[:, None] * x).mean(axis=0)
        eta = step / math.sqrt(t)
        new = w * (1 - eta * reg) - eta * g
        diff = np.linalg.norm(new - w)
        w = new
        m = x @ w
        out.append((t, float(np.mean(np.logaddexp(0, m) - y * m)), w.copy()))
        if diff < 0.001 * max(np.linalg.norm(w), 1.0):
            break
    return out


def test_logistic_sgd_trace_matches_numpy(spark, sf001):
    from pyspark.sql import functions as F
    got = P.logistic_sgd_trace(spark, sf001).orderBy("step").collect()
    lab = P.load_labelled(spark, sf001).toPandas()
    x = np.array(lab["features"].tolist())
    sd = x.std(axis=0, ddof=1)
    xs = np.where(sd == 0, 0.0, (x - x.mean(axis=0)) / np.where(sd == 0, 1, sd))
    want = _numpy_trace(xs, lab["label"].to_numpy(dtype=float))
    assert len(got) == len(want)
    for g, (t, loss, w) in zip(got, want):
        assert g["step"] == t and math.isclose(g["loss"], loss, rel_tol=1e-9)
        assert np.allclose(g["weights"], w, rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("job", [P.page_classifier_compare, P.page_linear_svm, P.page_logistic_lbfgs,
                                 P.page_tree_holdout, P.page_nb_scoring, P.page_validation_curve,
                                 P.page_category_columns, P.page_logistic_search])
def test_model_jobs_run_and_bound(spark, sf01, job):
    pdf = job(spark, sf01).toPandas()
    assert len(pdf) > 0
    for c in pdf.columns:
        if c in ("accuracy", "area_under_roc", "area_under_pr", "probability"):
            assert ((pdf[c] >= 0) & (pdf[c] <= 1)).all(), c


def test_entry_point_dispatch(spark, sf001):
    from orrery.plans.bikes import run_regression
    assert P.run_page_model(spark, sf001, "naive_bayes").count() > 0
    with pytest.raises(ValueError):
        P.run_page_model(spark, sf001, "perceptron")
    assert run_regression(spark, sf001, "glm").count() == 13
    with pytest.raises(ValueError):
        run_regression(spark, sf001, "isotonic")
