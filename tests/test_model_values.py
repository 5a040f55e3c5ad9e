"""Values that tuning and scoring jobs report, against fits made separately."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from orrery.functions import unit_hash
from orrery.operators.stats import kolmogorov_p_value
from orrery.plans import flowers, pages


def unit(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def descend(x, y, steps=10, step=1.0, reg=0.0, hinge=False):
    w = np.zeros(x.shape[1])
    for t in range(1, steps + 1):
        margin = x @ w
        if hinge:
            sign = 2 * y - 1
            slope = np.where(sign * margin < 1, -sign, 0)
        else:
            slope = 1 / (1 + np.exp(-np.clip(margin, -700, 700))) - y
        eta = step / math.sqrt(t)
        w = w * (1 - eta * reg) - eta * (x * slope[:, None]).mean(0)
    return w


def area(score, y):
    above = np.sign(score[y == 1][:, None] - score[y == 0][None, :])
    return (above.mean() + 1) / 2


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    rows = pages.feature_sets(pages.load_labelled(spark, sf001)).collect()
    found = {c: np.array([r[c] for r in rows], float) for c in ("label", "raw", "scaled_category", "category")}
    return found | {"urlid": [r["urlid"] for r in rows]}


def test_hinge_loss_classifier(spark, sf001, labelled):
    margin = labelled["raw"] @ descend(labelled["raw"], labelled["label"], 20, 100.0, 0.001, hinge=True)
    got = pages.page_linear_svm(spark, sf001).first()
    assert got["n_pages"] == len(margin)
    assert got["accuracy"] == pytest.approx(((margin > 0) == (labelled["label"] == 1)).mean())
    assert got["area_under_roc"] == pytest.approx(area(margin, labelled["label"]), abs=1e-6)


def test_quasi_newton_logistic_regression(spark, sf01):
    rows = pages.load_labelled(spark, sf01).select("urlid", "features", "label").collect()
    x, y = np.array([r["features"] for r in rows], float), np.array([r["label"] for r in rows], float)
    train = np.array([unit(1234, r["urlid"]) < 0.6 for r in rows])
    spread = x[train].std(0)
    x = np.hstack([(x[:, spread > 0] - x[train][:, spread > 0].mean(0)) / spread[spread > 0], np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-x[train] @ w))
        hessian = (x[train] * (p * (1 - p))[:, None]).T @ x[train]
        w -= np.linalg.lstsq(hessian, x[train].T @ (p - y[train]), rcond=None)[0]
    margin = x[~train] @ w
    got = pages.page_logistic_lbfgs(spark, sf01).first()
    assert (got["n_train"], got["n_test"]) == (train.sum(), (~train).sum())
    assert got["accuracy"] == pytest.approx(((margin > 0) == (y[~train] == 1)).mean(), abs=2.5 / len(margin))
    assert got["area_under_roc"] == pytest.approx(area(margin, y[~train]), abs=1e-3)


def test_validation_curve_holds_out_its_test_rows(spark, sf001, labelled):
    x, y = labelled["scaled_category"], labelled["label"]
    train = np.array([unit(123, u) < 0.6 for u in labelled["urlid"]])
    for r in pages.page_validation_curve(spark, sf001).collect():
        rows = train if r["eval_set"] == "train" else ~train
        margin = x @ descend(x[train], y[train], reg=r["l2"])
        assert r["area_under_roc"] == pytest.approx(area(margin[rows], y[rows]), abs=1e-6)


def test_normal_law_of_standardised_lengths(spark, sf01):
    x = np.sort([r[0] for r in flowers.load_flowers(spark, sf01).select("sepal_length").collect() if r[0] is not None])
    law = np.array([(1 + math.erf(v / math.sqrt(2))) / 2 for v in (x - x.mean()) / x.std(ddof=1)])
    n = len(x)
    distance = max((np.arange(1, n + 1) / n - law).max(), (law - np.arange(n) / n).max())
    got = flowers.flower_ks_normal(spark, sf01).first()
    assert got["n"] == n and got["statistic"] == pytest.approx(distance)
    assert got["p_value"] == pytest.approx(kolmogorov_p_value(n, distance), abs=0.02)


def test_one_column_per_category(spark, sf001):
    found = pages.page_category_columns(spark, sf001)
    counts = Counter(r["alchemy_category"] for r in pages.load_pages(spark, sf001).collect())
    assert found.columns[2:] == sorted(counts, key=lambda c: (-counts[c], c))
    for r in found.collect():
        assert [c for c, v in r.asDict().items() if c not in ("urlid", "category") and v] == [r["category"]]


def right_share(model, rows):
    return model.transform(rows).agg(F.avg((F.col("prediction") == F.col("y")).cast("double"))).first()[0]


def test_cross_validated_accuracy_is_the_mean_over_both_folds(spark, sf001):
    data = pages.load_labelled(spark, sf001).select(
        "urlid", F.col("label").cast("double").alias("y"), array_to_vector("features").alias("raw"))
    train, test = data.where(unit_hash(1234, "urlid") < 0.8), data.where(unit_hash(1234, "urlid") >= 0.8)
    folds = [train.where(unit_hash(4321, "urlid") < 0.5), train.where(unit_hash(4321, "urlid") >= 0.5)]
    indexer = VectorIndexer(inputCol="raw", outputCol="fv", maxCategories=20, handleInvalid="keep")

    def tree(depth, fit_on, score_on):
        seen = indexer.fit(fit_on)
        return right_share(DecisionTreeClassifier(featuresCol="fv", labelCol="y", impurity="entropy", maxBins=100,
                                                  minInfoGain=0.01, seed=1, maxDepth=depth)
                           .fit(seen.transform(fit_on)), seen.transform(score_on))

    means = {depth: (tree(depth, folds[0], folds[1]) + tree(depth, folds[1], folds[0])) / 2 for depth in (3, 5, 7)}
    best = max(means, key=lambda depth: (means[depth], -depth))
    got = {r["family"]: r for r in pages.page_model_cv(spark, sf001).collect()}["tree"]
    assert got["cv_accuracy"] == pytest.approx(means[best])
    assert got["test_accuracy"] == pytest.approx(tree(best, train, test))


def test_sweep_of_single_settings(spark, sf001, labelled):
    x, y, flags = (labelled[c] for c in ("scaled_category", "label", "category"))
    got = {(r["model"], r["parameter"], r["value"]): r["area_under_roc"] for r in pages.page_param_sweep(spark, sf001).collect()}
    assert len(got) == 33
    for key, setting in {("iterations", 50.0): {"steps": 50}, ("step", 0.01): {"step": 0.01}, ("l2", 0.1): {"reg": 0.1}}.items():
        assert got["logistic_sgd", *key] == pytest.approx(area(x @ descend(x, y, **setting), y), abs=1e-6)
    sums = [flags[y == c].sum(0) + 10 for c in (0, 1)]
    odds = flags @ (np.log(sums[1] / sums[1].sum()) - np.log(sums[0] / sums[0].sum()))
    assert got["naive_bayes", "lambda", 10.0] == pytest.approx(area(np.round(odds, 9), y), abs=1e-6)
