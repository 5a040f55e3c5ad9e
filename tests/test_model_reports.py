"""Model jobs against fits written out in NumPy, and the reports that they save."""

import hashlib

import numpy as np
import pytest
from orrery.plans import pages


def unit(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def test_held_out_accuracy_of_naive_bayes(spark, sf001):
    rows = pages.load_labelled(spark, sf001).select("urlid", "features", "label").collect()
    x = np.maximum(np.array([r["features"][1:] for r in rows]), 0)
    y = np.array([r["label"] for r in rows])
    train = np.array([unit(12345, r["urlid"]) < 0.9 for r in rows])
    score = []
    for c in (0, 1):
        own = x[train & (y == c)]
        sums = own.sum(0)
        score.append(np.log((len(own) + 1) / (train.sum() + 2)) + x @ np.log((sums + 1) / (sums.sum() + x.shape[1])))
    right = (score[1] > score[0]) == (y == 1)
    got = pages.page_nb_holdout(spark, sf001).first()
    assert (got["n_train"], got["n_test"]) == (train.sum(), (~train).sum())
    assert got["accuracy"] == pytest.approx(right[~train].mean())


def test_classifier_areas_come_from_margins(spark, sf001):
    sets = pages.feature_sets(pages.load_labelled(spark, sf001))
    rows = sets.select("raw", "label").collect()
    x, y = np.array([r["raw"] for r in rows]), np.array([r["label"] for r in rows])
    w = np.zeros(x.shape[1])
    for t in range(1, 11):
        w -= 1 / np.sqrt(t) * (x * (1 / (1 + np.exp(-np.clip(x @ w, -700, 700))) - y)[:, None]).mean(0)
    margin = x @ w
    above = np.sign(margin[y == 1][:, None] - margin[y == 0][None, :])
    got = pages.page_classifier_compare(spark, sf001).where("model = 'logistic_sgd' AND feature_set = 'raw'").first()
    assert got["area_under_roc"] == pytest.approx((above.mean() + 1) / 2, abs=1e-6)
    assert got["accuracy"] == pytest.approx(((margin > 0) == (y == 1)).mean())
