"""Document quality as a ranking: Bradley-Terry scores learned from preference pairs.

A pair says that one document is better than another. Its probability is the logistic function of the
difference of their scores, and a score is linear in the text's features, so the fit is a logistic
regression on feature differences. The decision threshold is a quantile of the scores of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.llm.text import bounded_sample, labelled_texts
from orrery.session import reliable_checkpoint


def text_features(text: str | None) -> np.ndarray:
    """Byte shares and word statistics of a whole text; a null text counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n = max(len(words), 1)
    shares = np.sqrt(np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(len(data), 1))
    lines = [x for x in data.split(b"\n") if x.strip()]
    same = sum(map(bytes.__eq__, words, words[1:]))
    extra = [np.log1p(len(words)), len(set(words)) / n, same / n, np.log1p(len(data) / n),
             len(set(lines)) / max(len(lines), 1), np.log1p(len(lines))]
    return np.concatenate([shares, extra])


def fit_bradley_terry(features: np.ndarray, better: np.ndarray, pairs: int = 20_000, penalty: float = 1e-3,
                      steps: int = 12, seed: int = 7) -> np.ndarray:
    """Weights under which documents marked ``better`` outscore the others.

    Draws ``pairs`` (better, worse) pairs and takes Newton steps on the penalised logistic loss of their feature
    differences. With only one kind of document there is nothing to compare and all weights are 0.
    """
    good, bad = np.flatnonzero(better), np.flatnonzero(~better)
    weights = np.zeros(features.shape[1] if features.ndim == 2 else 0)
    if not len(good) or not len(bad):
        return weights
    draw = np.random.default_rng(seed)
    difference = features[draw.choice(good, pairs)] - features[draw.choice(bad, pairs)]
    for _ in range(steps):
        lose = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        gradient = difference.T @ lose / pairs - penalty * weights
        curvature = (difference * (lose * (1 - lose))[:, None]).T @ difference / pairs
        weights = weights + np.linalg.solve(curvature + penalty * np.eye(len(weights)), gradient)
    return weights


def rank_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "quality", max_labelled: int = 8_000) -> DataFrame:
    """One row per document: id, ``raw`` Bradley-Terry score, ``score`` in (0, 1) and ``accepted``.

    ``labels`` marks documents 0 or 1 in ``label_col``; the fit uses at most ``max_labelled`` of them. ``score`` is
    the modelled chance that the document beats the one at the threshold, which is the quantile of all scores at
    the share of 0 labels. Null and empty texts are scored like any other; null labels are ignored. Without
    labels of both kinds every score is 0.5.
    """
    chosen = bounded_sample(labels.where(F.col(label_col).isNotNull()), id_col, max_labelled)
    sample = labelled_texts(docs, chosen, id_col, text_col, label_col)
    x = np.stack([text_features(t) for t, _ in sample]) if sample else np.zeros((0, 0))
    better = np.array([label > 0 for _, label in sample], bool)
    centre, spread = (x.mean(0), x.std(0) + 1e-3) if len(x) else (0.0, 1.0)
    weights = fit_bradley_terry((x - centre) / spread, better)

    @F.pandas_udf("double")
    def raw_score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([float((text_features(t) - centre) / spread @ weights) if len(weights) else 0.0
                             for t in texts], dtype=float)

    scored = reliable_checkpoint(docs.select(id_col, raw_score(F.col(text_col)).alias("raw")))
    share = 1 - float(better.mean()) if len(better) else 0.0
    quantile = scored.approxQuantile("raw", [share], 0.001)
    threshold = quantile[0] if quantile else 0.0
    score = 1 / (1 + F.exp(F.least(F.lit(threshold) - F.col("raw"), F.lit(700.0))))
    return scored.select(id_col, "raw", score.alias("score"), (F.col("raw") >= threshold).alias("accepted"))
