"""Toxic passages: maximum-scoring segments over token log-odds, judged by extreme-value statistics.

A token's score is the log of how much more often it occurs in toxic than in clean labelled texts, with
Dirichlet priors so that rare tokens stay near their word stem's ratio and rare stems near 0. A linear scan
finds every maximal-scoring passage of a text. Scores of the best passage in random text follow an extreme-value
law that grows with the log of the length, and its parameters are fitted on clean texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.llm.text import bounded_sample, labelled_texts

#: Everything but letters separates tokens in ASCII; other bytes belong to letters.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def tokens(text: str | None) -> list[bytes]:
    """Lower-case runs of letters; a null text has none."""
    return (text or "").lower().encode("utf-8", "replace").translate(_LETTERS).split()


class PassageModel:
    """Token scores and extreme-value parameters, small enough to travel with each task."""

    def __init__(self, texts: list[str | None], toxic: np.ndarray, stem: int = 4, prior: float = 4.0,
                 cost: float = 0.4, least: float = 1.0):
        counts = (Counter(), Counter())
        for text, label in zip(texts, toxic):
            counts[int(label)].update(tokens(text))
        stems = (Counter(), Counter())
        for side in (0, 1):
            for token, n in counts[side].items():
                stems[side][token[:stem]] += n
        totals = [max(sum(c.values()), 1) for c in counts]
        ratio = totals[1] / totals[0]

        def log_odds(bad: float, good: float, expected: float) -> float:
            """Smoothed ratio of the two rates; ``prior`` pseudo-tokens are split as ``expected`` says."""
            pseudo_bad = prior * expected * ratio / (1 + expected * ratio)
            return float(np.log((bad + pseudo_bad) / (good + prior - pseudo_bad) / ratio))

        self.stem, self.cost = stem, cost
        self.stems = {s: log_odds(n, stems[0][s], 1.0) for s, n in stems[1].items()}
        self.stems = {s: v for s, v in self.stems.items() if v > least}
        self.tokens = {}
        for token, n in (counts[1] + counts[0]).items():
            bad = counts[1][token]
            value = log_odds(bad, n - bad, float(np.exp(self.stems.get(token[:stem], 0.0))))
            if value > least or token[:stem] in self.stems:
                self.tokens[token] = value
        self._calibrate([t for t, label in zip(texts, toxic) if not label],
                        [t for t, label in zip(texts, toxic) if label])

    def scores(self, text: str | None) -> np.ndarray:
        own, stems, k, cost = self.tokens, self.stems, self.stem, self.cost
        return np.array([own[t] if t in own else stems.get(t[:k], 0.0) for t in tokens(text)]) - cost

    @staticmethod
    def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
        """All maximal-scoring segments as (start, end, score), in one pass over the positive tokens.

        Each candidate keeps the running total before and after it; a new one is merged with the nearest earlier
        candidate that starts lower for as long as that one ends lower too. Each also keeps which earlier one that was:
        those in between start higher and need no second look, so the scan takes linear time.
        """
        total = np.concatenate([[0.0], np.cumsum(scores)])
        found: list[tuple[int, int, float, float, int]] = []
        for i in np.flatnonzero(scores > 0).tolist():
            start, left, right, j = i, total[i], total[i + 1], len(found) - 1
            while True:
                while j >= 0 and found[j][2] >= left:
                    j = found[j][4]
                if j < 0 or found[j][3] >= right:
                    found.append((start, i + 1, left, right, j))
                    break
                start, _, left, _, lower = found[j]
                del found[j:]
                j = lower
        return [(a, b, float(right - left)) for a, b, left, right, _ in found]

    def _calibrate(self, clean: list, bad: list) -> None:
        """Extreme-value decay and offset from clean texts by moments, then the chance of a toxic label."""
        def searched(texts: list) -> list[tuple[list, int]]:
            rows = [self.scores(t) for t in texts]
            return [(self.passages(r), max(len(r), 1)) for r in rows]

        self.decay, self.offset, self.slope, self.bias = 1.0, 0.0, 0.0, -20.0
        if not clean or not bad:
            return
        clean, bad = searched(clean), searched(bad)
        top = np.array([max((p[2] for p in found), default=0.0) for found, _ in clean])
        length = np.array([n for _, n in clean], float)
        self.decay = float(np.pi / np.sqrt(6) / max(np.std(top), 0.5))
        self.offset = float(np.mean(self.decay * top - np.log(length)) - 0.5772)
        x = np.array([self._joint([float(self._surprise(p[2], n)) for p in found]) for found, n in clean + bad])
        y = np.concatenate([np.zeros(len(clean)), np.ones(len(bad))])
        design, weights = np.stack([x, np.ones(len(x))], 1), np.array([0.5, -3.0])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
            curvature = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
            weights = weights + np.linalg.solve(curvature, design.T @ (y - p) - 1e-2 * weights)
        self.slope, self.bias = weights.tolist()

    def _surprise(self, top, length):
        """-log of the expected number of passages this good in a clean text of this length, from 0 to 40."""
        return np.clip(self.decay * top - np.log(length) - self.offset, 0, 40)

    @staticmethod
    def _joint(rare: list[float]) -> float:
        """Surprise at all passages of a text that are rare in clean ones, or else at the best."""
        return min(sum(r for r in rare if r > 3.0) or max(rare, default=0.0), 40.0)

    def judge(self, text: str | None) -> tuple[float, list[dict]]:
        """Chance that the text is toxic, and its passages of under 5 % expected chance finds."""
        scores = self.scores(text)
        found = self.passages(scores)
        length = max(len(scores), 1)
        rare = [float(self._surprise(p[2], length)) for p in found]
        chance = 1 / (1 + np.exp(-np.clip(self.slope * self._joint(rare) + self.bias, -30, 30)))
        return float(chance), [{"start": a, "end": b, "score": s} for (a, b, s), r in zip(found, rare) if r > 3.0]


def find_toxic_passages(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "toxic", max_per_label: int = 4_000) -> DataFrame:
    """One row per document: id, ``score`` (chance of a toxic label) and ``passages`` as token ranges with scores.

    ``labels`` marks documents 0 or 1; at most ``max_per_label`` of each are learned from and nulls are ignored. A null or empty text
    has no passage and gets the lowest score. With labels of one kind only, all scores are near 0.
    """
    chosen = [bounded_sample(labels.where(F.col(label_col) == v), id_col, max_per_label) for v in (0, 1)]
    sample = labelled_texts(docs, chosen[0].union(chosen[1]), id_col, text_col, label_col)
    model = PassageModel([t for t, _ in sample], np.array([label for _, label in sample], int))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, passages array<struct<start:int,end:int,score:double>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.judge(t) for t in texts], columns=["score", "passages"])

    return docs.select(id_col, judge(F.col(text_col)).alias("_j")).select(id_col, "_j.score", "_j.passages")
