"""Seating and scores of the Pitman-Yor word model against exact sums and a customer-by-customer version."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from orrery.llm.pitman_yor import DISCOUNT, STRENGTH, Slice, score_texts


def arrangements(customers: int) -> list[float]:
    """Total weight of all seatings of one dish's customers, by number of tables."""
    weights = [0.0, 1.0]
    for seated in range(1, customers):
        weights = [0.0] + [weights[t - 1] + (seated - DISCOUNT * t) * (weights[t] if t < len(weights) else 0)
                           for t in range(1, len(weights) + 1)]
    return weights


@pytest.mark.parametrize("counts, parent", [([20], [0.1]), ([7, 3], [0.05, 0.6]), ([2, 12, 1], [0.3, 0.01, 0.2])])
def test_tables_follow_their_exact_distribution(counts, parent):
    total, mean = 0.0, np.zeros(len(counts))
    for tables in product(*[range(1, c + 1) for c in counts]):
        weight = np.prod([arrangements(c)[t] * p ** t for c, t, p in zip(counts, tables, parent)])
        weight *= np.prod([STRENGTH + DISCOUNT * n for n in range(sum(tables))])
        total, mean = total + weight, mean + weight * np.array(tables)
    copies = 2_000
    contexts = np.repeat(np.arange(copies, dtype=np.uint64), len(counts))
    words = np.tile(np.arange(len(counts), dtype=np.uint64), copies)
    part = Slice(contexts, words, np.tile(counts, copies), 1)
    *_, last = part.sweeps(np.array(parent), 40, 5)
    assert last.reshape(copies, -1).mean(0) == pytest.approx(mean / total, rel=0.05)


class Restaurant:
    """Seats customers one at a time and remembers every table."""

    def __init__(self, parent):
        self.parent, self.tables = parent, defaultdict(list)
        self.customers = self.opened = 0

    def chance(self, word: str) -> float:
        own = sum(self.tables[word]) - DISCOUNT * len(self.tables[word])
        return (own + (STRENGTH + DISCOUNT * self.opened) * self.parent.chance(word)) / (self.customers + STRENGTH)

    def add(self, word: str, draw: random.Random) -> None:
        tables = self.tables[word]
        fresh = (STRENGTH + DISCOUNT * self.opened) * self.parent.chance(word)
        at = draw.choices(range(len(tables) + 1), [n - DISCOUNT for n in tables] + [fresh])[0]
        self.customers += 1
        if at < len(tables):
            tables[at] += 1
        else:
            tables.append(1)
            self.opened += 1
            self.parent.add(word, draw)

    def remove(self, word: str, draw: random.Random) -> None:
        tables = self.tables[word]
        at = draw.choices(range(len(tables)), tables)[0]
        self.customers, tables[at] = self.customers - 1, tables[at] - 1
        if not tables[at]:
            del tables[at]
            self.opened -= 1
            self.parent.remove(word, draw)


class Uniform:
    def __init__(self, types: int):
        self.types = types

    def chance(self, word: str) -> float:
        return 1 / (self.types + 1)

    def add(self, word: str, draw: random.Random) -> None:
        pass

    remove = add


def test_scores_equal_those_of_seating_one_customer_at_a_time(spark):
    draw = random.Random(3)
    names = [f"w{n}" for n in range(12)]
    follow = {a: draw.choices(names, k=3) for a in names}
    texts = []
    for _ in range(150):
        text = [draw.choice(names)]
        while draw.random() < 0.85:
            text.append(draw.choice(follow[text[-1]] if draw.random() < 0.8 else names))
        texts.append(text)
    pairs = [[*zip(["", *t], [*t, ""])] for t in texts]
    shared = Restaurant(Uniform(len({w for doc in pairs for _, w in doc})))
    contexts = defaultdict(lambda: Restaurant(shared))
    seen = [pair for doc in pairs[:120] for pair in doc]
    for context, word in seen:
        contexts[context].add(word, draw)
    chances, kept = Counter(), 0
    for sweep in range(40):
        for context, word in seen:
            contexts[context].remove(word, draw)
            contexts[context].add(word, draw)
        if sweep >= 10:
            kept += 1
            for pair in {p for doc in pairs for p in doc}:
                chances[pair] += contexts[pair[0]].chance(pair[1])
    expected = [sum(log10(chances[p] / kept) for p in doc) for doc in pairs]
    docs = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id long, text string")
    rows = score_texts(docs, F.col("doc_id") < 120, sweeps=50).orderBy("doc_id").collect()
    difference = np.array([r["score"] for r in rows]) - expected
    assert np.abs(difference / [r["n_tokens"] for r in rows]).max() < 0.05
