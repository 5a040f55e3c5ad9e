"""Spelling variants against a plain comparison of all words."""

import random

import pytest
from pyspark.sql import functions as F

from orrery.llm.spelling import count_words, group_variants, long_words


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(counts, ratio=10):
    found = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        form = near[0][1] if near and -near[0][0] >= ratio * n else None
        found[word] = [n, len(near), form, counts.get(form)]
    for word, row in found.items():
        root = word
        while found[root][2]:
            root = found[root][2]
        row.append(root)
    return {word: tuple(row) for word, row in found.items()}


@pytest.mark.parametrize("letters", ["ab", "abcdefgh", "éñ𝒳z"])
def test_groups_match_a_comparison_of_all_words(spark, letters):
    random.seed(len(letters))
    counts = {}
    for _ in range(150):
        word = "".join(random.choices(letters, k=random.randint(7, 10)))
        counts[word] = random.choice([2, 3, 40, 500])
        for _ in range(3):
            place, letter = random.randrange(len(word) + 1), random.choice(["", *letters])
            counts[word[:place] + letter + word[place + random.randint(0, 1):]] = random.choice([2, 2, 30, 6000])
    rows = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(rows) == len(counts)
    assert {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in rows} == plain_groups(counts)


def test_chains_of_forms_lead_to_one_root(spark):
    chain = ["aaaaaaa", "aaaaaab", "aaaaabb", "aaaabbb", "aaabbbb", "aabbbbb"]
    words = spark.createDataFrame([(w, 10 ** (i + 1)) for i, w in enumerate(chain)], "word string, n long")
    assert {r["root"] for r in group_variants(words).collect()} == {chain[-1]}


def test_words_of_odd_texts(spark):
    texts = [None, "", "short", "ÉCOLEÉC écoleéc", "Letters1letters letters", *["x" * 20_000, "x" * 20_001] * 2]
    docs = spark.createDataFrame([(t, 1, "n") for t in texts], "text string, n long, form string")
    words = docs.select(F.explode(long_words(F.col("text"))).alias("word"))
    counted = count_words(words)
    assert {r["word"]: r["n"] for r in counted.collect()} == {"letters": 3, "x" * 20_000: 2, "x" * 20_001: 2}
    assert sorted(r["n_near"] for r in group_variants(counted).collect()) == [0, 1, 1]
    assert group_variants(count_words(words.where("false"))).count() == 0
