"""Spelling variants: words one edit apart, found by grams of variable length.

A frequency-pruned dictionary decides how long a gram is: reading a word from either end, a gram grows for as long
as what was read is frequent. What carries little information is thus passed in one step. One edit spoils only the
gram it falls into, read from the left and read from the right; the grams before and after stay whole. So for each
place of an edit a word has a list of grams that are left, and two words one edit apart have such a list in common.
Joining on these lists merges the postings of all their grams at once. The edit distance then decides.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.session import reliable_checkpoint

LONGEST_GRAM = 3
#: A gram is frequent if at least this share of all letters begins it, so at most 100 of each length are.
FREQUENT_SHARE = 0.01
#: A word is taken for a variant if a near word is this many times as frequent.
VARIANT_RATIO = 10
#: Constants of the polynomial hash of letters.
PRIME, BASE, SPREAD = 2 ** 61 - 1, 1_000_003, 2 ** 40 + 15


def lower_ascii(text: Column) -> Column:
    """Only A-Z become small letters."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def long_words(text: Column, min_letters: int = 7) -> Column:
    """Array of the text's whole runs of Latin letters (up to U+00FF) that are long enough, A-Z as small letters."""
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{min_letters},}}+"), F.lit(0))
    return F.transform(runs, lower_ascii)


def count_words(words: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """word, n: the distinct values of ``word`` with enough letters and occurrences."""
    return (words.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def frequent_grams(words: DataFrame, share: float = FREQUENT_SHARE) -> list[str]:
    """The inner nodes of the gram dictionary: grams that are short of the longest and begin at many letters."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter(word[i:i + size] for word in batch["word"] for size in range(1, LONGEST_GRAM)
                            for i in range(len(word) - size + 1))
            found[""] = int(batch["word"].str.len().sum())
            yield pd.DataFrame({"gram": list(found), "places": list(found.values())})

    grams = words.select("word").mapInPandas(count, "gram string, places long").groupBy("gram").agg(
        F.sum("places").alias("places"))
    grams = reliable_checkpoint(grams)
    letters = grams.where("gram = ''").agg(F.sum("places")).first()[0] or 0
    return [r.gram for r in grams.where((F.col("gram") != "") & (F.col("places") >= share * letters)).collect()]


def gram_ends(word: str, frequent: set[str]) -> list[int]:
    """Where the grams of ``word`` end, read from the left; one that the word's end cuts off doesn't count."""
    ends, start = [0], 0
    for end in range(1, len(word) + 1):
        if end - start == LONGEST_GRAM or word[start:end] not in frequent:
            ends.append(end)
            start = end
    return ends


def left_whole(word: str, before: list[int], after: list[int], lost: int) -> list[int]:
    """What an edit leaves whole, hashed, for each of its places.

    ``lost`` is 1 if the edit removes or replaces a letter of ``word``, and 0 if it inserts one. ``before`` and
    ``after`` are the gram ends from the left and from the right. The hash of the letters up to ``start`` and from
    ``end`` on follows from the hashes of prefixes, so a word of any length takes one step a letter. The length of
    the longer word is part of it, so that only words of fitting lengths meet.
    """
    size = len(word)
    prefixes, powers = [0], [1]
    for letter in word:
        prefixes.append((prefixes[-1] * BASE + ord(letter)) % PRIME)
        powers.append(powers[-1] * BASE % PRIME)
    keys, left, right = set(), 0, len(after) - 1
    for place in range(size + 1 - lost):
        while left + 1 < len(before) and before[left + 1] <= place:
            left += 1
        while right > 0 and size - after[right] < place + lost:
            right -= 1
        start, end = before[left], size - after[right]
        rest = prefixes[-1] + (prefixes[start] - prefixes[end]) * powers[size - end]
        keys.add((rest + (size + 1 - lost) * SPREAD) % PRIME)
    return list(keys)


def near_words(words: DataFrame) -> DataFrame:
    """word, n, near, near_n: every ordered pair of words that one inserted, deleted or replaced letter parts.

    ``words`` has distinct values of ``word`` and their counts ``n``.
    """
    frequent = frequent_grams(words)
    mirrored = {gram[::-1] for gram in frequent}

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = set(frequent)
        for batch in batches:
            edited, grown = [], []
            for word in batch["word"]:
                before, after = gram_ends(word, known), gram_ends(word[::-1], mirrored)
                edited.append(left_whole(word, before, after, 1))
                grown.append(left_whole(word, before, after, 0))
            yield batch.assign(edited=edited, grown=grown)

    posted = reliable_checkpoint(words.select("word", "n").mapInPandas(
        post, "word string, n long, edited array<long>, grown array<long>"))
    edited = posted.select(F.explode("edited").alias("key"), "word", "n")
    grown = posted.select(F.explode("grown").alias("key"), "word", "n")
    other = edited.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    one_edit = F.levenshtein("word", "near", 1) == 1
    replaced = edited.join(other, "key").where((F.col("word") < F.col("near")) & one_edit)
    inserted = grown.join(other, "key").where(one_edit)
    pairs = replaced.unionByName(inserted).select("word", "n", "near", "near_n").distinct()
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"),
                             F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                      F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("p")).select("p.*")


def follow_forms(forms: DataFrame) -> DataFrame:
    """word, root: the end of each word's chain of forms. Each pass doubles the steps taken."""
    roots = reliable_checkpoint(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = reliable_checkpoint(roots.join(onward, "root", "left"))
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where("further is not null").isEmpty():
            return roots


def group_variants(words: DataFrame, ratio: int = VARIANT_RATIO) -> DataFrame:
    """word, n, n_near, form, form_n, root of every word of ``words`` (distinct ``word``, count ``n``).

    ``form`` is the most frequent near word (the first in code-point order among equals), if it is at least ``ratio``
    times as frequent as the word, else null. ``root`` is where following forms from word to word ends: the word
    itself if it has none. Words share a root if they are variants of one spelling. An empty table gives none.
    """
    words = reliable_checkpoint(words)
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best"))
    judged = words.join(near, "word", "left").withColumn("form_n", -F.col("best.order"))
    is_variant = F.col("form_n") >= ratio * F.col("n")
    judged = reliable_checkpoint(judged.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_variant, F.col("best.form")).alias("form"),
        F.when(is_variant, F.col("form_n")).alias("form_n")))
    roots = follow_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
