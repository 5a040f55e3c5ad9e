"""Packing documents into training sequences by best fit, with limits on what may share a sequence.

Open sequences are kept by the room they have left, with a bitmap of the duplicate clusters and bitmaps of the sources
they hold. A document goes where it leaves the least room among the sequences it may join: the search starts at its
length and moves on to the next larger room until one is compatible.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.llm.text import SEPARATORS


class OpenSequences:
    """Sequences with room left, ordered by it."""

    def __init__(self, capacity: int, max_per_source: int):
        self.capacity = capacity
        self.max_per_source = max_per_source
        self.by_room: dict[int, list[int]] = defaultdict(list)
        self.rooms = 0  # bit r is set while a sequence has room r
        self.clusters: list[int] = []
        self.sources: list[list[int]] = []  # per sequence, bitmap n: sources held more than n times
        self.used: list[int] = []

    def _tightest(self, length: int, cluster: int, source: int) -> tuple[int, int] | None:
        """Room and place in its list of the fullest sequence that may take the document."""
        last, left = self.max_per_source - 1, self.rooms >> length
        room = length
        while left:
            step = (left & -left).bit_length() - 1
            room, left = room + step, left >> step
            for place, number in enumerate(self.by_room[room]):
                if not (self.clusters[number] & cluster or self.sources[number][last] & source):
                    return room, place
            room, left = room + 1, left >> 1
        return None

    def add(self, length: int, cluster: int, source: int) -> tuple[int, int]:
        """Put a document in; returns the sequence's number and the document's offset there."""
        found = self._tightest(length, cluster, source)
        if found is None:
            number = len(self.used)
            self.used.append(0)
            self.clusters.append(0)
            self.sources.append([0] * self.max_per_source)
        else:
            room, place = found
            number = self.by_room[room].pop(place)
            if not self.by_room[room]:
                self.rooms &= ~(1 << room)
        offset = self.used[number]
        self.used[number] += length
        self.clusters[number] |= cluster
        held = self.sources[number]
        for n in range(self.max_per_source):
            if not held[n] & source:
                held[n] |= source
                break
        if room := self.capacity - self.used[number]:
            self.by_room[room].append(number)
            self.rooms |= 1 << room
        return number, offset


def _bits(values: pd.Series, only_repeated: bool) -> list[int]:
    """One bit per distinct value; a value that occurs once cannot clash and may go without."""
    counts, bits = Counter(values), {}
    return [1 << bits.setdefault(v, len(bits)) if counts[v] > 1 or not only_repeated else 0 for v in values]


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    squeezed = F.trim(F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), SEPARATORS, " " * 6), " +", " "))
    return F.when(squeezed == "", 0).otherwise(F.length(squeezed) - F.length(F.translate(squeezed, " ", "")) + 1)


def same_text_cluster(text: Column) -> Column:
    """A duplicate cluster for texts that are equal but for case and white space."""
    return F.xxhash64(F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), "\\s+", " ")))


def pack_sequences(docs: DataFrame, length: Column, cluster: Column, id_col: str = "doc_id", source_col: str = "source",
                   capacity: int = 2048, max_per_source: int = 2, rows_per_group: int = 20_000) -> DataFrame:
    """One row per packed piece: ``sequence_id``, ``offset`` there, id, ``piece``, ``start`` in the document, ``length``.

    ``length`` counts a document's tokens without the end token, for which one place is added; null counts as 0. A
    document longer than ``capacity`` is cut into full sequences and a rest. No two pieces of a duplicate
    ``cluster`` share a sequence, nor more than ``max_per_source`` pieces of a source; null clusters never clash and
    null sources are one source. Documents are dealt by hash into groups of about ``rows_per_group`` that are packed
    apart, longest first, so a large cluster or source is spread over all of them.
    """
    kind = dict(docs.dtypes)[id_col]
    sized = docs.select(
        F.col(id_col).alias("id"), (F.coalesce(length, F.lit(0)).cast("long") + 1).alias("total"),
        cluster.cast("string").alias("cluster"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"))
    pieces = sized.withColumn("piece", F.explode(F.sequence(F.lit(0), F.floor((F.col("total") - 1) / capacity).cast("int"))))
    pieces = pieces.select("id", "cluster", "source", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                           F.least(F.lit(capacity), F.col("total") - F.col("piece").cast("long") * capacity).cast("int").alias("length"))
    groups = max(1, -(-docs.count() // rows_per_group))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)).cast("int"))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "id", "piece"], ascending=[False, True, True], kind="stable")
        alone = part["cluster"].isna()
        clusters = part["cluster"].where(~alone, pd.Series(np.arange(len(part)), part.index))
        held = OpenSequences(capacity, max_per_source)
        put = [held.add(*row) for row in zip(part["length"].tolist(), _bits(clusters, True), _bits(part["source"], False))]
        part["sequence_id"] = [(int(p) << 32) + n for p, (n, _) in zip(part["part"], put)]
        part["offset"] = np.array([o for _, o in put], np.int32)
        return part[["sequence_id", "offset", "id", "piece", "start", "length"]]

    packed = dealt.groupBy("part").applyInPandas(
        pack, f"sequence_id long, offset int, id {kind}, piece int, start long, length int")
    return packed.withColumnRenamed("id", id_col)
