"""Near copies by SimHash: 64-bit fingerprints of word shingles, linked at a few differing bits.

Fingerprints are cut into five blocks. Two that differ in up to three bits agree in at least two whole blocks, so
comparing within groups that share a pair of blocks finds every link. Only distinct fingerprints are compared, and a
group sends on a spanning tree of its links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.llm.bit_slices import group_components
from orrery.session import reliable_checkpoint

#: First bit and width of each block of a fingerprint.
BLOCKS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]
MAX_RADIUS = 3


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the lower-cased (A-Z) words: bit b is set where over half of the shingle hashes set it.

    A text shorter than ``shingle`` words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) > shingle:
        texts = map(b" ".join, zip(*[words[i:] for i in range(shingle)]))
    else:
        texts = [b" ".join(words)]
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(t, 42) for t in texts]), np.uint8)
    # Eight bits, a byte each, add up as one number; 255 rows fit before a byte overflows.
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 255 * 8):
        ones += np.unpackbits(hashes[start:start + 255 * 8]).view(np.uint64).reshape(-1, 8).sum(0).view(np.uint8)
    return int.from_bytes(np.packbits(2 * ones > len(hashes) // 8).tobytes(), "big")


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """Fingerprint of a text as a signed 64-bit number."""
    @F.arrow_udf("long")
    def code(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return code(text)


def _block_pairs(fp: Column) -> Column:
    """One group key per pair of blocks: the pair's number above the bits of both."""
    def bits(block: int) -> Column:
        start, width = BLOCKS[block]
        return F.shiftrightunsigned(fp, start).bitwiseAND(F.lit((1 << width) - 1))

    return F.array(*[F.shiftleft(bits(a), 13).bitwiseOR(bits(b)) + (n << 26)
                     for n, (a, b) in enumerate(combinations(range(len(BLOCKS)), 2))])


def _links(nodes: DataFrame, radius: int, max_group: int) -> DataFrame:
    """Edges (a, b), b < a, that connect every set of ``nodes`` (node, fp) linked within a group.

    A group over ``max_group`` rows is dealt into slices, and each pair of slices is compared by a task of its own.
    """
    keyed = nodes.withColumn("key", F.explode(_block_pairs(F.col("fp"))))
    large = (keyed.groupBy("key").count().where(F.col("count") > max_group)
             .select("key", F.ceil(F.col("count") / max_group).cast("int").alias("slices")))
    own = F.pmod(F.xxhash64("fp"), F.col("slices")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda other: F.least(own, other) * 100_000
                        + F.greatest(own, other))
    dealt = keyed.join(large, "key", "left").select(
        "node", "fp", "key", F.explode(F.coalesce(pairs, F.array(F.lit(0)))).alias("slice"))

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(table: np.ndarray) -> pa.RecordBatch:
            _, groups = np.unique(table[:, 2:], axis=0, return_inverse=True)
            root = group_components(groups.ravel(), table[:, 1].view(np.uint64), radius)
            some = np.flatnonzero(root != np.arange(len(root)))
            a, b = table[some, 0], table[root[some], 0]
            return pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])

        held = np.zeros((0, 4), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns], 1)])
            last = np.flatnonzero((held[:, 2:] != held[-1, 2:]).any(1)) if len(held) else []
            if len(last):  # the last group may go on in the next batch
                yield edges(held[:last[-1] + 1])
                held = held[last[-1] + 1:]
        if len(held):
            yield edges(held)

    return dealt.repartition("key", "slice").sortWithinPartitions("key", "slice").mapInArrow(connect, "a long, b long")


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that has an edge: (node, component), the smallest ones left out.

    Alternates two steps until nothing changes: every larger neighbour of a node, then every smaller one, is tied to
    the smallest neighbour instead. Needs rounds in the order of the logarithm of the longest chain.
    """
    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = reliable_checkpoint(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                                .distinct())
    before, now = None, state(edges)
    while before != now:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        larger = reliable_checkpoint(larger.where("a != b").distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        edges = reliable_checkpoint(smaller.union(least.select("a", "m")).distinct())
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _named(nodes: DataFrame, radius: int, max_group: int) -> DataFrame:
    """``component_id`` of each distinct fingerprint of ``nodes`` (node, fp): the smallest node reachable."""
    components = connected_components(_links(nodes, radius, max_group))
    return nodes.join(components, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))


#: From here on, numbers stand for fingerprints that occur without any id.
NO_ID = 2 ** 62


def near_copy_clusters(docs: DataFrame, text_col: str = "text", radius: int = MAX_RADIUS, max_group: int = 4096) -> DataFrame:
    """Every row of ``docs`` with ``cluster``, a number that near copies share, in place of the text.

    Near copies are those of ``find_near_copies``; rows are told apart by their text alone, so ids may repeat or be null.
    """
    coded = reliable_checkpoint(docs.withColumn("fp", fingerprint_column(F.col(text_col))).drop(text_col))
    nodes = reliable_checkpoint(coded.select(F.col("fp").alias("node"), "fp").distinct())
    return coded.join(_named(nodes, radius, max_group), "fp").drop("fp").withColumnRenamed("component_id", "cluster")


def find_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                     radius: int = 3, max_group: int = 4096) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable.

    Documents are linked when their fingerprints differ in at most ``radius`` (up to 3) bits; equal texts always are.
    Null, empty and blank texts share fingerprint 0. Ids are integers below 2**62; rows with equal ids stay separate rows.
    Rows without an id link others like any; ``component_id`` is null if no row reachable has an id.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be from 0 to {MAX_RADIUS}")
    coded = reliable_checkpoint(docs.select(id_col, fingerprint_column(F.col(text_col), shingle).alias("fp")))
    no_id = F.lit(NO_ID) + F.pmod(F.xxhash64("fp"), F.lit(NO_ID))
    nodes = reliable_checkpoint(coded.groupBy("fp").agg(F.coalesce(F.min(id_col).cast("long"), no_id).alias("node")))
    return coded.join(_named(nodes, radius, max_group), "fp").select(
        id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.when(F.col("component_id") < NO_ID, F.col("component_id")).alias("component_id"))
