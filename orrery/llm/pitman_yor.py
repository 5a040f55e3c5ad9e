"""Word probabilities from a hierarchical Pitman-Yor model, for scoring texts by perplexity.

The context of a word is the word before it. Every context has a restaurant whose customers are the training words seen
in it; each table there sends one customer to the parent restaurant that all contexts share, whose own parent is uniform
over the vocabulary.

Only the number of tables of each word in each context matters to predictions, and Gibbs sampling draws just that. Given
one gamma variable per restaurant the words of a restaurant no longer depend on each other. At a discount of one half,
the weight of 1 + s tables for c customers is (2c - 2 - s)! (4a)^s / (s! (c - 1 - s)!), a being the weight of opening a
table; writing the first factorial as a gamma integral leaves a gamma and a binomial draw, whatever c is. In a sweep over
the contexts the probabilities of the shared parent stay fixed; it is seated anew after each pass.

Words meet their counts without a row per token. Each block of documents is reduced to its distinct (context, word)
pairs, which travel packed by context hash, so all that follows a context meets in one slice and tables are sampled
there. What slices need to know of a word in the shared parent is added up over all slices and sent back to those that
asked. In the end log-probabilities go back to the blocks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.session import checkpoint_root

#: The word that ends every text; a text's first word follows it.
END = b""
STRENGTH = 1.0
#: The discount at which the number of tables can be drawn exactly in constant time.
DISCOUNT = 0.5


def _pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def _unpack(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


@dataclass
class Block:
    """Distinct (context, word) pairs of some documents, and which of them each document holds how often."""

    contexts: np.ndarray
    words: np.ndarray
    trained: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None], train: np.ndarray, slices: int) -> Block:
        vocabulary: dict[bytes, int] = {END: 0}
        documents = []
        for text in texts:
            words = (text or "").encode("utf-8", "replace").lower().split()
            documents.append(np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words] + [0], np.int32))
        lengths = np.array([len(d) for d in documents])
        ids = np.concatenate(documents).astype(np.int64)
        hashes = np.array([xxhash.xxh64_intdigest(w, 7) for w in vocabulary], np.uint64)
        # Numbered by slice and hash, so that pairs sort into the order in which they travel.
        order = np.lexsort((hashes, hashes % np.uint64(slices)))
        hashes, ids = hashes[order], np.argsort(order)[ids]
        end = np.argmin(order)
        keys = np.concatenate([[end], ids[:-1]]) * len(hashes) + ids
        pairs, pair_of = np.unique(keys, return_inverse=True)
        trained = np.bincount(pair_of[np.repeat(train, lengths)], minlength=len(pairs))
        tokens = np.sort(np.repeat(np.arange(len(texts)), lengths) * len(pairs) + pair_of) % len(pairs)
        return cls(hashes[pairs // len(hashes)], hashes[pairs % len(hashes)], trained.astype(np.uint32), lengths,
                   tokens.astype(np.int32))


def seat(customers: np.ndarray, tables: np.ndarray, opening: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """One Gibbs step for the number of tables of each dish, given the ``tables`` before and the weight of a new one."""
    some = np.flatnonzero(customers > 1)
    more, tables = customers[some] - 1, tables.copy()
    room = draw.gamma(2 * more + 2 - tables[some])
    tables[some] = 1 + draw.binomial(more, 4 * opening[some] / (4 * opening[some] + room))
    return tables


def opening_weight(tables: np.ndarray | int, draw: np.random.Generator) -> np.ndarray | float:
    """Draw the weight of a new table in restaurants with so many, which makes their dishes independent."""
    return DISCOUNT * draw.gamma(STRENGTH / DISCOUNT + tables)


@dataclass
class Totals:
    """Sums over the whole vocabulary."""

    customers: int
    arrived: int  # customers of the shared parent
    tables: int  # tables there
    types: int

    def parent(self, arrived: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Probability of words in the shared parent."""
        fresh = (STRENGTH + DISCOUNT * self.tables) / (self.types + 1)
        return (arrived - DISCOUNT * tables + fresh) / (self.arrived + STRENGTH)


class Slice:
    """All (context, word) counts of one slice of the contexts."""

    def __init__(self, contexts: np.ndarray, words: np.ndarray, trained: np.ndarray, slices: int):
        names, word = np.unique(words, return_inverse=True)
        self.home = (names % np.uint64(slices)).astype(np.int64)
        order = np.argsort(self.home, kind="stable")
        self.names, self.home, word = names[order], self.home[order], np.argsort(order)[word]
        _, context = np.unique(contexts, return_inverse=True)
        pairs, self.asked = np.unique(context * len(names) + word, return_inverse=True)
        self.context, self.word = np.divmod(pairs, len(names))
        self.count = np.bincount(self.asked, trained, minlength=len(pairs)).astype(np.int64)

    def per_word(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.word, values, minlength=len(self.names)).astype(np.int64)

    def sweeps(self, parent: np.ndarray, number: int, seed: int) -> Iterator[np.ndarray]:
        """Tables of every word in every context after each of ``number`` Gibbs sweeps."""
        draw, tables = np.random.default_rng(seed), (self.count > 0).astype(np.int64)
        for _ in range(number):
            opening = opening_weight(np.bincount(self.context, tables), draw)
            tables = seat(self.count, tables, opening[self.context] * parent[self.word], draw)
            yield tables

    def log_chances(self, parent: np.ndarray, sweeps: int, seed: int) -> np.ndarray:
        """log10 of each pair's predictive probability, averaged over the second half of twice ``sweeps`` sweeps."""
        everyone = (np.bincount(self.context, self.count) + STRENGTH)[self.context]
        chance = np.zeros(len(self.count))
        for tables in islice(self.sweeps(parent, 2 * sweeps, seed), sweeps, None):
            fresh = (STRENGTH + DISCOUNT * np.bincount(self.context, tables))[self.context] * parent[self.word]
            chance += (self.count - DISCOUNT * tables + fresh) / everyone
        return np.log10(chance / sweeps)


def score_texts(docs: DataFrame, is_training: Column, id_col: str = "doc_id", text_col: str = "text", sweeps: int = 8,
                docs_per_slice: int = 4_000, block_chars: int = 10_000_000) -> DataFrame:
    """One row per document: id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Tokens are lower-cased (A-Z) words and one end per text; null and empty texts are just an end. Counts come from
    the rows that match ``is_training``. ``base_score`` is the log10 probability of the text under add-one smoothed
    word counts, ``score`` that of the hierarchical model; both spread over the known words and one unknown.
    """
    spark = docs.sparkSession
    slices = max(4, docs.count() // docs_per_slice)
    kind = dict(docs.dtypes)[id_col]
    folder = f"{checkpoint_root(spark)}/word-pairs-{uuid.uuid4().hex}"

    def reduce_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        held, chars = [], 0

        def packed() -> pa.RecordBatch:
            ids, texts, train = (pa.concat_arrays([h.column(c) for h in held]) for c in range(3))
            block = Block.of(texts.to_pylist(), train.to_numpy(zero_copy_only=False).astype(bool), slices)
            owner = (block.contexts % np.uint64(slices)).astype(np.int64)
            cuts = np.searchsorted(owner, np.arange(slices + 1))
            some = np.flatnonzero(np.diff(cuts))
            rows = []
            for n, a, b in zip(some.tolist(), cuts[some].tolist(), cuts[some + 1].tolist()):
                names, word = np.unique(block.words[a:b], return_inverse=True)
                rows.append((n, _pack(block.contexts[a:b]), _pack(names), _pack(word.astype("<u4")),
                             _pack(block.trained[a:b])))
            first = np.cumsum(block.lengths) - block.lengths
            steps = np.diff(block.tokens, prepend=np.int32(0)).astype(np.int32)
            steps[first] = block.tokens[first]
            columns = list(zip(*rows, (-1, None, None, None, None)))
            empty = [None] * len(rows)
            return pa.RecordBatch.from_arrays(
                [pa.array([(part << 32) + number] * (len(rows) + 1), pa.int64()), pa.array(columns[0], pa.int32()),
                 *[pa.array(c, pa.binary()) for c in columns[1:]],
                 pa.array(empty + [ids.to_pylist()], pa.list_(ids.type)),
                 pa.array(empty + [block.lengths.tolist()], pa.list_(pa.int64())),
                 pa.array(empty + [_pack(steps)], pa.binary())],
                ["block", "slice", "contexts", "names", "words", "trained", "ids", "lengths", "tokens"])

        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                held.append(batch.slice(at, 1024))
                chars += held[-1].column(1).nbytes
                if chars >= block_chars:
                    yield packed()
                    held, chars, number = [], 0, number + 1
        if sum(h.num_rows for h in held):
            yield packed()

    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(is_training, F.lit(False)).alias("train"))
     .mapInArrow(reduce_blocks, f"block long, slice int, contexts binary, names binary, words binary, trained binary, "
                                f"ids array<{kind}>, lengths array<long>, tokens binary").write.parquet(f"{folder}/blocks"))
    blocks = spark.read.parquet(f"{folder}/blocks")
    pairs = blocks.where("slice >= 0").select("block", "slice", "contexts", "names", "words", "trained")

    def slice_of(rows: pd.DataFrame) -> Slice:
        words = [_unpack(names, "<u8")[_unpack(word, "<u4")] for names, word in zip(rows["names"], rows["words"])]
        contexts, trained = (np.concatenate([_unpack(v, t) for v in rows[c]]) for c, t in (("contexts", "<u8"), ("trained", "<u4")))
        return Slice(contexts, np.concatenate(words), trained, slices)

    def by_home(part: Slice, number: int, **values: np.ndarray) -> pd.DataFrame:
        """What a slice has to say of its words, a row for each place where words are added up."""
        cuts = np.searchsorted(part.home, np.arange(slices + 1))
        some = np.flatnonzero(np.diff(cuts))
        spans = list(zip(cuts[some].tolist(), cuts[some + 1].tolist()))
        return pd.DataFrame({"home": some, "slice": number, "names": [_pack(part.names[a:b]) for a, b in spans]}
                            | {k: [_pack(v.astype("<i8")[a:b]) for a, b in spans] for k, v in values.items()})

    def first_tables(rows: pd.DataFrame) -> pd.DataFrame:
        part = slice_of(rows)
        return by_home(part, int(rows["slice"].iloc[0]), customers=part.per_word(part.count),
                       arrived=part.per_word(part.count > 0))

    def add_words(said: DataFrame, name: str, before: Totals | None) -> tuple[DataFrame, Totals]:
        """Add up what slices say of each word, seat the shared parent, and address the sums to those that asked."""
        def seated(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("slice")
            asked = [_unpack(v, "<u8") for v in rows["names"]]
            names, word = np.unique(np.concatenate(asked), return_inverse=True)
            customers, arrived = (np.bincount(word, np.concatenate([_unpack(v, "<i8") for v in rows[c]])).astype(np.int64)
                                  for c in ("customers", "arrived"))
            tables = (arrived > 0).astype(np.int64)
            if before:
                # The weight is drawn from the same seed everywhere, as all homes are parts of one restaurant.
                weight = opening_weight(before.tables, np.random.default_rng(0)) / (before.types + 1)
                draw = np.random.default_rng(int(rows["home"].iloc[0]))
                for _ in range(sweeps):
                    tables = seat(arrived, tables, np.full(len(names), weight), draw)
            ends = np.cumsum([len(a) for a in asked]).tolist()
            told = {"home": rows["home"], "slice": rows["slice"]} | {
                k: [_pack(v[word[a:b]].astype("<i8")) for a, b in zip([0, *ends[:-1]], ends)]
                for k, v in (("customers", customers), ("arrived", arrived), ("tables", tables))}
            first = np.arange(len(rows)) == 0
            return pd.DataFrame(told).assign(
                all_customers=first * customers.sum(), all_arrived=first * arrived.sum(), all_tables=first * tables.sum(),
                types=first * (customers > 0).sum())

        (said.groupBy("home").applyInPandas(
            seated, "home int, slice int, customers binary, arrived binary, tables binary, all_customers long, "
                    "all_arrived long, all_tables long, types long").write.parquet(f"{folder}/{name}"))
        told = spark.read.parquet(f"{folder}/{name}")
        sums = told.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("all_customers", "all_arrived", "all_tables", "types")])
        return told.select("home", "slice", "customers", "arrived", "tables"), Totals(*sums.first())

    def known(told: pd.DataFrame) -> list[np.ndarray]:
        """Customers, arrivals and tables of a slice's words, in its order."""
        told = told.sort_values("home")
        return [np.concatenate([_unpack(v, "<i8") for v in told[c]]) for c in ("customers", "arrived", "tables")]

    said_schema = "home int, slice int, names binary, customers binary, arrived binary"
    told, start = add_words(pairs.groupBy("slice").applyInPandas(first_tables, said_schema), "start", None)

    def reseat(rows: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        part, (_, arrived, tables) = slice_of(rows), known(told)
        number = int(rows["slice"].iloc[0])
        *_, seats = part.sweeps(start.parent(arrived, tables), sweeps, number)
        return by_home(part, number, customers=part.per_word(part.count), arrived=part.per_word(seats))

    told, totals = add_words(pairs.groupBy("slice").cogroup(told.groupBy("slice")).applyInPandas(reseat, said_schema),
                             "seated", start)
    trained = totals.customers

    def answer(rows: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        part, (customers, arrived, tables) = slice_of(rows), known(told)
        logs = part.log_chances(totals.parent(arrived, tables), sweeps, int(rows["slice"].iloc[0]))
        logs, counts = logs[part.asked].astype("<f4"), customers[part.word][part.asked].astype("<u8")
        ends = np.cumsum([len(_unpack(v, "<u4")) for v in rows["trained"]]).tolist()
        cuts = list(zip([0, *ends[:-1]], ends))
        return pd.DataFrame({"block": rows["block"], "slice": rows["slice"], "logs": [_pack(logs[a:b]) for a, b in cuts],
                             "counts": [_pack(counts[a:b]) for a, b in cuts]})

    answers = pairs.groupBy("slice").cogroup(told.groupBy("slice")).applyInPandas(
        answer, "block long, slice int, logs binary, counts binary")

    def add_up(asked: pd.DataFrame, answered: pd.DataFrame) -> pd.DataFrame:
        answered = answered.sort_values("slice")
        logs = np.concatenate([_unpack(v, "<f4") for v in answered["logs"]]).astype(float)
        counts = np.concatenate([_unpack(v, "<u8") for v in answered["counts"]]).astype(np.int64)
        base = np.log10((counts + 1) / (trained + totals.types + 1))
        lengths = np.array(asked["lengths"].iloc[0], np.int64)
        starts = np.cumsum(lengths) - lengths
        steps = _unpack(asked["tokens"].iloc[0], "<i4").astype(np.int64)
        # Steps run on within a document and start anew with the next one.
        run = np.cumsum(steps)
        tokens = run - np.repeat(run[starts] - steps[starts], lengths)
        return pd.DataFrame({
            "id": list(asked["ids"].iloc[0]), "n_tokens": lengths,
            "n_known": np.add.reduceat((counts > 0).astype(np.int64)[tokens], starts), "train_tokens": trained,
            "base_score": np.add.reduceat(base[tokens], starts), "score": np.add.reduceat(logs[tokens], starts)})

    asked = blocks.where("slice < 0").select("block", "ids", "lengths", "tokens")
    scored = asked.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        add_up, f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", id_col)
