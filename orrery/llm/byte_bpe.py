"""Byte-level BPE with a segment tree over byte positions.

Leaf i of a piece's tree holds the merge rank of the token at byte i with its right neighbour; inner nodes hold the
least rank below them. The root says whether a merge is left, a walk down finds its leftmost place, and each merge
updates three leaves and their ancestors. Pieces of similar length are merged side by side as rows of one array, and
every distinct piece is merged once per worker process.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits text into pieces that are merged on their own: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces over this many bytes are merged one at a time.
LONG = 1024

NO_MERGE = np.int32(2**31 - 1)
_CODERS: dict[int, "ByteBpe"] = {}


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks from the text of a rank file: a base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class PairTable:
    """Rank of the token that two neighbours make, as an open-addressing table that takes whole arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        found = [(ranks[t[:i]] << 32 | ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks]
        keys, values = np.array(found, np.int64).reshape(-1, 2).T if found else np.zeros((2, 0), np.int64)
        self.bits = max(8, int(4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_MERGE, np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] < 0)
            first = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[first]], self.values[slots[first]] = keys[first], values[first]
            rest = np.setdiff1d(np.arange(len(keys)), first)
            keys, values, slots = keys[rest], values[rest], (slots[rest] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; NO_MERGE where the pair makes no token or a side is missing (negative)."""
        keys = left.astype(np.int64) << 32 | right
        out = np.full(keys.shape, NO_MERGE, np.int32)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        slots = self._slots(keys.flat[open_])
        while len(open_):
            held = self.keys[slots]
            hit = held == keys.flat[open_]
            out.flat[open_[hit]] = self.values[slots[hit]]
            on = ~hit & (held >= 0)
            open_, slots = open_[on], (slots[on] + 1) & ((1 << self.bits) - 1)
        return out


class ByteBpe:
    """Encoder and decoder for one set of ranks; ids are the ranks."""

    def __init__(self, ranks: dict[bytes, int], max_cached: int = 1_000_000):
        self.ranks = ranks
        self.pairs = PairTable(ranks)
        self.tokens = {r: t for t, r in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(PATTERN).findall
        self.max_cached = max_cached
        self.cache: dict[str, bytes] = {}

    @classmethod
    def shared(cls, content: bytes) -> ByteBpe:
        key = hash(content)
        if key not in _CODERS:
            _CODERS.clear()
            _CODERS[key] = cls(parse_ranks(content))
        return _CODERS[key]

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Ids of each piece by repeated merging of the leftmost lowest-ranked pair; pieces aren't empty."""
        sizes = np.array([len(p) for p in pieces])
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(int)
        out: list = [None] * len(pieces)
        for row in np.flatnonzero(widths > LONG).tolist():
            out[row] = np.array(self._merge_long(pieces[row], int(widths[row])), np.int32)
        for width in np.unique(widths[widths <= LONG]).tolist():
            rows = np.flatnonzero(widths == width)
            block = max(1, (1 << 21) // width)
            for at in range(0, len(rows), block):
                part = rows[at:at + block]
                for row, ids in zip(part.tolist(), self._merge_rows([pieces[i] for i in part.tolist()], width)):
                    out[row] = ids
        return out

    def _merge_long(self, piece: bytes, width: int) -> list[int]:
        """The same merges for one long piece; arrays would gain nothing from a single row."""
        size, ranks, names = len(piece), self.ranks, [piece[i:i + 1] for i in range(len(piece))]
        none = int(NO_MERGE)
        after, before = list(range(1, size + 1)), list(range(-1, size))
        tree = [none] * (2 * width)

        def update(leaf: int, rank: int) -> None:
            node = width + leaf
            tree[node] = rank
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        tree[width:width + size - 1] = [ranks.get(a + b, none) for a, b in zip(names, names[1:])]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            node = 1
            while node < width:
                node = 2 * node + (tree[2 * node] != tree[1])
            at = node - width
            gone = after[at]
            names[at], names[gone] = names[at] + names[gone], None
            right = after[at] = after[gone]
            if right < size:
                before[right] = at
            update(gone, none)
            update(at, ranks.get(names[at] + names[right], none) if right < size else none)
            if before[at] >= 0:
                update(before[at], ranks.get(names[before[at]] + names[at], none))
        return [ranks[name] for name in names if name is not None]

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[np.ndarray]:
        n = len(pieces)
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        place = np.arange(width)
        sizes = np.array([len(p) for p in pieces])[:, None]
        # One column more on the right stands for "no neighbour".
        token = np.full((n, width + 1), -1, np.int32)
        token[:, :width] = np.where(place < sizes, self.byte_ids[data], -1)
        after = np.minimum(np.broadcast_to(place + 1, (n, width)), sizes).astype(np.int32)
        after = np.where(after < sizes, after, width)
        before = np.broadcast_to(place - 1, (n, width)).astype(np.int32)
        before = np.concatenate([before, np.full((n, 1), -1, np.int32)], 1)
        tree = np.full((n, 2 * width), NO_MERGE, np.int32)
        tree[:, width:] = self.pairs.rank(token[:, :width], token[:, 1:])
        level = width
        while level > 1:
            tree[:, level // 2:level] = tree[:, level:2 * level].reshape(n, -1, 2).min(2)
            level //= 2
        rows = np.flatnonzero(tree[:, 1] < NO_MERGE)
        while len(rows):
            low = tree[rows, 1]
            node = np.ones(len(rows), np.int64)
            while node[0] < width:
                node = 2 * node
                node += tree[rows, node] != low
            at = node - width
            gone = after[rows, at]
            right = after[rows, gone % width]
            right = np.where(gone < width, right, width)
            left = before[rows, at]
            token[rows, at], token[rows, gone] = low, -1
            after[rows, at], before[rows, right] = right, at
            tree[rows, width + gone] = NO_MERGE
            tree[rows, width + at] = self.pairs.rank(low, token[rows, right])
            led = left >= 0
            tree[rows[led], width + left[led]] = self.pairs.rank(token[rows[led], left[led]], low[led])
            nodes = [width + gone, width + at, width + np.where(led, left, at)]
            while nodes[0][0] > 1:
                nodes = [node >> 1 for node in nodes]
                for node in nodes:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            rows = rows[tree[rows, 1] < NO_MERGE]
        live = token[:, :width] >= 0
        return np.split(token[:, :width][live], np.cumsum(live.sum(1))[:-1])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each whole text; a null text has none. A piece that is a token itself needs no merging."""
        if len(self.cache) > self.max_cached:
            self.cache.clear()
        pieces = [self.split(t or "") for t in texts]
        parts = [list(map(self.cache.get, p)) for p in pieces]
        unseen = list({w for p, found in zip(pieces, parts) if None in found for w, i in zip(p, found) if i is None})
        if unseen:
            data = [w.encode("utf-8", "replace") for w in unseen]
            whole = [self.ranks.get(d) for d in data]
            merged = iter(self.merge([d for d, r in zip(data, whole) if r is None]))
            self.cache.update((w, (next(merged) if r is None else np.array([r], np.int32)).astype("<u4").tobytes())
                              for w, r in zip(unseen, whole))
            parts = [list(map(self.cache.get, p)) if None in found else found for p, found in zip(pieces, parts)]
        return [np.frombuffer(b"".join(p), "<u4") for p in parts]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_round_trip(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
                      keep_ids: bool = False) -> DataFrame:
    """One row per document: id, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and, if asked for, ``ids``.

    ``ranks`` is the content of a rank file. Hashes cover the ids as little-endian unsigned 32-bit integers and the
    bytes decoded from them. A null or empty text has no ids; both hashes are then those of no bytes.
    """
    content = docs.sparkSession.sparkContext.broadcast(ranks)
    names = ["n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * keep_ids

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<long>" * keep_ids)
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = ByteBpe.shared(content.value)
        for texts in batches:
            rows = []
            for at in range(0, len(texts), 512):
                for ids in coder.encode(texts.iloc[at:at + 512].tolist()):
                    row = (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                           hashlib.sha256(coder.decode(ids)).hexdigest())
                    rows.append(row + (ids.astype(np.int64),) * keep_ids)
            yield pd.DataFrame(rows, columns=names)

    return docs.select(id_col, code(F.col(text_col)).alias("_c")).select(id_col, *[f"_c.{n}" for n in names])
