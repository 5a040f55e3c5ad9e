"""Encoding whole texts with a tokenizer file, caching the ids of each white-space-free chunk."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_ENCODERS: dict[int, "ChunkEncoder"] = {}

#: A sign that always is a token of its own; it marks where one chunk ends when many are encoded as one text.
MARK = "0"


class ChunkEncoder:
    """Encodes texts with a tokenizer that drops white space and case, so chunks between blanks encode on their own.

    A corpus repeats most of its words: a batch is reduced to its distinct chunks, and those are encoded once and
    remembered. The memory is emptied
    at ``max_cached`` chunks, which costs time but never changes ids.
    """

    def __init__(self, definition: str, max_cached: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.mark, = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.max_cached = max_cached
        self.cache: dict[str, bytes] = {"": b""}

    @classmethod
    def shared(cls, definition: str) -> ChunkEncoder:
        """One encoder per worker process, so that its memory serves later tasks too."""
        key = hash(definition)
        if key not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[key] = cls(definition)
        return _ENCODERS[key]

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks that were never seen, a thousand at a time; those that hold the mark go one by one."""
        plain = [w for w in chunks if MARK not in w]
        groups = [plain[i:i + 1000] for i in range(0, len(plain), 1000)] + [[w] for w in chunks if MARK in w]
        encoded = self.tokenizer.encode_batch_fast([f" {MARK} ".join(g) for g in groups], add_special_tokens=False)
        size = np.dtype(self.dtype).itemsize
        for group, encoding in zip(groups, encoded):
            ids = np.array(encoding.ids, self.dtype)
            ends = np.flatnonzero(ids == self.mark).tolist() if len(group) > 1 else []
            data = ids.tobytes()
            for word, start, end in zip(group, [0, *[e + 1 for e in ends]], [*ends, len(ids)]):
                self.cache[word] = data[start * size:end * size]

    def _chunks(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Ids of the distinct chunks of some texts, which of them follow each other, and where each text starts."""
        chunks = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        coded = chunks.flatten().dictionary_encode()
        distinct, which = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        if len(self.cache) > self.max_cached:
            self.cache = {"": b""}
        self._learn([w for w in distinct if w not in self.cache])
        return [self.cache[w] for w in distinct], which, np.asarray(chunks.offsets) - chunks.offsets[0].as_py()

    def _sizes(self, own: list[bytes]) -> np.ndarray:
        return np.array([len(ids) for ids in own], np.int64) // np.dtype(self.dtype).itemsize

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text."""
        own, which, lists = self._chunks(texts)
        return np.diff(np.concatenate([[0], np.cumsum(self._sizes(own)[which])])[lists])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some whole texts, end to end, and the number of each; no special tokens, none for a null."""
        own, which, lists = self._chunks(texts)
        sizes = self._sizes(own)
        starts, counts = np.cumsum(sizes) - sizes, sizes[which]
        before = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat(starts[which] - before[:-1], counts) + np.arange(before[-1])
        return np.frombuffer(b"".join(own), self.dtype)[places], np.diff(before[lists])


def token_count(text: Column, definition: str) -> Column:
    """Number of tokens of a text, without special ones; a null text has none."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encoder = ChunkEncoder.shared(definition)
        parts = [encoder.count(texts.slice(at, 1000)) for at in range(0, len(texts), 1000)]  # few chunks in memory at once
        return pa.array(np.concatenate([np.zeros(0, np.int64), *parts]))

    return count(text)
