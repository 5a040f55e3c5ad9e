"""Token-id files as wavelet matrices, one compressed file per shard of documents.

A wavelet matrix stores a sequence as one plane of bits per binary digit of its values. Ranks and selects on the
planes give the token at a position, the count of a token before a position and the place of its k-th occurrence
without unpacking the sequence. Files travel as binary values of a Parquet table, so Spark's committed writes put
them in any store it can reach, and a lost executor leaves no half-written file.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.llm.token_ids import ChunkEncoder

MAGIC = b"WVMX"

#: Stands for a null document id inside a file.
NO_ID = -(1 << 63)


class WaveletMatrix:
    """Bit planes from the highest digit down; in each, zeros of the plane above come before its ones."""

    def __init__(self, length: int, planes: list[np.ndarray]):
        self.length = length
        self.planes = planes
        self._ranks: list[np.ndarray] | None = None

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, rest = [], ids
        for digit in reversed(range(int(ids.max()).bit_length() if len(ids) else 0)):
            bits = ((rest >> digit) & 1).astype(bool)
            planes.append(np.packbits(bits))
            rest = np.concatenate([rest.take(np.flatnonzero(~bits)), rest.take(np.flatnonzero(bits))])
        return cls(len(ids), planes)

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level], count=self.length).view(bool)

    def to_array(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane up."""
        values = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            bits = self._bits(level)
            zeros, ones = np.flatnonzero(~bits), np.flatnonzero(bits)
            above = np.empty_like(values)
            above[zeros] = values[:len(zeros)]
            above[ones] = values[len(zeros):] | values.dtype.type(1 << (len(self.planes) - 1 - level))
            values = above
        return values

    def _rank(self, level: int, position: int) -> int:
        """Ones before ``position``: whole bytes from a running count, the rest from the last byte."""
        if self._ranks is None:
            self._ranks = [np.concatenate([[0], np.cumsum(np.bitwise_count(p), dtype=np.int64)]) for p in self.planes]
        byte, bit = divmod(position, 8)
        ones = int(self._ranks[level][byte])
        return ones + (int(self.planes[level][byte]) >> (8 - bit)).bit_count() if bit else ones

    def access(self, position: int) -> int:
        """The token at ``position``."""
        if not 0 <= position < self.length:
            raise IndexError(position)
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[position >> 3]) >> (7 - (position & 7)) & 1
            ones = self._rank(level, position)
            position = self.length - self._rank(level, self.length) + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def _interval(self, token: int, end: int) -> tuple[int, int]:
        """Where occurrences of ``token`` before ``end`` lie below the last plane."""
        low, high = 0, min(end, self.length)
        if token < 0 or token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._rank(level, low), self._rank(level, high)
            if token >> (len(self.planes) - 1 - level) & 1:
                zeros = self.length - self._rank(level, self.length)
                low, high = zeros + a, zeros + b
            else:
                low, high = low - a, high - b
        return low, high

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before position ``end`` (all of them by default)."""
        low, high = self._interval(token, self.length if end is None else end)
        return high - low

    def locate(self, token: int, k: int) -> int:
        """Position of the ``k``-th occurrence of ``token``, counted from 0."""
        low, high = self._interval(token, self.length)
        if not 0 <= k < high - low:
            raise IndexError(k)
        position = low + k
        for level in reversed(range(len(self.planes))):
            zeros = self.length - self._rank(level, self.length)
            wanted = token >> (len(self.planes) - 1 - level) & 1
            position = self._select(level, wanted, position - zeros if wanted else position)
        return position

    def _select(self, level: int, bit: int, k: int) -> int:
        """Position of the ``k``-th ``bit`` in a plane, by bisection on ranks."""
        low, high = 0, self.length
        while high - low > 1:
            middle = (low + high) // 2
            ones = self._rank(level, middle)
            low, high = (low, middle) if (ones if bit else middle - ones) > k else (middle, high)
        return low


def write_shard(doc_ids: list[int], lengths: list[int], ids: np.ndarray) -> bytes:
    """One file: header, document ids and lengths, then the compressed bit planes."""
    matrix = WaveletMatrix.build(ids)
    pack = zstandard.ZstdCompressor(level=1).compress
    parts = [pack(np.array(doc_ids, "<i8").tobytes()), pack(np.array(lengths, "<u8").tobytes()),
             *[pack(p.tobytes()) for p in matrix.planes]]
    return b"".join([MAGIC, struct.pack("<QI", len(ids), len(parts)), struct.pack(f"<{len(parts)}Q", *map(len, parts)),
                     *parts])


def read_shard(file: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Document ids, their token counts and the wavelet matrix of a file."""
    if file[:4] != MAGIC:
        raise ValueError("not a token-id shard")
    length, n = struct.unpack_from("<QI", file, 4)
    at, parts = 16 + 8 * n, []
    unpack = zstandard.ZstdDecompressor().decompress
    for size in struct.unpack_from(f"<{n}Q", file, 16):
        parts.append(unpack(file[at:at + size]))
        at += size
    planes = [np.frombuffer(p, np.uint8) for p in parts[2:]]
    return np.frombuffer(parts[0], "<i8"), np.frombuffer(parts[1], "<u8"), WaveletMatrix(length, planes)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 1, shard_tokens: int = 1 << 20) -> None:
    """Encode every text, append ``end_id`` and write shards in ascending id order to the table at ``path``.

    ``tokenizer`` is the tokenizer's JSON definition. A null or empty text holds only its end token. A shard closes
    at the document that fills it, so it is larger only by that document. Rows with equal ids follow each other.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder.shared(definition.value)
        end = np.array([end_id], encoder.dtype)
        part, start, held = TaskContext.get().partitionId(), 0, 0
        doc_ids, lengths, parts = [], [], []

        def close() -> pa.RecordBatch:
            file = write_shard(doc_ids, lengths, np.concatenate(parts))
            row = [[part], [start], [held], [file]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(
                row, (pa.int32(), pa.int64(), pa.int64(), pa.binary()))], ["part", "start", "n_tokens", "file"])

        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                piece = batch.slice(at, 2048)
                ids, counts = encoder.encode(piece.column(1))
                for doc_id, count, stop in zip(piece.column(0).to_pylist(), counts.tolist(), np.cumsum(counts).tolist()):
                    doc_ids.append(doc_id)
                    lengths.append(count + 1)
                    parts += [ids[stop - count:stop], end]
                    held += count + 1
                    if held >= shard_tokens:
                        yield close()
                        start, held = start + held, 0
                        doc_ids, lengths, parts = [], [], []
        if doc_ids:
            yield close()

    ordered = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(shards, "part int, start long, n_tokens long, file binary").write.parquet(path)


def read_token_files(spark, path: str) -> DataFrame:
    """Read shards back: one row per document with its global ``start``, ``n_tokens`` and the ids' checksum."""
    files = spark.read.parquet(path)
    totals = sorted((r["part"], r["n"]) for r in files.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    before, offsets = 0, {}
    for part, n in totals:
        offsets[part] = before
        before += n

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, file = (batch.column(c)[row].as_py() for c in range(3))
                doc_ids, lengths, matrix = read_shard(file)
                ends = np.cumsum(lengths.astype(np.int64))
                starts = ends - lengths.astype(np.int64)
                ids = matrix.to_array().astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids), pa.array(starts + offsets[part] + start), pa.array(ends - starts),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    found = files.select("part", "start", "file").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))
