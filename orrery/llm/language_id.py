"""Languages of mixed text: script ranges narrow the candidates, then Viterbi labels spans of words.

Each word gets a score per language from its letter sequences. The best labelling of a text maximises the sum of
word scores less a penalty for every change of language, so a stray foreign word does not split a span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"

#: Scripts by the first byte of a letter's UTF-8 form, as (first, last, script number).
SCRIPT_RANGES = [
    (0x61, 0x7A, 1), (0xC3, 0xC9, 1),  # Latin
    (0xCD, 0xCF, 2),  # Greek
    (0xD0, 0xD4, 3),  # Cyrillic
    (0xD6, 0xD7, 4),  # Hebrew
    (0xD8, 0xDB, 5),  # Arabic
    (0xE0, 0xE0, 6),  # Indic and Thai
    (0xE1, 0xE1, 7),  # Georgian, Ethiopic and others
    (0xE3, 0xE3, 8),  # Kana
    (0xE4, 0xE9, 9),  # Han
    (0xEA, 0xED, 10),  # Hangul
]
_SCRIPTS = np.zeros(256, np.int8)
for _first, _last, _script in SCRIPT_RANGES:
    _SCRIPTS[_first:_last + 1] = _script

_LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
_SLOTS = 16


def letters_only(text: str | None) -> bytes:
    """Lower-case text with everything but letters blanked; empty when it holds no letter of any script."""
    lower = (text or "").lower()
    data = lower.encode("utf-8", "replace").translate(_LETTERS)
    if not any(97 <= c <= 122 for c in data[:64]) and not any(map(str.isalpha, lower)):
        return b""
    return data


class LanguageModel:
    """Hashed letter 3- and 4-grams with a log-likelihood per language, centred over languages."""

    def __init__(self, texts: list[str | None], languages: list[str], smoothing: float = 0.5, switch: float = 12.0):
        self.languages = sorted(set(languages))
        self.switch = switch
        count = np.zeros((2 << _SLOTS, len(self.languages)))
        scripts = np.zeros((16, len(self.languages)))
        for k, language in enumerate(self.languages):
            for text, label in zip(texts, languages):
                data = letters_only(text)
                if label == language and data.strip():
                    slots, used, starts, buffer = self._grams(data)
                    count[:, k] += np.bincount(slots[used], minlength=len(count))
                    scripts[:, k] += np.bincount(np.maximum.reduceat(_SCRIPTS[buffer], starts), minlength=16)
        if not self.languages:
            return
        rate = (count + smoothing) / (count.sum(0) + smoothing * len(count))
        self.table = (np.log(rate) - np.log(rate).mean(1, keepdims=True)).astype(np.float32)
        self.candidates = scripts >= np.maximum(0.005 * scripts.sum(0), 1)

    @staticmethod
    def _grams(data: bytes):
        """Hash slot of the 3- and 4-gram at each byte, which of them lie within a word, and word starts."""
        buffer = np.frombuffer(b" " + data + b"   ", np.uint8)
        wide = buffer.astype(np.uint32)
        three = (wide[:-3] << 16 | wide[1:-2] << 8 | wide[2:-1])
        four = three * np.uint32(0x9E3779B1) ^ wide[3:] * np.uint32(0x85EBCA6B)
        slots = np.stack([three * np.uint32(2654435761) >> (32 - _SLOTS),
                          (four * np.uint32(2246822519) >> (32 - _SLOTS)) + (1 << _SLOTS)])
        inner = buffer[1:-2] != 32
        used = np.stack([inner, inner & (buffer[2:-1] != 32)])
        starts = np.flatnonzero(inner & (buffer[:-3] == 32))
        return slots, used, starts, buffer

    def word_scores(self, data: bytes, piece: int = 1 << 19) -> np.ndarray:
        """Score of each word in each language; languages that do not use the word's script are out of reach."""
        rows, at = [], 0
        while at < len(data):
            end = data.find(b" ", at + piece)
            end = len(data) if end < 0 else end
            slots, used, starts, buffer = self._grams(data[at:end])
            if len(starts):
                values = self.table[slots[0]] * used[0][:, None] + self.table[slots[1]] * used[1][:, None]
                scores = np.clip(np.add.reduceat(values, starts, axis=0), -10, 10)
                allowed = self.candidates[np.maximum.reduceat(_SCRIPTS[buffer], starts)]
                rows.append(np.where(allowed | ~allowed.any(1, keepdims=True), scores, np.float32(-30)))
            at = end
        return np.concatenate(rows) if rows else np.zeros((0, len(self.languages)), np.float32)

    def label(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Best language of each word for texts laid end to end, all texts advancing one word at a time."""
        order = np.argsort(-lengths, kind="stable")
        sizes, first = lengths[order], (np.cumsum(lengths) - lengths)[order]
        active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
        own = np.arange(len(self.languages), dtype=np.int8)
        came = np.zeros(scores.shape, np.int8)
        best = np.zeros((len(sizes), len(self.languages)), np.float32)
        for t, n in enumerate(active):
            at, now = first[:n] + t, best[:n]
            top = now.argmax(1)
            leave = now[np.arange(n), top][:, None] - np.float32(self.switch)
            came[at] = np.where(leave > now, top[:, None], own)
            best[:n] = np.maximum(now, leave) + scores[at]
        state, labels = best.argmax(1), np.zeros(len(scores), np.int8)
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            at = first[:n] + t
            labels[at] = state[:n]
            state[:n] = came[at, state[:n]]
        return labels


def _describe(model: LanguageModel, texts: list[str | None]) -> list[pa.Array]:
    """Main language, its share of the words, and spans of word positions, for some texts."""
    data = [letters_only(t) if model.languages else b"" for t in texts]
    if not any(map(bytes.strip, data)):
        spans = pa.array([[]] * len(texts), pa.list_(pa.struct(
            [("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))
        return [pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts))), spans]
    scores = model.word_scores(b" ".join(data))
    lengths = np.array([len(d.split()) for d in data], np.int64)
    labels = model.label(scores, lengths)
    owner = np.repeat(np.arange(len(texts)), lengths)
    k = len(model.languages)
    votes = np.bincount(owner * k + labels, minlength=len(texts) * k).reshape(-1, k)
    main, share = votes.argmax(1), votes.max(1) / np.maximum(lengths, 1)
    cut = np.flatnonzero(np.concatenate([[True], (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1])])[:len(labels)])
    ends, before = np.append(cut[1:], len(labels)), (np.cumsum(lengths) - lengths)[owner[cut]]
    names = pa.array(model.languages)
    spans = pa.StructArray.from_arrays(
        [pa.array(cut - before, pa.int32()), pa.array(ends[:len(cut)] - before, pa.int32()),
         names.take(pa.array(labels[cut]))], ["start", "end", "lang"])
    offsets = np.searchsorted(owner[cut], np.arange(len(texts) + 1)).astype(np.int32)
    return [pa.array([model.languages[m] if n else UNKNOWN for m, n in zip(main, lengths)]),
            pa.array(np.where(lengths > 0, share, 0.0)), pa.ListArray.from_arrays(pa.array(offsets), spans)]


def identify_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", max_per_language: int = 400, batch_bytes: int = 1 << 23) -> DataFrame:
    """One row per document: id, ``lang_pred``, ``score`` (that language's share of the words) and ``spans``.

    Learns from at most ``max_per_language`` labelled texts of each language; null languages are ignored. Spans give
    the first and past-the-end word of each stretch. Texts that are null or hold no letter are ``und`` with score 0
    and no spans, as is everything when no labelled text has a letter.
    """
    rank = F.row_number().over(Window.partitionBy(lang_col).orderBy(F.xxhash64(id_col), id_col))
    chosen = (labelled.where(F.col(lang_col).isNotNull()).select(id_col, lang_col).withColumn("_rank", rank)
              .where(F.col("_rank") <= max_per_language).select(id_col))
    sample = labelled.join(F.broadcast(chosen.distinct()), id_col, "left_semi").where(F.col(lang_col).isNotNull())
    rows = [r for r in sample.select(F.col(text_col).alias("t"), F.col(lang_col).cast("string").alias("l")).collect()
            if letters_only(r["t"]).strip()]
    model = docs.sparkSession.sparkContext.broadcast(LanguageModel([r["t"] for r in rows], [r["l"] for r in rows]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "lang_pred", "score", "spans"]
        for batch in batches:
            texts = batch.column(1).to_pylist()
            sizes = np.cumsum([len(t or "") for t in texts])
            start = 0
            while start < len(texts):
                done = sizes[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(sizes, done + batch_bytes, side="right")))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start),
                                                  *_describe(model.value, texts[start:end])], names)
                start = end

    kind = dict(docs.dtypes)[id_col]
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        describe, f"id {kind}, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>")
    return found.withColumnRenamed("id", id_col)
