"""Ready-made runs of the text operators over the tables ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm import (byte_bpe, code_search, language_id, outliers, packing, personal_data, pitman_yor, ranking,
                        simhash, toxicity, vector_codes, wavelet)
from orrery.llm.text import read, remainder
from orrery.llm.token_ids import token_count
from orrery.session import checkpoint_root


def _labels(spark: SparkSession, sf_dir: str, modulus: int, held_out: int) -> DataFrame:
    """Labels without those of the held-out share."""
    return read(spark, sf_dir, "labels").where(remainder("doc_id", modulus) != held_out)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder`` or else in the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the fixed limits and the robust outlier test of their language and source?"""
    return outliers.judge_quality(read(spark, sf_dir, "documents"))


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from preferences between labelled ones; a third is held out."""
    docs = read(spark, sf_dir, "documents")
    ranked = ranking.rank_quality(docs, _labels(spark, sf_dir, 3, 1))
    return ranked.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxic passages and the chance of a toxic label for every document; a quarter is held out."""
    docs = read(spark, sf_dir, "documents")
    judged = toxicity.find_toxic_passages(docs, _labels(spark, sf_dir, 4, 2))
    return judged.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "passages")


def document_token_files(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token-id shards and read them back: place, length and checksum of each."""
    path = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizer_dir).decode("utf-8")
    wavelet.write_token_files(read(spark, sf_dir, "documents"), tokenizer, path)
    return wavelet.read_token_files(spark, path)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main language and language spans of every document; a quarter is held out."""
    docs = read(spark, sf_dir, "documents")
    known = docs.where(remainder("doc_id", 4) != 2)
    found = language_id.identify_languages(docs.select("doc_id", "text"), known)
    return found.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "spans")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return code_search.nearest_vectors(read(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose 3-word-shingle fingerprints are linked at three or fewer bits."""
    return simhash.find_near_copies(read(spark, sf_dir, "documents"))


def document_perplexity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """log10 probability of every document under a model of the others; a seventh is held out."""
    scored = pitman_yor.score_texts(read(spark, sf_dir, "documents"), remainder("doc_id", 7) != 2)
    return scored.select("doc_id", (remainder("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def document_byte_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level tokens of every document, as hashes of the ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    return byte_bpe.encode_round_trip(read(spark, sf_dir, "documents"), ranks)


def document_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, near copies kept apart; texts without tokens go anywhere."""
    size = token_count(F.col("text"), tokenizer_file("word_bpe_49k.json", tokenizer_dir).decode("utf-8"))
    docs = read(spark, sf_dir, "documents").select("doc_id", "source", "text", size.alias("size"))
    return packing.pack_sequences(simhash.near_copy_clusters(docs), F.col("size"), F.when(F.col("size") > 0, F.col("cluster")))


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All vectors as 16 bytes each, with the error of every code and its sum per label."""
    return vector_codes.compress(read(spark, sf_dir, "embeddings"), F.col("label"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document; counts and checksum are of the strict ones."""
    found = personal_data.find_personal_data(read(spark, sf_dir, "documents"))
    strict = F.filter("spans", lambda span: span["strict"])
    kinds = F.transform(strict, lambda span: span["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in personal_data.KINDS]
    counts = [(F.size(kinds) - others).cast("long").alias(f"n_{kind}") for kind, others in zip(personal_data.KINDS, counts)]
    return found.select("doc_id", *counts, F.sha2(personal_data.spans_text(strict), 256).alias("base_sha256"),
                        personal_data.spans_text(F.col("spans")).alias("spans"))
