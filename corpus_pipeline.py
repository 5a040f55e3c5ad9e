"""From raw documents to packed training sequences, one written table per stage.

Filtering stages tell rows apart by their place in the table. So a row without an id is judged like any other, and of a
repeated row one copy stays.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm import language_id, outliers, packing, simhash
from orrery.llm.queries import tokenizer_file
from orrery.llm.token_ids import token_count
from orrery.session import checkpoint_root


ROW = "_row"


def _only(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents whose ``ROW`` is among those that ``judge`` returns, with all their columns."""
    numbered = docs.withColumn(ROW, F.monotonically_increasing_id())
    return numbered.join(judge(numbered).select(ROW), ROW, "left_semi").select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the fixed limits or lie far outside their language and source."""
    return _only(docs, lambda rows: outliers.judge_quality(rows, ROW).where("kept"))


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without any text in a known language, or with under 40 % of it in their main one."""
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= 0.4)
    return _only(docs, lambda rows: language_id.identify_languages(rows, rows, ROW).where(known))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return _only(docs, lambda rows: simhash.find_near_copies(rows, ROW).where(F.col(ROW) == F.col("component_id")))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts what is left into training sequences of 2,048 tokens."""
    text = F.col("text")
    return packing.pack_sequences(docs, token_count(text, tokenizer_file("word_bpe_49k.json").decode("utf-8")),
                                  packing.same_text_cluster(text))


STAGES = [("quality rules", quality_rules), ("language ID", language), ("SimHash near-dedup", near_copies),
          ("best-fit packing", packed_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read back."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
