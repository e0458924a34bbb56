"""Turns raw documents into packed training sequences, in five stages.

``run(spark, data_dir)`` filters, deduplicates, cleans and packs the ``documents`` table. Every
stage takes (spark, docs, data_dir), works on all that the one before it kept, and is written
to the shared checkpoint folder before the next one starts, so a lost executor costs a stage
at most. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import packing, passages, quality, secrets, simhash
from farebox.llm.common import read_documents, shared_folder, small_batches
from farebox.llm.queries import tokenizer_file


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with another text, and its length in ``n_chars`` where there is such a column."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality rules reject."""
    small_batches(spark)
    rules = quality.fit_rules(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(quality.verdict(docs["text"], rules)["kept"])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    small_batches(spark)
    return simhash.one_of_each_group(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur more than once; a character that a cut splits goes with it."""
    small_batches(spark)
    cut = passages.without_repeats(docs)
    kept = F.when(F.col("row.text").isNotNull(), passages.readable(F.col("cut.kept")))
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return cut.select("row", kept.alias("kept")).select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials by a mark."""
    small_batches(spark)
    return _with_text(docs, secrets.redacted(docs["text"], secrets.fit_format(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences."""
    small_batches(spark)
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json").decode())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``data_dir``."""
    docs = read_documents(spark, data_dir)
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
