"""The corpus operators applied to whole tables. Each function takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import divergence, hilbert, language, licenses, packing, passages, personal, quality, secrets, sentence_pieces, simhash
from farebox.llm.common import read_documents

SHARDS = 16


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document, by kind and position."""
    docs = read_documents(spark, data_dir)
    found = secrets.scan(F.col("text"), secrets.fit_format(docs))
    fields = ("n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_format")
    return docs.select("doc_id", found.alias("found")).select("doc_id", *(f"found.{f}" for f in fields))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document, and whether the learned rules keep it."""
    docs = read_documents(spark, data_dir)
    rules = quality.fit_rules(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.select("doc_id", quality.verdict(F.col("text"), rules).alias("quality")).select("doc_id", "quality.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_upper", "n_marks", "n_lines", "rule")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as pieces of token sequences of 4096, filled as far as they can be."""
    packed = packing.pack(read_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json").decode())
    return packed.select("doc_id", "piece", "start", "length", F.col("digest").alias("ids_crc32"), "sequence_id", "offset")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal identifiers in each document, by kind and position."""
    found = personal.find_personal(read_documents(spark, data_dir))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans", "n_context")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of each document."""
    groups = simhash.near_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document encoded by a SentencePiece model, and whether it decodes to the same text."""
    docs = read_documents(spark, data_dir)
    coded = sentence_pieces.round_trip(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    return docs.select("doc_id", coded.alias("coded")).select("doc_id", "coded.*")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents cut into 16 shards along a curve through size, source and language."""
    docs = read_documents(spark, data_dir)
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "source", "lang")
    kinds = [F.col("size"), F.crc32(F.col("source").cast("binary")), F.crc32(F.col("lang").cast("binary"))]
    placed = hilbert.shard_by_curve(rows, kinds, SHARDS, ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by a network that never saw a fifth of them."""
    docs = read_documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    network = language.fit_network(docs.where(~held_out))
    found = language.language_of(F.col("text"), network)
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that repeat in the corpus."""
    cut = passages.without_repeats(read_documents(spark, data_dir).select("doc_id", "text"))
    return cut.select("row.doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names or contains."""
    docs = read_documents(spark, data_dir)
    return docs.select("doc_id", licenses.scan(F.col("text")).alias("found")).select("doc_id", "found.*")


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their wording, and what sets each one off."""
    return divergence.source_divergences(read_documents(spark, data_dir))
