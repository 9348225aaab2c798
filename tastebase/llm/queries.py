"""The text operations applied to whole stored tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebase.llm import byte_pairs, decontamination, language, licenses, near_duplicates, personal_data, quality, repeated_text, tokens, toxicity, warc
from tastebase.llm.base import id_remainder, read_table, saved
from tastebase.session import scratch_dir


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 5) == 0, F.lit(True))
    model = language.train(language.labelled_segments(docs.where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), language.language_of(model)("text").alias("found"))
            .select("doc_id", "held_out", "found.*"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts and quality verdict of every document."""
    return quality.judge(read_table(spark, tables_dir, "documents"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and secrets of every document, as counts, spans and a digest of the fixed kinds."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    found = saved(docs.select("doc_id", personal_data.fixed_spans(text).alias("fixed"),
                              personal_data.candidates(text).alias("candidates")), "personal-data")
    spans = F.sort_array(F.concat("fixed", personal_data.secrets(F.col("candidates"), personal_data.fit(found))))
    counts = [personal_data.count_kind(F.col("fixed"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_text(F.col("fixed")), 256).alias("base_sha256"),
                        personal_data.span_text(spans).alias("spans"))


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", licenses.license_scan("text").alias("found")).select("doc_id", "found.*")


def find_benchmark_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontamination.contamination(read_table(spark, tables_dir, "documents"),
                                          read_table(spark, tables_dir, "benchmark"))
    return found.drop("text_key")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page written to WARC archives and read back from them."""
    folder = scratch_dir(spark, "warc")
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(spark, folder).drop("payload", "url")


def tokenize_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back.

    ``model_file`` defaults to the byte-pair model in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    vocabulary = tokens.load_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, tables_dir, "documents")
    both = docs.select("doc_id", "text", tokens.encode_and_decode_with(vocabulary)("text").alias("found"))
    same = F.col("found.text") == F.coalesce("text", F.lit(""))
    return both.select("doc_id", F.size("found.ids").alias("n_ids"), "found.ids", same.alias("round_trip"))


def encode_bytes(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Byte-level tokens of every document, as a count and digests of the ids and of the decoded bytes.

    ``rank_file`` defaults to the English byte-level vocabulary in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    words = byte_pairs.load_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read_table(spark, tables_dir, "documents")
    both = docs.select("doc_id", byte_pairs.encode_and_decode_with(words)("text").alias("found"))
    ids = F.array_join(F.col("found.ids").cast("array<string>"), " ")
    return both.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                       F.sha2("found.bytes", 256).alias("decoded_sha256"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 4) == 2, F.lit(True))
    network = toxicity.train(*toxicity.labelled_sample(docs, labels.where(~held_out)))
    score = toxicity.toxicity_of(network)("text")
    return (docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0)))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near duplicates of every document, named by its smallest id."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents")).drop("text_key")


def remove_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document holds, as sizes and a digest."""
    return repeated_text.remove_repeated_text(read_table(spark, tables_dir, "documents")).drop("kept")
