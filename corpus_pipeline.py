"""From raw documents to training text, in stages that each keep what the next one needs.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  All
but the last return the columns of ``documents``.  ``run`` stores each
stage's result as Parquet, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebase.llm import decontamination, language, near_duplicates, personal_data, tokens
from tastebase.llm.base import read_table, saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; documents without any letter go.

    If no document has a label to learn from, ``lang`` is ``und`` in all of them.
    """
    model = language.train(language.labelled_segments(docs))
    # The filter looks at the text: one on the found language would run the Python function a second time.
    return (docs.where(F.col("text").rlike(r"\p{L}"))
            .withColumn("lang", language.language_of(model)("text")["lang_pred"]))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of every group of near duplicates only the document with the smallest id stays."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a notable share of benchmark text go."""
    return decontamination.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Personal data and secrets are replaced by their kind in brackets; ``n_chars`` follows the new text."""
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumns({"_fixed": personal_data.fixed_spans(text), "_candidates": personal_data.candidates(text)})
    weights = personal_data.fit(found, "_candidates")
    spans = F.sort_array(F.concat("_fixed", personal_data.secrets(F.col("_candidates"), weights)))
    clean = found.withColumn("_spans", spans).withColumn("text", personal_data.redact(F.col("text"), F.col("_spans")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document, with the text that they decode to."""
    vocabulary = tokens.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = tokens.encode_and_decode_with(vocabulary)("text")
    return docs.select("doc_id", "lang", "source", found.alias("found")).select("doc_id", "lang", "source", "found.*")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_text", drop_benchmark_text),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
