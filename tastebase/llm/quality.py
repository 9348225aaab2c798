"""Quality rules whose thresholds follow each language and source.

Every document gets counts of words, symbols, repeated lines and repeated
passages.  Fixed rules remove what is hardly text.  All other limits come from
quantile sketches per language and source: a document goes if one of its
ratios lies far outside the middle half of its own group.  Sketches merge, so
a group too small to judge by itself is judged by its language, or by all.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tastebase.llm.base import chunks, saved

SYMBOLS = "#*$%&|<>"
WINDOW = 8            # words of a repeated passage
MIN_WORDS = 20
MIN_GROUP = 200       # documents from which a group has thresholds of its own
REACH = 3.0           # multiples of the middle half's width
SKETCH_K = 400
# Ratio, and how far it may always lie from the middle half.
RATIOS = {"word_length": 2.0, "symbol_ratio": 0.1, "repeat_ratio": 0.1, "dup_line_ratio": 0.02}


def count_texts(texts: list[str]) -> pd.DataFrame:
    """Counts of each text; see ``text_counts``."""
    split = [t.encode("utf-8", "replace").split() for t in texts]
    n_words = np.array([len(w) for w in split], dtype=np.int64)
    doc = np.repeat(np.arange(len(texts)), n_words)
    words = np.empty(len(doc), dtype=object)
    words[:] = [w for ws in split for w in ws]
    code = pd.factorize(words)[0].astype(np.int64)
    # A window's code comes from the codes of its two halves, so equal codes
    # mean equal words in the same text.
    code = pd.factorize(code * max(len(texts), 1) + doc)[0].astype(np.int64)
    half = 1
    while half < WINDOW and len(code) > half:
        code = pd.factorize(code[:-half] * (len(doc) + 1) + code[half:])[0].astype(np.int64)
        half *= 2
    edge = np.zeros(len(doc) + 1, dtype=np.int64)
    if half == WINDOW and len(doc) >= WINDOW:
        start = np.flatnonzero(doc[:len(code)] == doc[WINDOW - 1:])
        start = start[np.bincount(code[start], minlength=1)[code[start]] > 1]
        edge[:] = np.bincount(start, minlength=len(edge))
        edge -= np.bincount(start + WINDOW, minlength=len(edge))
    repeated = np.bincount(doc[np.cumsum(edge[:-1]) > 0], minlength=len(texts))
    dup_lines = []
    for t in texts:
        seen: set[str] = set()
        lines = [x for x in t.split("\n") if x.strip(" \t\n\v\f\r")]
        seen.update(lines)
        dup_lines.append(len(lines) - len(seen))
    return pd.DataFrame({
        "n_words": n_words,
        "word_chars": [len(t) - sum(t.count(c) for c in " \t\n\v\f\r") for t in texts],
        "n_symbols": [sum(t.count(c) for c in SYMBOLS) for t in texts],
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeated.astype(np.int64),
    })


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@F.pandas_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def text_counts(texts: pd.Series) -> pd.DataFrame:
    """Counts of a text as a struct; all are 0 for a null or empty text.

    Words are separated by ASCII white space.  ``n_dup_lines`` counts lines
    with a word that equal an earlier line, ``n_repeat_words`` the words inside
    eight-word windows that the text has twice or more.
    """
    parts = [count_texts(part) for part in chunks(texts)]
    return pd.concat(parts, ignore_index=True) if parts else count_texts([])


def _ratios(df: DataFrame) -> DataFrame:
    words = F.when(F.col("n_words") > 0, F.col("n_words").cast("double"))
    return df.withColumns({
        "word_length": F.col("word_chars") / words,
        "symbol_ratio": F.col("n_symbols") / words,
        "repeat_ratio": F.col("n_repeat_words") / words,
        "dup_line_ratio": F.col("n_dup_lines") / words,
    })


def _limits(sketch: Column, slack: float) -> Column:
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    reach = REACH * (high - low) + slack
    return F.struct((low - reach).alias("low"), (high + reach).alias("high"))


def thresholds(counted: DataFrame) -> DataFrame:
    """Limits of every ratio per ``lang`` and ``source``, null being a value of its own.

    Only documents that pass the fixed rules shape the limits.
    """
    usable = _ratios(counted.where(~F.col("base_failed")))
    sketches = saved(usable.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(r, F.lit(SKETCH_K)).alias(r) for r in RATIOS]), "sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(r).alias(r) for r in RATIOS]]
    limits = [_limits(F.col(r), slack).alias(r) for r, slack in RATIOS.items()]
    overall = sketches.agg(*merged).where("n > 0").select(*limits).first()
    by_lang = sketches.groupBy("lang").agg(*merged).where(F.col("n") >= MIN_GROUP).select("lang", *limits)
    own, lang = sketches.select("lang", "source", "n", *limits).alias("own"), by_lang.alias("lang")

    def picked(ratio: str) -> Column:
        every = F.struct(*[F.lit(overall[ratio][side]).alias(side) for side in ("low", "high")])
        return F.coalesce(F.when(F.col("own.n") >= MIN_GROUP, F.col(f"own.{ratio}")), F.col(f"lang.{ratio}"), every)

    return (own.join(lang, F.col("own.lang").eqNullSafe(F.col("lang.lang")), "left")
            .select("own.lang", "own.source", *[(picked(r) if overall else F.col(f"own.{r}")).alias(f"{r}_limits") for r in RATIOS]))


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """Counts and verdict per document: ``doc_id``, the counts, ``base_failed`` and ``kept``.

    ``docs`` needs ``doc_id``, ``lang``, ``source`` and the text column; other
    columns are ignored.  A document fails the fixed rules with fewer than 20
    words, so also when its text is null, or with over 30 % repeated words.
    Repeated rows are judged one by one, alike.
    """
    counted = saved(docs.select("doc_id", "lang", "source", text_counts(F.col(text)).alias("c"))
                    .select("doc_id", "lang", "source", "c.*")
                    .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                                | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))), "text-counts")
    limits = saved(thresholds(counted), "thresholds").alias("t")
    rows = _ratios(counted).alias("d")
    inside = reduce(lambda a, b: a & b, [
        F.coalesce(F.col(r).between(F.col(f"{r}_limits.low"), F.col(f"{r}_limits.high")), F.lit(True)) for r in RATIOS])
    same = F.col("d.lang").eqNullSafe(F.col("t.lang")) & F.col("d.source").eqNullSafe(F.col("t.source"))
    return rows.join(limits, same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & inside).alias("kept"))
