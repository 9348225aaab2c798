"""Benchmark passages in training documents.

Test items are cut into windows of 13 words.  Each window is filed in a hash
table under its longest word; the table is broadcast in blocks of bounded size
and every word of every document is looked up in it.  Where a word is found,
the document's words around it are compared with the whole window, so a hit is
exact.  All steps are built-in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebase.llm.base import saved

WINDOW = 13
BLOCK_WINDOWS = 200_000   # windows that are broadcast at once
CONTAMINATED_SHARE = 20  # one word in so many

_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text: runs of letters, digits and non-ASCII characters, A-Z lower-cased; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.filter(F.split(lower, _GAP), lambda w: w != "")


def window_table(benchmark: DataFrame) -> DataFrame:
    """One row per item and window: ``word`` (its longest), ``at`` (that word's place), ``size``, ``item_id``, ``window``.

    An item shorter than a window is one window; an item without words has none.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("item")).where(F.size("item") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("item") - WINDOW + 1, F.lit(1)))
    windows = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("item", i, F.lit(WINDOW)))).alias("w"))
    longest = F.array_max(F.transform("w", lambda w, i: F.struct(F.length(w).alias("length"), (-i).alias("back"))))
    return (windows.withColumn("at", -longest["back"])
            .select(F.expr("w[at]").alias("word"), "at", F.size("w").alias("size"), "item_id",
                    F.concat_ws(" ", "w").alias("window")).distinct())


def find_windows(docs: DataFrame, table: DataFrame) -> DataFrame:
    """Where benchmark windows occur: the key columns of ``docs``, ``item_id``, ``first`` and ``last`` word.

    ``docs`` has key columns and an array ``words``.  The array itself never
    leaves the join.
    """
    keys = [F.col(f"d.{c}") for c in docs.columns if c != "words"]
    each = docs.select("*", F.posexplode("words").alias("pos", "word")).alias("d")
    first = F.col("pos") - F.col("at")
    around = F.concat_ws(" ", F.slice("words", F.greatest(first + 1, F.lit(1)), F.col("size")))
    same = (F.col("d.word") == F.col("t.word")) & (first >= 0) & (around == F.col("window"))
    return (each.join(F.broadcast(table.alias("t")), same)
            .select(*keys, "item_id", first.alias("first"), (first + F.col("size") - 1).alias("last")))


def _covered(runs: Column) -> Column:
    """Number of positions in the union of [first, last] runs."""
    start = F.struct(F.lit(-1).alias("upto"), F.lit(0).alias("total"))
    return F.aggregate(F.sort_array(runs), start, lambda a, x: F.struct(
        F.greatest(a["upto"], x["last"]).alias("upto"),
        (a["total"] + F.greatest(F.lit(0), x["last"] - F.greatest(x["first"] - 1, a["upto"]))).alias("total")),
        lambda a: a["total"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark hits per document: ``doc_id``, ``text_key``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``, ``contaminated``.

    A document is contaminated when at least one word in 20 lies in a
    benchmark window.  Documents with null or empty text have no words and
    no hits.  Rows with equal id and text get equal results; ``text_key`` is a
    hash of the text that tells rows of one id apart.  Hits of items without
    id count as hit words, but not as items.
    """
    table = saved(window_table(benchmark), "benchmark-windows")
    blocks = max(1, -(-table.count() // BLOCK_WINDOWS))
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("words"))
    part = F.pmod(F.xxhash64("window"), F.lit(blocks))
    runs = reduce(DataFrame.unionByName, [find_windows(keyed, table.where(part == i)) for i in range(blocks)])
    ids = F.sort_array(F.collect_set(F.col("item_id").cast("string")))
    hits = (runs.groupBy("doc_id", "text_key")
            .agg(_covered(F.collect_set(F.struct("first", "last"))).alias("n_hit"), ids.alias("ids")).alias("h"))
    n_words = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
    every = docs.select("doc_id", F.xxhash64("text").alias("text_key"), n_words.cast("long").alias("n_words")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("d.text_key") == F.col("h.text_key"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    found = F.coalesce("ids", F.array().cast("array<string>"))
    return every.join(hits, same, "left").select(
        "d.doc_id", "d.text_key", "n_words", n_hit.alias("n_hit"), F.size(found).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", found), 256).alias("items_sha256"),
        ((n_hit > 0) & (CONTAMINATED_SHARE * n_hit >= F.col("n_words"))).alias("contaminated"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents, all columns unchanged."""
    found = contamination(docs, benchmark).where("contaminated").select("doc_id", "text_key").distinct().alias("c")
    key = F.xxhash64(F.col("d.text")) == F.col("c.text_key")
    return docs.alias("d").join(found, F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & key, "left_anti")
