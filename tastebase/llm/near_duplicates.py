"""Near-duplicate documents by ProbMinHash.

Documents are compared as weighted sets of five-word shingles, a shingle's
weight being its number of occurrences.  Every shingle starts a Poisson
process whose rate is its weight; each arrival belongs to a random signature
component, and a component keeps the shingle that arrived first.  Two
documents agree in a component with the probability Jaccard similarity of
their weighted shingles.  Arrivals are drawn in order of time and stop once no
component can change any more.  A text that repeats shingles also gets the
signature with all weights 1, whose agreement is the similarity of the plain sets.

Documents with the same words are one class from the start.  One
representative per class is banded, and in each band bucket the members are
compared with the one that shares most buckets with others.  A link needs an
exact Jaccard similarity of the shingle sets of 0.8 or more.

Buckets that then still hold several classes are settled by exact bounds.
Documents that share too few shingles with other classes have no further link.
The others are put into blocks, one for each of their rarest shared shingles,
so that every pair that can reach the similarity meets in a block.  Small
blocks are compared pair by pair.  Large ones are first compared with a few
leading members at a time, which joins most classes cheaply; once no further
link turns up, all pairs of classes that are still apart are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType

from tastebase.llm.base import chunks, saved
from tastebase.llm.licenses import plain_words

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4         # a pair at 0.8 shares a bucket with probability 0.9998
LEADERS = 4                 # members of a bucket that the others are compared with
SMALL = 32                  # members up to which all pairs of a bucket are compared at once
CELL_ROWS, CELL_BYTES = 1000, 2_000_000    # members, and bytes of their shingles, on either side of one comparison of many pairs
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(plain: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of every distinct shingle, sorted by both.

    ``plain`` holds each text's words.  A text of fewer than five words has one
    shingle, one without words has none.
    """
    split = [p.split() for p in plain]
    split = [w + [b""] * (SHINGLE - len(w)) if 0 < len(w) < SHINGLE else w for w in split]
    size = np.array([len(w) for w in split], dtype=np.int64)
    words = np.empty(size.sum(), dtype=object)
    words[:] = [w for ws in split for w in ws]
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes, distinct = pd.factorize(words)
    hashes = pd.util.hash_array(distinct, categorize=False)[codes]
    text = np.repeat(np.arange(len(split)), size)
    value = np.zeros(len(words) - SHINGLE + 1, dtype=np.uint64)
    for k in range(SHINGLE):
        value = _mixed(value * _MIX + hashes[k: k + len(value)])
    whole = text[:len(value)] == text[SHINGLE - 1:]
    text, value = text[:len(value)][whole], value[whole]
    order = np.lexsort([value, text])
    text, value = text[order], value[order]
    first = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (value[1:] != value[:-1])))
    return text[first], value[first], np.diff(np.append(first, len(value)))


def signatures(text: np.ndarray, value: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """ProbMinHash signature of each text as ``BANDS * ROWS`` shingle hashes; 0 without shingles."""
    size = BANDS * ROWS
    earliest, winner = np.full(texts * size, np.inf), np.zeros(texts * size, dtype=np.uint64)
    time, seed = np.zeros(len(text)), value.copy()
    while len(text):
        seed = _mixed(seed + _MIX)
        time = time - np.log(((seed >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / weight
        slot = text * size + (_mixed(seed ^ _MIX) % np.uint64(size)).astype(np.int64)
        np.minimum.at(earliest, slot, time)
        won = time == earliest[slot]
        winner[slot[won]] = value[won]
        go = time < earliest.reshape(texts, size).max(axis=1)[text]
        text, value, weight, time, seed = text[go], value[go], weight[go], time[go], seed[go]
    return winner.reshape(texts, size)


def _bands(text: np.ndarray, value: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """Bucket of each text in each band."""
    found = signatures(text, value, weight, texts).reshape(texts, BANDS, ROWS)
    bands = np.zeros((texts, BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        bands = _mixed(bands * _MIX + found[:, :, k])
    return bands.view(np.int64)


def _sketch(plain: list[bytes]) -> pd.DataFrame:
    text, value, weight = shingles(plain)
    bands = list(_bands(text, value, np.ones(len(text)), len(plain)))
    # Without repeated shingles both signatures are the same.
    repeats, number = np.unique(text[weight > 1]), np.zeros(len(plain), dtype=np.int64)
    number[repeats] = np.arange(len(repeats))
    some = np.isin(text, repeats)
    for i, weighted in zip(repeats, _bands(number[text[some]], value[some], weight[some], len(repeats))):
        bands[i] = np.union1d(bands[i], weighted)
    words = [len(p) > 2 for p in plain]
    return pd.DataFrame({"words_key": [hashlib.blake2b(p, digest_size=16).hexdigest() if ok else None for p, ok in zip(plain, words)],
                         "bands": [b if ok else None for b, ok in zip(bands, words)]})


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``words_key`` (equal for equal words) and ``bands``; the last two null without words."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [_sketch([plain_words(t) for t in part]) for part in chunks(batch["text"], 1_000_000)]
            if parts:
                yield pd.concat([batch[["doc_id", "text_key"]].reset_index(drop=True),
                                 pd.concat(parts, ignore_index=True)], axis=1)

    # Ids travel as text: pandas would turn a column with nulls into doubles.
    rows = docs.select(F.col("doc_id").cast("string"), F.xxhash64("text").alias("text_key"), "text")
    found = rows.mapInPandas(run, "doc_id string, text_key long, words_key string, bands array<long>")
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def shared_buckets(members: DataFrame) -> DataFrame:
    """``doc_id``, ``bucket`` and ``weight`` of all band buckets with two members or more.

    The weight is the size of all buckets of a document together, and so is
    largest for the text that most of its group was made from.
    """
    keys = members.select("doc_id", F.explode("bands").alias("bucket"))
    several = saved(keys.groupBy("bucket").count().where("count > 1"), "buckets")
    per_document = (keys.join(several, "bucket").groupBy("doc_id")
                    .agg(F.sum("count").alias("weight"), F.collect_list("bucket").alias("buckets")))
    return saved(per_document.select("doc_id", "weight", F.explode("buckets").alias("bucket")), "bucket-members")


def with_classes(buckets: DataFrame, classes: DataFrame | None) -> DataFrame:
    """``buckets`` with the ``class_id`` of each member, its own id if it has no link yet."""
    if classes is None:
        return buckets.withColumn("class_id", F.col("doc_id"))
    return buckets.join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))


def leader_pairs(members: DataFrame, orders: list[Column]) -> DataFrame:
    """Pairs (a, b) of different classes in a bucket, one of them its first member in one of the ``orders``."""
    first = [F.min(F.struct(order.alias("order"), F.col("doc_id").alias("a"), F.col("class_id").alias("class_a")))
             for order in orders]
    leaders = saved(members.groupBy("bucket").agg(F.array_distinct(F.array(*first)).alias("leaders")), "leaders")
    others = F.filter("leaders", lambda leader: leader["class_a"] != F.col("class_id"))
    return (members.join(leaders, "bucket").select("doc_id", F.explode(others).alias("l"))
            .select(F.least("l.a", "doc_id").alias("a"), F.greatest("l.a", "doc_id").alias("b")).distinct())


def unsettled(members: DataFrame) -> DataFrame:
    """The members of buckets that hold several classes, with the bucket's ``size``."""
    mixed = (members.groupBy("bucket").agg(F.count("*").alias("size"), F.min("class_id").alias("low"), F.max("class_id").alias("high"))
             .where("low <> high").select("bucket", "size"))
    return saved(members.join(mixed, "bucket").select("bucket", "size", "doc_id", "class_id", "weight"), "unsettled")


def all_pairs(left: DataFrame) -> DataFrame:
    """Every pair (a, b) of different classes in the small buckets of ``left``, a result of ``unsettled``."""
    small = (left.where(F.col("size") <= SMALL).groupBy("bucket")
             .agg(F.sort_array(F.collect_list(F.struct("doc_id", "class_id"))).alias("m")))
    first = small.select("m", F.posexplode("m").alias("at", "a"))
    pairs = first.select("a", F.explode(F.expr("filter(slice(m, at + 2, size(m)), x -> x.class_id <> a.class_id)")).alias("b"))
    return pairs.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()


@F.pandas_udf(ArrayType(IntegerType()))
def _shingle_list(sets: pd.Series) -> pd.Series:
    return pd.Series([np.frombuffer(s, dtype=np.int32) for s in sets], dtype=object)


def rare_shingle_blocks(left: DataFrame, sets: DataFrame) -> DataFrame:
    """Buckets of the documents of ``left`` that may have a link to another class yet, one for each of their rarest shingles.

    Sets of ``a`` and ``b`` shingles reach the similarity only if they share a
    certain part of ``a + b``.  A document shares no more shingles than it has
    in common with all other classes, which bounds the size of its partners and
    rules most documents out.  With the shingles of every set sorted from rare
    to common, and those that no other class has first, two sets that reach it
    share one within the first ``a - SIMILARITY * a + 1`` of each.
    """
    docs = left.select("doc_id", "class_id").distinct().join(sets, "doc_id")
    rows = saved(docs.select("doc_id", "class_id", (F.length("shingles") / 4).cast("int").alias("n"),
                             F.explode(_shingle_list("shingles")).alias("shingle")), "open-shingles")

    def common(rows: DataFrame) -> DataFrame:
        """The rows whose shingle another class has, in a set of at most the ``largest`` size."""
        useful = (rows.groupBy("shingle").agg(F.count("*").alias("count"), F.min("n").alias("smallest"),
                                              F.min("class_id").alias("low"), F.max("class_id").alias("high"))
                  .where("low <> high").select("shingle", "count", "smallest"))
        return rows.join(useful, "shingle").where("smallest <= largest")

    needed = F.ceil(F.col("n") * SIMILARITY - 1e-6)
    largest = F.col("shared") * (1 + 1 / SIMILARITY) - F.col("n") + 1e-6
    partners = saved(common(rows.withColumn("largest", F.col("n") / SIMILARITY + 1e-6)).groupBy("doc_id", "n")
                     .agg(F.count("*").alias("shared")).where(F.col("shared") >= needed)
                     .select("doc_id", largest.alias("largest")), "open-documents")
    found = (common(rows.join(partners, "doc_id")).groupBy("doc_id", "n")
             .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("found")).where(F.size("found") >= needed))
    first = F.slice("found", F.lit(1), (F.size("found") - needed + 1).cast("int"))
    # The weight is highest for the text that others were made from: it has fewest shingles of its own.
    weight = F.size("found") / F.col("n")
    return saved(found.select("doc_id", weight.alias("weight"), F.explode(first).alias("s"))
                 .select("doc_id", "weight", F.col("s.shingle").alias("bucket")), "shingle-blocks")


@F.pandas_udf(BinaryType())
def _shingle_set(texts: pd.Series) -> pd.Series:
    """Sorted distinct shingle hashes of 32 bits."""
    out = []
    for part in chunks(texts, 1_000_000):
        text, value, _ = shingles([plain_words(t) for t in part])
        short = (value >> np.uint64(32)).astype(np.uint32)
        cuts = np.searchsorted(text, np.arange(len(part) + 1))
        out += [np.unique(short[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])]
    return pd.Series(out, dtype=object)


@F.pandas_udf(DoubleType())
def _jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
    out = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x, dtype=np.uint32), np.frombuffer(y, dtype=np.uint32)
        both = np.sort(np.concatenate([x, y]))
        shared = int((both[1:] == both[:-1]).sum())
        out.append(shared / max(len(x) + len(y) - shared, 1))
    return pd.Series(out, dtype=float)


def links(pairs: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs whose shingle sets have at least the given Jaccard similarity."""
    a, b = (sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")) for side in ("a", "b"))
    return pairs.join(a, "a").join(b, "b").where(_jaccard("set_a", "set_b") >= similarity).select("a", "b")


def _links_of_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """The linked pairs of an ``odd`` row and another row of a different class."""
    sides = [cell[cell["odd"]], cell[~cell["odd"]]]
    sets = [[np.frombuffer(s, dtype=np.uint32) for s in side["shingles"]] for side in sides]
    if not all(sets):
        return pd.DataFrame({"a": cell["doc_id"][:0], "b": cell["doc_id"][:0]})
    sizes = [np.array([len(s) for s in side]) for side in sets]
    values = [np.concatenate(side) for side in sets]
    both = np.intersect1d(*values)
    places = []
    for value, size in zip(values, sizes):
        known = np.isin(value, both)
        places.append((np.repeat(np.arange(len(size)), size)[known], np.searchsorted(both, value[known])))
    shared = np.zeros((len(sizes[0]), len(sizes[1])))
    for start in range(0, len(both), 4096):
        held = []
        for (row, at), size in zip(places, sizes):
            here = (at >= start) & (at < start + 4096)
            held.append(np.zeros((len(size), min(4096, len(both) - start)), dtype=np.float32))
            held[-1][row[here], at[here] - start] = 1
        shared += held[0] @ held[1].T
    similar = shared / np.maximum(sizes[0][:, None] + sizes[1] - shared, 1) >= SIMILARITY
    a, b = np.nonzero(similar & (sides[0]["class_id"].to_numpy()[:, None] != sides[1]["class_id"].to_numpy()))
    return pd.DataFrame({"a": sides[0]["doc_id"].to_numpy()[a], "b": sides[1]["doc_id"].to_numpy()[b]})


def links_between_classes(large: DataFrame, sets: DataFrame) -> DataFrame:
    """All links (a, b) between different classes in the buckets of ``large``, a result of ``unsettled``.

    The members outside a bucket's largest class are compared with all members.
    Both are dealt into parts of bounded size, and each pair of parts is a cell
    of its own, so that many tasks share a large bucket.
    """
    def parts(rows: Column, size: Column) -> Column:
        return F.ceil(F.greatest(rows / CELL_ROWS, size / CELL_BYTES, F.lit(1))).cast("int")

    sized = large.join(sets.select("doc_id", F.length("shingles").alias("bytes")), "doc_id")
    main = (sized.groupBy("bucket", "class_id").agg(F.count("*").alias("rows"), F.sum("bytes").alias("bytes"))
            .groupBy("bucket").agg(F.max(F.struct("rows", "class_id", "bytes")).alias("main"),
                                   F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))
            .select("bucket", F.col("main.class_id").alias("main"), parts(F.col("rows"), F.col("bytes")).alias("all_parts"),
                    parts(F.col("rows") - F.col("main.rows"), F.col("bytes") - F.col("main.bytes")).alias("odd_parts")))
    members = large.select("bucket", "doc_id", "class_id").join(main, "bucket")

    def dealt(count: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    odd = (members.where("class_id <> main")
           .select("bucket", "doc_id", "class_id", F.lit(True).alias("odd"), dealt("odd_parts").alias("i"), every("all_parts").alias("j")))
    rest = members.select("bucket", "doc_id", "class_id", F.lit(False).alias("odd"), every("odd_parts").alias("i"), dealt("all_parts").alias("j"))
    id_type = large.schema["doc_id"].dataType.simpleString()
    return (odd.unionByName(rest).join(sets, "doc_id").groupBy("bucket", "i", "j")
            .applyInPandas(_links_of_cell, f"a {id_type}, b {id_type}").distinct())


def linked_classes(members: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of all members with a near duplicate."""
    buckets = shared_buckets(members)
    # Saved, so that the planner knows its size and does not shuffle all texts for a few ids.
    used = saved(buckets.select("doc_id").distinct(), "bucket-ids")
    sets = saved(docs.join(used, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                 .select("doc_id", _shingle_set("text").alias("shingles")), "shingle-sets")
    edges = saved(links(leader_pairs(with_classes(buckets, None), [-F.col("weight")]), sets), "links")
    classes = components(edges)
    blocks = rare_shingle_blocks(unsettled(with_classes(buckets, classes)), sets)
    for turn in count():
        left = unsettled(with_classes(blocks, classes))
        large = left.where(F.col("size") > SMALL)
        some = [F.xxhash64("doc_id", F.lit(turn * LEADERS + k)) for k in range(1, LEADERS)]
        pairs = leader_pairs(large, [-F.col("weight"), *some])
        found = saved(links(pairs if turn else pairs.unionByName(all_pairs(left)).distinct(), sets), "links")
        if found.isEmpty():
            break
        edges = edges.unionByName(found)
        classes = components(edges)
    found = saved(links_between_classes(large, sets), "links")
    return classes if found.isEmpty() else components(edges.unionByName(found))


def components(edges: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id reachable over ``edges`` (a, b), for every id in them.

    Each round takes the smallest class among the neighbours, then the class
    of that class, so that long chains shrink fast.
    """
    both = saved(edges.unionByName(edges.select(F.col("a").alias("b"), F.col("b").alias("a"))), "links")
    labels = saved(both.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.col("a")).alias("class_id")), "classes")
    while True:
        near = (both.join(labels, F.col("b") == F.col("doc_id")).groupBy("a").agg(F.min("class_id").alias("near")))
        best = (labels.join(near, F.col("doc_id") == F.col("a"))
                .select("doc_id", F.col("class_id").alias("old"), F.least("class_id", "near").alias("mid")))
        above = labels.select(F.col("doc_id").alias("mid"), F.col("class_id").alias("top"))
        step = saved(best.join(above, "mid").select("doc_id", "old", F.least("mid", "top").alias("class_id")), "classes")
        labels = step.select("doc_id", "class_id")
        if step.where("old <> class_id").isEmpty():
            return labels


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Class of every document: ``doc_id``, ``text_key`` (a hash of the text) and ``class_id``.

    ``class_id`` is the smallest ``doc_id`` among the document's near
    duplicates, itself included.  Texts are the same if their words are,
    ignoring case of A-Z and punctuation.  Documents without words, null texts
    included, are in no class but their own.  Rows without id get the class of
    documents with the same words, or null.
    """
    sketches = saved(sketch_documents(docs), "sketches")
    exact = saved(sketches.where("words_key is not null and doc_id is not null").groupBy("words_key")
                  .agg(F.min(F.struct("doc_id", "text_key", "bands")).alias("m"))
                  .select("words_key", "m.doc_id", "m.text_key", "m.bands"), "same-words")
    texts = docs.select("doc_id", "text")
    near = linked_classes(exact.select("doc_id", "bands"), texts)
    classes = saved(exact.join(near, "doc_id", "left")
                    .select("words_key", F.coalesce("class_id", "doc_id").alias("class_id")), "word-classes")
    return (sketches.select("doc_id", "text_key", "words_key").join(classes, "words_key", "left")
            .select("doc_id", "text_key", F.coalesce("class_id", "doc_id").alias("class_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id; all columns unchanged.

    Repeated rows of that document all stay, as do rows without id whose
    words no other document has.
    """
    gone = (near_duplicates(docs).where("class_id is not null and not doc_id <=> class_id")
            .select("doc_id", "text_key").distinct().alias("g"))
    same = F.col("d.doc_id").eqNullSafe(F.col("g.doc_id")) & (F.xxhash64(F.col("d.text")) == F.col("g.text_key"))
    return docs.alias("d").join(gone, same, "left_anti")
