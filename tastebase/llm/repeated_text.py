"""Removal of passages that an earlier document already holds.

A byte goes if a 50-byte string that covers it also starts in a document with
a smaller id.  Finding such strings takes three steps:

1. Every 50-byte window is keyed by the smallest hash among its 24-byte
   strings, so equal windows have equal keys.  Neighbouring windows with one
   key form a piece.  A piece that an earlier document has whole is repeated.
2. Pieces that share their key with other pieces, but are not whole copies,
   lie at the edges of shared passages.  Their texts are joined into blocks,
   and the suffix array of a block puts equal windows side by side.
3. The repeated stretches of each document are merged and cut out.

The suffix array is built by linear grouping.  Suffixes are grouped by Lyndon
prefix, from the largest group down: the previous smaller suffix of every
member gets its own prefix extended by the group's.  One ascending pass then
emits every group's members in the order of the suffixes that follow them.

Null texts count as empty.  Rows without an id keep their text and never count
as earlier.  Rows with equal ids do not affect each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebase.llm.base import saved
from tastebase.llm.near_duplicates import _mixed

WIDTH = 50                  # bytes of a repeated string
ANCHOR = 24                 # bytes of the strings whose smallest hash keys a window
PIECE = 64                  # most windows of one piece
STEP_BYTES = 1_000_000      # text that one numpy step works on
STEP_ROWS = 100_000         # pieces that one numpy step works on
BLOCK_BYTES = 200_000       # text of one suffix array
CROWD = 20_000              # most pieces (2 MB) of one key in a suffix array; beyond it, windows are grouped by text

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE_VALUES = _mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)

PIECES = "key long, piece long, doc_id long, text_key int, start int, windows int, repeated boolean"


def suffix_array(text: list[int]) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, end = [0] * n, [0] * n, [0] * (n + 1)
    first = 0
    for at, i in enumerate(order):
        if text[i] != text[order[first]]:
            first = at
        place[i], group[i], end[first] = at, first, at + 1

    smaller = [-1] * n      # the nearest earlier suffix that is smaller
    upper = n
    while upper:
        low = group[order[upper - 1]]
        followers: dict[int, int] = {}
        for i in sorted(order[low:upper]):
            j = i - 1
            while j >= 0 and group[j] >= low:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                followers[j] = followers.get(j, 0) + 1
        levels: dict[int, list[int]] = {}
        for i, times in followers.items():
            levels.setdefault(times, []).append(i)
        # More repeats of the group's prefix make a larger suffix, so those leave for the back first.
        for times in sorted(levels, reverse=True):
            ends: dict[int, int] = {}
            for i in levels[times]:
                old = group[i]
                last = end[old] - 1
                ends.setdefault(old, last + 1)
                other, at = order[last], place[i]
                order[at], order[last], place[other], place[i] = other, i, at, last
                end[old] = last
            starts = {old: end[old] for old in ends}
            for i in levels[times]:
                group[i] = starts[group[i]]
            for old, stop in ends.items():
                end[starts[old]] = stop
        upper = low

    free, result = list(range(n)), [0] * n
    for at in range(-1, n):
        i = n if at < 0 else result[at]
        stop, j = -1 if at < 0 else smaller[i], i - 1
        while j > stop:
            slot = group[j]
            result[free[slot]] = j
            free[slot] += 1
            j = smaller[j]
    return result


def _running_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Arrays t and v such that ``(t[b] - t[a]) * v[a]`` depends on the bytes from a to b only."""
    power, inverse = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(data), x)])) for x in (_BASE, _INVERSE))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * power[:-1])]), inverse


def _window_pieces(parts: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    """Pieces of ``(doc_id, text_key, offset, bytes)`` parts.

    A piece with an earlier whole copy among the parts is marked ``repeated``
    and merged with its neighbours, so a passage that very many documents
    share costs one row of each batch.
    """
    data = np.frombuffer(b"".join(p[3] for p in parts), dtype=np.uint8)
    size = np.array([len(p[3]) for p in parts])
    total, inverse = _running_hash(data)
    key = _mixed((total[ANCHOR:] - total[:-ANCHOR]) * inverse[:-ANCHOR])
    left, reach = WIDTH - ANCHOR + 1, 1
    while reach < left:
        step = min(reach, left - reach)
        key = np.minimum(key[:-step], key[step:])
        reach += step

    part = np.repeat(np.arange(len(parts)), size)[:len(key)]
    begin = np.cumsum(size) - size
    inside = np.arange(len(key)) + WIDTH <= (begin + size)[part]
    at = np.flatnonzero(inside)
    key, part = key[at], part[at]
    new = np.append(True, (key[1:] != key[:-1]) | (part[1:] != part[:-1]))
    run = np.flatnonzero(new)
    new |= (np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % PIECE == 0
    run = np.flatnonzero(new)
    windows = np.diff(np.append(run, len(at)))
    at, key, part = at[run], key[run], part[run]
    piece = _mixed((total[at + windows + WIDTH - 1] - total[at]) * inverse[at] + windows.astype(np.uint64))

    doc, text_key, offset = (np.array([p[k] for p in parts], dtype=np.int64)[part] for k in range(3))
    order = np.lexsort([doc, piece, key])
    first = np.flatnonzero(np.append(True, (np.diff(key[order]) != 0) | (np.diff(piece[order]) != 0)))
    earliest = np.empty_like(doc)
    earliest[order] = np.repeat(doc[order][first], np.diff(np.append(first, len(order))))
    repeated = doc > earliest
    start = at - begin[part] + offset

    joins = np.append(False, repeated[1:] & repeated[:-1] & (part[1:] == part[:-1]))
    head = np.flatnonzero(~joins)
    windows = np.add.reduceat(windows, head)
    columns = [key.view(np.int64)[head], piece.view(np.int64)[head], doc[head], text_key[head].astype(np.int32),
               start[head].astype(np.int32), windows.astype(np.int32), repeated[head]]
    names = [c.split()[0] for c in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def _pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        for doc_id, text_key, text in zip(batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(), batch["bytes"]):
            text = text.as_py()
            for offset in range(0, len(text) - WIDTH + 1, STEP_BYTES):
                part = text[offset: offset + STEP_BYTES + WIDTH - 1]
                held.append((doc_id, text_key, offset, part))
                size += len(part)
                if size >= STEP_BYTES:
                    yield _window_pieces(held)
                    held, size = [], 0
    if held:
        yield _window_pieces(held)


def _judge_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pieces sorted by key, piece and id: those with an earlier whole copy, and those that may share windows with others.

    The first and the last key of a step may go on outside it, so their pieces all count as the latter.
    """
    before = None
    for table in _tables(batches, STEP_ROWS):
        key, piece, doc, repeated = (table[name].to_numpy() for name in ("key", "piece", "doc_id", "repeated"))
        new_key = np.append(True, key[1:] != key[:-1])
        start = np.flatnonzero(new_key | np.append(True, piece[1:] != piece[:-1]))
        first = doc[start]
        if before and before[:2] == (key[0], piece[0]):
            first[0] = before[2]
        earliest = np.repeat(first, np.diff(np.append(start, len(key))))
        start = np.flatnonzero(new_key)
        several = np.minimum.reduceat(earliest, start) < np.maximum.reduceat(earliest, start)
        several[[0, -1]] = True
        repeated = repeated | (doc > earliest)
        before = key[-1], piece[-1], earliest[-1]
        table = table.set_column(table.column_names.index("repeated"), "repeated", pa.array(repeated))
        yield from table.filter(pa.array(repeated | np.repeat(several, np.diff(np.append(start, len(key)))))).to_batches()


def _tables(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches joined into tables of at least ``rows`` rows, but for the last."""
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.num_rows
        if size >= rows:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _shared_parts(rows: list[tuple]) -> list[tuple]:
    """``(key, doc_id, text_key, start, bytes)`` rows cut down to the part that another document may share.

    The part runs from the first to the last window whose hash another
    document's row has too.  Rows that share no more than their key go.
    """
    size = np.array([len(r[4]) for r in rows])
    begin = np.cumsum(size) - size
    total, inverse = _running_hash(np.frombuffer(b"".join(r[4] for r in rows), dtype=np.uint8))
    value = (total[WIDTH:] - total[:-WIDTH]) * inverse[:-WIDTH]
    row = np.repeat(np.arange(len(rows)), size)[:len(value)]
    at = np.flatnonzero(np.arange(len(value)) + WIDTH <= (begin + size)[row])
    at = at[np.argsort(value[at])]
    first = np.flatnonzero(np.append(True, np.diff(value[at]) != 0))
    doc = np.array([r[1] for r in rows], dtype=np.int64)[row[at]]
    shared = np.minimum.reduceat(doc, first) < np.maximum.reduceat(doc, first)
    at = np.sort(at[np.repeat(shared, np.diff(np.append(first, len(at))))])
    if not len(at):
        return []
    kept, low = np.unique(row[at], return_index=True)
    high = np.append(low[1:], len(at)) - 1
    return [(*rows[k][:3], rows[k][3] + int(a), rows[k][4][a: b + WIDTH])
            for k, a, b in zip(kept, at[low] - begin[kept], at[high] - begin[kept])]


def _earliest_documents(texts: dict[bytes, int]) -> np.ndarray:
    """For each byte of the joined texts, the smallest document of the window that starts there.

    ``texts`` maps each text to its smallest document.  Equal windows are
    neighbours in the suffix array of the joined texts.
    """
    data = b"".join(texts)
    size = np.array([len(t) for t in texts])
    text = np.repeat(np.arange(len(size)), size)
    order = np.array(suffix_array(list(data)))
    order = order[order + WIDTH <= np.cumsum(size)[text[order]]]
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, dtype=np.uint8), WIDTH)
    differs = [(windows[order[k + 1: k + 4097]] != windows[order[k: k + 4096][:len(order) - k - 1]]).any(axis=1)
               for k in range(0, len(order), 4096)]
    first = np.flatnonzero(np.append(True, np.concatenate(differs)))
    doc = np.fromiter(texts.values(), dtype=np.int64)[text[order]]
    earliest = np.zeros(len(data), dtype=np.int64)
    earliest[order] = np.repeat(np.minimum.reduceat(doc, first), np.diff(np.append(first, len(order))))
    return earliest


def _repeats_in_block(rows: list[tuple]) -> list[tuple]:
    """Repeated stretches among ``(key, doc_id, text_key, start, bytes)`` rows."""
    rows = _shared_parts(rows)
    if not rows:
        return []
    texts: dict[bytes, int] = {}
    for _, doc_id, _, _, text in rows:
        texts[text] = min(doc_id, texts.get(text, doc_id))
    earliest = _earliest_documents(texts)
    begin = dict(zip(texts, np.cumsum([0, *map(len, texts)])))
    out = []
    for _, doc_id, text_key, start, text in rows:
        if texts[text] < doc_id:
            out.append((doc_id, text_key, start, len(text) - WIDTH + 1))
            continue
        at = begin[text]
        hit = np.flatnonzero(earliest[at: at + len(text) - WIDTH + 1] < doc_id)
        out += [(doc_id, text_key, start + int(run[0]), len(run))
                for run in np.split(hit, np.flatnonzero(np.diff(hit) != 1) + 1) if len(run)]
    return out


def _repeats_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of pieces sorted by key; a block ends only between two keys."""
    def found(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*_repeats_in_block(rows))) or [()] * 4
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          names=["doc_id", "text_key", "start", "windows"])

    held, size = [], 0
    rows = (r for batch in batches for r in zip(*(column.to_pylist() for column in batch.columns)))
    for _, same in groupby(rows, key=lambda r: r[0]):
        same = list(same)
        held += same
        size += sum(len(r[4]) for r in same)
        if size >= BLOCK_BYTES:
            yield found(held)
            held, size = [], 0
    if held:
        yield found(held)


def _crowd_repeats(pieces: DataFrame) -> DataFrame:
    """Repeated windows of pieces whose key is too frequent for one block, by their text."""
    windows = (pieces.select("doc_id", "text_key", "start", "bytes", F.explode(F.expr(f"sequence(0, length(bytes) - {WIDTH})")).alias("at"))
               .select("doc_id", "text_key", (F.col("start") + F.col("at")).alias("start"),
                       F.expr(f"substring(bytes, at + 1, {WIDTH})").alias("window")))
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return (windows.join(earliest, "window").where("doc_id > first")
            .select("doc_id", "text_key", "start", F.lit(1).alias("windows")))


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``start`` and ``windows`` of repeated stretches; they may overlap.

    ``texts`` has ``doc_id`` (long), ``text_key`` (tells rows with equal ids apart) and ``bytes``.
    """
    known = texts.where(f"doc_id IS NOT NULL AND length(bytes) >= {WIDTH}")
    pieces = known.mapInArrow(_pieces_of, PIECES)
    # Stretches that are settled already take part under keys of their own, and so spread evenly.
    pieces = pieces.withColumn("key", F.when(F.col("repeated"), F.xxhash64("doc_id", "start")).otherwise(F.col("key")))
    judged = (pieces.repartition("key").sortWithinPartitions("key", "piece", "doc_id").mapInArrow(_judge_pieces, PIECES)
              .drop("piece"))
    judged = saved(judged, "repeated-pieces")

    edges = (judged.where("NOT repeated").groupBy("doc_id", "text_key")
             .agg(F.collect_list(F.struct("key", "start", "windows")).alias("edges")))
    cut = F.expr(f"transform(edges, e -> struct(e.key, e.start, substring(bytes, e.start + 1, e.windows + {WIDTH - 1}) AS bytes))")
    edges = saved(known.dropDuplicates(["doc_id", "text_key"]).join(edges, ["doc_id", "text_key"])
                  .select("doc_id", "text_key", F.inline(cut)).select("key", "doc_id", "text_key", "start", "bytes"), "passage-edges")
    crowds = edges.groupBy("key").count().where(F.col("count") > CROWD).select("key")
    blocks = edges.join(crowds, "key", "left_anti").repartition("key").sortWithinPartitions("key")
    return (judged.where("repeated").select("doc_id", "text_key", "start", "windows")
            .unionByName(blocks.mapInArrow(_repeats_of, "doc_id long, text_key int, start int, windows int"))
            .unionByName(_crowd_repeats(edges.join(crowds, "key", "left_semi"))))


def _cut_out(text: pd.Series, stretches: pd.Series) -> pd.DataFrame:
    rows = []
    for data, found in zip(text, stretches):
        data, kept, end, spans = bytes(data), [], 0, 0
        for start, windows in sorted((s["start"], s["windows"]) for s in found) if found is not None else ():
            if start > end or not spans:
                kept.append(data[end:start])
                spans += 1
            end = max(end, start + windows + WIDTH - 1)
        rest = b"".join([*kept, data[end:]])
        rows.append((len(data), len(data) - len(rest), spans, hashlib.sha256(rest).hexdigest(), rest))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """Every document's bytes without passages of earlier documents.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    stretches), ``kept_sha256`` and ``kept`` (the remaining bytes).
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("text_key"), data.alias("bytes"))
    stretches = (repeated_stretches(texts).groupBy("doc_id", "text_key")
                 .agg(F.collect_list(F.struct("start", "windows")).alias("stretches")))
    cut_out = F.pandas_udf(_cut_out, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return (texts.join(stretches, ["doc_id", "text_key"], "left")
            .select("doc_id", cut_out("bytes", "stretches").alias("found")).select("doc_id", "found.*"))
