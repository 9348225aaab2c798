"""Prefix tree of conversations: which openings they share, and what storing each once would save.

A conversation is a path of turns, so all conversations form a tree.  They are
sorted by path and cut into shards, and the tree of a shard is written as
balanced parentheses: one opens where a node begins and closes after its last
descendant.  The excess (how many are open) falls below that of a node exactly
at its closing parenthesis, which minima over blocks of doubling size find in
logarithmic steps.  What lies between the two is the node's subtree: the pairs
``()`` in it are its leaves, and differences of running sums give its
conversations and savings.

Nodes on the first and last path of a shard (its spines) may continue in the
shards beside it.  They are named by a digest of their path and added up.
What two shards both counted is the common part of the last path of one and
the first of the next, and is taken off again.

Turns are compared by the MD5 of role and text.  A path takes 20 bytes a turn
and is held as one value; a task holds about ``SHARD_TURNS`` turns and the
longest path at once.  The ids of equal conversations, however many, are
sorted by Spark and hashed in pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastebase.llm.base import saved

SHARD_TURNS = 400_000
PIECE_IDS = 100_000            # ids joined into one piece of text
TURN_BYTES = 20
_TURN = np.dtype([("high", ">u8"), ("low", ">u8"), ("bytes", ">u4")])
_NO_IDS = sha256().hexdigest()

# What a shard tells of its tree.  ``path`` names a node of a spine; nodes below a spine name their parent by
# ``parent_path``, others by ``parent_conv_id``.  Rows with ``first_path`` describe the shard, rows with ``ids`` who ends at a node.
_PARTS = ("shard long, path binary, parent_path binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, first_path binary, last_path binary, "
          "piece long, ids string")
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def paths_of(conversations: DataFrame) -> DataFrame:
    """One row (conv_id, path) per conversation from its turns (conv_id, turn, role, text).

    Turns are ordered by ``turn``, missing ones first, and equal ones by
    content.  A null role or text is empty.  Rows without a conversation are
    left out.  ``TURN_BYTES`` bytes of a path stand for one turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)),
                   F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    turns = F.sort_array(F.collect_list(F.struct("turn", key.alias("key"))))
    return (conversations.where("conv_id is not null").groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", F.unhex(F.array_join("turns.key", "")).alias("path")))


def close_of(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Closing parenthesis of each opening one: the next place where the excess is lower than there."""
    size = 1 << max(len(excess) - 1, 1).bit_length()
    minima = [np.concatenate((excess, np.full(size - len(excess), size)))]
    while len(minima[-1]) > 1:
        minima.append(np.minimum(minima[-1][::2], minima[-1][1::2]))
    # Upwards until the block to the right has a lower excess, then down to the first place in it.
    wanted, block = excess[opens], opens.copy()
    level, open_yet = np.zeros(len(opens), dtype=np.int64), np.arange(len(opens))
    for k in range(len(minima) - 1):
        at = block[open_yet]
        found = (at % 2 == 0) & (minima[k][at | 1] < wanted[open_yet])
        block[open_yet] = np.where(found, at + 1, at >> 1)
        level[open_yet[found]] = k
        open_yet = open_yet[~found]
    for k in range(len(minima) - 1, 0, -1):
        here = np.flatnonzero(level == k)
        left = block[here] * 2
        block[here] = left + (minima[k - 1][left] >= wanted[here])
        level[here] = k - 1
    return block


def _names(path: bytes) -> list[bytes]:
    """Digest of the path to each node on the way: of none of its turns, of the first one, and so on."""
    digest = md5()
    names = [digest.digest()]
    for i in range(0, len(path), TURN_BYTES):
        digest.update(path[i:i + TURN_BYTES])
        names.append(digest.digest())
    return names


def _shared_with_last(turns: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Turns that each path shares with the path before it, and the place of every turn within its path."""
    place = np.arange(len(turns)) - np.repeat(start, length)
    before = np.concatenate(([0], length[:-1]))
    other = np.repeat(np.concatenate(([0], start[:-1])), length) + place
    differs = place >= np.repeat(before, length)
    same = np.flatnonzero(~differs)
    differs[same] = (turns["high"][same] != turns["high"][other[same]]) | (turns["low"][same] != turns["low"][other[same]])
    first = np.append(np.flatnonzero(differs), len(turns))
    return np.minimum(first[np.searchsorted(first, start)] - start, length), place


def _shard_tree(shard: int, conv_ids: np.ndarray, data: bytes, length: np.ndarray) -> Iterator[pd.DataFrame]:
    """Nodes of the tree of sorted paths: ``length`` turns each, one after another in ``data``."""
    turns, start = np.frombuffer(data, dtype=_TURN), np.cumsum(length) - length
    shared, place = _shared_with_last(turns, start, length)

    # The root and the first path open; then each path closes what it does not share with the last one and opens the rest.
    runs = np.empty(2 * len(length), dtype=np.int64)
    runs[::2], runs[1:-1:2] = length - shared, length[:-1] - shared[1:]
    runs[0], runs[-1] = runs[0] + 1, length[-1] + 1
    steps = np.repeat(np.tile([1, -1], len(length)), runs)
    opens = np.flatnonzero(steps > 0)
    close = close_of(np.cumsum(steps), opens)

    new = np.flatnonzero(place >= np.repeat(shared, length))
    depth = np.concatenate(([0], place[new] + 1))
    size = np.concatenate(([0], turns["bytes"][new].astype(np.int64)))
    node = np.arange(len(opens))
    ends = np.cumsum(runs)[::2] - 1                        # the parenthesis at which each conversation ends
    low, high = np.searchsorted(ends, opens), np.searchsorted(ends, close)
    smallest = np.minimum.reduceat(np.append(conv_ids, conv_ids[-1]), np.column_stack((low, high)).ravel())[::2]
    saving = np.concatenate(([0], np.cumsum((high - low - 1) * size)))
    leaves = np.concatenate(([0], np.cumsum((steps[:-1] > 0) & (steps[1:] < 0)), [0]))
    by_depth = np.sort(depth * len(node) + node)
    parent = by_depth[np.searchsorted(by_depth, (depth - 1) * len(node) + node) - 1] % len(node)

    paths = [data[:length[0] * TURN_BYTES], data[len(data) - length[-1] * TURN_BYTES:]]
    names = np.full(len(node), None, dtype=object)
    for spine, path in zip((node[:length[0] + 1], np.flatnonzero(close >= len(steps) - length[-1] - 1)), paths):
        names[spine] = pd.Series(_names(path), dtype=object)
    on_spine = pd.notna(names)

    rows = pd.DataFrame({
        "path": names, "parent_path": np.where(node > 0, names[parent], None), "conv_id": smallest, "depth": depth,
        "parent_conv_id": pd.array(smallest[parent], dtype="Int64"), "n_convs": high - low,
        "n_children": np.bincount(parent[1:], minlength=len(node)), "n_leaves": leaves[close] - leaves[opens],
        "saved_tokens": saving[node + (close - opens + 1) // 2] - saving[node]})
    rows.loc[on_spine[parent], "parent_conv_id"] = pd.NA

    digests, pieces = np.where(on_spine, None, _NO_IDS), []
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(ends)) + 1, [len(ends)]))
    for at, a, b in zip(np.searchsorted(opens, ends[cuts[:-1]]).tolist(), cuts[:-1].tolist(), cuts[1:].tolist()):
        if on_spine[at]:
            pieces += [(names[at], i, ",".join(map(str, conv_ids[i:min(i + PIECE_IDS, b)].tolist())))
                       for i in range(a, b, PIECE_IDS)]
        else:
            digests[at] = sha256(",".join(map(str, conv_ids[a:b].tolist())).encode()).hexdigest()
    rows["ends_sha256"] = digests
    yield rows.assign(shard=shard)
    yield pd.DataFrame(pieces, columns=["path", "piece", "ids"]).assign(shard=shard)
    yield pd.DataFrame({"shard": [shard], "first_path": [paths[0]], "last_path": [paths[1]]})


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the sorted paths of a task into shards and describes their trees."""
    schema = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}[kind])
                        for name, kind in (column.split() for column in _PARTS.split(", "))])
    held, turns, shard = [], 0, TaskContext.get().partitionId() << 32

    def described() -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        data = table["path"].to_pylist()
        length = np.array([len(path) // TURN_BYTES for path in data], dtype=np.int64)
        for rows in _shard_tree(shard, table["conv_id"].to_numpy(), b"".join(data), length):
            columns = [pa.array(rows[f.name], f.type, from_pandas=True) if f.name in rows else pa.nulls(len(rows), f.type)
                       for f in schema]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            turns += batch.num_rows + batch.column("path").nbytes // TURN_BYTES
        if turns >= SHARD_TURNS:
            yield from described()
            held, turns, shard = [], 0, shard + 1
    if held:
        yield from described()


def _counted_twice(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What to add to spine nodes for the common part of the last path of a shard and the first of the next."""
    for batch in batches:
        for last, first in zip(batch["last_path"], batch["first_path"]):
            a, b = (np.frombuffer(path, dtype=_TURN) for path in (last, first))
            n = min(len(a), len(b))
            shared = int(np.append(np.flatnonzero(a[:n] != b[:n]), n)[0])
            size = np.concatenate(([0], a["bytes"][:shared].astype(np.int64)))
            yield pd.DataFrame({
                "path": _names(first[:shared * TURN_BYTES]), "n_convs": 0, "n_children": [-1] * shared + [0],
                "n_leaves": -int(shared == len(a)), "saved_tokens": np.cumsum(size[::-1])[::-1]})


def _hash_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the ids of each node, from its pieces in order."""
    current, digest = None, None
    for batch in batches:
        done = []
        for path, ids in zip(batch["path"], batch["ids"]):
            if path == current:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((current, digest.hexdigest()))
            current, digest = path, sha256(ids.encode())
        yield pd.DataFrame(done, columns=["path", "ends_sha256"])
    if digest:
        yield pd.DataFrame({"path": [current], "ends_sha256": [digest.hexdigest()]})


def prefix_tree(paths: DataFrame) -> DataFrame:
    """The nodes of the tree of conversations (conv_id, path), which may have an empty path; no conversations, no nodes.

    A node is an opening that its ``n_convs`` members share.  It is named by
    the smallest ``conv_id`` of them and its ``depth`` in turns, and has the
    ``parent_conv_id`` of the opening one turn shorter (null at the root),
    ``n_children``, ``n_leaves`` (childless nodes of its subtree),
    ``saved_tokens`` (bytes saved in its subtree if each node's last text were
    stored once) and ``ends_sha256`` (of the members that end there).
    """
    ordered = saved(paths.select("conv_id", "path"), "conversation-paths").sort("path", "conv_id")
    parts = saved(ordered.mapInArrow(_shards, _PARTS), "conversation-shards")

    shards = parts.where("first_path is not null").select("shard", "first_path", "last_path")
    pairs = shards.select("first_path", F.lag("last_path").over(Window.orderBy("shard")).alias("last_path"))
    twice = pairs.where("last_path is not null").mapInPandas(
        _counted_twice, "path binary, n_convs long, n_children long, n_leaves long, saved_tokens long")
    pieces = parts.where("ids is not null").select("path", "shard", "piece", "ids")
    ends = (pieces.repartition("path").sortWithinPartitions("path", "shard", "piece").select("path", "ids")
            .mapInPandas(_hash_pieces, "path binary, ends_sha256 string"))

    nodes = parts.where("n_convs is not null")
    spines = (nodes.where("path is not null").unionByName(twice, allowMissingColumns=True).groupBy("path")
              .agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_path").alias("parent_path"),
                   *(F.sum(c).alias(c) for c in _SUMS))
              .join(ends, "path", "left").fillna(_NO_IDS, "ends_sha256"))
    spines = saved(spines, "conversation-spines")
    parents = spines.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    inner = nodes.where("path is null")
    return (inner.where("parent_path is null").select(columns)
            .unionByName(inner.where("parent_path is not null").drop("parent_conv_id").join(parents, "parent_path").select(columns))
            .unionByName(spines.join(parents, "parent_path", "left").select(columns)))
