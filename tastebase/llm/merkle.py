"""Merkle manifest of a dataset, with a new version of the tree for every altered row.

Every row is a leaf.  The leaves of a group (a language, say) form a binary
hash tree in key order, and the tops of the groups form another one, so that
one digest stands for the whole dataset.  A node left alone on its level is
hashed on its own; a single leaf is its tree's top.

Trees are cut into aligned blocks of ``BLOCK`` leaves.  A task builds the tree
of one block at a time and keeps it as a persistent one: nodes never change,
and an altered leaf copies only its ancestors and shares every other node.
The roots of the blocks are the leaves of the next, ``BLOCK`` times smaller
level, which is cut into blocks again.  A version that reaches the root of its
block goes on from there along the siblings of that block on the levels above.

A row may have a null group (which comes first) and a null key (first in its
group).  Repeated rows are leaves of their own.  An empty table has no result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tastebase.llm.base import saved
from tastebase.operators.ids import ordered_index

LEVELS = 8
BLOCK = 2**LEVELS

_NODES = ("tree string, position long, key {key}, digest string, path array<string>, top string, root string, "
          "version string")


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of some values, each with its length in bytes before it, and a dash for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _hash(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


class Versions:
    """The tree of one block and its versions.  A version is the number of its root; nodes are shared."""

    def __init__(self, leaves: list[str], levels: int):
        self.digests, self.children, self.levels = list(leaves), [()] * len(leaves), levels
        row = range(len(leaves))
        for _ in range(levels):
            row = [self._node(tuple(row[i:i + 2])) for i in range(0, len(row), 2)]
        self.root = row[0]

    def _node(self, children: tuple[int, ...]) -> int:
        self.digests.append(_hash("".join([self.digests[c] for c in children])))
        self.children.append(children)
        return len(self.digests) - 1

    def _way(self, position: int) -> Iterator[tuple[int, tuple[int, ...]]]:
        """From the root down to a leaf: the side taken, and the two children (or one) to choose from."""
        node = self.root
        for level in reversed(range(self.levels)):
            side = position >> level & 1
            yield side, self.children[node]
            node = self.children[node][side]

    def path(self, position: int) -> list[str]:
        """Siblings of a leaf and of its ancestors, upwards: ``<`` or ``>`` for their side, then the digest if there is one."""
        return [("<" if side else ">") + "".join([self.digests[c] for i, c in enumerate(children) if i != side])
                for side, children in self._way(position)][::-1]

    def replace(self, position: int, digest: str) -> int:
        """The version with another leaf at ``position``: copies of its ancestors, beside the nodes that were there."""
        way = [*self._way(position)]
        self.digests.append(digest)
        self.children.append(())
        node = len(self.digests) - 1
        for side, children in reversed(way):
            node = self._node((*children[:side], node, *children[side + 1:]))
        return node


def fold(digest: str, path: Iterable[str]) -> str:
    """The top of a tree from one of its nodes and the siblings on the way up."""
    for sibling in path:
        digest = _hash(sibling[1:] + digest if sibling[0] == "<" else digest + sibling[1:])
    return digest


def _levels(n: int) -> int:
    """Levels inside the blocks of a tree with ``n`` leaves: all of a small tree."""
    return min(LEVELS, (int(n) - 1).bit_length())


def _root(row: list[str], levels: int) -> str:
    """Top of the tree of one block."""
    for _ in range(levels):
        row = [_hash("".join(row[i:i + 2])) for i in range(0, len(row), 2)]
    return row[0]


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per aligned block of the nodes (tree, position from 0, n, digest, key, changed), with its root."""

    @F.pandas_udf(StringType())
    def root_of(leaves: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([_root(row, _levels(size)) for row, size in zip(leaves, n)], dtype=object)

    rows = F.sort_array(F.collect_list(F.struct("position", "digest", "key", "changed")))
    blocks = (nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"), "n").agg(rows.alias("rows"))
              .select("tree", "block", "n", *(F.col(f"rows.{c}").alias(c) for c in ("digest", "key", "changed"))))
    return saved(blocks.withColumn("root_of_block", root_of("digest", "n")), "merkle-blocks")


def _joined_above(blocks: DataFrame) -> DataFrame:
    """The blocks with the siblings ``above`` their roots and the ``top`` of their tree, level by level."""
    if (blocks.agg(F.max("n")).first()[0] or 0) <= BLOCK:
        return blocks.withColumns({"above": F.array().cast("array<string>"), "top": F.col("root_of_block")})
    roots = blocks.select("tree", F.col("block").alias("position"), F.ceil(F.col("n") / BLOCK).alias("n"),
                          F.col("root_of_block").alias("digest"), F.lit(None).cast("string").alias("key"),
                          F.lit(None).cast("string").alias("changed"))
    above = _nodes_of(_joined_above(_blocks(roots)).withColumn("root", F.col("top")))
    return blocks.join(above.select("tree", F.col("position").alias("block"), F.col("path").alias("above"), "top"),
                       ["tree", "block"])


def _nodes_of(blocks: DataFrame) -> DataFrame:
    """Every node of the blocks with its path to the top, and the top of the version that its change makes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                tree, above = Versions(b.digest, _levels(b.n)), list(b.above)
                unchanged = fold(tree.digests[tree.root], above)
                versions = [unchanged if new is None else fold(tree.digests[tree.replace(i, new)], above)
                            for i, new in enumerate(b.changed)]
                yield pd.DataFrame({
                    "tree": b.tree, "position": range(b.block * BLOCK, b.block * BLOCK + len(b.digest)),
                    "key": pd.Series(b.key, dtype=object), "digest": b.digest,
                    "path": [tree.path(i) + above for i in range(len(b.digest))],
                    "top": b.top, "root": b.root, "version": versions})

    key = blocks.schema["key"].dataType.elementType.simpleString()
    return blocks.mapInPandas(run, _NODES.format(key=key))


def manifest(leaves: DataFrame) -> DataFrame:
    """The manifest of the leaves (group, key, digest, changed), one row per leaf.

    ``changed`` is the digest of the altered row, or null.  Returns group, key,
    digest, ``top`` (of the group's tree), ``root`` (of the dataset), ``path``
    (siblings from the leaf to the root, see ``Versions.path``) and ``version``
    (the dataset's root if only this row were altered; the root itself for others).
    """
    # Groups as texts that are never null and keep their order.
    named = leaves.select(F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit("")).alias("tree"),
                          "key", "digest", "changed", F.struct("key", "digest", "changed").alias("order"))
    of_groups = _joined_above(_blocks(_numbered(saved(named, "merkle-leaves"))))
    tops = of_groups.where("block = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("top").alias("digest"),
        F.lit(None).cast("string").alias("changed"), F.col("tree").alias("order"))
    of_dataset = _nodes_of(_joined_above(_blocks(_numbered(tops))).withColumn("root", F.col("top")))
    roots = saved(of_dataset.select(F.col("key").alias("tree"), F.col("path").alias("further"), "root"), "merkle-groups")
    whole = of_groups.join(roots, "tree").withColumn("above", F.concat("above", "further"))
    group = F.when(F.col("tree") != "", F.substring("tree", 2, 2**31 - 1)).alias("group")
    return _nodes_of(whole).select(group, "key", "digest", "top", "root", "path", "version")


def _numbered(nodes: DataFrame) -> DataFrame:
    """Position from 0 by ``order`` within the tree, and the number ``n`` of nodes of the tree."""
    ranked = ordered_index(nodes, "order", ("tree",), "rank", size_name="n")
    return ranked.select("tree", (F.col("rank") - 1).alias("position"), "n", "digest", "key", "changed")


def proof_text(path: Column) -> Column:
    """The digests of a path, one after another."""
    return F.array_join(F.transform(path, lambda sibling: F.substring(sibling, 2, 64)), "")
