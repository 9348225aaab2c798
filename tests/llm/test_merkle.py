"""Merkle manifests against a plain construction of the same trees."""

import pytest
from pyspark.sql import functions as F

from tastebase.llm import merkle
from tests.llm.plain_merkle import h, proofs


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_proofs_equal_a_plain_construction(spark, levels, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 2**levels)
    # Invented rows: languages of 1 to 23 documents, one of them null and one empty, and nulls in every column but the id.
    sizes = {None: 6, "": 2, "de": 23, "en": 1, "ß": 16, "z": 17}
    docs = [(i, "web" if i % 3 else None, lang, i if i % 5 else None, "é🙂" * (i % 4) if i % 11 else None)
            for i, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    table = spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string")
    leaf = [merkle.leaf_digest(*map(F.col, ("doc_id", "source", "lang")), F.col("n_chars") + more, F.col("text")) for more in (0, 1)]
    leaves = table.repartition(3).select(F.col("lang").alias("group"), F.col("doc_id").alias("key"), leaf[0].alias("digest"),
                                         F.when(F.col("doc_id") % 4 == 0, leaf[1]).alias("changed"))
    found = merkle.manifest(leaves).select("key", "digest", "top", "root", F.sha2(merkle.proof_text(F.col("path")), 256),
                                           "version", F.expr("version = root"))
    assert sorted(map(tuple, found.collect())) == sorted(proofs(docs, {*range(0, len(docs), 4)}))


def test_repeated_and_missing_keys_and_empty_tables(spark):
    rows = [("a", 1, h("x"), None), ("a", 1, h("x"), h("y")), ("a", None, h("z"), None), (None, 1, h("x"), None)]
    leaves = spark.createDataFrame(rows, "group string, key long, digest string, changed string")
    found = merkle.manifest(leaves).collect()
    assert len(found) == 4 and len({r["root"] for r in found}) == 1
    assert sum(r["version"] != r["root"] for r in found) == 1
    assert all(merkle.fold(r["digest"], r["path"]) == r["root"] for r in found)
    assert merkle.manifest(leaves.limit(0)).count() == 0


def test_versions_share_untouched_nodes():
    tree = merkle.Versions([h(str(i)) for i in range(8)], 3)
    before = len(tree.digests)
    version = tree.replace(5, h("new"))
    assert len(tree.digests) == before + 4
    assert tree.children[version][0] == tree.children[tree.root][0]
    assert tree.digests[version] == merkle.Versions([h("new" if i == 5 else str(i)) for i in range(8)], 3).digests[-1]
