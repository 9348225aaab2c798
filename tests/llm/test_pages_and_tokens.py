"""WARC archives and tokens: round trips, and results of plain Python and of the tokenizer's own library."""

import base64
import gzip
import hashlib
import os
import random

import pytest

from tastebase.llm import queries, tokens, warc

# Invented pages: repeated, empty and missing bodies, repeated and missing ids.
PAGES = [(5, "http://a.test/5", "<p>same</p>", 1), (3, "http://a.test/3", "<p>same</p>", 1), (9, None, "<p>same</p>", 1),
         (1, "http://a.test/\n1", "é🙂" * 500, 1), (7, "u", None, 1), (8, "u", "", 1), (4000, "u", "x\r\n\r\nWARC/1.1\r\n", 1),
         (None, "u", "only here", 1), (None, "u", "<p>same</p>", 1), (11, "u", "twice", 1), (11, "u", "twice", 1)]


def expected(pages):
    first = {}
    for page_id, _, html, *_ in pages:
        if page_id is not None:
            first[html or ""] = min(first.get(html or "", page_id), page_id)
    for page_id, _, html, *_ in pages:
        body, original = (html or "").encode(), first.get(html or "")
        revisit = original is not None and original != page_id
        yield (page_id, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
               "revisit" if revisit else "response", original if revisit else None)


def test_archives_round_trip(spark, scratch, small):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, digest int")
    manifests = []
    for name, rows in (("a", pages), ("b", pages.repartition(5))):
        manifest = warc.write_archives(rows, f"{scratch}/{name}", pages_per_shard=6, file_bytes=1500)
        manifests.append(sorted(map(tuple, manifest.collect())))
        records = warc.read_archives(spark, f"{scratch}/{name}", with_payload=True).collect()
        assert sorted(map(repr, (tuple(r)[:5] for r in records))) == sorted(map(repr, expected(PAGES)))
        assert {r["page_id"]: bytes(r["payload"]).decode() for r in records}[1] == "é🙂" * 500
    assert manifests[0] == manifests[1] and max(m[3] for m in manifests[0] if m[2] > 1) <= 1500
    names = sorted(os.listdir(f"{scratch}/a/archives"))
    assert names == sorted(m[0] for m in manifests[0])
    with gzip.open(f"{scratch}/a/archives/{names[0]}") as file:
        assert file.readline() == b"WARC/1.1\r\n"
    warc.write_archives(pages.limit(0), f"{scratch}/empty")
    assert warc.read_archives(spark, f"{scratch}/empty").count() == 0
    stored = [tuple(r) for r in spark.read.parquet(f"{small}/pages.parquet").select("page_id", "url", "html").collect()]
    assert sorted(map(tuple, queries.archive_pages(spark, small).collect())) == sorted(expected(stored))


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_those_of_the_library(spark, small, model_file):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    vocabulary = tokens.load_vocabulary(model_file)
    pick = random.Random(3)
    parts = [" ", " " * 21, "a", "aaa", "-" * 13, "the", "\n", "\t", "é", "🙂", "0", "\0", "<s>", "internationally", "日本"]
    texts = [None, "", " ", "x" * 30_000, *("".join(pick.choices(parts, k=pick.randint(1, 12))) for _ in range(400))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    encoded = docs.select("text", tokens.encode_with(vocabulary)("text").alias("found"))
    for r in encoded.select("text", "found", tokens.decode_with(vocabulary)("found").alias("back")).collect():
        assert r["found"] == library.encode(r["text"] or "")
        assert r["back"] == (r["text"] or "")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for r in queries.tokenize_documents(spark, small, model_file).collect():
        assert r["ids"] == library.encode(texts[r["doc_id"]]) and r["n_ids"] == len(r["ids"]) and r["round_trip"]
