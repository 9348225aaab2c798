"""Byte-level tokens: equal ids to those of an independent encoder, and exact round trips."""

import hashlib
import os
import random

import pytest
import tiktoken

from tastebase.llm import byte_pairs, queries


@pytest.fixture(scope="module")
def words():
    return byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(words):
    return tiktoken.Encoding("expected", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={word: i for i, word in enumerate(words)})


def test_ids_equal_those_of_the_library(spark, small, words, library, monkeypatch):
    pick = random.Random(5)
    parts = [" ", "  ", "a", "aaa", "'s", "'", "ll", "the", "\n", "\r\n", "\t", "é", "🙂", "0", "12", "\0", "<|endoftext|>", "日本", "　",
             "internationally", "_", "--", "\xa0", "<unk>", "Ġ", "▁"]
    texts = [None, "", " ", "x" * 30_000, " " * 3000, "ab" * 20_000 + " c", "word " * 50_000,
             *("".join(pick.choices(parts, k=pick.randint(1, 14))) for _ in range(1500))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] * 2, "doc_id long, text string, ids int")
    encoded = docs.select("text", byte_pairs.encode_with(words)("text").alias("found"))
    for r in encoded.select("text", "found", byte_pairs.decode_with(words)("found").alias("back")).collect():
        assert r["found"] == library.encode_ordinary(r["text"] or "")
        assert bytes(r["back"]) == (r["text"] or "").encode()
    # Texts cut into very small parts give the same ids.
    monkeypatch.setattr(byte_pairs, "_PART_CHARS", 5)
    encoder = byte_pairs.Encoder(words, byte_pairs.sentencepiece_model(words))
    assert [ids.tolist() for ids in encoder.encode(texts)] == [library.encode_ordinary(t or "") for t in texts]
    assert docs.limit(0).select(byte_pairs.encode_with(words)("text")).count() == 0


def test_digests_of_every_document(spark, small, library):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    found = queries.encode_bytes(spark, small).collect()
    assert {r["doc_id"] for r in found} == set(texts)
    for r in found:
        ids = library.encode_ordinary(texts[r["doc_id"]])
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


def test_rank_files_must_be_complete(scratch):
    with open(f"{scratch}/ranks", "w") as file:
        file.write("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError):
        byte_pairs.load_ranks(f"{scratch}/ranks")
