"""The corpus pipeline on a small table: columns stay, clean documents stay, unwanted ones go."""

import corpus_pipeline
from tests.llm.plain_llm import benchmark_hits, fixed_spans


def test_stages_take_effect(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    benchmark = [tuple(r) for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()]
    kept = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.saved(stage(spark, docs, small), name)
        assert docs.columns == before.columns
        kept.append(docs.count())
        if name == "benchmark_text":
            for r in before.select("doc_id", "text").join(docs.select("doc_id"), "doc_id", "left_anti").collect():
                n, hit, *_ = benchmark_hits(r["text"], benchmark)
                assert hit and 20 * hit >= n
    assert kept[0] >= kept[1] > kept[2] > kept[3] == kept[4] > 0.5 * kept[0]
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert not any(fixed_spans(t) for t in texts.values())
    tokens = corpus_pipeline.encode_tokens(spark, docs, small).collect()
    assert {r["doc_id"]: r["text"] for r in tokens} == texts
    assert corpus_pipeline.run(spark, small).count() == kept[-1]


def test_texts_stay_when_no_language_is_labelled(spark):
    rows = [(1, "a clean text", None), (2, "été", None), (3, "12 + 3", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["lang"]) for r in kept) == [(1, "und"), (2, "und")]
