"""Row-wise text operations against plain Python, on odd texts and on the small tables."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.plain_llm import benchmark_hits, fixed_spans, phrase_places, quality_counts
from tastebase.llm import decontamination, language, licenses, personal_data, quality, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, words int, at int"
LINE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
# Invented texts with contact data, keys and notices, made up for these tests.
TEXTS = [
    None, "", " \n\t ", "###", "word", "Ünï ÉTÉ été   x", LINE, LINE.upper() + "\n" + LINE + "\n" + LINE, "a b " * 40,
    "mail a.b@c.de_f@g.hi, x@y.z.w. and @ a@b", "1.2.3.4 999.1.1.1 01.002.3.255 1.2.3.4.5.6.7.8 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 +49 (30) 123-4567 +1 2 +12345678901234567", "é 🙂 +1 (415) 555-2671 🙂 j@k.lm",
    "CC-BY 4.0; All rights\nreserved. GNU General Public License, cc by", "permission is hereby granted, free of chargee to any person",
    'token = "0123456789abcdef0123456789abcdef"', "x" * 30_000 + "@" + "1" * 20_000, "thirteen " + LINE + " " + LINE,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, "s", 0, "x", 1, 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6], (None, LINE, None, None, None, None, None, None)], SCHEMA)


def of(row):
    return TEXTS[row["doc_id"]] if row["doc_id"] is not None else LINE


def check_quality(rows, texts):
    for r in rows:
        want = quality_counts(texts(r))
        assert tuple(r)[1:7] == want, r
        assert not (r["base_failed"] and r["kept"])


def test_quality_counts(spark, docs, small):
    found = quality.judge(docs).collect()
    assert len(found) == docs.count()
    check_quality(found, of)
    assert quality.judge(docs.limit(0)).count() == 0
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    check_quality(queries.judge_quality(spark, small).collect(), lambda r: texts[r["doc_id"]])


def test_thresholds_follow_the_group(spark):
    plain = [(i, " ".join(f"w{i + j * j}" for j in range(50)), "en", "prose") for i in range(300)]
    marked = [(1000 + i, " ".join(f"w{i + j * j} #" for j in range(50)), "en", "code") for i in range(300)]
    odd = [(5000, marked[0][1], "en", "prose")]
    docs = spark.createDataFrame(plain + marked + odd, "doc_id long, text string, lang string, source string")
    gone = [r["doc_id"] for r in quality.judge(docs).where("not kept").collect()]
    assert gone == [5000]


def test_personal_data_spans(spark, docs, small):
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", personal_data.span_text(personal_data.fixed_spans(text)).alias("spans")).collect()
    for r in rows:
        assert r["spans"] == ",".join(fixed_spans(of(r))), r
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for r in queries.find_personal_data(spark, small).collect():
        want = fixed_spans(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert set(want) <= set(r["spans"].split(",")) | {""}
        assert r["n_email"] == sum(x.startswith("email") for x in want)


def test_secrets_are_learnt_from_votes(spark):
    # Invented access tokens among harmless numbered names.
    texts = [f'set token = "{hashlib.md5(str(i).encode()).hexdigest()}" now' for i in range(30)]
    texts += [f"see chapter internationalisation{i}, then go on" for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.select("doc_id", "text", personal_data.candidates(F.col("text")).alias("candidates"))
    spans = personal_data.secrets(F.col("candidates"), personal_data.fit(found))
    out = found.select("doc_id", personal_data.redact(F.col("text"), spans).alias("text")).orderBy("doc_id").collect()
    assert [r["text"] for r in out[:30]] == ['set token = "[SECRET]" now'] * 30
    assert [r["text"] for r in out[30:]] == texts[30:]


def test_short_secrets_and_crowded_texts(spark):
    # Invented passwords and addresses; the second text has thousands of them, the third overlapping spans.
    texts = ["my password = hunter2024, the password is long", "token: ab12cd mail a.b@c.de, 🙂 " * 3000, "password: x.y@mail.test", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.select("doc_id", "text", personal_data.candidates(F.col("text")).alias("candidates"),
                        personal_data.fixed_spans(F.coalesce("text", F.lit(""))).alias("fixed"))
    spans = F.sort_array(F.concat("fixed", personal_data.secrets(F.col("candidates"), personal_data.fit(found))))
    out = [r[0] for r in found.orderBy("doc_id").select(personal_data.redact(F.col("text"), spans)).collect()]
    assert out == ["my password = [SECRET], the password is long", "token: [SECRET] mail [EMAIL], 🙂 " * 3000, "password: [EMAIL]", None, ""]
    assert found.limit(0).select(personal_data.redact(F.col("text"), spans)).count() == 0


def test_license_phrases_and_notices(spark, docs):
    for r in docs.select("doc_id", licenses.license_scan("text").alias("f")).select("doc_id", "f.*").collect():
        n, places = phrase_places(of(r))
        ends = (places[0][0], places[-1][0]) if places else (None, None)
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (n, len(places), *ends)
        assert r["base_labels"] == ",".join(sorted({p[1] for p in places}))
        if r["doc_id"] == 14:
            assert r["labels"] == "mit" and [(s["first_word"], s["last_word"], s["edits"]) for s in r["spans"]] == [(0, 9, 1)]


@pytest.mark.parametrize("label, exact, misspelt", [
    ("mit", "Released under the MIT License.", "Released under the MIT Lisence."),
    ("gpl", "under the GNU General Public License, version 3", "under the GNU General Public Licence"),
    ("gpl", "Licensed under the GPL.", "Lisensed under the GPL."),
    ("lgpl", "GNU Lesser General Public License", "GNU Leser General Public Licence"),
    ("lgpl", "released under the LGPL", "relased under the LGPL"),
    ("bsd", "BSD 3-Clause License", "the BSD Licence"),
    ("reserved", "All rights reserved.", "All rights reservd."),
    ("cc-by", "Licensed under CC BY-NC 4.0.", "Licenced under CC BY 4.0"),
])
def test_short_notices_with_and_without_errors(label, exact, misspelt):
    # The misspelt forms are made up for this test.
    finder = licenses.NoticeFinder()
    for text in (exact, misspelt):
        found = licenses.scan(f"Some words first. {text} And more", finder)
        assert label in found[5].split(","), text


def test_words_like_a_license_name_are_no_notice():
    finder = licenses.NoticeFinder()
    for text in ("grants it license to sell", "Er kam mit Linse und Kamera", "the openbsd licensee", "released under the mpx label"):
        assert licenses.scan(text, finder)[5] == "", text


def test_benchmark_hits(spark, docs, small):
    items = [(1, LINE), (2, "word"), (3, None), (4, ""), (10, LINE + " extra words here"), (None, "ÉTÉ")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    known = [x for x in items if x[0] is not None]
    for r in decontamination.contamination(docs, benchmark).where("doc_id <> 5").collect():
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"]) == benchmark_hits(of(r), known), r
    assert decontamination.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()}.isdisjoint({None, 4, 6, 7, 17})
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    items = [tuple(r) for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()]
    for r in queries.find_benchmark_text(spark, small).collect():
        want = benchmark_hits(texts[r["doc_id"]], items)
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"]) == want
        assert r["contaminated"] == (want[1] > 0 and 20 * want[1] >= want[0])


def test_language_of_odd_texts_and_held_out_accuracy(spark, docs, medium):
    samples = {"aa": ["banana bandana"], "cc": ["cocoa coconut"]}
    model = language.train(samples)
    rows = docs.select("doc_id", language.language_of(model)("text").alias("f")).select("doc_id", "f.*").collect()
    for r in rows:
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in of(r) or ""))
        assert 0 <= r["score"] <= 1
    assert language.labelled_segments(docs.limit(0)) == {}
    table = language._symbol_table(model.letters)
    assert list(language.predict(model, ["Banana!", "COCO co", "bandcoco"], table)["lang_pred"][:2]) == ["aa", "cc"]
    # "banana bandana" holds "bana", "cocoa" does not hold any two letters of "bana".
    counts = language.phrase_counts(model, [language._symbols("bana", table)])
    assert counts.tolist() == [[1, 4]]
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    found = queries.identify_languages(spark, medium).where("held_out").join(docs, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()
