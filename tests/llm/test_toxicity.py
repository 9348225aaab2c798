"""The toxicity network: gradients, odd texts and accuracy on held-out documents."""

import numpy as np

from tastebase.llm import queries, toxicity


def test_gradients_match_differences():
    sample = [(toxicity.words_of(t), y) for t, y in (("what a foul thing", 1), ("a fine day for a walk", 0))] * 3
    network, _ = toxicity.new_network(sample)
    network.p = {k: v.astype(float) for k, v in network.p.items()}
    windows = toxicity.Windows([words for words, _ in sample])
    x, y = network.inputs(windows.words), np.array([label for _, label in sample])

    def loss():
        found = network.forward(network.embed(x), windows.codes)[0]
        return -np.mean(np.log(np.where(y == 1, found, 1 - found)))

    for name, gradient in network.gradients(x, windows.codes, y).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        values, kept = network.p[name], network.p[name][at]
        values[at] = kept + 0.01
        above = loss()
        values[at] = kept - 0.01
        below = loss()
        values[at] = kept
        assert abs((above - below) / 0.02 - gradient[at]) < 1e-3, name


def test_odd_texts_and_overlapping_windows(spark):
    # Invented texts; "grobian" marks the toxic ones.
    fill = [" ".join(f"w{chr(97 + (i * j) % 26)}{chr(97 + j % 26)}" for j in range(40)) for i in range(60)]
    sample = [(t, 0) for t in fill] + [(t[:50] + " grobian " + t[50:], 1) for t in fill]
    network = toxicity.train(sample, 0.5)
    texts = [None, "", "123 !!", fill[0] * 30, fill[0] * 30 + " grobian", "GROBIAN", "x" * 50_000]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    found = [r[1] for r in sorted(docs.select("doc_id", toxicity.toxicity_of(network)("text")).collect())]
    assert found[:3] == [0, 0, 0] and found[3] < 0.3 < found[4] and all(0 <= s <= 1 for s in found)
    assert toxicity.labelled_sample(docs.limit(0), docs.selectExpr("doc_id", "1 as toxic").limit(0)) == ([], 0)
    assert toxicity.train([], 0.0).score(["some words"])[0] < 0.3


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = queries.score_toxicity(spark, tables).where("held_out").join(labels, "doc_id").collect()
    right = sum(r["predicted"] == r["toxic"] for r in rows)
    assert right >= 0.92 * len(rows)
    assert np.mean([r["score"] for r in rows if r["toxic"]]) > 5 * np.mean([r["score"] for r in rows if not r["toxic"]])
