"""Near-duplicate classes against a brute-force comparison of all pairs."""

import random

import numpy as np
import pytest

from tastebase.llm import near_duplicates as nd
from tests.llm.plain_llm import words


def shingle_set(text):
    ws = words(text)
    return {tuple(ws[i:i + 5]) for i in range(max(1, len(ws) - 4))} if ws else set()


def brute_classes(docs):
    sets, parent = {i: shingle_set(t) for i, t in docs}, {i: i for i, _ in docs}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] & sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return {i: find(i) for i in sets}


@pytest.fixture(scope="module")
def docs():
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    out = []
    for group in range(12):
        base = pick.choices(vocabulary, k=pick.choice([30, 200, 400]))
        for copy in range(pick.choice([1, 2, 7])):
            text = list(base)
            for _ in range(copy % 4 * len(base) // 150):
                text[pick.randrange(len(text))] = pick.choice(vocabulary)
            out.append(" ".join(text))
    out += [None, "", "?!", "two words", "Two, words!", "a " * 3000, "a " * 2000, " ".join(vocabulary)]
    pick.shuffle(out)
    return list(enumerate(out))


def test_classes_equal_brute_force(spark, docs):
    table = spark.createDataFrame([(i, t, 0, 0) for i, t in docs], "doc_id long, text string, class_id int, a int")
    found = {r["doc_id"]: r["class_id"] for r in nd.near_duplicates(table).collect()}
    want = brute_classes(docs)
    assert found == want
    kept = nd.keep_one_of_each(table)
    assert kept.columns == table.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))
    assert nd.near_duplicates(table.limit(0)).count() == 0


def test_repeated_rows_and_missing_ids(spark):
    rows = [(4, "one two three four five six"), (4, "one two three four five six"), (None, "One two three four five six"),
            (None, "nobody else says this at all"), (9, "one two, three four five six")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((str(r["doc_id"]), str(r["class_id"])) for r in nd.near_duplicates(table).collect())
    assert found == [("4", "4"), ("4", "4"), ("9", "4"), ("None", "4"), ("None", "None")]
    assert sorted(str(r["doc_id"]) for r in nd.keep_one_of_each(table).collect()) == ["4", "4", "None"]


def test_chains_form_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r["doc_id"]: r["class_id"] for r in nd.components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_signatures_estimate_weighted_similarity():
    pick = np.random.default_rng(1)
    values = pick.integers(1, 2**63, size=60).astype(np.uint64)
    a, b = pick.integers(1, 6, size=60).astype(float), pick.integers(1, 6, size=60).astype(float)
    x, y = a / a.sum(), b / b.sum()
    exact = sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in range(60))
    same = []
    for seed in range(60):
        moved = nd._mixed(values + np.uint64(seed))
        rows = nd.signatures(np.repeat([0, 1], 60), np.tile(moved, 2), np.concatenate([a, b]), 2)
        same.append((rows[0] == rows[1]).mean())
    assert abs(np.mean(same) - exact) < 0.03


def test_pairs_within_a_large_template_group(spark):
    # 85 of 100 shingles come from the template: 0.74 between any two texts, 0.83 within the eight pairs.
    template = " ".join(f"t{i}" for i in range(89))
    shared = lambda i: i // 2 if i < 16 else i
    rows = [(i, " ".join([template, *(f"s{shared(i)}x{k}" for k in range(6)), *(f"o{i}x{k}" for k in range(9))]))
            for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = nd.near_duplicates(table).where("doc_id <> class_id").collect()
    assert sorted((r["class_id"], r["doc_id"]) for r in found) == [(i, i + 1) for i in range(0, 16, 2)]


def form_letters():
    """Texts made up for the test, filled in at five places so that any two differ in three or more, and eleven more that each differ from one in one."""
    filled = [[(a + b * x + c * x * x) % 11 for x in range(5)] for c in range(10, -1, -1) for b in range(10, -1, -1) for a in range(11)]
    filled += [[(v + 1) % 11 if x == a % 5 else v for x, v in enumerate(filled[1320 + a])] for a in range(11)]
    # 50 shingles, five of them for each place: similarity 0.82 with one difference, 0.67 with two.
    return [(i, " ".join(f"v{p // 10}x{values[p // 10]}" if p % 10 == 5 else f"t{p}" for p in range(54)))
            for i, values in enumerate(filled)]


def test_no_link_is_lost_in_large_groups_of_different_texts(spark):
    table = spark.createDataFrame(form_letters(), "doc_id long, text string")
    # All in one bucket, as texts from one form may be.
    members = table.selectExpr("doc_id", "array(1L) AS bands")
    found = nd.linked_classes(members, table).where("doc_id <> class_id").collect()
    assert sorted((r["class_id"], r["doc_id"]) for r in found) == [(1320 + a, 1331 + a) for a in range(11)]


def test_links_of_a_large_group_dealt_into_many_cells(spark, monkeypatch):
    monkeypatch.setattr(nd, "CELL_ROWS", 7)
    pick = random.Random(3)
    sets = {i: set(pick.sample(range(24), 20)) for i in range(60)}
    rows = [(1, 60, i, i // 20, 1.0) for i in sets]
    large = spark.createDataFrame(rows, "bucket long, size long, doc_id long, class_id long, weight double")
    stored = spark.createDataFrame([(i, bytearray(np.array(sorted(s), dtype=np.uint32).tobytes())) for i, s in sets.items()],
                                   "doc_id long, shingles binary")
    found = {tuple(sorted(r)) for r in nd.links_between_classes(large, stored).collect()}
    want = {(i, j) for i in sets for j in sets if i // 20 < j // 20 and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    assert want and found == want


def test_repeated_lines_do_not_hide_near_duplicates(spark):
    rows = []
    for i in range(12):
        text = " ".join(f"w{i}x{k}" for k in range(204))
        line = " ".join(f" l{i}x{k}" for k in range(6))
        rows += [(2 * i, text + line), (2 * i + 1, text + line * 100)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert all(r["class_id"] == r["doc_id"] // 2 * 2 for r in nd.near_duplicates(table).collect())
