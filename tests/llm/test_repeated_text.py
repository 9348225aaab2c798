"""Removal of repeated passages against a brute-force version over all 50-byte strings."""

import hashlib
import random

import pytest

from tastebase.llm import repeated_text as rt


def brute_force(docs):
    """(doc_id, bytes, removed, spans, digest) of every ``(doc_id, text)`` row."""
    docs = [(i, (t or "").encode()) for i, t in docs]
    first = {}
    for i, data in docs:
        for at in range(len(data) - 49) if i is not None else ():
            window = data[at:at + 50]
            first[window] = min(i, first.get(window, i))
    out = []
    for i, data in docs:
        gone = bytearray(len(data))
        for at in range(len(data) - 49) if i is not None else ():
            if first[data[at:at + 50]] < i:
                gone[at:at + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        out.append((i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept))
    return sorted(out, key=repr)


def removed(spark, docs):
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, start int, key string")
    return sorted((tuple(r)[:5] + (bytes(r["kept"]),) for r in rt.remove_repeated_text(table).collect()), key=repr)


def passages():
    pick = random.Random(3)
    words = ["süß", "日本", "to", "the", "aa", "of", "stone", "river", "and", "-", "\n"]
    prose = lambda n: " ".join(pick.choice(words) + str(pick.randrange(9)) for _ in range(n))
    shared = [prose(n) for n in (8, 12, 14, 40, 300)]
    docs = [" ".join(pick.choice([prose(pick.randrange(1, 30)), pick.choice(shared)]) for _ in range(pick.randrange(1, 6)))
            for _ in range(80)]
    docs += [None, "", "a", "a" * 49, "a" * 50, "a" * 400, "a" * 51 + "b" + "a" * 70, "ab" * 300, "ba" * 100,
             "x" * 50 + shared[3][:60], docs[0], docs[0], shared[4] * 2]
    pick.shuffle(docs)
    return list(enumerate(docs, -5))


def test_suffix_array_sorts_suffixes():
    pick = random.Random(1)
    for _ in range(2000):
        text = pick.choices(range(pick.choice([1, 2, 3, 9])), k=pick.randrange(40))
        assert rt.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_equals_brute_force(spark):
    docs = passages()
    assert removed(spark, docs) == brute_force(docs)


@pytest.mark.parametrize("setting", [{"CROWD": 2}, {"STEP_BYTES": 150, "STEP_ROWS": 1, "BLOCK_BYTES": 300}])
def test_frequent_keys_long_texts_and_small_blocks(spark, monkeypatch, setting):
    for name, value in setting.items():
        monkeypatch.setattr(rt, name, value)
    docs = passages()
    assert removed(spark, docs) == brute_force(docs)


def test_odd_rows(spark):
    text = "one passage that is long enough to be found again in another row "
    docs = [(1, text), (1, text), (1, text + text), (2, "and " + text), (2, "and " + text), (None, text), (3, None)]
    assert removed(spark, docs) == brute_force(docs)
    assert removed(spark, []) == []
