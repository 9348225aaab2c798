"""Language identification by cross-parsing entropy.

A sample of labelled text per language is indexed by a suffix automaton.  A
document is cut greedily into the longest phrases that occur in a language's
sample; the fewer phrases it takes, the closer the document is to it.  With
``c`` phrases and a sample of ``n`` characters the document costs
``c * log2(n)`` bits, which makes samples of different length comparable.

Texts are lower-cased, and every run of characters other than letters counts
as one space.  Long texts are parsed in blocks, all blocks and languages at
once; a phrase ends at a block's edge.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebase.llm.base import chunks

UNDETERMINED = "und"
SAMPLE_ROWS = 120      # labelled documents per language
SEGMENT_CHARS = 400    # characters taken from each of them
ALPHABET = 120         # most frequent letters told apart; all others never match
BLOCK = 512

_PAD, _SPACE = 0, 1    # symbols before the letters


@dataclass(frozen=True)
class LanguageModel:
    """Automata of all languages: ``moves[row + symbol]`` is ``2 * next row``, plus 1 where a phrase ends."""

    names: tuple[str, ...]
    letters: str
    width: int
    moves: np.ndarray
    starts: np.ndarray
    bits: np.ndarray


def labelled_segments(docs: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
                      rows: int = SAMPLE_ROWS, chars: int = SEGMENT_CHARS) -> dict[str, list[str]]:
    """At most ``rows`` different segments of ``chars`` characters per label.

    Rows without label or text are left out.  The rows are picked by a hash
    of ``key``, the place in a text by a hash of the text.
    """
    known = docs.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, 3.0 * rows / n)])
    place = F.xxhash64(F.lit("language sample"), key)
    start = 1 + F.pmod(F.xxhash64(text), F.greatest(F.length(text) - chars, F.lit(1)))
    picked = (known.where(F.pmod(place, F.lit(1_000_003)) / 1_000_003.0 < share[F.col(label)])
              .select(F.col(label).alias("label"), F.col(text).substr(start.cast("int"), F.lit(chars)).alias("segment"))
              .distinct().collect())
    out: dict[str, list[str]] = {name: [] for name in counts}
    for r in sorted(picked, key=lambda r: (r["label"], hash_order(r["segment"]))):
        if len(out[r["label"]]) < rows:
            out[r["label"]].append(r["segment"])
    return {name: found for name, found in out.items() if found}


def hash_order(text: str) -> tuple[int, str]:
    """A fixed order that does not follow the alphabet."""
    return sum(map(ord, text)) * 2_654_435_761 % 2**32, text


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``symbols``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] > length[p] + 1:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = copy
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                q = copy
            link[new] = q
        last = new
    return moves


def _symbol_table(letters: str) -> np.ndarray:
    """Symbol of every code point: space unless a letter; letters outside ``letters`` share the last symbol."""
    other = len(letters) + 2
    table = np.array([other if chr(i).isalpha() else _SPACE for i in range(sys.maxunicode + 1)], dtype=np.uint8)
    table[[ord(c) for c in letters]] = np.arange(2, other)
    return table


def _symbols(text: str, table: np.ndarray) -> np.ndarray:
    """The text as symbols, with runs of spaces cut to one."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    found = table[points]
    space = found == _SPACE
    return found[~(space & np.concatenate([[False], space[:-1]]))]


def train(samples: dict[str, list[str]], alphabet: int = ALPHABET) -> LanguageModel:
    """Automata over the sample texts of each language."""
    counts = Counter(c for texts in samples.values() for t in texts for c in t.lower() if c.isalpha())
    letters = "".join(sorted(c for c, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:alphabet]))
    table, width = _symbol_table(letters), len(letters) + 3
    names, parts, starts, bits, row = tuple(sorted(samples)), [], [], [], 0
    for name in names:
        sample = _symbols(" ".join(samples[name]), table)
        states = suffix_automaton(sample.tolist())
        start = row * width
        first = np.full(width, 2 * start + 1, dtype=np.int64)
        for c, target in states[0].items():
            first[c] = 2 * (start + target * width) + 1
        block = np.tile(first, (len(states), 1))
        for i, moves in enumerate(states):
            for c, target in moves.items():
                if c != width - 1:
                    block[i, c] = 2 * (start + target * width)
        block[:, width - 1] = 2 * start + 1
        block[0, :] |= 1
        block[:, _PAD] = 2 * start
        parts.append(block.ravel())
        starts.append(start)
        bits.append(np.log2(len(sample) + 2))
        row += len(states)
    moves = np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)
    if len(moves) and moves.max() >= 2**31:
        raise ValueError("the samples are too long for so many languages; lower the rows per language")
    return LanguageModel(names, letters, width, moves.astype(np.int32), np.array(starts, dtype=np.int32), np.array(bits))


def phrase_counts(model: LanguageModel, texts: list[np.ndarray]) -> np.ndarray:
    """Phrases that each text (rows) takes in each language (columns)."""
    blocks = np.array([-(-len(t) // BLOCK) for t in texts])
    first = np.cumsum(blocks) - blocks
    lanes = np.zeros((int(blocks.sum()), BLOCK), dtype=np.uint8)
    flat = lanes.reshape(-1)
    for t, at in zip(texts, first):
        flat[at * BLOCK: at * BLOCK + len(t)] = t
    steps = np.ascontiguousarray(lanes.T)
    state = np.repeat(model.starts[:, None], len(lanes), axis=1)
    count = np.zeros(state.shape, dtype=np.int32)
    for symbols in steps:
        state += symbols
        state = model.moves.take(state)
        count += state & 1
        state >>= 1
    out = np.zeros((len(texts), len(model.names)), dtype=np.int64)
    np.add.at(out, np.repeat(np.arange(len(texts)), blocks), count.T)
    return out


def predict(model: LanguageModel, texts: list[str], table: np.ndarray) -> pd.DataFrame:
    """Language and score of each text; see ``language_of``."""
    lang = np.full(len(texts), UNDETERMINED, dtype=object)
    score = np.zeros(len(texts))
    parsed = [_symbols(t, table) for t in texts]
    rows = [i for i, t in enumerate(parsed) if (t > _SPACE).any()]
    if rows and model.names:
        cost = phrase_counts(model, [parsed[i] for i in rows]) * model.bits
        best = cost.argmin(axis=1)
        low = np.sort(cost, axis=1)
        lang[rows] = np.array(model.names, dtype=object)[best]
        score[rows] = 1 - low[:, 0] / low[:, 1] if len(model.names) > 1 else 1.0
    return pd.DataFrame({"lang_pred": lang, "score": score})


def language_of(model: LanguageModel) -> Callable[[Column], Column]:
    """Column function: text to a struct of ``lang_pred`` and ``score``.

    ``und`` with score 0 stands for a null text and one without any letter.
    The score is the share of bits saved against the second-best language: 0
    in a tie, which the first name in alphabetical order wins.
    """
    shared = _active_context().broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = _symbol_table(shared.value.letters)
        for texts in batches:
            parts = [predict(shared.value, part, table) for part in chunks(texts)]
            yield pd.concat(parts, ignore_index=True) if parts else predict(shared.value, [], table)

    return identify


def _active_context():
    from pyspark import SparkContext

    return SparkContext.getOrCreate()
