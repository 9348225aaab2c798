"""SentencePiece encoding and decoding with a suffix array.

The different words of a batch are joined into one text whose suffixes are
sorted.  A binary search then gives the range of places where each vocabulary
piece occurs, and these places are the edges of a graph over the text's
positions.  Sorted by position, the edges are relaxed from left to right.

The vocabulary holds byte-pair pieces, so a path is right if merging would
produce it.  The merged form of a word's first ``n`` characters ends in exactly
one piece, and a piece may follow another one if merging both texts together
leaves the two of them apart.  Relaxing an edge is that test.

Pieces of such a vocabulary have white space only at their start, so words can
be encoded apart from each other.  Characters without a piece become UTF-8
byte pieces.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tastebase.llm.base import chunks

_WORDS = re.compile(" *[^ ]+| +")
_SPACE = "▁"
_INDEX_CHARS = 250_000         # characters indexed at once
_BATCH_CHARS = 500_000         # characters encoded at once
_CACHED_WORDS = 600_000        # encoded words kept by a task
_NEVER = np.int64(2**40)


@dataclass
class Vocabulary:
    """Pieces by id, and for merging: rank, last two parts and length of each piece, and the piece of each pair."""

    pieces: list[str]
    byte_ids: list[int]
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    length: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_pieces: np.ndarray
    usable: np.ndarray


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a byte-pair model with byte fallback and no text normalisation."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids]
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    plain = np.array([not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids])
    if any(_SPACE in p.lstrip(_SPACE) for p, ok in zip(pieces, plain) if ok):
        raise ValueError("a piece has white space after its start; words cannot be encoded apart")
    length = np.array([len(p) for p in pieces])
    order = np.array([-model.get_score(i) for i in ids]).argsort(kind="stable")
    rank = np.empty(len(pieces), dtype=np.int64)
    rank[order] = np.arange(len(pieces))
    rank[length == 1] = -1
    by_text = {p: i for i, p in enumerate(pieces) if plain[i]}
    splits = np.array([(i, by_text[p[:k]], by_text[p[k:]]) for p, i in by_text.items() for k in range(1, len(p))
                       if p[:k] in by_text and p[k:] in by_text], dtype=np.int64).reshape(-1, 3)
    splits = splits[np.argsort(splits[:, 1] * len(pieces) + splits[:, 2])]
    none = np.full(len(pieces), -1)
    vocabulary = Vocabulary(pieces, byte_ids, rank, none, none.copy(), length, splits[:, 1] * len(pieces) + splits[:, 2],
                            rank[splits[:, 0]], splits[:, 0], plain & (length == 1))
    for n in range(2, int(length.max()) + 1):
        whole, a, b = splits[length[splits[:, 0]] == n].T
        parts = vocabulary.usable[a] & vocabulary.usable[b]
        whole, a, b = whole[parts], a[parts], b[parts]
        ok = stay_apart(vocabulary, a, b, whole_allowed=True)
        vocabulary.left[whole[ok]], vocabulary.right[whole[ok]] = a[ok], b[ok]
        vocabulary.usable[whole[ok]] = True
    return vocabulary


def stay_apart(v: Vocabulary, a: np.ndarray, b: np.ndarray, whole_allowed: bool = False) -> np.ndarray:
    """Whether merging the text of ``a`` followed by ``b`` yields these two pieces.

    Merges run in the order of rank.  Going back in time, the piece formed
    last is taken apart, and at each moment the two pieces that touch must not
    have had an earlier merge with each other than the next one they had
    inside ``a`` or ``b``.  Equal merges run from left to right.
    ``whole_allowed`` permits the merge of ``a`` with ``b`` itself.
    """
    a, b = a.copy(), b.copy()
    next_a, next_b = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
    apart, open_rows, first = np.ones(len(a), dtype=bool), np.arange(len(a)), whole_allowed
    while len(open_rows):
        x, y = a[open_rows], b[open_rows]
        if not first:
            key = x * len(v.pieces) + y
            at = np.minimum(np.searchsorted(v.pair_keys, key), len(v.pair_keys) - 1)
            merge = np.where(v.pair_keys[at] == key, v.pair_ranks[at], _NEVER)
            apart[open_rows[(merge < next_a[open_rows]) & (merge <= next_b[open_rows])]] = False
        first = False
        later_a = v.rank[x] > v.rank[y]
        more = apart[open_rows] & ((v.rank[x] >= 0) | (v.rank[y] >= 0))
        in_a, in_b = open_rows[more & later_a], open_rows[more & ~later_a]
        next_a[in_a], next_b[in_b] = v.rank[a[in_a]], v.rank[b[in_b]]
        a[in_a], b[in_b] = v.right[a[in_a]], v.left[b[in_b]]
        open_rows = open_rows[more]
    return apart


class Encoder:
    """Encodes the words of one task; keeps the words it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = v = vocabulary
        singles = [i for i in range(len(v.pieces)) if v.usable[i] and v.length[i] == 1]
        # Codes of characters: 0 ends a word, 1 has no piece.
        self.code = np.ones(0x110000, dtype=np.uint16)
        self.code[[ord(v.pieces[i]) for i in singles]] = np.arange(2, len(singles) + 2)
        self.code[0] = self.code[0] if "\0" in v.pieces else 1
        self.usable = np.flatnonzero(v.usable)
        self.text = np.zeros((len(self.usable), int(v.length.max())), dtype=np.uint16)
        for row, i in enumerate(self.usable):
            self.text[row, :v.length[i]] = self.code[[ord(c) for c in v.pieces[i]]]
        self.byte_ids = np.array(v.byte_ids)
        self.known_pair = np.full(1 << 21, -1, dtype=np.int64)
        self.known_apart = np.zeros(1 << 21, dtype=bool)
        self._forget()

    def _forget(self) -> None:
        self.seen: dict[str, int] = {}
        self.ids, self.sizes = [np.zeros(0, dtype=np.int32)], [np.zeros(0, dtype=np.int64)]

    def _occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of every occurrence of a piece in the text."""
        n, longest = len(codes), self.text.shape[1]
        present = np.bincount(codes, minlength=int(self.text.max()) + 1) > 0
        present[0] = True
        pieces = np.flatnonzero(present[self.text].all(axis=1))
        dense = np.cumsum(present, dtype=np.uint64) - np.uint64(1)
        after = int(dense[-1]) + 1                       # sorts after every character
        bits = after.bit_length()
        per_key = 64 // bits

        def keys_of(column: Callable[[int], np.ndarray]) -> list[np.ndarray]:
            """Sort keys of several characters each, first key first."""
            keys = []
            for first in range(0, longest, per_key):
                key = column(first).copy()
                for k in range(first + 1, first + per_key):
                    key <<= np.uint64(bits)
                    if k < longest:
                        key |= column(k)
                keys.append(key)
            return keys

        wide = np.concatenate([dense[codes], np.zeros(longest, dtype=np.uint64)])
        keys = keys_of(lambda k: wide[k: k + n])
        suffixes = np.lexsort(keys[::-1])
        keys = [k[suffixes] for k in keys]
        text = dense[self.text[pieces]]
        low = keys_of(lambda k: text[:, k])
        text = np.where(np.arange(longest) >= self.v.length[self.usable[pieces]][:, None], np.uint64(after), text)
        high = keys_of(lambda k: text[:, k])

        def search(wanted: list[np.ndarray]) -> np.ndarray:
            low, high = np.zeros(len(wanted[0]), dtype=np.int64), np.full(len(wanted[0]), n)
            while (low < high).any():
                mid = np.minimum((low + high) // 2, n - 1)
                less, equal = np.zeros(len(mid), dtype=bool), np.ones(len(mid), dtype=bool)
                for key, want in zip(keys, wanted):
                    here = key[mid]
                    less |= equal & (here < want)
                    equal &= here == want
                go = low < high
                low, high = np.where(go & less, mid + 1, low), np.where(go & ~less, mid, high)
            return low

        first, last = search(low), search(high)
        counts = last - first
        places = np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)
        return suffixes[places], np.repeat(self.usable[pieces], counts)

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``stay_apart`` with remembered pairs."""
        key = a * len(self.v.pieces) + b
        slot = (key * 0x9E3779B1 >> 7) & (len(self.known_pair) - 1)
        new = self.known_pair[slot] != key
        out = self.known_apart[slot]
        if new.any():
            fresh, back = np.unique(key[new], return_inverse=True)
            found = stay_apart(self.v, fresh // len(self.v.pieces), fresh % len(self.v.pieces))[back]
            out[new] = found
            for store, value in ((self.known_pair, key[new]), (self.known_apart, found)):
                store[slot[new]] = value
        return out

    def _encode_words(self, words: list[str]) -> None:
        """Encode new words and keep them."""
        length = np.array([len(w) for w in words])
        points = np.frombuffer(("\0".join(words) + "\0").replace(" ", _SPACE).encode("utf-32-le", "replace"), dtype=np.uint32)
        codes = self.code[points]
        end = np.cumsum(length + 1) - 1
        codes[end] = 0
        begin = end - length
        place = np.arange(len(codes)) - np.repeat(begin, length + 1)
        start, piece = self._occurrences(codes)
        lone = np.flatnonzero(codes == 1)      # characters that have no piece
        start, piece = np.concatenate([start, lone]), np.concatenate([piece, np.full(len(lone), -1)])
        size = np.where(piece < 0, 1, self.v.length[piece])
        upto = place[start] + size
        order = np.argsort(upto.astype(np.uint16) if length.max() < 2**16 else upto, kind="stable")
        start, piece, size, upto = start[order], piece[order], size[order], upto[order]
        best = np.full(len(codes) + 1, -2)     # last piece of the text before a position
        bounds = np.flatnonzero(np.diff(upto, prepend=-1))
        for low, high in zip(bounds, [*bounds[1:], len(upto)]):
            s, p = start[low:high], piece[low:high]
            before = np.where(place[s] == 0, -1, best[s])
            ok = (before == -1) | (p == -1)
            ask = np.flatnonzero(~ok)
            ok[ask] = self._apart(before[ask], p[ask])
            best[s[ok] + size[low:high][ok]] = p[ok]
        # In runs of one character equal merges compete, and a position may stay
        # without a piece; such words are merged step by step.
        stuck = np.unique(np.searchsorted(end, np.flatnonzero((best[1:] == -2) & (codes != 0))))
        for w in stuck:
            self._merge(codes, best, begin[w], end[w])
        # Walk back from each word's end.
        at, word, steps = end.copy(), np.arange(len(words)), []
        while len(word):
            p = best[at]
            steps.append((word, p, at - 1))
            at = at - np.where(p < 0, 1, self.v.length[p])
            go = at > begin[word]
            at, word = at[go], word[go]
        owner, found, where = (np.concatenate(x) for x in zip(*steps))
        order = np.lexsort([where, owner])
        owner, found, where = owner[order], found[order], where[order]
        lone = found < 0
        if lone.any():
            spelt = [chr(c).encode("utf-8", "replace") for c in points[where[lone]].tolist()]
            times = np.ones(len(found), dtype=np.int64)
            times[lone] = [len(b) for b in spelt]
            owner, found, lone = np.repeat(owner, times), np.repeat(found, times), np.repeat(lone, times)
            found[lone] = self.byte_ids[np.frombuffer(b"".join(spelt), dtype=np.uint8)]
        self.ids.append(found.astype(np.int32))
        self.sizes.append(np.bincount(owner, minlength=len(words)))

    def _merge(self, codes: np.ndarray, best: np.ndarray, begin: int, end: int) -> None:
        """Write the pieces of one word into ``best`` by merging neighbours, lowest rank first."""
        v = self.v
        single = {int(self.text[r, 0]): int(i) for r, i in enumerate(self.usable) if v.length[i] == 1}
        row = [single.get(int(c), -1) for c in codes[begin:end]]
        while len(row) > 1:
            a, b = np.array(row[:-1]), np.array(row[1:])
            key = np.where((a < 0) | (b < 0), -1, a * len(v.pieces) + b)
            at = np.minimum(np.searchsorted(v.pair_keys, key), len(v.pair_keys) - 1)
            rank = np.where(v.pair_keys[at] == key, v.pair_ranks[at], _NEVER)
            if (low := rank.min()) == _NEVER:
                break
            merged, k = [], 0
            while k < len(row):
                if k < len(rank) and rank[k] == low:
                    merged.append(int(v.pair_pieces[at[k]]))
                    k += 2
                else:
                    merged.append(row[k])
                    k += 1
            row = merged
        for i in row:
            begin += 1 if i < 0 else int(v.length[i])
            best[begin] = i

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        if len(self.seen) > _CACHED_WORDS:
            self._forget()
        seen, new, held, rows = self.seen, [], 0, []
        for text in texts:
            words = _WORDS.findall(" " + text) if text else []
            row = [*map(seen.get, words)]
            if None in row:
                for w in words:
                    if w not in seen:
                        seen[w] = len(seen)
                        new.append(w)
                        held += len(w)
                row = [*map(seen.get, words)]
                if held > _INDEX_CHARS:
                    self._encode_words(new)
                    new, held = [], 0
            rows.append(row)
        if new:
            self._encode_words(new)
        self.ids, self.sizes = [np.concatenate(self.ids)], [np.concatenate(self.sizes)]
        ids, sizes = self.ids[0], self.sizes[0]
        offsets = np.cumsum(sizes) - sizes
        out = []
        for row in rows:
            w = np.array(row, dtype=np.int64)
            n = sizes[w]
            out.append(ids[np.arange(n.sum()) + np.repeat(offsets[w] - (np.cumsum(n) - n), n)])
        return out


def encode_with(vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """Column function: text to its piece ids; null and empty texts have none."""
    shared = SparkContext.getOrCreate().broadcast(vocabulary)

    @F.pandas_udf(ArrayType(IntegerType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(shared.value)
        for texts in batches:
            yield pd.Series([ids for part in chunks(texts, _BATCH_CHARS) for ids in encoder.encode(part)], dtype=object)

    return encode


def _byte_table(vocabulary: Vocabulary) -> list[bytes]:
    """UTF-8 bytes of every piece."""
    table = [p.encode() for p in vocabulary.pieces]
    for b, i in enumerate(vocabulary.byte_ids):
        table[i] = bytes([b])
    return table


def decode_ids(table: list[bytes], ids: np.ndarray | None) -> str:
    """The text of some piece ids; bytes that are no valid UTF-8 become replacement characters."""
    if ids is None:
        return ""
    text = b"".join([table[i] for i in ids.tolist()]).decode("utf-8", "replace")
    return text.replace(_SPACE, " ").removeprefix(" ")


def decode_with(vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """Column function: piece ids to their text; null becomes an empty text."""
    shared = SparkContext.getOrCreate().broadcast(_byte_table(vocabulary))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([decode_ids(shared.value, ids) for ids in rows], dtype=object)

    return decode


def encode_and_decode_with(vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """Column function: text to a struct of its piece ``ids`` and the ``text`` that they decode to.

    Both steps share one Python worker, which halves the memory beside the JVM.
    """
    shared = SparkContext.getOrCreate().broadcast(vocabulary)

    @F.pandas_udf("ids array<int>, text string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, table = Encoder(shared.value), _byte_table(shared.value)
        for texts in batches:
            ids = [found for part in chunks(texts, _BATCH_CHARS) for found in encoder.encode(part)]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object),
                                "text": pd.Series([decode_ids(table, found) for found in ids], dtype=object)})

    return run
