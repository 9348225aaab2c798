"""Byte-level BPE encoding and decoding through the SentencePiece library.

A rank file lists byte strings, the earliest merged first.  That is all a
SentencePiece model of the byte-pair kind needs, so the model is written
directly from the ranks: every byte becomes one printable character, the
score of a piece is its negative rank, and the text is left as it is.  The
library then merges the best-scored pair first and the leftmost of equal ones,
as byte-level BPE does.

Texts are cut into words by the vocabulary's split pattern, each word is
encoded on its own, and the different words of a task are encoded once.
Decoding puts the bytes of the pieces one after another.

Results equal those of other byte-level encoders except for letters and
digits newer than their Unicode tables, which the split pattern may sort
differently.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

# How texts are cut before merging: English endings, then words, numbers and
# other marks with the space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PART_CHARS = 1_000_000        # characters of a text cut into words at once
_CACHED_WORDS = 300_000        # encoded words kept by a task
_CACHED_LENGTH = 64            # longer words are encoded each time
_BYTE_PAIR, _NORMAL, _UNKNOWN = 2, 1, 2    # values of the model format


def _printable_bytes() -> list[str]:
    """One character per byte: itself if it prints without being blank, else one from 256 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(others)) for b in range(256)]


_CHARS = _printable_bytes()


def _as_piece(word: bytes) -> str:
    """The bytes as one printable character each."""
    return word.decode("latin-1").translate(_CHARS)


def load_ranks(rank_file: str) -> list[bytes]:
    """Byte strings of a vocabulary by id.  Each line of the file is a base64 string and its rank.

    The ranks must count up from 0, and all 256 single bytes must be there.
    """
    with open(rank_file, "rb") as file:
        ranks = {int(rank): base64.b64decode(word) for word, rank in map(bytes.split, filter(bytes.strip, file))}
    words = [ranks.get(i) for i in range(len(ranks))]
    if None in words or len({w for w in words if len(w) == 1}) < 256:
        raise ValueError(f"{rank_file} lacks ranks or single bytes")
    return words


def _number(value: int) -> bytes:
    """An integer, seven bits a byte, the lowest first."""
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: int | float | bytes) -> bytes:
    """A field of a protocol buffer: integers, 32-bit floats, and bytes with their length."""
    if isinstance(value, int):
        return _number(number << 3) + _number(value)
    if isinstance(value, float):
        return _number(number << 3 | 5) + struct.pack("<f", value)
    return _number(number << 3 | 2) + _number(len(value)) + value


def sentencepiece_model(words: list[bytes]) -> bytes:
    """The vocabulary as a serialised SentencePiece model with the same ids, and one unknown piece after them."""
    pieces = [(_as_piece(word).encode(), -float(rank), _NORMAL) for rank, word in enumerate(words)]
    pieces.append((b"<unk>", 0.0, _UNKNOWN))
    listed = b"".join(_field(1, _field(1, piece) + _field(2, score) + _field(3, kind)) for piece, score, kind in pieces)
    trainer = _field(3, _BYTE_PAIR) + _field(4, len(pieces)) + _field(40, len(words))
    as_it_is = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return listed + _field(2, trainer) + _field(3, as_it_is)


def _words(text: str) -> Iterator[list[str]]:
    """Words of a text by the split pattern, a bounded part of it at a time.

    A part ends between a character and white space after it, where no word
    of the pattern continues.
    """
    start = 0
    while start < len(text):
        cut = _BLANK_AFTER.search(text, start + _PART_CHARS)
        end = cut.start() + 1 if cut else len(text)
        yield _SPLIT.findall(text, start, end)
        start = end


_SPLIT = regex.compile(SPLIT_PATTERN)
_BLANK_AFTER = regex.compile(r"\S\s")


class Encoder:
    """Encodes texts with a serialised model; keeps the ids of short words."""

    def __init__(self, words: list[bytes], model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.whole = {word: i for i, word in enumerate(words)}
        self.seen: dict[str, bytes] = {}

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as 32-bit integers: its own piece if there is one, else what merging gives."""
        raw = [word.encode() for word in words]
        merged = iter(self.model.encode([_as_piece(word) for word in raw if word not in self.whole], num_threads=1))
        return [array("i", (self.whole[word],) if word in self.whole else next(merged)).tobytes() for word in raw]

    def _ids_of(self, rows: list[list[str]]) -> list[bytes]:
        """Ids of each list of words, one list after another; each different word is encoded once."""
        if len(self.seen) > _CACHED_WORDS:
            self.seen = {}
        new = [word for word in set().union(*rows) if word not in self.seen]
        self.seen.update(zip(new, self._encode_words(new)))
        ids = [b"".join(map(self.seen.__getitem__, words)) for words in rows]
        for word in new:
            if len(word) > _CACHED_LENGTH:
                del self.seen[word]
        return ids

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; a null text has none.  Words of about ``_PART_CHARS`` characters are held at once."""
        found, rows, owners, held = [], [], [], 0
        for text in texts:
            found.append([])
            for words in _words(text or ""):
                rows.append(words)
                owners.append(found[-1])
                held += min(len(text), _PART_CHARS)
                if held >= _PART_CHARS:
                    for owner, ids in zip(owners, self._ids_of(rows)):
                        owner.append(ids)
                    rows, owners, held = [], [], 0
        for owner, ids in zip(owners, self._ids_of(rows)):
            owner.append(ids)
        return [np.frombuffer(b"".join(parts), dtype=np.intc) for parts in found]


def decode_ids(words: list[bytes], ids: np.ndarray | None) -> bytes:
    """The bytes that some piece ids stand for; null stands for none."""
    return b"" if ids is None else b"".join(map(words.__getitem__, ids.tolist()))


def encode_and_decode_with(words: list[bytes]) -> Callable[[Column], Column]:
    """Column function: text to a struct of its piece ``ids`` and the ``bytes`` that they decode to.

    Both steps share one Python worker, which halves the memory beside the JVM.
    """
    shared = SparkContext.getOrCreate().broadcast((words, sentencepiece_model(words)))

    @F.pandas_udf("ids array<int>, bytes binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(*shared.value)
        for texts in batches:
            ids = encoder.encode(texts)
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object),
                                "bytes": pd.Series([decode_ids(shared.value[0], row) for row in ids], dtype=object)})

    return run


def encode_with(words: list[bytes]) -> Callable[[Column], Column]:
    """Column function: text to its piece ids; null and empty texts have none."""
    shared = SparkContext.getOrCreate().broadcast((words, sentencepiece_model(words)))

    @F.pandas_udf(ArrayType(IntegerType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(*shared.value)
        for texts in batches:
            yield pd.Series(encoder.encode(texts), dtype=object)

    return encode


def decode_with(words: list[bytes]) -> Callable[[Column], Column]:
    """Column function: piece ids to the bytes they stand for; null becomes no bytes."""
    shared = SparkContext.getOrCreate().broadcast(words)

    @F.pandas_udf(BinaryType())
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([decode_ids(shared.value, ids) for ids in rows], dtype=object)

    return decode
