"""License notices in documents, with spelling errors tolerated.

Exact phrases give the base labels.  Notices are searched with a number of
edits that fits their length: a notice cut into one piece more than that has at
least one piece intact wherever it occurs (pigeonhole), so only the places where
a piece is found are matched with bounded errors by the ``regex`` library.  The
short name of a license ("MIT") must stand exactly, since an edit makes it
another word or another license; only the words around it may have errors.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

PHRASES = {b"cc by": "cc-by", b"general public license": "gpl", b"all rights reserved": "reserved"}


@dataclass(frozen=True)
class Notice:
    """Words to search with up to ``errors`` edits; ``name`` is the part of them that must stand exactly."""

    label: str
    words: bytes
    errors: int
    name: bytes = b""


NAMES = {
    "agpl": ("agpl", "agplv3"),
    "apache": ("apache", "apache 2 0"),
    "bsd": ("bsd", "bsd 2 clause", "bsd 3 clause"),
    "gpl": ("gpl", "gplv2", "gplv3"),
    "lgpl": ("lgpl", "lgplv2", "lgplv3"),
    "mit": ("mit",),
    "mpl": ("mpl",),
}
# Wordings around a name, and the edits they may have.
AROUND = {"{} license": 1, "license {}": 1, "under the {} license": 2, "license identifier {}": 2, "licensed under {}": 2,
          "licensed under the {}": 2, "released under the {}": 2, "distributed under the {}": 2}
NOTICES = (
    Notice("apache", b"licensed under the apache license version 2 0", 3),
    Notice("bsd", b"redistribution and use in source and binary forms", 3),
    Notice("cc", b"licensed under a creative commons attribution", 3),
    Notice("mit", b"permission is hereby granted free of charge to any person", 3),
    Notice("mpl", b"subject to the terms of the mozilla public license", 3),
    Notice("proprietary", b"unauthorized copying of this file is strictly prohibited", 3),
    Notice("public-domain", b"released into the public domain", 3),
    Notice("spdx", b"spdx license identifier", 3),
    Notice("agpl", b"affero general public license", 2),
    Notice("cc", b"creative commons attribution", 2),
    Notice("cc-by", b"licensed under cc by", 2),
    Notice("gpl", b"general public license", 2),
    Notice("lgpl", b"lesser general public license", 2),
    Notice("lgpl", b"library general public license", 2),
    Notice("mpl", b"mozilla public license", 2),
    Notice("reserved", b"all rights reserved", 2),
    *(Notice(label, around.format(name).encode(), errors, name.encode())
      for label, names in NAMES.items() for name in names for around, errors in AROUND.items()),
)

# Lower-cases A-Z and blanks every ASCII character but letters and digits.
_PLAIN = bytes(c if c >= 128 or 48 <= c < 58 or 97 <= c < 123 else c + 32 if 65 <= c < 91 else 32 for c in range(256))


def plain_words(text: str) -> bytes:
    """The text's words, lower-cased, each between single spaces."""
    return b" " + b" ".join(text.encode("utf-8", "replace").translate(_PLAIN).split()) + b" "


def _pieces(notice: Notice) -> list[tuple[int, bytes]]:
    """Parts of the notice with their offsets, one of which stands intact wherever the notice occurs."""
    if notice.name:
        return [(notice.words.index(notice.name) - 1, b" " + notice.name + b" ")]
    count = notice.errors + 1
    cuts = [len(notice.words) * i // count for i in range(count + 1)]
    return [(a, notice.words[a:b]) for a, b in zip(cuts, cuts[1:])]


class NoticeFinder:
    """Finds notices in plain words."""

    def __init__(self, notices: tuple[Notice, ...] = NOTICES):
        self.notices = [(n, _pieces(n), regex.compile(b"(?be)(?:" + regex.escape(n.words) + b"){e<=%d}" % n.errors))
                        for n in notices]

    def find(self, plain: bytes) -> list[tuple[str, int, int, int, float]]:
        """(label, start byte, end byte, edits, share of unedited characters) of every notice, without overlaps of one label.

        Of overlapping wordings the one with the fewest edits stays, then the longest.
        """
        places: dict[bytes, list[int]] = {}
        found = [(edits, start - end, start, end, notice) for notice, pieces, pattern in self.notices
                 for start, end, edits in self._matches(plain, notice, pieces, pattern, places)]
        kept: list[tuple[str, int, int, int, float]] = []
        taken: dict[str, list[tuple[int, int]]] = {}           # spans of each label; they are sorted and never overlap
        for edits, _, start, end, notice in sorted(found, key=lambda x: x[:4]):
            spans = taken.setdefault(notice.label, [])
            at = bisect.bisect(spans, (start, end))
            if (at == 0 or spans[at - 1][1] <= start) and (at == len(spans) or end <= spans[at][0]):
                spans.insert(at, (start, end))
                kept.append((notice.label, start, end, edits, 1 - edits / len(notice.words)))
        return sorted(kept)

    @staticmethod
    def _matches(plain: bytes, notice: Notice, pieces: list[tuple[int, bytes]], pattern: regex.Pattern,
                 places: dict[bytes, list[int]]) -> Iterator[tuple[int, int, int]]:
        near = []
        for offset, piece in pieces:
            if piece not in places:
                places[piece] = _places(plain, piece)
            near += [(max(0, at - offset - notice.errors), at - offset + len(notice.words) + notice.errors)
                     for at in places[piece]]
        done = 0
        for low, high in sorted(near):
            if high > done and (m := pattern.search(plain, max(low, done), high)):
                if b" " + notice.name + b" " in plain[max(m.start() - 1, 0):m.end() + 1] or not notice.name:
                    yield m.start(), m.end(), sum(m.fuzzy_counts)
                    done = m.end()


def _places(plain: bytes, piece: bytes) -> list[int]:
    out, at = [], plain.find(piece)
    while at >= 0:
        out.append(at)
        at = plain.find(piece, at + 1)
    return out


def scan(text: str, finder: NoticeFinder) -> tuple:
    """One document's result; see ``license_scan``."""
    plain = plain_words(text)
    n_words = plain.count(b" ") - 1 if len(plain) > 2 else 0
    places, base = [], set()
    for phrase, label in PHRASES.items():
        at = plain.find(b" " + phrase + b" ")
        while at >= 0:
            places.append(at)
            base.add(label)
            at = plain.find(b" " + phrase + b" ", at + 1)
    words = [plain.count(b" ", 0, at) for at in (min(places), max(places))] if places else [None, None]
    found = finder.find(plain)
    blanks = np.flatnonzero(np.frombuffer(plain, dtype=np.uint8) == 32) if found else np.empty(0)
    first, last = (np.maximum(np.searchsorted(blanks, ends) - 1, 0).tolist()
                   for ends in ([start + 1 for _, start, *_ in found], [end for _, _, end, *_ in found]))
    spans = [{"label": x[0], "first_word": a, "last_word": b, "edits": x[3]} for x, a, b in zip(found, first, last)]
    near = max((x[4] for x in found), default=0.0)
    return (n_words, len(places), *words, ",".join(sorted(base)), ",".join(sorted(base | {x[0] for x in found})),
            1.0 if base else near, spans)


_SPAN = (StructType().add("label", "string").add("first_word", "long").add("last_word", "long").add("edits", "integer"))
_RESULT = (StructType().add("n_words", "long").add("n_base", "long").add("first_word", "long").add("last_word", "long")
           .add("base_labels", "string").add("labels", "string").add("score", "double").add("spans", ArrayType(_SPAN)))


@F.pandas_udf(_RESULT)
def license_scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """License phrases and notices of a text as a struct.

    Words are runs of letters, digits and non-ASCII characters.  ``n_base``
    counts the places of exact phrases and ``first_word``/``last_word`` are the
    smallest and largest start among them (null without any).  ``spans`` lists
    the notices found with their edits, and ``score`` is 1 for an exact phrase,
    else the best notice's share of unedited characters, else 0.  A null text
    is an empty one.
    """
    finder = NoticeFinder()
    for texts in batches:
        rows = pd.DataFrame([scan(t if isinstance(t, str) else "", finder) for t in texts], columns=_RESULT.names)
        yield rows.astype({"first_word": "Int64", "last_word": "Int64"})
