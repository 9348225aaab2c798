"""Text rules as Spark column expressions.

All rules run JVM-side inside whole-stage code generation, except the
backslash-u decoding of :func:`repair_encoding`, which needs a per-value
code-point conversion and runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import html.entities
import json
import re

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

# Characters Python's str.strip() and str.split() treat as white space.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)

# A complete HTML entity: a name, a decimal or a hexadecimal code point.
_ENTITY = "&(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);"
# Text of every named entity, the common ones first because a lookup scans in order.
_ENTITY_NAMES = json.dumps(
    {name: html.entities.html5[name + ";"] for name in ("amp", "quot", "apos", "lt", "gt", "nbsp")}
    | {name[:-1]: text for name, text in html.entities.html5.items() if name.endswith(";")})


# Numbers 128 to 159 stand for the characters that Windows has there; five of them are unused and stay as they are.
_WINDOWS = {chr(b): bytes([b]).decode("cp1252") for b in range(128, 160) if b not in (0x81, 0x8D, 0x8F, 0x90, 0x9D)}


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c) -> Column:
    """Strip leading and trailing Unicode white space (Python ``str.strip``)."""
    ws = WHITESPACE_CLASS
    return F.regexp_replace(col_of(c), f"^{ws}+|{ws}+$", "")


def collapse_ws(c) -> Column:
    """Turn every run of Unicode white space into one space."""
    return F.regexp_replace(col_of(c), f"{WHITESPACE_CLASS}+", " ")


def decode_entities(c) -> Column:
    """Decode every HTML entity that ends in ``;`` once, so ``&amp;lt;`` gives ``&lt;``.

    Unknown names stay as they are; a number that is no character gives U+FFFD.
    """
    c = col_of(c)
    names = F.from_json(F.lit(_ENTITY_NAMES), "map<string,string>")

    def decoded(piece: Column) -> Column:
        entity = F.regexp_extract(piece, f"^{_ENTITY}", 1)
        number = (F.when(entity.rlike("^#[xX]"), F.conv(F.substring(entity, 3, 6), 16, 10))
                  .when(entity.startswith("#"), F.substring(entity, 2, 7))).cast("long")
        is_character = number.between(1, 0xD7FF) | number.between(0xE000, 0x10FFFF)
        character = F.when(is_character, F.decode(F.unhex(F.lpad(F.hex(number), 8, "0")), "UTF-32")).otherwise("\ufffd")
        character = F.translate(character, "".join(_WINDOWS), "".join(_WINDOWS.values()))
        text = F.when(number.isNotNull(), character).otherwise(F.try_element_at(names, entity))
        return F.when((entity == "") | text.isNull(), piece).otherwise(
            F.concat(text, F.regexp_replace(piece, f"^{_ENTITY}", "")))

    pieces = F.split(c, f"(?={_ENTITY})")
    return F.when(c.contains("&"), F.array_join(F.transform(pieces, decoded), "")).otherwise(c)


def content_key(c) -> Column:
    """Lowercase hex MD5 of the upper-cased, stripped text (a content key)."""
    return F.md5(F.upper(ustrip(c)))


def drop_label(c, label: str = "Address:") -> Column:
    """Delete every occurrence of a label such as ``Address:`` and strip."""
    return ustrip(F.replace(col_of(c), F.lit(label), F.lit("")))


def strip_markup(c) -> Column:
    """Delete tags that fit on one line (a ``<`` up to the nearest ``>``)."""
    return F.regexp_replace(col_of(c), "<[^>\\n]*>", "")


def html_to_text(c) -> Column:
    """Reduce HTML to text; every closing-tag boundary becomes a line break.

    ``</`` is marked with ``^``, single-line tags are removed, white space is
    collapsed and stripped, runs of marks become one newline.  Entities and
    script text stay; NULL gives ''.
    """
    text = F.replace(F.coalesce(col_of(c), F.lit("")), F.lit("</"), F.lit(" ^</"))
    text = strip_markup(text)
    text = ustrip(collapse_ws(text))
    text = F.replace(F.replace(text, F.lit(" ^"), F.lit("^")), F.lit("^ "), F.lit("^"))
    text = F.regexp_replace(text, "\\^+", "^")
    text = F.replace(text, F.lit("^"), F.lit("\n"))
    return ustrip(text)


def number_chars(c) -> Column:
    """Keep only 0-9 and '.' of the stripped text; NULL gives ''."""
    return F.regexp_replace(ustrip(F.coalesce(col_of(c), F.lit(""))), "[^0-9.]", "")


def letters_only(c) -> Column:
    """Keep only A-Z, a-z and '_' of the stripped text; NULL gives ''."""
    return F.regexp_replace(ustrip(F.coalesce(col_of(c), F.lit(""))), "[^A-Za-z_]", "")


def one_line(c) -> Column:
    """Tabs and CRs deleted, newlines to ', ', white space collapsed, stripped."""
    text = F.regexp_replace(F.coalesce(col_of(c), F.lit("")), "[\\t\\r]", "")
    text = F.replace(text, F.lit("\n"), F.lit(", "))
    return ustrip(collapse_ws(text))


_UNICODE_ESCAPE = re.compile(r"\\u([0-9a-fA-F]{4})")


@F.pandas_udf(T.StringType())
def _decode_unicode_escapes(s: pd.Series) -> pd.Series:
    def one(v):
        if v is None or "\\u" not in v:
            return v
        text = _UNICODE_ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), v)
        # Two escapes of a surrogate pair are one character; a lone half has none.
        return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
    return s.map(one)


def reread_latin1_as_utf8(c) -> Column:
    """Re-read Latin-1 mojibake as UTF-8 where those bytes form valid UTF-8.

    Text with a character above U+00FF cannot be mojibake and stays as it is;
    so does text whose Latin-1 bytes are not valid UTF-8.
    """
    c = col_of(c)
    latin1 = c.rlike("\\A[\\x00-\\xff]*\\z") & c.rlike("[\\x80-\\xff]")
    as_utf8 = F.encode(c, "ISO-8859-1").cast("string")
    return F.when(latin1 & F.is_valid_utf8(as_utf8), as_utf8).otherwise(c)


def repair_encoding(c) -> Column:
    """Decode backslash-u escapes, turn '%5C' into a backslash, undo mojibake.

    Idempotent on correct text: text with any character above U+00FF, or
    whose Latin-1 bytes are not valid UTF-8, is left as it is.
    """
    text = _decode_unicode_escapes(col_of(c))
    text = F.replace(text, F.lit("%5C"), F.lit("\\"))
    return reread_latin1_as_utf8(text)
