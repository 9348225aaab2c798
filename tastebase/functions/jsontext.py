"""Checks on JSON held as text.

A parser accepts trailing text after a complete document, so a document is
checked inside two lists, ``[text]`` and ``[text,0]``: they hold one and two
elements only when the text is exactly one complete JSON value (white space
around it allowed).  Documents of any length pass; the parser refuses a single
string of more than 20 million characters.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tastebase.functions.text import col_of


_TEXTS = r'"[^"\\\x00-\x1F]*+(?:\\.[^"\\\x00-\x1F]*+)*+"'
# What the element counter lets pass although JSON does not have it: other quotes, numbers that are none, and
# control characters in texts, which _TEXTS therefore leaves behind with their quotes.
_SUSPECT, _NOT_JSON = r"['\x00-\x1F]|NaN|INF|Infinity", "['\"]|NaN|INF|Infinity"


def is_json_document(c) -> Column:
    """True when the text is one complete JSON document; NULL text gives false.

    Elements are counted while reading on, so nothing of a large document is kept.
    """
    c = col_of(c)
    count = [F.json_array_length(F.concat(F.lit("["), c, F.lit(end))) for end in ("]", ",0]")]
    loose = F.when(c.rlike(_SUSPECT), F.regexp_replace(c, _TEXTS, "").rlike(_NOT_JSON)).otherwise(False)
    return F.coalesce((count[0] == 1) & (count[1] == 2) & ~loose, F.lit(False))


def json_top_level(c) -> Column:
    """'object', 'array' or 'scalar' for a JSON document (call after validation)."""
    first = F.substring(F.ltrim(F.regexp_replace(col_of(c), "^[\\t\\n\\r ]+", "")), 1, 1)
    return F.when(first == "{", F.lit("object")).when(first == "[", F.lit("array")).otherwise(F.lit("scalar"))


def is_json_array(c) -> Column:
    """True when the text is one complete JSON document whose top level is a list."""
    return is_json_document(c) & (json_top_level(c) == "array")


def json_entry_count(c) -> Column:
    """Keys of a top-level object (repeats counted) or elements of a top-level list."""
    kind = json_top_level(c)
    return (F.when(kind == "object", F.size(F.json_object_keys(col_of(c))))
            .when(kind == "array", F.json_array_length(col_of(c))).cast("int"))
