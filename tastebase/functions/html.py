"""Selectors over stored HTML pages, written as JVM regular expressions.

The pages are machine-generated markup with double-quoted attributes.  Each
helper selects by tag name and attribute text and never builds a document
tree, so extraction stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tastebase.functions.text import col_of, decode_entities


def open_tag(tag: str, attr_regex: str = "") -> str:
    """Regex for an opening tag whose attribute text matches ``attr_regex``."""
    if attr_regex:
        return f"<{tag}\\b[^>]*?{attr_regex}[^>]*>"
    return f"<{tag}\\b[^>]*>"


def class_has(name: str) -> str:
    """Attribute regex: a class attribute containing ``name`` as a substring."""
    return f"class=\"[^\"]*{name}[^\"]*\""


def attr_is(attr: str, value: str) -> str:
    return f"{attr}=\"{value}\""


def first_inner(body, tag: str, attr_regex: str = "") -> Column:
    """Inner markup of the first ``tag`` element matching the attributes, else NULL.

    An element left open by a page cut short runs to the end of the text, as
    a lenient HTML parser reads it.
    """
    pattern = f"(?s){open_tag(tag, attr_regex)}(.*?)(?:</{tag}>|\\z)"
    body = col_of(body)
    return F.when(body.rlike(pattern), F.regexp_extract(body, pattern, 1))


def all_inner(body, tag: str, attr_regex: str = "") -> Column:
    """Inner markup of every ``tag`` element matching the attributes, in order."""
    return F.regexp_extract_all(col_of(body), F.lit(f"(?s){open_tag(tag, attr_regex)}(.*?)(?:</{tag}>|\\z)"),
                                F.lit(1))


def first_tag(body, tag: str, attr_regex: str = "") -> Column:
    """The first matching opening tag itself, else NULL."""
    pattern = open_tag(tag, attr_regex)
    body = col_of(body)
    return F.when(body.rlike(pattern), F.regexp_extract(body, pattern, 0))


def all_tags(body, tag: str, attr_regex: str = "") -> Column:
    return F.regexp_extract_all(col_of(body), F.lit(open_tag(tag, attr_regex)), F.lit(0))


def attr_value(tag_text, attr: str) -> Column:
    """Entity-decoded value of a double-quoted attribute of one tag, else NULL."""
    pattern = f"\\s{attr}=\"([^\"]*)\""
    t = col_of(tag_text)
    return F.when(t.rlike(pattern), decode_entities(F.regexp_extract(t, pattern, 1)))


def attr_values(tags, attr: str) -> Column:
    """Attribute values of an array of tags; tags without it are skipped."""
    return F.filter(F.transform(col_of(tags), lambda t: attr_value(t, attr)), lambda v: v.isNotNull())


def element_text(inner) -> Column:
    """Entity-decoded text of an element's inner markup (tags removed)."""
    return decode_entities(F.regexp_replace(col_of(inner), "<[^>]*>", ""))


def first_text_node(inner) -> Column:
    """The first text node of an element: text before its first child tag."""
    return decode_entities(F.regexp_extract(col_of(inner), "^([^<]*)", 1))
