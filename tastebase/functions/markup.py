"""Selecting nested elements of stored HTML pages.

A regular expression cannot pair an opening tag with its own closing tag when
equal tags are nested, so these selections walk a page's tags in order with a
stack of open elements, in Arrow batches.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

from tastebase.functions.text import col_of

# Elements that never have content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

_ATTRIBUTES = r"(?:[^\"'>]|\"[^\"]*\"|'[^']*')*+"
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style)\b(?P<raw_attributes>{_ATTRIBUTES})>(?P<content>.*?)(?:(?P<closed></(?P=raw)\s*>)|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9]*)\b(?P<attributes>{_ATTRIBUTES})>", re.S | re.I)


def select_inner(page: str, path: list[tuple[str, str]]) -> list[str]:
    """Inner markup of the elements at the end of ``path``, in document order.

    ``path`` holds (tag pattern, attribute pattern) pairs: the first names an
    element anywhere, each further one a direct child of the one before.  An
    element inside one already selected is part of it and not repeated; one
    left open by a page cut short runs to the end, but a script cut short is
    not selected.
    """
    steps = [(re.compile(tag, re.I), re.compile(attributes)) for tag, attributes in path]
    found, open_elements, selected = [], [], None

    def reached(tag: str, attributes: str) -> set[int]:
        parent = open_elements[-1][1] if open_elements else set()
        return {i for i, (name, wanted) in enumerate(steps)
                if (i == 0 or i - 1 in parent) and name.fullmatch(tag) and wanted.search(attributes)}

    for m in _TAG.finditer(page):
        if m["raw"]:
            if m["closed"] and selected is None and len(steps) - 1 in reached(m["raw"], m["raw_attributes"]):
                found.append(m["content"])
        elif m["end"]:
            tag = m["tag"].lower()
            level = next((i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i][0] == tag), None)
            if level is None:
                continue
            if selected is not None and selected[0] >= level:
                found.append(page[selected[1]:m.start()])
                selected = None
            del open_elements[level:]
        elif m["tag"] and m["tag"].lower() not in VOID:
            steps_here = reached(m["tag"], m["attributes"])
            if selected is None and len(steps) - 1 in steps_here:
                selected = (len(open_elements), m.end())
            open_elements.append((m["tag"].lower(), steps_here))
    if selected is not None:
        found.append(page[selected[1]:])
    return found


def nested_inner(body, *path: tuple[str, str]) -> Column:
    """:func:`select_inner` for a column of pages; NULL pages give NULL."""
    steps = list(path)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def inner(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: None if page is None else select_inner(page, steps))
    return inner(col_of(body))
