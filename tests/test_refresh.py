"""Adding a crawl to the stored catalog."""

import hashlib
import unicodedata
from datetime import date

import pytest

from tastebase.plans import catalog_build, jobs


def folded(text):
    """A text without accents and case."""
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)).casefold()


def merged(rows, key):
    """Rows (dicts with id, uuid, rating) after one merge pass, and the survivor of each id."""
    groups, survivor = {}, {}
    for r in sorted(rows, key=lambda r: r["id"]):
        groups.setdefault(key(r) or ("row", r["id"]), []).append(r)
    out = []
    for members in groups.values():
        first, ratings = dict(members[0]), [m["rating"] for m in members if m["rating"] is not None]
        if len(members) > 1:
            first["rating"] = sum(ratings) / len(ratings) if ratings else None
            first["uuid"] = hashlib.md5(", ".join(str(m["id"]) for m in members).encode()).hexdigest()
        survivor.update((m["id"], first["id"]) for m in members)
        out.append(first)
    return out, survivor


def test_without_captures_only_the_stored_listings_are_merged(spark, small, scratch):
    tables = [spark.read.parquet(f"{small}/{name}.parquet") for name in ("restaurants", "menu_items", "rating", "captures", "geocodes")]
    tables[3] = tables[3].limit(0)
    folder = catalog_build.refresh_catalog(*tables, scratch, "2026-09-01 00:00:00")
    plain = jobs.consolidate_catalog(spark, small)
    assert sorted(spark.read.parquet(f"{folder}/restaurants").select(plain.columns).collect()) == sorted(plain.collect())
