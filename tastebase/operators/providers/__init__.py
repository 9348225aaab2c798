"""Per-provider extraction: stored responses to listing, menu, hours and photo rows.

Each extractor reads the provider's captures, parses bodies once with an
explicit schema (``from_json``) or JVM regular expressions, and explodes
nested lists with their positions so every output row has a stable key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tastebase.functions.jsontext import is_json_document


def captures_of(captures: DataFrame, provider: str, *kinds: str) -> DataFrame:
    """Captures of one provider and kinds (filters reach the Parquet scan)."""
    return captures.filter((F.col("provider") == provider) & F.col("kind").isin(*kinds))


def with_valid_json(captures: DataFrame) -> DataFrame:
    """Keep status-200 captures whose body is one complete JSON document."""
    return captures.filter((F.col("status") == 200) & is_json_document(F.col("body")))


def ok_pages(captures: DataFrame) -> DataFrame:
    return captures.filter((F.col("status") == 200) & F.col("body").isNotNull())


def string_or_list(c: Column) -> Column:
    """A field that is either one string or a list of strings, as a list."""
    return F.when(c.isNull(), F.lit(None).cast("array<string>")).otherwise(
        F.coalesce(F.from_json(c, "array<string>"), F.array(c)))


def empty_strings() -> Column:
    """An empty list of strings."""
    return F.array().cast("array<string>")
