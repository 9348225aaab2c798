"""URL pieces as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tastebase.functions.text import col_of


def origin(url) -> Column:
    """Scheme and host of a URL ('https://host'), '' when there is none."""
    return F.regexp_extract(col_of(url), "^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)


def path_and_query(url) -> Column:
    """What follows scheme and host."""
    return F.regexp_replace(col_of(url), "^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")


def absolute(base_url, href) -> Column:
    """Join a link to the scheme and host of the page it was found on."""
    href = col_of(href)
    base = origin(base_url)
    return (F.when(href.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), href)
            .when(href.startswith("//"), F.concat(F.regexp_extract(base, "^([^:]*:)", 1), href))
            .when(href.startswith("/"), F.concat(base, href))
            .otherwise(F.concat(base, F.lit("/"), href)))


def percent_decode_keep_plus(text) -> Column:
    """Percent-decode text while leaving '+' as '+' (no form decoding)."""
    return F.try_url_decode(F.replace(col_of(text), F.lit("+"), F.lit("%2B")))
