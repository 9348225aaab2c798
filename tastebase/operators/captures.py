"""Jobs over the raw capture store (one row per fetched response)."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tastebase.functions.html import open_tag
from tastebase.functions.jsontext import is_json_document, json_entry_count, json_top_level
from tastebase.functions.markup import nested_inner
from tastebase.functions.text import WHITESPACE_CLASS, html_to_text

# (provider, kind) pairs whose bodies are JSON API responses.
JSON_KINDS = (
    ("grubhub", "suggest"), ("grubhub", "geocode"), ("grubhub", "search"), ("grubhub", "detail"),
    ("ubereats", "suggest"), ("ubereats", "search"),
    ("tripadvisor", "suggest"),
    ("yelp_com", "search"),
)

# Page texts that mark an error page served with any status.
UNAVAILABLE_HEADING = "This page is not available"
OOPS_PARAGRAPH = "Oops! Something went wrong. Please try again."


def is_json_kind(provider: Column, kind: Column) -> Column:
    cond = F.lit(False)
    for p, k in JSON_KINDS:
        cond = cond | ((provider == p) & (kind == k))
    return cond


def _element_with_text(tag: str, text: str) -> str:
    ws = WHITESPACE_CLASS
    escaped = text.replace(".", "\\.").replace("!", "\\!").replace("?", "\\?")
    return f"(?s){open_tag(tag)}{ws}*{escaped}{ws}*</{tag}>"


def error_page(status: Column, body: Column) -> Column:
    """Status 503, or a stripped h1/p text that marks an unavailable page."""
    marked = body.rlike(_element_with_text("h1", UNAVAILABLE_HEADING)) | \
        body.rlike(_element_with_text("p", OOPS_PARAGRAPH))
    return (status == 503) | F.coalesce(marked, F.lit(False))


def flag_error_pages(captures: DataFrame) -> DataFrame:
    """Every capture with ``is_error``: error pages yield no data."""
    return captures.withColumn("is_error", F.coalesce(error_page(F.col("status"), F.col("body")), F.lit(False)))


def usable(captures: DataFrame) -> Column:
    return (F.col("status") == 200) & F.col("body").isNotNull() & \
        ~F.coalesce(error_page(F.col("status"), F.col("body")), F.lit(False))


def usable_capture_per_url(captures: DataFrame) -> DataFrame:
    """One usable response per (provider, url): the earliest; attempts counts all captures.

    One aggregate does both, so retries are resolved without a join.
    """
    return (captures.groupBy("provider", "url")
            .agg(F.min(F.when(usable(captures), F.col("capture_id"))).alias("capture_id"),
                 F.count(F.lit(1)).alias("attempts"))
            .filter(F.col("capture_id").isNotNull()))


def scan_json_captures(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, rejects) for JSON-bodied captures.

    A body is valid when status is 200 and it is one complete JSON document.
    The report gives its top-level shape and entry count; rejects carry the
    reason a capture cannot be read.
    """
    json_caps = captures.filter(is_json_kind(F.col("provider"), F.col("kind")))
    valid = (F.col("status") == 200) & is_json_document(F.col("body"))
    scanned = json_caps.select("capture_id", "provider", "kind", "status", "body", valid.alias("is_valid"))
    shape = json_top_level(F.col("body"))
    report = scanned.select(
        "capture_id", "provider", "kind", "is_valid",
        F.when(F.col("is_valid") & shape.isin("object", "array"), shape).alias("top_level"),
        F.when(F.col("is_valid"), json_entry_count(F.col("body"))).alias("n_entries"))
    reason = (F.when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status").cast("string")))
              .when(F.col("body").isNull(), F.lit("null body"))
              .otherwise(F.lit("invalid json")))
    rejects = scanned.filter(~F.col("is_valid")).select("capture_id", "provider", "kind", reason.alias("reason"))
    return report, rejects


def tripadvisor_manifest(body: Column) -> Column:
    """Text after the first 'pageManifest:' up to the first following '};', else NULL."""
    pattern = "(?s)pageManifest:(.*?)\\};"
    return F.when(body.rlike(pattern), F.regexp_extract(body, pattern, 1))


def ubereats_json_ld(body: Column) -> Column:
    """The first script element directly inside the element with id main-content."""
    return F.get(nested_inner(body, (".*", "\\sid=\"main-content\""), ("script", "")), 0)


def ubereats_query_state(body: Column) -> Column:
    """The escaped page-state script with every '\\u0022' turned into a double quote."""
    pattern = "(?s)<script\\b[^>]*\\sid=\"__REACT_QUERY_STATE__\"[^>]*>(.*?)</script>"
    return F.when(body.rlike(pattern),
                  F.replace(F.regexp_extract(body, pattern, 1), F.lit("\\u0022"), F.lit('"')))


def extract_embedded_json(captures: DataFrame) -> DataFrame:
    """JSON embedded in detail pages: one row per capture and source found."""
    details = captures.filter((F.col("kind") == "detail") & F.col("body").isNotNull()
                              & F.col("provider").isin("tripadvisor", "ubereats"))
    sources = F.when(F.col("provider") == "tripadvisor",
                     F.array(F.struct(F.lit("page_manifest").alias("source"),
                                      tripadvisor_manifest(F.col("body")).alias("payload"))))\
        .otherwise(F.array(F.struct(F.lit("json_ld").alias("source"), ubereats_json_ld(F.col("body")).alias("payload")),
                           F.struct(F.lit("query_state").alias("source"),
                                    ubereats_query_state(F.col("body")).alias("payload"))))
    exploded = details.select("capture_id", F.explode(sources).alias("s")).select("capture_id", "s.source", "s.payload")
    return (exploded.filter(F.col("payload").isNotNull())
            .withColumn("is_valid", is_json_document(F.col("payload"))))


def html_text(captures: DataFrame) -> DataFrame:
    """Every capture's body reduced to text."""
    return captures.select("capture_id", html_to_text(F.col("body")).alias("text"))


def url_attributes(captures: DataFrame) -> DataFrame:
    """Coordinates from '@lat,lon' URL segments and ids from review-page URLs."""
    segment = F.try_element_at(F.filter(F.split(F.col("final_url"), "/"), lambda s: s.contains("@")), F.lit(1))
    parts = F.split(segment, ",")
    lat = F.replace(F.try_element_at(parts, F.lit(1)), F.lit("@"), F.lit("")).try_cast("double")
    lon = F.try_element_at(parts, F.lit(2)).try_cast("double")
    review = F.split(F.substring_index(F.col("url"), "Restaurant_Review", -1), "-")
    has_review = F.col("url").contains("Restaurant_Review")
    geo_id = F.when(has_review, F.replace(F.try_element_at(review, F.lit(2)), F.lit("g"), F.lit("")))
    detail_id = F.when(has_review, F.replace(F.try_element_at(review, F.lit(3)), F.lit("d"), F.lit("")))
    return (captures.filter(segment.isNotNull() | has_review)
            .select("capture_id",
                    F.when(segment.isNotNull(), lat).alias("latitude"),
                    F.when(segment.isNotNull(), lon).alias("longitude"),
                    geo_id.alias("geo_id"), detail_id.alias("detail_id")))


class _Obj:
    """A JSON object kept as its ordered (key, value) pairs."""

    __slots__ = ("pairs",)

    def __init__(self, pairs):
        self.pairs = pairs


def flatten_json(text: str) -> list[tuple[str, str | None]]:
    """Leaves of one JSON document as (dotted path, text); a later duplicate path wins.

    Numbers and booleans keep their JSON spelling, strings are unquoted and
    null leaves stay as None; empty objects and lists give no leaf.
    """
    doc = json.loads(text, parse_float=str, parse_int=str, parse_constant=str, object_pairs_hook=_Obj)
    leaves: dict[str, str | None] = {}

    def walk(node, prefix, top=False):
        if isinstance(node, _Obj):
            children = ((key, value) for key, value in node.pairs)
        elif isinstance(node, list):
            children = ((str(i), value) for i, value in enumerate(node))
        else:
            leaf = "true" if node is True else "false" if node is False else node
            leaves.pop(prefix, None)
            leaves[prefix] = leaf
            return
        for key, value in children:
            walk(value, key if top else f"{prefix}.{key}")

    walk(doc, "", top=True)
    return [(_whole(path), _whole(value)) for path, value in leaves.items()]


def _whole(text: str | None) -> str | None:
    """The text with lone surrogate halves, which no encoding can store, replaced."""
    return text if text is None or text.isascii() else text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


FLATTEN_SCHEMA = "capture_id long, path string, value string"

# Bodies flattened per output chunk: keeps each emitted Arrow batch small even when
# bodies have many leaves.
FLATTEN_CHUNK = 64


def _flatten_batches(batches):
    for pdf in batches:
        for start in range(0, len(pdf), FLATTEN_CHUNK):
            part = pdf.iloc[start:start + FLATTEN_CHUNK]
            ids, paths, values = [], [], []
            for cid, body in zip(part["capture_id"].tolist(), part["body"].tolist()):
                for path, value in flatten_json(body):
                    ids.append(cid)
                    paths.append(path)
                    values.append(value)
            if ids:
                yield pd.DataFrame({"capture_id": ids, "path": paths, "value": values})


def flatten_payloads(captures: DataFrame) -> DataFrame:
    """Valid JSON bodies flattened to (capture_id, path, value) leaves."""
    valid = captures.filter(is_json_document(F.col("body"))).select("capture_id", "body")
    return valid.mapInPandas(_flatten_batches, FLATTEN_SCHEMA)


def provider_coverage(captures: DataFrame) -> DataFrame:
    """Captures, detail captures, error pages and distinct listings per provider and date."""
    err = F.coalesce(error_page(F.col("status"), F.col("body")), F.lit(False))
    return (captures.groupBy("provider", "scraping_date")
            .agg(F.count(F.lit(1)).alias("captures"),
                 F.count_if(F.col("kind") == "detail").alias("detail_captures"),
                 F.count_if(err).alias("error_captures"),
                 F.count_distinct(F.when(F.col("kind") == "detail", F.col("parent_key"))).alias("listings")))


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB)

_IS_ERROR = """(status = 503
  OR COALESCE(regexp_matches(body, '<h1\\b[^>]*>\\s*This page is not available\\s*</h1>'), false)
  OR COALESCE(regexp_matches(body, '<p\\b[^>]*>\\s*Oops! Something went wrong\\. Please try again\\.\\s*</p>'), false))"""

FLAG_ERROR_PAGES_SQL = f"""
SELECT capture_id, COALESCE({_IS_ERROR}, false) AS is_error FROM captures
"""

USABLE_CAPTURE_PER_URL_SQL = f"""
SELECT provider, url, min(capture_id) FILTER (WHERE status = 200 AND body IS NOT NULL AND NOT {_IS_ERROR}) AS capture_id,
       count(*) AS attempts
FROM captures GROUP BY provider, url
HAVING min(capture_id) FILTER (WHERE status = 200 AND body IS NOT NULL AND NOT {_IS_ERROR}) IS NOT NULL
"""

PROVIDER_COVERAGE_SQL = f"""
SELECT provider, scraping_date, count(*) AS captures, count(*) FILTER (WHERE kind = 'detail') AS detail_captures,
       count(*) FILTER (WHERE COALESCE({_IS_ERROR}, false)) AS error_captures,
       count(DISTINCT parent_key) FILTER (WHERE kind = 'detail') AS listings
FROM captures GROUP BY provider, scraping_date
"""

URL_ATTRIBUTES_SQL = """
WITH s AS (
  SELECT capture_id, url,
         list_filter(string_split(final_url, '/'), lambda x: contains(x, '@'))[1] AS seg,
         contains(url, 'Restaurant_Review') AS review,
         string_split(string_split(url, 'Restaurant_Review')[-1], '-') AS parts
  FROM captures)
SELECT capture_id,
       TRY_CAST(replace(string_split(seg, ',')[1], '@', '') AS DOUBLE) AS latitude,
       TRY_CAST(string_split(seg, ',')[2] AS DOUBLE) AS longitude,
       CASE WHEN review THEN replace(parts[2], 'g', '') END AS geo_id,
       CASE WHEN review THEN replace(parts[3], 'd', '') END AS detail_id
FROM s WHERE seg IS NOT NULL OR review
"""
