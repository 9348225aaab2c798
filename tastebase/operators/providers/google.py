"""Google Maps: rendered place pages and result lists (HTML)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tastebase.functions.html import (all_inner, all_tags, attr_is, attr_value, attr_values, class_has, first_inner,
                                      first_tag, element_text, open_tag)
from tastebase.functions.markup import nested_inner
from tastebase.functions.text import content_key, drop_label
from tastebase.functions.week import with_week
from tastebase.operators.providers import empty_strings, captures_of, ok_pages

PROVIDER = "google_restaurant"

# Size written into photo URLs so the full-size image is fetched.
FULL_SIZE = "w1920-h1080"

# Characters and the literal text removed from Google hours labels.
HOURS_DELETED = ("\u202f", "\u2013", "u202f")


def place_fields(body: Column, final_url: Column) -> dict[str, Column]:
    """Name, address, rating text, category and URL coordinates of a place page."""
    name = F.when(first_inner(body, "h1").isNotNull(), element_text(first_inner(body, "h1")))
    label = attr_value(first_tag(body, "button", attr_is("data-item-id", "address")), "aria-label")
    rating_text = first_inner(body, "div", class_has("fontDisplayLarge"))
    category = first_inner(body, "button", attr_is("jsaction", "pane.rating.category"))
    segment = F.try_element_at(F.filter(F.split(final_url, "/"), lambda s: s.contains("@")), F.lit(1))
    parts = F.split(segment, ",")
    return {
        "name": name,
        "address_label": label,
        "rating": F.trim(element_text(rating_text)).try_cast("double"),
        "types": F.when(category.isNotNull(), F.array(element_text(category))).otherwise(empty_strings()),
        "latitude": F.replace(F.try_element_at(parts, F.lit(1)), F.lit("@"), F.lit("")).try_cast("double"),
        "longitude": F.try_element_at(parts, F.lit(2)).try_cast("double"),
    }


def incomplete_reason(f: dict[str, Column]) -> Column:
    """Why a place page gives no listing, NULL when it is complete."""
    return (F.when(f["name"].isNull(), F.lit("no name"))
            .when(f["address_label"].isNull(), F.lit("no address"))
            .when(f["rating"].isNull(), F.lit("no numeric rating"))
            .when(f["latitude"].isNull() | f["longitude"].isNull(), F.lit("no coordinates")))


def parsed_places(captures: DataFrame, with_page_details: bool = False) -> DataFrame:
    """Place pages with their listing fields; optionally also the week of hours and photos."""
    pages = ok_pages(captures_of(captures, PROVIDER, "detail"))
    f = place_fields(F.col("body"), F.col("final_url"))
    extra = []
    if with_page_details:
        pages = with_week(pages, day_entries(F.col("body")))
        extra = ["open_closed_time", F.coalesce(photo_urls(F.col("body")), empty_strings()).alias("images")]
    return pages.select("capture_id", "url", "scraping_date", *[c.alias(k) for k, c in f.items()],
                        incomplete_reason(f).alias("reject_reason"), *extra)


def listings_and_rejects(captures: DataFrame, with_page_details: bool = False) -> tuple[DataFrame, DataFrame]:
    """One listing per complete place page; incomplete pages with the reason.

    With ``with_page_details`` the listing rows also carry the page's week of
    hours and full-size photos, read from the same page in the same pass.
    """
    places = parsed_places(captures, with_page_details)
    extra = ["open_closed_time", "images"] if with_page_details else []
    rows = places.filter(F.col("reject_reason").isNull()).select(
        "capture_id", F.lit(0).alias("pos"),
        content_key(F.col("url")).alias("uuid"),
        "name",
        drop_label(F.col("address_label")).alias("address"),
        "rating", "types", "url", "latitude", "longitude", "scraping_date", *extra)
    rejects = places.filter(F.col("reject_reason").isNotNull()).select(
        "capture_id", F.lit(PROVIDER).alias("provider"), F.col("reject_reason").alias("reason"))
    return rows, rejects


def listings(captures: DataFrame) -> DataFrame:
    return listings_and_rejects(captures)[0]


def day_entries(body: Column) -> Column:
    """Rows of the opening-hours table as ``array<struct<day, ranges>>``: day and cleaned label."""
    table = first_inner(body, "table", class_has("fontBodyMedium"))

    def row(tr: Column) -> Column:
        cells = F.regexp_extract_all(tr, F.lit("(?s)(<td\\b[^>]*>.*?(?:</td>|\\z))"), F.lit(1))
        second_tag = F.regexp_extract(F.try_element_at(cells, F.lit(2)), open_tag("td"), 0)
        label = F.coalesce(attr_value(second_tag, "aria-label"), F.lit(""))
        for deleted in HOURS_DELETED:
            label = F.replace(label, F.lit(deleted), F.lit(""))
        label = F.replace(label, F.lit("to"), F.lit("-"))
        day = element_text(first_inner(F.try_element_at(cells, F.lit(1)), "div"))
        return F.struct(day.alias("day"), F.array(label).alias("ranges"))
    return F.transform(all_inner(table, "tr"), row)


def hours(captures: DataFrame) -> DataFrame:
    """One row per table row of the opening-hours table: day and cleaned label."""
    pages = ok_pages(captures_of(captures, PROVIDER, "detail"))
    rows = pages.select("capture_id", F.posexplode(day_entries(F.col("body"))).alias("pos", "e"))
    return rows.select("capture_id", F.col("pos").cast("int").alias("pos"), F.col("e.day").alias("day"),
                       F.col("e.ranges").alias("ranges"))


def week_hours(captures: DataFrame) -> DataFrame:
    """(capture_id, open_closed_time) of every place page, built within the page."""
    pages = ok_pages(captures_of(captures, PROVIDER, "detail"))
    return with_week(pages, day_entries(F.col("body"))).select("capture_id", "open_closed_time")


def photo_urls(body: Column) -> Column:
    """Full-size photo URLs from the CSS of every photo tile, in document order.

    The URL is the style text after the last 'url("' up to the next '")';
    tiles without one are skipped.
    """
    styles = attr_values(all_tags(body, "div", attr_is("role", "img")), "style")
    tails = F.transform(F.filter(styles, lambda s: s.contains('url("')), lambda s: F.substring_index(s, 'url("', -1))
    urls = F.transform(F.filter(tails, lambda t: t.contains('")')), lambda t: F.substring_index(t, '")', 1))
    return F.transform(urls, lambda u: F.regexp_replace(u, "w[0-9]+-h[0-9]+", FULL_SIZE))


def normalize_images(captures: DataFrame) -> DataFrame:
    """One row per status-200 place page: its full-size photo URLs ([] without tiles or body)."""
    pages = captures_of(captures, PROVIDER, "detail").filter(F.col("status") == 200)
    return pages.select("capture_id", F.coalesce(photo_urls(F.col("body")), empty_strings()).alias("images"))


def result_links(captures: DataFrame) -> DataFrame:
    """Links inside the result blocks of search pages, in document order."""
    pages = ok_pages(captures_of(captures, PROVIDER, "search"))
    blocks = nested_inner("body", ("div", "jsaction=\"mouseover:pane"))
    hrefs = F.flatten(F.transform(blocks, lambda b: attr_values(all_tags(b, "a"), "href")))
    return pages.select("capture_id", "url", "start_place", F.posexplode(hrefs).alias("pos", "href"))
