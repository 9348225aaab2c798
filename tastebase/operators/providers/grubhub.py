"""Grubhub: JSON API responses (search results and restaurant details)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tastebase.functions.clock import parse_hhmm, twelve_hour
from tastebase.functions.jsontext import is_json_document
from tastebase.functions.text import drop_label
from tastebase.functions.urls import origin
from tastebase.operators.providers import empty_strings, captures_of, with_valid_json

PROVIDER = "grubhub"

_IMAGE = "struct<base_url string, public_id string, format string>"
SEARCH_SCHEMA = (
    "results array<struct<restaurant_id string, name string, description string, merchant_url_path string, "
    "cuisines array<string>, ratings struct<rating_bayesian10_point string>, media_image " + _IMAGE + ", "
    "address struct<street_address string, address_locality string, address_region string, "
    "postal_code string, latitude string, longitude string>>>, "
    "pager struct<current_page string, total_pages string>"
)
DETAIL_SCHEMA = (
    "restaurant_availability struct<available_hours array<struct<day_of_week string, time_ranges array<string>>>>, "
    "restaurant struct<menu_category_list array<struct<name string, menu_item_list array<string>>>>"
)
ITEM_SCHEMA = "uuid string, id string, restaurant_id string, name string, description string, media_image " + _IMAGE

# Grubhub day numbers: 1 is Monday ... 7 is Sunday.
DAY_NUMBERS = {"1": "Monday", "2": "Tuesday", "3": "Wednesday", "4": "Thursday", "5": "Friday",
               "6": "Saturday", "7": "Sunday"}

# Grubhub hours are shifted by this many hours (no zone or DST handling).
SHIFT_HOURS = -5


def _image_url(img: Column) -> Column:
    return F.concat(F.coalesce(img["base_url"], F.lit("")), F.coalesce(img["public_id"], F.lit("")),
                    F.lit("."), F.coalesce(img["format"], F.lit("")))


def compose_address(a: Column) -> Column:
    """street locality, region postal; missing parts ''; label removed, stripped."""
    def part(name: str) -> Column:
        return F.coalesce(a[name], F.lit(""))
    return drop_label(F.concat(part("street_address"), F.lit(" "), part("address_locality"), F.lit(", "),
                               part("address_region"), F.lit(" "), part("postal_code")))


def search_results(captures: DataFrame) -> DataFrame:
    """Valid search captures with each results[] entry and its position."""
    search = with_valid_json(captures_of(captures, PROVIDER, "search"))
    parsed = search.select("capture_id", "url", "start_place", "page_no", "scraping_date", "centre_lat", "centre_lon",
                           F.from_json("body", SEARCH_SCHEMA).alias("j"))
    return parsed.select("*", F.posexplode("j.results").alias("pos", "r")).drop("j")


def listings(captures: DataFrame) -> DataFrame:
    """One listing per search result, with address, ten-point rating, URL and first image."""
    r = F.col("r")
    return search_results(captures).select(
        "capture_id", F.col("pos").cast("int").alias("pos"),
        r["restaurant_id"].alias("uuid"),
        r["name"].alias("name"),
        compose_address(r["address"]).alias("address"),
        r["ratings"]["rating_bayesian10_point"].try_cast("double").alias("rating"),
        F.coalesce(r["cuisines"], empty_strings()).alias("types"),
        F.concat(origin(F.col("url")), F.lit("/restaurant/"), r["merchant_url_path"], F.lit("/"),
                 r["restaurant_id"]).alias("url"),
        F.coalesce(r["address"]["latitude"].try_cast("double"), F.col("centre_lat")).alias("latitude"),
        F.coalesce(r["address"]["longitude"].try_cast("double"), F.col("centre_lon")).alias("longitude"),
        "scraping_date",
        F.coalesce(r["description"], F.lit("")).alias("description"),
        F.when(r["media_image"].isNotNull(), F.array(_image_url(r["media_image"])))
        .otherwise(F.array(F.lit(""))).alias("images"))


def details(captures: DataFrame) -> DataFrame:
    detail = with_valid_json(captures_of(captures, PROVIDER, "detail"))
    return detail.select("capture_id", "parent_key", "scraping_date", F.from_json("body", DETAIL_SCHEMA).alias("j"))


def menu(captures: DataFrame) -> DataFrame:
    """One menu row per item of every category of a restaurant detail response."""
    cats = details(captures).select("capture_id", F.posexplode("j.restaurant.menu_category_list").alias("category_pos", "c"))
    items = cats.select("capture_id", "category_pos", F.col("c.name").alias("category"),
                        F.posexplode("c.menu_item_list").alias("item_pos", "item"))
    items = items.withColumn("i", F.from_json("item", ITEM_SCHEMA))
    # A uuid field that holds null still counts: such an item has no key, not its id.
    has_uuid = F.array_contains(F.json_object_keys("item"), "uuid")
    i = F.col("i")
    return items.select(
        "capture_id", F.col("category_pos").cast("int").alias("category_pos"),
        F.col("item_pos").cast("int").alias("item_pos"),
        F.when(has_uuid, i["uuid"]).otherwise(i["id"]).alias("uuid"),
        i["restaurant_id"].alias("restaurant_uuid"),
        i["name"].alias("name"),
        F.coalesce(i["description"], F.lit("")).alias("description"),
        F.when(i["media_image"].isNotNull(), F.array(_image_url(i["media_image"]))).otherwise(empty_strings())
        .alias("images"),
        "category")


def _shifted(text: Column, shift_hours: int) -> Column:
    hour, minute = parse_hhmm(F.trim(text))
    total = F.pmod(hour * 60 + minute + F.lit(shift_hours * 60), F.lit(24 * 60))
    return twelve_hour(F.floor(total / 60).cast("int"), (total % 60).cast("int"), upper_with_minutes=True)


def day_entries(available_hours: Column, shift_hours: int = SHIFT_HOURS) -> Column:
    """``array<struct<day, ranges>>`` of an availability list: first range of each day, shifted."""
    def entry(h: Column) -> Column:
        day = F.lit(None).cast("string")
        for number, name in DAY_NUMBERS.items():
            day = F.when(h["day_of_week"] == number, F.lit(name)).otherwise(day)
        first = F.try_element_at(h["time_ranges"], F.lit(1))
        ends = F.split(first, "-")
        text = F.when(first.contains("-"),
                      F.concat(_shifted(F.try_element_at(ends, F.lit(1)), shift_hours), F.lit(" - "),
                               _shifted(F.try_element_at(ends, F.lit(2)), shift_hours))).otherwise(first)
        return F.struct(day.alias("day"), F.array(text).alias("ranges"))
    return F.transform(available_hours, entry)


def hours(captures: DataFrame, shift_hours: int = SHIFT_HOURS) -> DataFrame:
    """First range of each day shifted by ``shift_hours`` and written in 12-hour form."""
    entries = day_entries(F.col("j.restaurant_availability.available_hours"), shift_hours)
    rows = details(captures).select("capture_id", F.posexplode(entries).alias("pos", "e"))
    return rows.select("capture_id", F.col("pos").cast("int").alias("pos"), F.col("e.day").alias("day"),
                       F.col("e.ranges").alias("ranges"))


def detail_day_entries(body: Column) -> Column:
    """Day rows of one detail response (NULL when the body is not one JSON document)."""
    parsed = F.from_json(body, DETAIL_SCHEMA)
    return F.when(is_json_document(body), day_entries(parsed["restaurant_availability"]["available_hours"]))
