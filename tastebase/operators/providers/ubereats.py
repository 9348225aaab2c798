"""Uber Eats: search feeds (JSON) and store pages with JSON-LD and page state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tastebase.functions.clock import hhmm_to_twelve_hour
from tastebase.functions.jsontext import is_json_document
from tastebase.functions.text import drop_label, ustrip
from tastebase.functions.week import day_groups, with_week
from tastebase.operators.captures import ubereats_json_ld, ubereats_query_state
from tastebase.operators.providers import empty_strings, captures_of, ok_pages, string_or_list, with_valid_json

PROVIDER = "ubereats"

FEED_SCHEMA = (
    "data struct<feedItems array<struct<store struct<storeUuid string, title struct<text string>, "
    "actionUrl string>>>, meta struct<hasMore string, offset string>>"
)
JSON_LD_SCHEMA = (
    "`@id` string, address struct<streetAddress string, addressLocality string, addressRegion string, "
    "postalCode string, addressCountry string>, aggregateRating struct<ratingValue string>, "
    "servesCuisine string, openingHoursSpecification array<struct<dayOfWeek string, opens string, closes string>>, "
    "image string, geo struct<latitude string, longitude string>"
)
STATE_SCHEMA = (
    "queries array<struct<queryHash string, state struct<data struct<catalogSectionsMap map<string, "
    "array<struct<payload struct<standardItemsPayload struct<catalogItems array<struct<"
    "uuid string, title string, itemDescription string, imageUrl string>>>>>>>>>>>"
)

# Marker of the store query in the page state.
STORE_QUERY = "getStoreV1"


def feed_stores(captures: DataFrame) -> DataFrame:
    """Feed items that carry a store, from valid search captures, with their position."""
    search = with_valid_json(captures_of(captures, PROVIDER, "search"))
    items = search.select("capture_id", "url", "start_place", "page_no", "scraping_date",
                          F.posexplode(F.from_json("body", FEED_SCHEMA)["data"]["feedItems"]).alias("pos", "item"))
    return (items.filter(F.col("item.store").isNotNull())
            .select("capture_id", "url", "start_place", "page_no", "scraping_date", F.col("pos").cast("int").alias("pos"),
                    F.col("item.store.storeUuid").alias("uuid"), F.col("item.store.title.text").alias("name"),
                    F.col("item.store.actionUrl").alias("action_url")))


def store_pages(captures: DataFrame) -> DataFrame:
    """Detail captures with their JSON-LD text and whether it parses."""
    pages = ok_pages(captures_of(captures, PROVIDER, "detail"))
    # Exploded, so that a filter on the text or its validity does not walk every page a second time.
    ld = F.explode(F.array(ubereats_json_ld(F.col("body"))))
    return (pages.select("capture_id", "url", "parent_key", "scraping_date", ld.alias("json_ld"))
            .withColumn("ld_valid", is_json_document("json_ld")))


def hour_items(ld: Column) -> Column:
    """``array<struct<day, range>>``: every (day, range) of the opening-hours entries, in entry order."""
    def entry(e: Column) -> Column:
        text = F.concat(hhmm_to_twelve_hour(e["opens"]), F.lit(" - "), hhmm_to_twelve_hour(e["closes"]))
        days = F.coalesce(string_or_list(e["dayOfWeek"]), empty_strings())
        return F.transform(days, lambda d: F.struct(d.alias("day"), text.alias("range")))
    return F.flatten(F.transform(ld["openingHoursSpecification"], entry))


def structured_data(captures: DataFrame) -> DataFrame:
    """Parsed JSON-LD of every detail capture whose JSON-LD is valid, with its week of hours."""
    pages = store_pages(captures).filter("ld_valid")
    parsed = pages.select("capture_id", "parent_key", "scraping_date", F.from_json("json_ld", JSON_LD_SCHEMA).alias("ld"))
    return with_week(parsed, hour_items(F.col("ld")), accumulate=True)


def compose_address(a: Column) -> Column:
    def part(name: str) -> Column:
        return F.coalesce(a[name], F.lit(""))
    return drop_label(F.concat(part("streetAddress"), F.lit(", "), part("addressLocality"), F.lit(", "),
                               part("addressRegion"), F.lit(" "), part("postalCode"), F.lit(", "),
                               part("addressCountry")))


def latest_store_data(sd: DataFrame) -> DataFrame:
    """Per store key, the valid structured data of its highest capture_id."""
    return (sd.groupBy("parent_key")
            .agg(F.max_by(F.struct("capture_id", "ld", "open_closed_time"), F.col("capture_id")).alias("d"))
            .select(F.col("parent_key").alias("uuid"), F.col("d.capture_id").alias("detail_capture_id"),
                    F.col("d.ld").alias("ld"), F.col("d.open_closed_time").alias("open_closed_time")))


def listings(captures: DataFrame) -> DataFrame:
    """Feed stores joined to their store page's structured data; a store without one gives no row."""
    return join_store_data(feed_stores(captures), structured_data(captures))


def join_store_data(stores: DataFrame, sd: DataFrame) -> DataFrame:
    """Join feed stores to the latest valid structured data of their store page."""
    ld = F.col("ld")
    images = string_or_list(ld["image"])
    joined = stores.join(latest_store_data(sd), "uuid", "inner")
    return joined.select(
        "capture_id", "pos", "uuid", "name",
        compose_address(ld["address"]).alias("address"),
        ld["aggregateRating"]["ratingValue"].try_cast("double").alias("rating"),
        F.coalesce(string_or_list(ld["servesCuisine"]), empty_strings()).alias("types"),
        ld["@id"].alias("url"),
        ld["geo"]["latitude"].try_cast("double").alias("latitude"),
        ld["geo"]["longitude"].try_cast("double").alias("longitude"),
        "scraping_date",
        F.when(F.size(F.coalesce(images, empty_strings())) > 0, F.array(F.element_at(images, -1)))
        .otherwise(empty_strings()).alias("images"),
        F.lit("").alias("description"),
        "detail_capture_id", "open_closed_time")


def hours(captures: DataFrame) -> DataFrame:
    """Per detail capture and day: that day's ranges in entry order, repeats kept (built within the page)."""
    sd = structured_data(captures)
    rows = sd.select("capture_id", F.explode(day_groups(hour_items(F.col("ld")))).alias("g"))
    return rows.select("capture_id", F.lit(0).alias("pos"), F.col("g.day").alias("day"), F.col("g.ranges").alias("ranges"))


def menu(captures: DataFrame) -> DataFrame:
    """Every catalog item of every section of the store query in the page state."""
    pages = ok_pages(captures_of(captures, PROVIDER, "detail"))
    state = pages.select("capture_id", "parent_key", ubereats_query_state(F.col("body")).alias("state"))
    queries = (state.filter(is_json_document(F.col("state")))
               .select("capture_id", "parent_key",
                       F.posexplode(F.from_json("state", STATE_SCHEMA)["queries"]).alias("query_pos", "q"))
               .filter(F.col("q.queryHash").contains(STORE_QUERY)))
    sections = queries.select("capture_id", "parent_key", "query_pos",
                              F.posexplode("q.state.data.catalogSectionsMap").alias("section_pos", "section_key",
                                                                                    "entries"))
    entries = sections.select("capture_id", "parent_key", "query_pos", "section_pos", "section_key",
                              F.posexplode("entries").alias("entry_pos", "e"))
    items = entries.select("capture_id", "parent_key", "query_pos", "section_pos", "section_key", "entry_pos",
                           F.posexplode("e.payload.standardItemsPayload.catalogItems").alias("item_pos", "i"))
    image = F.col("i.imageUrl")
    return items.select(
        "capture_id", *[F.col(c).cast("int").alias(c) if c != "section_key" else F.col(c)
                        for c in ("query_pos", "section_key", "entry_pos", "item_pos")],
        F.col("i.uuid").alias("uuid"), F.col("parent_key").alias("restaurant_uuid"),
        F.col("i.title").alias("name"),
        F.coalesce(F.col("i.itemDescription"), F.lit("")).alias("description"),
        F.when(image.isNotNull() & (ustrip(image) != ""), F.array(image)).otherwise(empty_strings()).alias("images"),
        F.col("section_pos").cast("int").alias("section_pos"))


def store_links(captures: DataFrame) -> DataFrame:
    """Store actionUrl values of search feeds, in feed order."""
    return feed_stores(captures).filter(F.col("action_url").isNotNull()).select(
        "capture_id", "url", "start_place", "pos", F.col("action_url").alias("href"))


def feed_meta(captures: DataFrame) -> DataFrame:
    search = with_valid_json(captures_of(captures, PROVIDER, "search"))
    return search.select("capture_id", "start_place", "page_no", F.from_json("body", FEED_SCHEMA)["data"]["meta"]
                         .alias("meta"))

