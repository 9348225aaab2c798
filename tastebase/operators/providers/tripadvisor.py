"""Tripadvisor: detail pages carrying JSON strings inside a page manifest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tastebase.functions.clock import parse_hhmm, twelve_hour
from tastebase.functions.html import all_tags, attr_values, class_has, first_tag
from tastebase.functions.jsontext import is_json_document
from tastebase.functions.markup import nested_inner
from tastebase.functions.text import decode_entities, drop_label, ustrip
from tastebase.functions.week import with_week
from tastebase.operators.captures import tripadvisor_manifest
from tastebase.operators.providers import empty_strings, captures_of, ok_pages

PROVIDER = "tripadvisor"

MANIFEST_SCHEMA = "urqlCache struct<results map<string, struct<data string>>>"
LISTINGS_KEY = "RestaurantPresentation_searchRestaurantsByGeo"
MENU_KEY = "menuResponse"
LISTINGS_SCHEMA = (
    LISTINGS_KEY + " struct<restaurants array<struct<external_reference struct<id string>, name string, "
    "localizedRealtimeAddress string, reviewSummary struct<rating string>, "
    "topTags array<struct<secondary_name string, tag struct<localizedName string>>>, "
    "open_hours struct<schedule map<string, array<struct<open_time string, close_time string>>>>, "
    "menu struct<has_provider string>>>>"
)
MENU_SCHEMA = (
    MENU_KEY + " struct<providerMenu struct<menu array<struct<sections array<struct<items array<struct<"
    "title string, description string, prices array<struct<title string, unit string>>>>>>>>>>"
)

# Schedule keys and the day names they stand for.
SCHEDULE_DAYS = {"sun": "Sunday", "mon": "Monday", "tue": "Tuesday", "wed": "Wednesday",
                 "thu": "Thursday", "fri": "Friday", "sat": "Saturday"}

# A full photo page; a page this long may have a next page.
FULL_PHOTO_PAGE = 48


def has_session(body: Column) -> Column:
    """The page-model script names a non-empty session uid."""
    pattern = "(?s)define\\('page-model'.*?\"session\"\\s*:\\s*\\{[^{}]*\"uid\"\\s*:\\s*(\"[^\"]+\"|[1-9][0-9]*)"
    return F.coalesce(body.rlike(pattern), F.lit(False))


def about_text(body: Column) -> Column:
    """First text of the div following the div whose text contains 'About'; '' if none."""
    pattern = "(?s)<div\\b[^>]*>[^<]*About[^<]*</div>\\s*<div\\b[^>]*>([^<]*)"
    return F.when(body.rlike(pattern), decode_entities(F.regexp_extract(body, pattern, 1))).otherwise(F.lit(""))


def manifest_entries(captures: DataFrame) -> DataFrame:
    """Detail pages with a valid manifest: one row per urqlCache result data string."""
    pages = ok_pages(captures_of(captures, PROVIDER, "detail"))
    manifest = tripadvisor_manifest(F.col("body"))
    parsed = (pages.select("capture_id", "url", "scraping_date", "parent_key",
                           has_session(F.col("body")).alias("has_session"),
                           about_text(F.col("body")).alias("description"),
                           manifest.alias("manifest"))
              .filter(is_json_document(F.col("manifest"))))
    return parsed.select("capture_id", "url", "scraping_date", "parent_key", "has_session", "description",
                         F.posexplode(F.from_json("manifest", MANIFEST_SCHEMA)["urqlCache"]["results"])
                         .alias("entry_pos", "entry_key", "entry"))


def raw_listings(captures: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """Every restaurant entry of a session page, with its page fields.

    ``entries`` may be manifest entries already parsed by the caller.
    """
    entries = (entries if entries is not None else manifest_entries(captures)).filter("has_session")
    data = F.col("entry.data")
    rows = (entries.filter(data.contains(LISTINGS_KEY))
            .select("capture_id", "url", "scraping_date", "description", "entry_pos",
                    F.posexplode(F.from_json(data, LISTINGS_SCHEMA)[LISTINGS_KEY]["restaurants"]).alias("pos", "r")))
    return rows


def listings(captures: DataFrame, with_hours: bool = False, entries: DataFrame | None = None) -> DataFrame:
    """One listing per restaurant entry; URL and description are the page's.

    With ``with_hours`` each row also carries its week of hours, built from
    the entry's own schedule.
    """
    r = F.col("r")
    rating = r["reviewSummary"]["rating"].try_cast("double")
    rows = raw_listings(captures, entries)
    extra = []
    if with_hours:
        rows = with_week(rows, day_entries(r["open_hours"]["schedule"]))
        extra = ["open_closed_time"]
    return rows.select(
        "capture_id", F.col("pos").cast("int").alias("pos"),
        r["external_reference"]["id"].alias("uuid"),
        r["name"].alias("name"),
        drop_label(r["localizedRealtimeAddress"]).alias("address"),
        F.when(rating == -1, F.lit(0.0)).otherwise(rating).alias("rating"),
        F.coalesce(F.transform(F.filter(r["topTags"], lambda t: t["secondary_name"].isNull()),
                               lambda t: t["tag"]["localizedName"]), empty_strings()).alias("types"),
        "url",
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"),
        "scraping_date", "description", *extra)


def menu(captures: DataFrame, entries: DataFrame | None = None, with_prices: bool = False) -> DataFrame:
    """One row per item price, once per listing that has a menu provider.

    ``with_prices`` adds the titles of item and price and the unit as the page has them.
    """
    parsed = entries if entries is not None else manifest_entries(captures)
    with_menu = (raw_listings(captures, parsed)
                 .filter(F.lower(F.col("r.menu.has_provider")) == "true")
                 .select("capture_id", F.col("pos").alias("listing_pos"),
                         F.col("r.external_reference.id").alias("restaurant_uuid")))
    menus = (parsed.filter("has_session").filter(F.col("entry.data").contains(MENU_KEY))
             .select("capture_id", F.posexplode(F.from_json("entry.data", MENU_SCHEMA)[MENU_KEY]["providerMenu"]["menu"])
                     .alias("menu_pos", "m")))
    sections = menus.select("capture_id", "menu_pos", F.posexplode("m.sections").alias("section_pos", "s"))
    items = sections.select("capture_id", "menu_pos", "section_pos", F.posexplode("s.items").alias("item_pos", "i"))
    prices = items.select("capture_id", "menu_pos", "section_pos", "item_pos",
                          F.col("i.title").alias("title"), F.col("i.description").alias("item_description"),
                          F.posexplode("i.prices").alias("price_pos", "p"))
    name = ustrip(F.concat_ws(" ", F.nullif(F.col("title"), F.lit("")), F.nullif(F.col("p.title"), F.lit("")),
                              F.nullif(F.col("p.unit"), F.lit(""))))
    rows = prices.select("capture_id", "menu_pos", "section_pos", "item_pos", "price_pos",
                         name.alias("name"), F.coalesce("item_description", F.lit("")).alias("description"),
                         F.col("title").alias("item_title"), F.col("p.title").alias("price_title"), F.col("p.unit").alias("price_unit"))
    return with_menu.join(rows, "capture_id").select(
        "capture_id", "restaurant_uuid", F.col("listing_pos").cast("int").alias("listing_pos"),
        *[F.col(c).cast("int").alias(c) for c in ("menu_pos", "section_pos", "item_pos", "price_pos")],
        F.md5(F.upper(F.col("name"))).alias("uuid"), "name", "description",
        empty_strings().alias("images"), *(("item_title", "price_title", "price_unit") if with_prices else ()))


def _clock(text: Column) -> Column:
    hour, minute = parse_hhmm(text)
    return twelve_hour(hour, minute)


def day_entries(schedule: Column) -> Column:
    """A listing's schedule map as ``array<struct<day, ranges>>``: all ranges of a day in one string."""
    def entry(e: Column) -> Column:
        day = F.lit(None).cast("string")
        for key, name in SCHEDULE_DAYS.items():
            day = F.when(e["key"] == key, F.lit(name)).otherwise(day)
        text = F.array_join(F.transform(F.coalesce(e["value"], F.array()),
                                        lambda s: F.concat(_clock(s["open_time"]), F.lit(" - "),
                                                           _clock(s["close_time"]))), ", ")
        return F.struct(day.alias("day"), F.array(text).alias("ranges"))
    return F.transform(F.map_entries(schedule), entry)


def hours(captures: DataFrame) -> DataFrame:
    """One row per known schedule day of each listing: all ranges in one string."""
    base = raw_listings(captures).select("capture_id", "pos", F.col("r.external_reference.id").alias("uuid"),
                                         F.explode(day_entries(F.col("r.open_hours.schedule"))).alias("e"))
    return (base.filter(F.col("e.day").isNotNull())
            .select("capture_id", F.col("pos").cast("int").alias("pos"), F.col("e.day").alias("day"),
                    F.col("e.ranges").alias("ranges"), "uuid"))


def photo_urls(body: Column) -> Column:
    """data-lazyurl of every img element, in document order."""
    return attr_values(all_tags(body, "img"), "data-lazyurl")


def result_links(captures: DataFrame) -> DataFrame:
    """Detail links of result lists, or region links when the page has any."""
    pages = ok_pages(captures_of(captures, PROVIDER, "search"))
    region_blocks = nested_inner("body", ("div|ul", class_has("(?:geo_entry|geoList)")))
    detail_blocks = nested_inner("body", ("div", "(?:class|data-test)=\"[^\"]*_list_item"))
    regions = F.flatten(F.transform(region_blocks, lambda b: attr_values(all_tags(b, "a"), "href")))
    detail = F.flatten(F.transform(detail_blocks, lambda b: attr_values(all_tags(b, "a"), "href")))
    links = F.when(F.size(regions) > 0, F.transform(regions, lambda h: F.struct(F.lit("region").alias("link_kind"),
                                                                                   h.alias("href"))))\
        .otherwise(F.transform(detail, lambda h: F.struct(F.lit("detail").alias("link_kind"), h.alias("href"))))
    return pages.select("capture_id", "url", "start_place", F.posexplode(links).alias("pos", "l"))\
        .select("capture_id", "url", "start_place", "pos", "l.link_kind", "l.href")


def next_link(body: Column) -> Column:
    """href of the 'next' pagination link of a result page, else NULL."""
    tag = first_tag(body, "a", "class=\"[^\"]*\\bnext\\b[^\"]*\"")
    return F.when(tag.isNotNull(), F.regexp_extract(tag, "\\shref=\"([^\"]*)\"", 1))


def listing_page_key(url: Column) -> Column:
    """Listing key (detail id) of a review-page URL."""
    review = F.split(F.substring_index(url, "Restaurant_Review", -1), "-")
    return F.when(url.contains("Restaurant_Review"), F.replace(F.try_element_at(review, F.lit(3)), F.lit("d"), F.lit("")))

