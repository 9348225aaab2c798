"""Named catalog jobs over a folder of stored tables.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs
that store results write them below a fresh folder under the session's
checkpoint root (see :func:`tastebase.session.scratch_dir`) and return what
they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tastebase.operators import (captures, catalog, dedup, feed, hours, ids, links, listings, menus, photos, seeds, store,
                                 text_jobs, venues)
from tastebase.operators.ids import max_id
from tastebase.operators.providers import google, grubhub, tripadvisor, ubereats, yelp
from tastebase.plans import catalog_build
from tastebase.session import configure, scratch_dir
from tastebase.sources.tables import read_table, table_path
from tastebase.streaming import ingest

# Load time stamped on rating observations by the catalog jobs unless given.
DEFAULT_RUN_TS = "2026-09-01 00:00:00"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(configure(spark), tables_dir, name)


# ---------------------------------------------------------------- merging

def duplicates_by_coordinates(spark, tables_dir):
    """Groups of listings sharing exactly the same non-null coordinates."""
    return dedup.duplicates_by_coordinates(_t(spark, tables_dir, "restaurants"))


def duplicates_by_name_address(spark, tables_dir):
    """Groups of listings with the same name and address, ignoring case and accents."""
    return dedup.duplicates_by_name_address(_t(spark, tables_dir, "restaurants"))


def merge_by_coordinates(spark, tables_dir, out_dir: str | None = None):
    """First merge pass: each equal-coordinate group collapsed to its lowest id; the id map is stored as ``id_map``."""
    result = dedup.merge_by_coordinates(_t(spark, tables_dir, "restaurants"))
    result.id_map.write.mode("overwrite").parquet(f"{out_dir or scratch_dir(spark, 'merge_by_coordinates')}/id_map")
    return result.merged.select("id", "uuid", "name", "address", "rating", "latitude", "longitude")


def merge_by_name_address(spark, tables_dir, out_dir: str | None = None):
    """Name-and-address merge on the stored rows; the id map is stored as ``id_map``."""
    result = dedup.merge_by_name_address(_t(spark, tables_dir, "restaurants"))
    result.id_map.write.mode("overwrite").parquet(f"{out_dir or scratch_dir(spark, 'merge_by_name_address')}/id_map")
    return result.merged.select("id", "uuid", "name", "address", "rating")


def consolidation_id_map(spark, tables_dir):
    """For every listing: its final survivor and that survivor's final uuid."""
    return dedup.consolidate(_t(spark, tables_dir, "restaurants")).id_map


def cluster_size_report(spark, tables_dir):
    """Group sizes of both merge passes, exposing implausible clusters."""
    return dedup.cluster_size_report(dedup.consolidate(_t(spark, tables_dir, "restaurants")))


def repoint_menu(spark, tables_dir):
    """Menu rows moved to their listing's final survivor, restaurant_uuid refreshed."""
    id_map = dedup.consolidate(_t(spark, tables_dir, "restaurants")).id_map
    menu = _t(spark, tables_dir, "menu_items")
    return dedup.repoint_menu(menu, id_map).select("id", "uuid", "name", "restaurant_id", "restaurant_uuid")


def propagate_merged_uuid(spark, tables_dir):
    """Rating rows of merged listings carry the final uuid; row count unchanged."""
    id_map = dedup.consolidate(_t(spark, tables_dir, "restaurants")).id_map
    rating = _t(spark, tables_dir, "rating")
    return dedup.propagate_merged_uuid(rating, id_map).select(
        "id", "restaurant_id", "restaurant_uuid", "uuid", "provider", "rating", "created_at")


def remove_merged(spark, tables_dir):
    """Listings that survive both merge passes, with their stored columns."""
    restaurants = _t(spark, tables_dir, "restaurants")
    id_map = dedup.consolidate(restaurants).id_map
    return dedup.remove_merged(restaurants, id_map).select("id", "uuid", "name", "rating")


def merged_cluster_members(spark, tables_dir):
    """Every merged listing beside its final survivor, flagging members with a different name."""
    restaurants = _t(spark, tables_dir, "restaurants")
    return dedup.merged_cluster_members(restaurants, dedup.consolidate(restaurants).id_map)


def provider_rating_profile(spark, tables_dir):
    """Rating scale and coverage per provider in the stored listings."""
    return catalog.provider_rating_profile(_t(spark, tables_dir, "restaurants"))


def menu_coverage(spark, tables_dir):
    """Per provider: how many stored listings have menu rows, and how many menu rows lack a dish key."""
    return catalog.menu_coverage(_t(spark, tables_dir, "restaurants"), _t(spark, tables_dir, "menu_items"))


def dedup_menu(spark, tables_dir):
    """Menu rows with one row per dish key (lowest id); keyless rows all kept."""
    return dedup.dedup_menu(_t(spark, tables_dir, "menu_items")).select("id", "uuid", "restaurant_id", "name")


def consolidate_catalog(spark, tables_dir, out_dir: str | None = None):
    """Merge duplicates in two passes, repoint menus and ratings, dedup menus, store all.

    Writes ``restaurants``, ``menu_items``, ``rating``, ``cluster_sizes`` and the
    id map of each pass below ``out_dir`` and returns the stored restaurants.
    """
    out_dir = out_dir or scratch_dir(spark, "consolidate_catalog")
    tables = (_t(spark, tables_dir, name) for name in ("restaurants", "menu_items", "rating"))
    for name, table in catalog_build.consolidated_tables(*tables).items():
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    stored = spark.read.parquet(f"{out_dir}/restaurants")
    return stored.select("id", "provider", "uuid", "name", "address", "rating", "latitude", "longitude",
                         "scraping_date")


def refresh_catalog(spark, tables_dir, out_dir: str | None = None, run_ts: str = DEFAULT_RUN_TS):
    """The stored catalog with the crawl of all providers added, old and new listings merged together.

    All tables are written as one new snapshot below ``out_dir``; ``is_new``
    marks listings that were not stored before.
    """
    catalog_tables = [_t(spark, tables_dir, name) for name in ("restaurants", "menu_items", "rating", "captures", "geocodes")]
    last = max_id(catalog_tables[0])
    folder = catalog_build.refresh_catalog(*catalog_tables, out_dir or scratch_dir(spark, "refresh_catalog"), run_ts)
    return spark.read.parquet(f"{folder}/restaurants").select(
        "id", "provider", "uuid", "name", "address", "rating", "latitude", "longitude", "scraping_date",
        (F.col("id") > last).alias("is_new"))


def resolve_venues(spark, tables_dir):
    """The real venue of every stored listing, found by provider key, address numbers and similar names."""
    return venues.resolve_venues(_t(spark, tables_dir, "restaurants"))


def venue_profiles(spark, tables_dir):
    """One profile per real venue, from all its listings and their menus."""
    return venues.venue_profiles(_t(spark, tables_dir, "restaurants"), _t(spark, tables_dir, "menu_items"))


def weekly_open_times(spark, tables_dir):
    """When each stored listing is open, as unbroken stretches of the week."""
    return hours.weekly_open_times(_t(spark, tables_dir, "restaurants"))


def menu_changes(spark, tables_dir):
    """Dishes each listing added or removed between one crawl and the next."""
    return menus.menu_changes(_t(spark, tables_dir, "menu_items"), _t(spark, tables_dir, "restaurants"))


# ---------------------------------------------------------------- stored catalog

def latest_listing(spark, tables_dir):
    """The most recent stored row per provider key."""
    return catalog.latest_listing(_t(spark, tables_dir, "restaurants"))


def geocode_enrich(spark, tables_dir):
    """Listing coordinates replaced by the geocode of their address."""
    enriched = catalog.geocode_enrich(_t(spark, tables_dir, "restaurants"), _t(spark, tables_dir, "geocodes"))
    return enriched.select("id", "address", "latitude", "longitude", "location")


def missing_geocodes(spark, tables_dir):
    """Listing addresses unknown to the geocode table, with listing counts."""
    return catalog.missing_geocodes(_t(spark, tables_dir, "restaurants"), _t(spark, tables_dir, "geocodes"))


def rating_history(spark, tables_dir, run_ts: str = DEFAULT_RUN_TS, out_dir: str | None = None):
    """One rating observation per stored listing, stamped with the load time.

    ``out_dir`` gets the stored rating table with these rows appended under new ids.
    """
    new = catalog.rating_history(_t(spark, tables_dir, "restaurants"), F.lit(run_ts))
    stored = _t(spark, tables_dir, "rating")
    appended = ids.assign_ids(new, "restaurant_id", max_id(stored)).select(stored.columns)
    stored.unionByName(appended).write.mode("overwrite").parquet(f"{out_dir or scratch_dir(spark, 'rating_history')}/rating")
    return new


def orphan_rating_rows(spark, tables_dir):
    """Rating rows whose listing id no longer exists."""
    orphans = catalog.orphan_rating_rows(_t(spark, tables_dir, "rating"), _t(spark, tables_dir, "restaurants"))
    return orphans.select("id", "restaurant_id", "restaurant_uuid", "provider", "created_at")


def rating_timeline(spark, tables_dir):
    """Rating history summary per listing key and provider."""
    return catalog.rating_timeline(_t(spark, tables_dir, "rating"))


def drop_non_restaurants(spark, tables_dir, out_dir: str | None = None):
    """Listings without Uber Eats convenience/retail stores; their menu rows are dropped and stored."""
    kept, kept_menu = catalog.drop_non_restaurants(_t(spark, tables_dir, "restaurants"),
                                                   _t(spark, tables_dir, "menu_items"))
    out_dir = out_dir or scratch_dir(spark, "drop_non_restaurants")
    kept_menu.write.mode("overwrite").parquet(f"{out_dir}/menu_items")
    return kept.select("id", "provider", "uuid")


def content_keys(spark, tables_dir):
    """Content keys of every menu row."""
    return catalog.content_keys(_t(spark, tables_dir, "menu_items"))


def clean_text_columns(spark, tables_dir):
    """Number, letter and one-line forms of menu text."""
    return text_jobs.clean_text_columns(_t(spark, tables_dir, "menu_items"))


def repair_encoding(spark, tables_dir):
    """Menu name and description repaired from transit damage."""
    return text_jobs.repair_menu_encoding(_t(spark, tables_dir, "menu_items"))


def append_tables(spark, tables_dir, out_dir: str | None = None):
    """Listings in their stored JSON-text form, appended to the store and read back."""
    out_dir = out_dir or scratch_dir(spark, "append_tables")
    stored = store.append_tables(store.to_store_form(_t(spark, tables_dir, "restaurants")), f"{out_dir}/restaurants")
    return stored.select("id", "hours_json", "images_json", "types_json")


def audit_json_columns(spark, tables_dir):
    """Violation counts of the stored JSON-text columns."""
    return store.audit_json_columns(_t(spark, tables_dir, "restaurants_json"), _t(spark, tables_dir, "menu_items_json"))


# ---------------------------------------------------------------- captures

def flag_error_pages(spark, tables_dir):
    """Every capture with whether it is an error page."""
    return captures.flag_error_pages(_t(spark, tables_dir, "captures")).select("capture_id", "is_error")


def usable_capture_per_url(spark, tables_dir):
    """One usable response per fetched URL, with the number of attempts."""
    return captures.usable_capture_per_url(_t(spark, tables_dir, "captures"))


def scan_json_captures(spark, tables_dir, out_dir: str | None = None):
    """Parse report of JSON API responses; unreadable ones are stored as rejects."""
    report, rejects = captures.scan_json_captures(_t(spark, tables_dir, "captures"))
    out_dir = out_dir or scratch_dir(spark, "scan_json_captures")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return report


def extract_embedded_json(spark, tables_dir):
    """JSON embedded in detail pages, per capture and source."""
    return captures.extract_embedded_json(_t(spark, tables_dir, "captures"))


def html_to_text(spark, tables_dir):
    """Every capture body reduced to text."""
    return captures.html_text(_t(spark, tables_dir, "captures"))


def url_attributes(spark, tables_dir):
    """Coordinates and provider ids read from capture URLs."""
    return captures.url_attributes(_t(spark, tables_dir, "captures"))


def flatten_payloads(spark, tables_dir):
    """Valid JSON bodies flattened to dotted-path leaves."""
    return captures.flatten_payloads(_t(spark, tables_dir, "captures"))


def provider_coverage(spark, tables_dir):
    """Crawl coverage per provider and scraping date."""
    return captures.provider_coverage(_t(spark, tables_dir, "captures"))


def quarantine_records(spark, tables_dir, out_dir: str | None = None):
    """Unusable detail captures with a reason; stored as a rejects table."""
    rejects = listings.quarantine_records(_t(spark, tables_dir, "captures"))
    out_dir = out_dir or scratch_dir(spark, "quarantine_records")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return spark.read.parquet(f"{out_dir}/rejects")


# ---------------------------------------------------------------- provider extraction

def google_listings(spark, tables_dir, out_dir: str | None = None):
    """Listings from Google place pages; incomplete pages are stored as rejects."""
    rows, rejects = google.listings_and_rejects(_t(spark, tables_dir, "captures"))
    out_dir = out_dir or scratch_dir(spark, "google_listings")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return rows


def grubhub_listings(spark, tables_dir):
    """Listings from Grubhub search results."""
    return grubhub.listings(_t(spark, tables_dir, "captures"))


def grubhub_menu(spark, tables_dir):
    """Menu rows from Grubhub restaurant details."""
    return grubhub.menu(_t(spark, tables_dir, "captures"))


def tripadvisor_listings(spark, tables_dir):
    """Listings from Tripadvisor detail pages."""
    return tripadvisor.listings(_t(spark, tables_dir, "captures"))


def menu_price_rows(spark, tables_dir):
    """Tripadvisor menu rows with the titles of dish and price and the price's unit in columns of their own."""
    return tripadvisor.menu(_t(spark, tables_dir, "captures"), with_prices=True).select(
        "capture_id", "restaurant_uuid", "menu_pos", "section_pos", "item_pos", "price_pos", "uuid", "name",
        "item_title", "price_title", "price_unit")


def tripadvisor_menu(spark, tables_dir):
    """Tripadvisor menu rows, one per item price."""
    return tripadvisor.menu(_t(spark, tables_dir, "captures")).drop("listing_pos")


def ubereats_listings(spark, tables_dir):
    """Uber Eats stores joined to their store page's structured data."""
    return ubereats.listings(_t(spark, tables_dir, "captures")).drop("detail_capture_id", "open_closed_time")


def ubereats_menu(spark, tables_dir):
    """Uber Eats menu rows from store page state."""
    return ubereats.menu(_t(spark, tables_dir, "captures")).drop("section_pos")


def yelp_listings(spark, tables_dir):
    """Listings from Yelp search hovercards."""
    return yelp.listings(_t(spark, tables_dir, "captures")).drop("business_url")


def yelp_menu(spark, tables_dir):
    """Yelp menu rows from menu pages."""
    return yelp.menu(_t(spark, tables_dir, "captures"))


def union_providers(spark, tables_dir):
    """Bag union of the five providers' listings."""
    return listings.union_providers(_t(spark, tables_dir, "captures"))


def compose_addresses(spark, tables_dir):
    """One-line addresses of every provider's listings."""
    return listings.compose_addresses(_t(spark, tables_dir, "captures"))


def normalize_ratings(spark, tables_dir):
    """Numeric ratings of every provider's listings, unscaled."""
    return listings.normalize_ratings(_t(spark, tables_dir, "captures"))


def canonical_urls(spark, tables_dir):
    """Canonical Yelp and Grubhub listing URLs with Yelp's menu and photo URLs."""
    return listings.canonical_urls(_t(spark, tables_dir, "captures"))


def attach_details(spark, tables_dir):
    """Grubhub and Yelp listings completed from their detail pages."""
    return listings.attach_details(_t(spark, tables_dir, "captures")).select(
        "capture_id", "pos", "uuid", "open_closed_time", "description", "images")


def normalize_images(spark, tables_dir):
    """Google place photos as full-size URLs."""
    return google.normalize_images(_t(spark, tables_dir, "captures"))


def collect_photos(spark, tables_dir):
    """Each listing's photo URLs over its photo pages."""
    return photos.collect_photos(_t(spark, tables_dir, "captures"))


def hours_google(spark, tables_dir):
    """Opening-hours rows of Google place pages: day and cleaned label."""
    return google.hours(_t(spark, tables_dir, "captures"))


def hours_grubhub(spark, tables_dir):
    """Grubhub opening hours: first range per day, shifted and in 12-hour form."""
    return grubhub.hours(_t(spark, tables_dir, "captures"))


def hours_tripadvisor(spark, tables_dir):
    """Tripadvisor opening hours: all ranges of a day in one string."""
    return tripadvisor.hours(_t(spark, tables_dir, "captures"))


def hours_ubereats(spark, tables_dir):
    """Uber Eats opening hours from structured data, accumulated per day."""
    return ubereats.hours(_t(spark, tables_dir, "captures"))


def hours_yelp(spark, tables_dir):
    """Yelp opening hours: day cells paired with time cells by position."""
    return yelp.hours(_t(spark, tables_dir, "captures"))


def assemble_week_hours(spark, tables_dir):
    """Week maps of opening hours for every capture with known days."""
    return hours.assemble_week_hours_from_rows(hours.day_rows(_t(spark, tables_dir, "captures")))


# ---------------------------------------------------------------- crawl structure

def extract_links(spark, tables_dir):
    """Absolute follow-up links found in stored pages."""
    return links.extract_links(_t(spark, tables_dir, "captures"))


def distinct_links(spark, tables_dir):
    """Each follow-up URL once, at its first occurrence."""
    return links.distinct_links(links.extract_links(_t(spark, tables_dir, "captures")))


def next_pages(spark, tables_dir):
    """Incomplete result sets and whether their next page was captured."""
    return links.next_pages(_t(spark, tables_dir, "captures"))


def listings_without_details(spark, tables_dir):
    """Listings on result pages whose detail page was never captured."""
    return links.listings_without_details(_t(spark, tables_dir, "captures"))


def reachable_captures(spark, tables_dir):
    """Captures reachable from the start places, with their level."""
    return links.reachable_captures(_t(spark, tables_dir, "captures"), _t(spark, tables_dir, "start_places"))


def match_start_places(spark, tables_dir):
    """Start places matched exactly to the providers' location suggestions."""
    return seeds.match_start_places(_t(spark, tables_dir, "start_places"), _t(spark, tables_dir, "captures"))


def unmatched_start_places(spark, tables_dir):
    """Start places whose crawl could not start."""
    return seeds.unmatched_start_places(_t(spark, tables_dir, "start_places"), _t(spark, tables_dir, "captures"))


# ---------------------------------------------------------------- item feed

def route_items(spark, tables_dir, out_dir: str | None = None):
    """Feed records split by target table; each target's records stored in its own folder."""
    routed = feed.route_items(_t(spark, tables_dir, "item_feed"))
    out_dir = out_dir or scratch_dir(spark, "route_items")
    routed.filter(F.col("target_table").isNotNull()).write.mode("overwrite") \
        .partitionBy("target_table").parquet(f"{out_dir}/routed")
    routed.filter(F.col("target_table").isNull()).select("feed_id", "record") \
        .write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return routed.select("feed_id", "target_table")


def conform_values(spark, tables_dir):
    """Scalar members of every feed record, conformed."""
    return feed.conform_values(feed.distinct_records(_t(spark, tables_dir, "item_feed")))


def profile_column_types(spark, tables_dir):
    """Integer/float/text profile of every feed key's values."""
    return feed.profile_column_types(feed.conform_values(feed.distinct_records(_t(spark, tables_dir, "item_feed"))))


def evolve_schema(spark, tables_dir, out_dir: str | None = None):
    """Stored listing columns widened with the feed's keys; the widened table is stored."""
    report, widened = feed.evolve_schema(_t(spark, tables_dir, "restaurants"), _t(spark, tables_dir, "item_feed"))
    out_dir = out_dir or scratch_dir(spark, "evolve_schema")
    widened.write.mode("overwrite").parquet(f"{out_dir}/restaurants")
    return report


def upsert_by_uuid(spark, tables_dir, out_dir: str | None = None):
    """Stored listings merged with the feed's listings by uuid, written as a new snapshot."""
    merged = feed.upsert_by_uuid(_t(spark, tables_dir, "restaurants"), _t(spark, tables_dir, "item_feed"))
    out_dir = out_dir or scratch_dir(spark, "upsert_by_uuid")
    merged.write.mode("overwrite").parquet(f"{out_dir}/restaurants")
    return spark.read.parquet(f"{out_dir}/restaurants")


def assign_ids(spark, tables_dir):
    """New listing ids for the feed's listings, after the stored maximum."""
    return feed.assign_listing_ids(_t(spark, tables_dir, "restaurants"), _t(spark, tables_dir, "item_feed"))


def resolve_menu_parent(spark, tables_dir):
    """Feed menu rows with the first stored listing id of their restaurant."""
    return feed.resolve_menu_parent(_t(spark, tables_dir, "item_feed"), _t(spark, tables_dir, "restaurants"))


def orphan_menu_rows(spark, tables_dir):
    """Feed menu rows whose restaurant is not stored."""
    return feed.orphan_menu_rows(_t(spark, tables_dir, "item_feed"), _t(spark, tables_dir, "restaurants"))


def cap_items(spark, tables_dir):
    """Feed items kept under the per-provider item budget."""
    return feed.cap_items(_t(spark, tables_dir, "item_feed"))


# ---------------------------------------------------------------- loads and the whole run

def _load(spark, tables_dir, provider, out_dir=None, run_ts=DEFAULT_RUN_TS):
    out_dir = out_dir or scratch_dir(spark, f"load_{provider}")
    new = catalog_build.load_provider(
        _t(spark, tables_dir, "captures"), _t(spark, tables_dir, "geocodes"), _t(spark, tables_dir, "restaurants"),
        provider, out_dir, run_ts,
        rating_floor=max_id(_t(spark, tables_dir, "rating")), menu_floor=max_id(_t(spark, tables_dir, "menu_items")))
    return new.select("id", *catalog_build.LISTING_COLUMNS)


def load_google(spark, tables_dir, out_dir: str | None = None):
    """Google place pages loaded as a batch: listings, hours, photos, geocodes, ids, ratings."""
    return _load(spark, tables_dir, google.PROVIDER, out_dir)


def load_grubhub(spark, tables_dir, out_dir: str | None = None):
    """Grubhub crawl loaded as a batch, with menus."""
    return _load(spark, tables_dir, grubhub.PROVIDER, out_dir)


def load_tripadvisor(spark, tables_dir, out_dir: str | None = None):
    """Tripadvisor crawl loaded as a batch, with menus."""
    return _load(spark, tables_dir, tripadvisor.PROVIDER, out_dir)


def load_ubereats(spark, tables_dir, out_dir: str | None = None):
    """Uber Eats crawl loaded as a batch, with menus; shops that are not restaurants dropped."""
    return _load(spark, tables_dir, ubereats.PROVIDER, out_dir)


def load_yelp(spark, tables_dir, out_dir: str | None = None):
    """Yelp crawl loaded as a batch, with menus."""
    return _load(spark, tables_dir, yelp.PROVIDER, out_dir)


def build_catalog(spark, tables_dir, out_dir: str | None = None, run_ts: str = DEFAULT_RUN_TS):
    """The whole run: every provider's captures loaded into an empty store, then consolidated.

    Also stores the start places whose crawl could not start, next to the catalog.
    """
    out_dir = out_dir or scratch_dir(spark, "build_catalog")
    caps = _t(spark, tables_dir, "captures")
    catalog_build.build_catalog(caps, _t(spark, tables_dir, "geocodes"), out_dir, run_ts)
    seeds.unmatched_start_places(_t(spark, tables_dir, "start_places"), caps) \
        .write.mode("overwrite").parquet(f"{out_dir}/catalog/unmatched_start_places")
    stored = spark.read.parquet(f"{out_dir}/catalog/restaurants")
    return stored.select("id", "provider", "uuid", "name", "address", "rating", "latitude", "longitude",
                         "scraping_date", "url")


# ---------------------------------------------------------------- streaming loads

def capture_stream_ingest(spark, tables_dir, out_dir: str | None = None):
    """Listings extracted from the captures table read as a stream."""
    out_dir = out_dir or scratch_dir(spark, "capture_stream_ingest")
    return ingest.capture_stream_ingest(spark, table_path(tables_dir, "captures"), out_dir)


def incremental_ingest(spark, tables_dir, out_dir: str | None = None):
    """The item feed loaded as a stream into the store; returns the stored feed listings."""
    out_dir = out_dir or scratch_dir(spark, "incremental_ingest")
    return ingest.incremental_ingest(spark, table_path(tables_dir, "item_feed"), _t(spark, tables_dir, "geocodes"),
                                     _t(spark, tables_dir, "restaurants"), out_dir)


def ingest_menu_stream(spark, tables_dir, out_dir: str | None = None):
    """The item feed loaded as a stream into the store; returns the stored menu rows, each under its listing."""
    out_dir = out_dir or scratch_dir(spark, "ingest_menu_stream")
    incremental_ingest(spark, tables_dir, out_dir)
    return ingest.stored_menu_rows(spark, out_dir)
