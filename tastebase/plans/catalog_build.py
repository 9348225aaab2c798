"""Building the catalog from stored captures: per-provider loads and the whole run.

A load turns one provider's captures into canonical listing and menu rows,
geocodes the listings, gives them ids after the stored maximum in arrival
order (capture_id, pos), adds one rating observation per listing and attaches
menu rows to the first stored or new listing with their key.  Menu rows whose
listing is unknown go to a rejects table so they can be replayed.

Shuffles: one per join key (geocode address, detail parent key, menu parent
uuid) and one range sort for ids; extraction itself is narrow.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tastebase.operators import catalog, dedup
from tastebase.operators.ids import assign_ids, max_id
from tastebase.operators.listings import attach_details
from tastebase.operators.photos import collect_photos
from tastebase.operators.providers import empty_strings, google, grubhub, tripadvisor, ubereats, yelp
from tastebase.session import cut_lineage
from tastebase.sources.snapshots import write_snapshot
from tastebase.sources.tables import path_exists

PROVIDERS = (google.PROVIDER, grubhub.PROVIDER, tripadvisor.PROVIDER, ubereats.PROVIDER, yelp.PROVIDER)

LISTING_COLUMNS = ("provider", "uuid", "name", "address", "description", "rating", "scraping_date",
                   "latitude", "longitude", "types", "url", "open_closed_time", "images")
MENU_COLUMNS = ("uuid", "restaurant_uuid", "name", "description", "images", "scraping_date")


def _no_hours() -> Column:
    return F.create_map().cast("map<string,array<string>>")


def _listing(df: DataFrame, provider: str) -> DataFrame:
    """Canonical listing columns plus the arrival key (capture_id, pos)."""
    cols = []
    for c in LISTING_COLUMNS:
        if c == "provider":
            cols.append(F.lit(provider).alias("provider"))
        elif c in df.columns:
            cols.append(F.col(c))
        elif c == "open_closed_time":
            cols.append(_no_hours().alias(c))
        elif c in ("types", "images"):
            cols.append(empty_strings().alias(c))
        elif c == "description":
            cols.append(F.lit("").alias(c))
        else:
            cols.append(F.lit(None).alias(c))
    return df.select("capture_id", "pos", *cols)


def provider_listings(captures: DataFrame, provider: str, entries: DataFrame | None = None) -> DataFrame:
    """Complete listing rows of one provider, before geocoding and ids.

    Hours (and Google's photos) are read from the listing's own page in the
    same pass; only details and photos that live on other pages are joined.
    ``entries`` may hold Tripadvisor manifest entries already parsed.
    """
    if provider == google.PROVIDER:
        rows = google.listings_and_rejects(captures, with_page_details=True)[0] \
            .withColumn("open_closed_time", F.coalesce("open_closed_time", _no_hours()))
    elif provider in (grubhub.PROVIDER, yelp.PROVIDER):
        rows = attach_details(captures, providers=(provider,))
    elif provider == tripadvisor.PROVIDER:
        pics = (collect_photos(captures.filter(F.col("provider") == provider))
                .select(F.col("parent_key").alias("uuid"), "images"))
        rows = (tripadvisor.listings(captures, with_hours=True, entries=entries).join(pics, "uuid", "left")
                .withColumn("open_closed_time", F.coalesce("open_closed_time", _no_hours()))
                .withColumn("images", F.coalesce("images", empty_strings())))
    elif provider == ubereats.PROVIDER:
        rows = (ubereats.listings(captures)
                .withColumn("open_closed_time", F.coalesce("open_closed_time", _no_hours()))
                .filter(~catalog.is_non_restaurant(F.lit(provider), F.col("types"))))
    else:
        raise ValueError(f"unknown provider {provider!r}")
    return _listing(rows, provider)


def provider_menu(captures: DataFrame, provider: str, listings: DataFrame,
                  entries: DataFrame | None = None) -> DataFrame | None:
    """Canonical menu rows of one provider with their arrival key (capture_id, position path)."""
    dates = captures.select("capture_id", "scraping_date")
    if provider == grubhub.PROVIDER:
        rows = grubhub.menu(captures).withColumn("_path", F.array("category_pos", "item_pos"))
    elif provider == tripadvisor.PROVIDER:
        rows = tripadvisor.menu(captures, entries).withColumn(
            "_path", F.array("listing_pos", "menu_pos", "section_pos", "item_pos", "price_pos"))
    elif provider == ubereats.PROVIDER:
        rows = ubereats.menu(captures).withColumn("_path", F.array("query_pos", "section_pos", "entry_pos",
                                                                   "item_pos"))
        kept = listings.select(F.col("uuid").alias("restaurant_uuid")).distinct()
        rows = rows.join(kept, "restaurant_uuid", "left_semi")
    elif provider == yelp.PROVIDER:
        rows = yelp.menu(captures).withColumn("_path", F.array("pos"))
    else:
        return None
    return rows.join(dates, "capture_id").select(
        F.struct(F.col("capture_id").cast("long").alias("capture_id"),
                 F.col("_path").cast("array<long>").alias("path")).alias("_arrival"), *MENU_COLUMNS)


def parsed_pages(captures: DataFrame, provider: str) -> DataFrame | None:
    """Pages one provider's extractors all parse, parsed once and kept for the load.

    Tripadvisor listings, hours and menus all come from the JSON nested in
    the same detail pages; the parsed entries are persisted (spilling to
    disk) while the load runs instead of parsing every page three times.
    """
    if provider != tripadvisor.PROVIDER:
        return None
    return tripadvisor.manifest_entries(captures).persist(StorageLevel.MEMORY_AND_DISK)


@dataclass
class Load:
    """New rows of one load, ready to append."""

    restaurants: DataFrame
    rating: DataFrame
    menu_items: DataFrame
    rejects: DataFrame
    arrivals: DataFrame      # (capture_id, pos) of the listings; pos is null for captures whose menu rows were stored


def load_rows(listings: DataFrame, menu: DataFrame | None, geocodes: DataFrame, stored: DataFrame | None,
              run_ts: str, id_floor: int = 0, rating_floor: int = 0, menu_floor: int = 0) -> Load:
    """Geocode, number and link a batch of canonical listing and menu rows."""
    enriched = catalog.geocode_enrich(listings, geocodes)
    if "_arrival" not in enriched.columns:
        enriched = enriched.withColumn("_arrival", F.struct(F.col("capture_id").cast("long").alias("capture_id"),
                                                            F.col("pos").cast("long").alias("pos")))
    start = max(id_floor, max_id(stored) if stored is not None else 0)
    numbered = assign_ids(enriched, "_arrival", start)
    restaurants = numbered.select("id", *LISTING_COLUMNS, "location")
    # one rating row per new listing, in listing order: its id follows from the listing id
    rating = catalog.rating_history(restaurants, F.lit(run_ts)) \
        .withColumn("id", F.col("restaurant_id") - F.lit(start) + F.lit(rating_floor))
    rating = rating.select(
        "id", "uuid", "provider", "rating", "restaurant_id", "restaurant_uuid", "latitude", "longitude", "created_at")
    arrivals = numbered.select("_arrival.capture_id", "_arrival.pos")
    if menu is None:
        empty = listings.sparkSession.createDataFrame([], "id long, uuid string, restaurant_uuid string, name string, "
                                                          "description string, images array<string>, "
                                                          "scraping_date date, rating double, restaurant_id long")
        return Load(restaurants, rating, empty, empty.select(*MENU_COLUMNS), arrivals)
    known = restaurants.select("uuid", "id")
    if stored is not None:
        known = known.unionByName(stored.select("uuid", "id"))
    parents = dedup_first(known)
    # Saved once: the rejects and the numbering below both read it, and menus are costly to extract.
    linked = cut_lineage(menu.join(parents, menu["restaurant_uuid"] == parents["_puuid"], "left"))
    rejects = linked.filter(F.col("_parent_id").isNull()).select(*MENU_COLUMNS)
    attached = linked.filter(F.col("_parent_id").isNotNull())
    attached = assign_ids(attached, "_arrival", menu_floor)
    menu_rows = attached.select(
        "id", "uuid", "restaurant_uuid", "name", "description", "images", "scraping_date",
        F.lit(None).cast("double").alias("rating"), F.col("_parent_id").alias("restaurant_id"))
    stored_menus = attached.select("_arrival.capture_id", F.lit(None).cast("long").alias("pos")).distinct()
    return Load(restaurants, rating, menu_rows, rejects, arrivals.unionByName(stored_menus))


def dedup_first(known: DataFrame) -> DataFrame:
    """(_puuid, _parent_id): the smallest listing id per exact uuid."""
    return known.groupBy(F.col("uuid").alias("_puuid")).agg(F.min("id").alias("_parent_id"))


def write_load(load: Load, out_dir: str, load_name: str) -> None:
    """Add one load's rows to the stored tables below ``out_dir``.

    Each load owns the partition ``load=<name>`` of every table and overwrites
    it, so rerunning a load after a failure replaces its rows instead of
    adding them twice; the tables read as the union of all loads.  The
    arrivals come last: a load without them did not finish.
    """
    for table, df in (("restaurants", load.restaurants), ("rating", load.rating), ("menu_items", load.menu_items),
                      ("menu_rejects", load.rejects), ("arrivals", load.arrivals)):
        df.write.mode("overwrite").parquet(f"{out_dir}/{table}/load={load_name}")


def other_loads(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """Rows of a stored table from all loads but ``name``; None where nothing is stored yet."""
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).filter(F.col("load") != name)


def unfinished_load(spark: SparkSession, out_dir: str, provider: str) -> str | None:
    """A load of the provider that stopped half-way."""
    if not path_exists(spark, f"{out_dir}/restaurants"):
        return None
    loads = spark.read.parquet(f"{out_dir}/restaurants").select("load").distinct()
    if path_exists(spark, f"{out_dir}/arrivals"):
        loads = loads.join(spark.read.parquet(f"{out_dir}/arrivals").select("load").distinct(), "load", "left_anti")
    return loads.where(F.startswith("load", F.lit(f"{provider}-"))).agg(F.min("load")).first()[0]


def load_provider(captures: DataFrame, geocodes: DataFrame, stored: DataFrame | None, provider: str,
                  out_dir: str, run_ts: str, rating_floor: int = 0, menu_floor: int = 0) -> DataFrame:
    """One provider's crawl as a batch appended to the store; returns the new listings.

    A crawl is known by its provider and first and last capture.  ``captures``
    may hold earlier crawls too: what other loads have stored is left out, so
    each listing and menu page is stored once, while a listing held back until
    its detail page came is added now.  Ids continue after all other loads.
    Repeating a load, or going on after one that stopped half-way, replaces its own
    rows only.
    """
    spark = captures.sparkSession
    first, last = captures.filter(F.col("provider") == provider).agg(F.min("capture_id"), F.max("capture_id")).first()
    name = unfinished_load(spark, out_dir, provider) or f"{provider}-{first}-{last}"
    others = {table: other_loads(spark, f"{out_dir}/{table}", name)
              for table in ("restaurants", "rating", "menu_items", "arrivals")}
    if others["restaurants"] is not None:
        earlier = others["restaurants"].select("id", "uuid")
        stored = earlier if stored is None else stored.select("id", "uuid").unionByName(earlier)
    rating_floor, menu_floor = (max(floor, max_id(others[table]) if others[table] is not None else 0)
                                for table, floor in (("rating", rating_floor), ("menu_items", menu_floor)))
    entries = parsed_pages(captures, provider)
    try:
        listings = provider_listings(captures, provider, entries)
        menu = provider_menu(captures, provider, listings, entries)
        if others["arrivals"] is not None:
            known = others["arrivals"].where(F.startswith("load", F.lit(f"{provider}-")))
            listings = listings.join(known.where("pos is not null").select("capture_id", "pos"), ["capture_id", "pos"], "left_anti")
            if menu is not None:
                pages = known.where("pos is null").select(F.col("capture_id").alias("_page"))
                menu = menu.join(pages, F.col("_arrival.capture_id") == F.col("_page"), "left_anti")
        load = load_rows(listings, menu, geocodes, stored, run_ts, rating_floor=rating_floor, menu_floor=menu_floor)
        write_load(load, out_dir, name)
    finally:
        if entries is not None:
            entries.unpersist()
    return spark.read.parquet(f"{out_dir}/restaurants/load={name}")


@contextmanager
def all_providers(captures: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Listing and menu rows of every provider; pages parsed once for several extractors are kept until the block ends."""
    listings, menus, parsed = [], [], []
    try:
        for provider in PROVIDERS:
            entries = parsed_pages(captures, provider)
            if entries is not None:
                parsed.append(entries)
            listings.append(provider_listings(captures, provider, entries))
            menu = provider_menu(captures, provider, listings[-1], entries)
            if menu is not None:
                menus.append(menu)
        yield reduce(DataFrame.unionByName, listings), reduce(DataFrame.unionByName, menus)
    finally:
        for entries in parsed:
            entries.unpersist()


def consolidated_tables(restaurants: DataFrame, menu_items: DataFrame, rating: DataFrame) -> dict[str, DataFrame]:
    """The catalog after both merge passes: its three tables, group sizes, and the id map of each pass."""
    result = dedup.consolidate(restaurants)
    return {
        "restaurants": result.restaurants,
        "menu_items": dedup.dedup_menu(dedup.repoint_menu(menu_items, result.id_map)),
        "rating": dedup.propagate_merged_uuid(rating, result.id_map),
        "cluster_sizes": dedup.cluster_size_report(result),
        "merged_by_coordinates": result.first.id_map,
        "merged_by_name_address": result.second.id_map,
    }


def build_catalog(captures: DataFrame, geocodes: DataFrame, out_dir: str, run_ts: str) -> None:
    """All providers loaded as one batch into an empty store, then consolidated."""
    with all_providers(captures) as (listings, menus):
        write_load(load_rows(listings, menus, geocodes, None, run_ts), f"{out_dir}/loaded", "all")
    loaded = (captures.sparkSession.read.parquet(f"{out_dir}/loaded/{table}") for table in ("restaurants", "menu_items", "rating"))
    for table, df in consolidated_tables(*loaded).items():
        df.write.mode("overwrite").parquet(f"{out_dir}/catalog/{table}")


def refresh_catalog(restaurants: DataFrame, menu_items: DataFrame, rating: DataFrame, captures: DataFrame,
                    geocodes: DataFrame, store: str, run_ts: str) -> str:
    """Add a crawl of all providers to a stored catalog and merge old and new listings together.

    New listings get ids after the stored ones in order of capture, position
    and provider key; every one counts, repeated captures too, and none replaces
    a stored row.  Menu rows go to the first listing with their key, old or
    new; those without one are kept in ``menu_rejects``.  All tables are
    published as one new snapshot of ``store``, whose folder is returned.
    """
    arrival = F.struct(F.col("capture_id").cast("long").alias("capture_id"), F.col("pos").cast("long").alias("pos"), "uuid")
    with all_providers(captures) as (listings, menus):
        load = load_rows(listings.withColumn("_arrival", arrival), menus, geocodes, restaurants, run_ts,
                         rating_floor=max_id(rating), menu_floor=max_id(menu_items))
        tables = consolidated_tables(*(old.unionByName(new, allowMissingColumns=True) for old, new in (
            (restaurants, load.restaurants), (menu_items, load.menu_items), (rating, load.rating))))
        return write_snapshot(captures.sparkSession, store, {**tables, "menu_rejects": load.rejects})
