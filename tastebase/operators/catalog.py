"""Jobs over the stored catalog tables: enrichment, lookups and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tastebase.functions.text import content_key

# Uber Eats store tags that mark shops rather than restaurants.
NON_RESTAURANT_TAGS = ("Convenience", "Retail")


def geocode_enrich(listings: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Replace coordinates with the geocode of the exact address and build ``location``.

    A listing whose address is unknown gets NULL coordinates: the provider's
    own values are discarded, never kept.  The geocode table is unique on
    address, so the join never multiplies rows.
    """
    geo = geocodes.select("address", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    joined = listings.join(geo, "address", "left")
    located = F.when(F.col("_lat").isNotNull() & F.col("_lon").isNotNull(),
                     F.struct(F.col("_lat").alias("x"), F.col("_lon").alias("y")))
    cols = [c for c in listings.columns if c not in ("latitude", "longitude", "location")]
    return joined.select(*cols, F.col("_lat").alias("latitude"), F.col("_lon").alias("longitude"),
                         located.alias("location"))


def missing_geocodes(listings: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Listing addresses the geocode table does not know, with their listing counts."""
    counts = listings.filter(F.col("address").isNotNull()).groupBy("address").agg(F.count(F.lit(1)).alias("listings"))
    return counts.join(geocodes.select("address"), "address", "left_anti")


def rating_history(listings: DataFrame, run_ts: Column) -> DataFrame:
    """One rating observation per listing, unrated ones included, stamped ``run_ts``."""
    return listings.select(
        F.col("id").alias("restaurant_id"),
        content_key(F.col("uuid")).alias("uuid"),
        "provider", "rating",
        F.col("uuid").alias("restaurant_uuid"),
        "latitude", "longitude",
        run_ts.cast("timestamp_ntz").alias("created_at"))


def latest_listing(listings: DataFrame) -> DataFrame:
    """The highest-id stored row per exact uuid (a decomposable max_by)."""
    latest = listings.groupBy("uuid").agg(
        F.max_by(F.struct("id", "provider", "name", "rating", "scraping_date"), F.col("id")).alias("r"))
    return latest.select("uuid", "r.id", "r.provider", "r.name", "r.rating", "r.scraping_date")


def orphan_rating_rows(rating: DataFrame, listings: DataFrame) -> DataFrame:
    """Rating observations whose listing id no longer exists."""
    return rating.join(listings.select(F.col("id").alias("restaurant_id")), "restaurant_id", "left_anti")


def rating_timeline(rating: DataFrame) -> DataFrame:
    """Per (restaurant_uuid, provider): observation count, first/last seen, latest/min/max rating."""
    return (rating.groupBy("restaurant_uuid", "provider")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.min("created_at").alias("first_at"),
                 F.max("created_at").alias("last_at"),
                 F.max_by(F.col("rating"), F.struct("created_at", "id")).alias("latest_rating"),
                 F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating")))


def is_non_restaurant(provider: Column, types: Column) -> Column:
    tagged = F.exists(F.coalesce(types, F.array().cast("array<string>")),
                      lambda t: t.isin(*NON_RESTAURANT_TAGS))
    return (provider == "ubereats") & F.coalesce(tagged, F.lit(False))


def drop_non_restaurants(listings: DataFrame, menu: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove Uber Eats stores tagged as convenience or retail shops, and their menu rows."""
    flagged = is_non_restaurant(F.col("provider"), F.col("types"))
    kept = listings.filter(~flagged)
    removed_ids = listings.filter(flagged).select(F.col("id").alias("restaurant_id"))
    kept_menu = menu.join(removed_ids, "restaurant_id", "left_anti")
    return kept, kept_menu


def content_keys(menu: DataFrame) -> DataFrame:
    """Dish, listing-plus-dish and listing content keys for every menu row."""
    return menu.select(
        "id",
        content_key(F.col("name")).alias("title_key"),
        content_key(F.concat(F.col("restaurant_uuid"), F.col("name"))).alias("listing_title_key"),
        content_key(F.col("restaurant_uuid")).alias("listing_key"))


def provider_rating_profile(listings: DataFrame) -> DataFrame:
    """Per provider: listings, rated listings, zero ratings and the rating range and mean.

    Providers rate on different scales (one on 0-10, others on 0-5, one
    writes 0 for "unrated"), and merges average ratings as stored; this
    profile shows what a consumer must align before comparing them.
    """
    return (listings.groupBy("provider")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.count("rating").alias("rated"),
                 F.count_if(F.col("rating") == 0).alias("zero_ratings"),
                 F.min("rating").alias("min_rating"),
                 F.avg("rating").alias("avg_rating"),
                 F.max("rating").alias("max_rating")))


def menu_coverage(listings: DataFrame, menu: DataFrame) -> DataFrame:
    """Per provider: listings, listings with menu rows, menu rows and menu rows without a dish key.

    Menu rows are counted per listing first (a partial aggregate on the
    listing id) and only those per-listing counts are joined to listings.
    """
    per_listing = (menu.groupBy("restaurant_id")
                   .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("uuid").isNull()).alias("keyless")))
    joined = listings.select(F.col("id").alias("restaurant_id"), "provider").join(per_listing, "restaurant_id", "left")
    return (joined.groupBy("provider")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.count("rows").alias("listings_with_menu"),
                 F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("menu_rows"),
                 F.coalesce(F.sum("keyless"), F.lit(0)).cast("bigint").alias("keyless_menu_rows")))


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB)

LATEST_LISTING_SQL = """
SELECT uuid, id, provider, name, rating, scraping_date FROM (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY id DESC) AS rn FROM restaurants) WHERE rn = 1
"""

GEOCODE_ENRICH_SQL = """
SELECT r.id, r.address, g.latitude, g.longitude,
       CASE WHEN g.latitude IS NOT NULL AND g.longitude IS NOT NULL
            THEN {'x': g.latitude, 'y': g.longitude} END AS location
FROM restaurants r LEFT JOIN geocodes g ON g.address = r.address
"""

MISSING_GEOCODES_SQL = """
SELECT address, count(*) AS listings FROM restaurants r
WHERE address IS NOT NULL AND NOT EXISTS (SELECT 1 FROM geocodes g WHERE g.address = r.address)
GROUP BY address
"""

RATING_HISTORY_SQL = """
SELECT id AS restaurant_id, md5(upper(trim(uuid))) AS uuid, provider, rating, uuid AS restaurant_uuid,
       latitude, longitude, TIMESTAMP '2026-09-01 00:00:00' AS created_at
FROM restaurants
"""

ORPHAN_RATING_ROWS_SQL = """
SELECT id, restaurant_id, restaurant_uuid, provider, created_at FROM rating t
WHERE NOT EXISTS (SELECT 1 FROM restaurants r WHERE r.id = t.restaurant_id)
"""

RATING_TIMELINE_SQL = """
SELECT restaurant_uuid, provider, count(*) AS observations, min(created_at) AS first_at, max(created_at) AS last_at,
       max(CASE WHEN rn = 1 THEN rating END) AS latest_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM (SELECT *, row_number() OVER (PARTITION BY restaurant_uuid, provider ORDER BY created_at DESC, id DESC) AS rn
      FROM rating)
GROUP BY restaurant_uuid, provider
"""

DROP_NON_RESTAURANTS_SQL = """
SELECT id, provider, uuid FROM restaurants
WHERE NOT (provider = 'ubereats' AND COALESCE(list_has_any(types, ['Convenience', 'Retail']), false))
"""

CONTENT_KEYS_SQL = """
SELECT id,
       md5(upper(regexp_replace(name, '^\\s+|\\s+$', '', 'g'))) AS title_key,
       md5(upper(regexp_replace(restaurant_uuid || name, '^\\s+|\\s+$', '', 'g'))) AS listing_title_key,
       md5(upper(regexp_replace(restaurant_uuid, '^\\s+|\\s+$', '', 'g'))) AS listing_key
FROM menu_items
"""

PROVIDER_RATING_PROFILE_SQL = """
SELECT provider, count(*) AS listings, count(rating) AS rated, count(*) FILTER (WHERE rating = 0) AS zero_ratings,
       min(rating) AS min_rating, avg(rating) AS avg_rating, max(rating) AS max_rating
FROM restaurants GROUP BY provider
"""

MENU_COVERAGE_SQL = """
SELECT r.provider, count(*) AS listings, count(m.rows) AS listings_with_menu,
       CAST(COALESCE(sum(m.rows), 0) AS BIGINT) AS menu_rows,
       CAST(COALESCE(sum(m.keyless), 0) AS BIGINT) AS keyless_menu_rows
FROM restaurants r
LEFT JOIN (SELECT restaurant_id, count(*) AS rows, count(*) FILTER (WHERE uuid IS NULL) AS keyless
           FROM menu_items GROUP BY restaurant_id) m ON m.restaurant_id = r.id
GROUP BY r.provider
"""
