"""Incremental loads as Structured Streaming queries.

Both loads read a Parquet table as a file stream and handle each micro-batch
in ``foreachBatch``.  Every micro-batch writes to its own ``batch_id=<n>``
folder with overwrite, so a batch replayed after a failure replaces its own
output instead of adding rows twice; progress lives in the query checkpoint.
State that later batches need (stored listings, seen feed ids, waiting menu
rows) is read back from the folders of earlier batches only, which keeps a
replayed batch's result identical to its first run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tastebase.functions.text import ustrip
from tastebase.operators import catalog, feed
from tastebase.operators.captures import scan_json_captures
from tastebase.operators.ids import assign_ids, max_id
from tastebase.operators.listings import CORE_COLUMNS
from tastebase.operators.providers import google, grubhub, tripadvisor, ubereats, yelp
from tastebase.session import cut_lineage
from tastebase.sources.tables import path_exists, read_stream

# Listing fields every stored feed listing has; other sanitised keys become extra string columns.
FEED_LISTING_FIELDS = ("provider", "uuid", "name", "address", "description", "url", "rating", "scraping_date",
                       "latitude", "longitude", "types", "images", "open_closed_time")
FEED_MENU_FIELDS = ("uuid", "restaurant_uuid", "name", "description", "images", "scraping_date")
# Columns that the store adds itself.
STORE_COLUMNS = ("feed_id", "id", "location", "restaurant_id", "batch_id", "load", "extras", "listing_key")


def _batch_path(out_dir: str, table: str, batch_id: int) -> str:
    return f"{out_dir}/{table}/batch_id={batch_id}"


def _write_batch(df: DataFrame, out_dir: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_path(out_dir, table, batch_id))


def _earlier(spark: SparkSession, out_dir: str, table: str, batch_id: int, schema: str) -> DataFrame:
    """Rows that batches before ``batch_id`` wrote to ``table`` (empty when none)."""
    path = f"{out_dir}/{table}"
    # The first batch of a table may have been replayed: then its own folder is all there is.
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).filter(F.col("batch_id") < batch_id)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


# ---------------------------------------------------------------- captures to listings

def capture_stream_ingest(spark: SparkSession, captures_path: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Extract listings from captures read as a stream; returns all listings stored so far.

    Listings that come from one capture are written as their batch is seen.
    Uber Eats listings need their search feed and their store page; both
    halves are stored as they arrive and joined over everything stored, so a
    listing appears once both captures have arrived, whatever the batch split.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = None
        for provider, extract in ((google.PROVIDER, google.listings), (grubhub.PROVIDER, grubhub.listings),
                                  (tripadvisor.PROVIDER, tripadvisor.listings), (yelp.PROVIDER, yelp.listings)):
            rows = extract(batch).withColumn("provider", F.lit(provider)).select(*CORE_COLUMNS)
            parts = rows if parts is None else parts.unionByName(rows)
        _write_batch(parts, out_dir, "listings", batch_id)
        _write_batch(ubereats.feed_stores(batch), out_dir, "ubereats_feed", batch_id)
        _write_batch(ubereats.structured_data(batch), out_dir, "ubereats_store", batch_id)
        _write_batch(scan_json_captures(batch)[1], out_dir, "rejects", batch_id)

    _run(read_stream(spark, captures_path, max_files_per_trigger), handle, f"{out_dir}/_checkpoint")
    return stored_capture_listings(spark, out_dir)


def stored_capture_listings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Listings stored by :func:`capture_stream_ingest`, Uber Eats joined over all stored halves."""
    direct = spark.read.parquet(f"{out_dir}/listings").select(*CORE_COLUMNS)
    stores = spark.read.parquet(f"{out_dir}/ubereats_feed").drop("batch_id")
    data = spark.read.parquet(f"{out_dir}/ubereats_store").drop("batch_id")
    uber = ubereats.join_store_data(stores, data).withColumn("provider", F.lit(ubereats.PROVIDER))
    return direct.unionByName(uber.select(*CORE_COLUMNS))


# ---------------------------------------------------------------- the item feed

def _record_map(v: Column) -> Column:
    """Top-level members keyed by sanitised name (a later duplicate name wins)."""
    entries = F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))
    return F.map_from_entries(F.transform(entries, lambda e: F.struct(feed.sanitize_name(e["key"]), e["value"])))


def _conform_text(raw: Column) -> Column:
    """Backslashes removed; missing text and the literal 'None' become ''."""
    return F.when(raw.isNull() | (raw == "None"), F.lit("")).otherwise(F.replace(raw, F.lit("\\"), F.lit("")))


def _text(m: Column, key: str) -> Column:
    return _conform_text(F.try_variant_get(m[key], "$", "string"))


def _number(m: Column, key: str) -> Column:
    raw = F.try_variant_get(m[key], "$", "string")
    return F.when(ustrip(raw).isin("", "None"), F.lit(None).cast("double")).otherwise(raw.try_cast("double"))


def _hours(m: Column) -> Column:
    days = F.try_variant_get(m["open_closed_time"], "$", "map<string,variant>")
    return F.transform_values(days, lambda _k, d: F.coalesce(F.try_variant_get(d, "$", "array<string>"),
                                                              F.array(F.try_variant_get(d, "$", "string"))))


def _extras(m: Column, known: tuple[str, ...]) -> Column:
    """Other members as conformed text.  A name that the store uses itself gets ``extra_`` before it."""
    others = F.map_filter(m, lambda k, _v: ~k.isin("SHEET", *known))
    texts = F.transform_values(others, lambda _k, v: _conform_text(F.try_variant_get(v, "$", "string")))
    return F.transform_keys(texts, lambda k, _v: F.when(k.isin(*STORE_COLUMNS), F.concat(F.lit("extra_"), k)).otherwise(k))


def _date(m: Column) -> Column:
    return F.try_to_date(F.try_variant_get(m["scraping_date"], "$", "string"))


def _texts(m: Column, key: str) -> Column:
    return F.coalesce(F.try_variant_get(m[key], "$", "array<string>"), F.array().cast("array<string>"))


def feed_listing_rows(records: DataFrame) -> DataFrame:
    """Listing records as stored columns; extra keys stay in ``extras`` as conformed text."""
    m = _record_map(F.col("v"))
    return records.select(
        "feed_id", "emitted_at",
        _text(m, "provider").alias("provider"), _text(m, "uuid").alias("uuid"), _text(m, "name").alias("name"),
        _text(m, "address").alias("address"), _text(m, "description").alias("description"),
        _text(m, "url").alias("url"), _number(m, "rating").alias("rating"), _date(m).alias("scraping_date"),
        _texts(m, "types").alias("types"), _texts(m, "images").alias("images"),
        F.coalesce(_hours(m), F.create_map().cast("map<string,array<string>>")).alias("open_closed_time"),
        _extras(m, FEED_LISTING_FIELDS).alias("extras"))


def feed_menu_rows(records: DataFrame) -> DataFrame:
    """Menu records as stored columns, with the ``listing_key`` they name, as written, and ``extras``."""
    m = _record_map(F.col("v"))
    return records.select(
        "feed_id", F.try_variant_get(m["restaurant_uuid"], "$", "string").alias("listing_key"),
        *(_text(m, key).alias(key) for key in ("uuid", "restaurant_uuid", "name", "description")),
        _texts(m, "images").alias("images"), _date(m).alias("scraping_date"), _extras(m, FEED_MENU_FIELDS).alias("extras"))


def _with_extra_columns(rows: DataFrame) -> DataFrame:
    """``extras`` as one nullable column per key; there are as many as different keys, not rows."""
    keys = sorted(r.k for r in rows.select(F.explode(F.map_keys("extras")).alias("k")).distinct().collect())
    return rows.select("*", *[F.col("extras")[k].alias(k) for k in keys]).drop("extras")


LISTING_KEYS_SCHEMA = "uuid string, id long, batch_id int"
WAITING_SCHEMA = ("feed_id long, listing_key string, uuid string, restaurant_uuid string, name string, description string, "
                  "images array<string>, scraping_date date, extras map<string,string>, batch_id int")
SEEN_SCHEMA = "feed_id long, batch_id int, id_range long"
MARK_SCHEMA = "listing_max long, rating_max long, menu_max long, batch_id int"

# Feed ids that share a folder of the table of seen ids.
IDS_PER_RANGE = 1_000_000


def _first_deliveries(spark: SparkSession, batch: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """The batch without feed ids that it repeats or that earlier batches had.

    Seen ids are a stored table in folders by id range, not state in memory.
    Repeats come soon after the first delivery, so only few folders are read.
    """
    ids = batch.select("feed_id", F.floor(F.col("feed_id") / IDS_PER_RANGE).alias("id_range")).distinct()
    seen = _earlier(spark, out_dir, "seen", batch_id, SEEN_SCHEMA)
    repeated = ids.join(seen, ["id_range", "feed_id"], "left_semi").select("feed_id")
    ids.write.mode("overwrite").partitionBy("id_range").parquet(_batch_path(out_dir, "seen", batch_id))
    return batch.dropDuplicates(["feed_id"]).join(repeated, "feed_id", "left_anti")


def incremental_ingest(spark: SparkSession, feed_path: str, geocodes: DataFrame, restaurants: DataFrame,
                       out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the item feed as a stream into the store below ``out_dir``; returns the stored feed listings.

    Per micro-batch: listings not seen before are stored (geocoded by exact
    address, ids after the stored maximum in feed order, extra keys as string
    columns), with one rating row each.  Menu rows are stored complete under
    the lowest listing id of their ``restaurant_uuid``.  Those whose listing is
    unknown wait: every batch writes all that still wait to ``menu_rejects``
    and takes up those of the batch before, so a row is stored as soon as its
    listing has come and no older folder is read again.  Id high-water marks
    are kept per batch in a one-row table.
    """
    base_max = max_id(restaurants)
    stored_keys = restaurants.select("uuid", "id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = feed.distinct_records(_first_deliveries(spark, batch, out_dir, batch_id)).persist()
        try:
            store(records, batch_id)
        finally:
            records.unpersist()

    def store(records: DataFrame, batch_id: int) -> None:
        marks = _earlier(spark, out_dir, "id_marks", batch_id, MARK_SCHEMA) \
            .agg(F.max("listing_max").alias("l"), F.max("rating_max").alias("r"), F.max("menu_max").alias("m")).first()
        start = max(base_max, marks.l or 0)
        rows = catalog.geocode_enrich(feed_listing_rows(records.filter(F.col("sheet") == feed.LISTINGS)), geocodes)
        listings = _with_extra_columns(assign_ids(rows, "feed_id", start).drop("emitted_at"))
        _write_batch(listings, out_dir, "restaurants", batch_id)
        new = spark.read.parquet(_batch_path(out_dir, "restaurants", batch_id))

        # one rating row per new listing, in listing order: its id follows from the listing id
        rating = catalog.rating_history(new, F.current_timestamp()) \
            .withColumn("id", F.col("restaurant_id") - F.lit(start) + F.lit(marks.r or 0))
        _write_batch(rating, out_dir, "rating", batch_id)

        waiting = _earlier(spark, out_dir, "menu_rejects", batch_id, WAITING_SCHEMA).where(F.col("batch_id") == batch_id - 1)
        pending = feed_menu_rows(records.filter(F.col("sheet") == feed.MENU_ITEMS)).unionByName(waiting.drop("batch_id"))
        earlier = _earlier(spark, out_dir, "restaurants", batch_id, LISTING_KEYS_SCHEMA).select("uuid", "id")
        known = (stored_keys.unionByName(earlier).unionByName(new.select("uuid", "id"))
                 .join(pending.select(F.col("listing_key").alias("uuid")).distinct(), "uuid", "left_semi")
                 .groupBy(F.col("uuid").alias("listing_key")).agg(F.min("id").alias("restaurant_id")))
        linked = cut_lineage(pending.join(known, "listing_key", "left"))
        found = linked.filter(F.col("restaurant_id").isNotNull()).drop("listing_key")
        _write_batch(_with_extra_columns(assign_ids(found, "feed_id", marks.m or 0)), out_dir, "menu_items", batch_id)
        _write_batch(linked.filter(F.col("restaurant_id").isNull()).drop("restaurant_id"), out_dir, "menu_rejects", batch_id)

        last = [max(floor, max_id(spark.read.parquet(_batch_path(out_dir, table, batch_id))))
                for table, floor in (("restaurants", start), ("rating", marks.r or 0), ("menu_items", marks.m or 0))]
        _write_batch(spark.createDataFrame([tuple(last)], "listing_max long, rating_max long, menu_max long"),
                     out_dir, "id_marks", batch_id)

    _run(read_stream(spark, feed_path, max_files_per_trigger), handle, f"{out_dir}/_checkpoint")
    return stored_feed_listings(spark, out_dir)


def stored_menu_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Menu rows stored by :func:`incremental_ingest`."""
    stored = spark.read.option("mergeSchema", "true").parquet(f"{out_dir}/menu_items")
    return stored.select("feed_id", "uuid", "restaurant_uuid", "restaurant_id", "name", "description", "images", "scraping_date")


def stored_feed_listings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Listings stored by :func:`incremental_ingest`."""
    stored = spark.read.option("mergeSchema", "true").parquet(f"{out_dir}/restaurants")
    return stored.select("feed_id", "provider", "uuid", "name", "address", "rating", "latitude", "longitude",
                         "scraping_date")
