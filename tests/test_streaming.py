"""Streaming loads: batch splits and restarts give the batch result, each row once."""

import json
import os
import re
from datetime import date

import pytest
from pyspark.sql import Window, functions as F
from tastebase.streaming import ingest


def _split(spark, src, dest, parts, order_col):
    df = spark.read.parquet(src)
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ordered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{dest}/part{i}")
    return [f"{dest}/part{i}" for i in range(1, parts + 1)]


def test_feed_restart_adds_nothing_twice(spark, small, scratch):
    src_dir = f"{scratch}/feed_in"
    os.makedirs(src_dir)
    parts = _split(spark, f"{small}/item_feed.parquet", f"{scratch}/parts", 2, "feed_id")
    files = [f for f in os.listdir(parts[0]) if f.endswith(".parquet")]
    os.link(f"{parts[0]}/{files[0]}", f"{src_dir}/part0.parquet")
    geocodes = spark.read.parquet(f"{small}/geocodes.parquet")
    restaurants = spark.read.parquet(f"{small}/restaurants.parquet")
    out = f"{scratch}/out"
    first = ingest.incremental_ingest(spark, src_dir, geocodes, restaurants, out).count()
    files = [f for f in os.listdir(parts[1]) if f.endswith(".parquet")]
    os.link(f"{parts[1]}/{files[0]}", f"{src_dir}/part1.parquet")
    again = ingest.incremental_ingest(spark, src_dir, geocodes, restaurants, out)
    again_rows = again.collect()
    feed_ids = [r.feed_id for r in again_rows]
    assert len(feed_ids) == len(set(feed_ids)) and len(feed_ids) >= first
    records = spark.read.parquet(f"{small}/item_feed.parquet")
    want = (records.dropDuplicates(["feed_id"])
            .filter(F.get_json_object("record", "$.SHEET") == "restaurants").count())
    assert len(feed_ids) == want
    # a third run with no new files changes nothing
    third = ingest.incremental_ingest(spark, src_dir, geocodes, restaurants, out).collect()
    assert sorted(third) == sorted(again_rows)


def test_menu_rows_wait_for_their_listing(spark, scratch):
    # made-up feed: a menu row arrives one file before its listing
    import json
    rows = [
        [(1, {"SHEET": "menu_items", "uuid": "m1", "restaurant_uuid": "late", "name": "Soup"}),
         (2, {"SHEET": "restaurants", "provider": "yelp_com", "uuid": "early", "name": "A\\\\B", "rating": "None",
              "address": "1 Main St", "scraping date": "2026-03-02", "phone number ": "555"}),
         (3, {"SHEET": "menu_items", "uuid": "m2", "restaurant_uuid": "early", "name": "Tea"})],
        [(4, {"SHEET": "restaurants", "provider": "grubhub", "uuid": "late", "name": "B", "rating": "4.5",
              "address": "2 Oak St", "scraping_date": "2026-03-03"}),
         (2, {"SHEET": "restaurants", "provider": "yelp_com", "uuid": "early", "name": "A\\\\B", "rating": "None",
              "address": "1 Main St", "scraping date": "2026-03-02", "phone number ": "555"})],
    ]
    src = f"{scratch}/feed"
    schema = "feed_id long, emitted_at timestamp_ntz, provider string, record string"
    for i, part in enumerate(rows):
        spark.createDataFrame([(fid, None, None, json.dumps(rec)) for fid, rec in part], schema) \
            .coalesce(1).write.parquet(f"{src}/part{i}")
    flat = f"{scratch}/flat"
    os.makedirs(flat)
    for i in range(len(rows)):
        files = [f for f in os.listdir(f"{src}/part{i}") if f.endswith(".parquet")]
        os.link(f"{src}/part{i}/{files[0]}", f"{flat}/part{i}.parquet")
    geocodes = spark.createDataFrame([("2 Oak St", 1.0, 2.0)], "address string, latitude double, longitude double")
    stored = spark.createDataFrame([(7, "other")], "id long, uuid string")
    out = f"{scratch}/out"
    listings = ingest.incremental_ingest(spark, flat, geocodes, stored, out, max_files_per_trigger=1)
    got = {r.feed_id: r for r in listings.collect()}
    assert set(got) == {2, 4}
    assert (got[2].name, got[2].rating, got[2].latitude, str(got[2].scraping_date)) == ("AB", None, None, "2026-03-02")
    assert (got[4].rating, got[4].latitude, got[4].longitude) == (4.5, 1.0, 2.0)
    stored_rows = spark.read.option("mergeSchema", "true").parquet(f"{out}/restaurants")
    assert "phone_number" in stored_rows.columns
    ids = {r.uuid: r.id for r in stored_rows.collect()}
    assert ids == {"early": 8, "late": 9}
    menu = {r.feed_id: r.restaurant_id for r in spark.read.parquet(f"{out}/menu_items").collect()}
    assert menu == {1: 9, 3: 8}


def _expected_menu(spark, tables):
    """Menu rows of the whole feed under their listings: what any split into batches must store."""
    records = {r.feed_id: r.record for r in spark.read.parquet(f"{tables}/item_feed.parquet").collect()}
    parsed = {}
    for feed_id, record in records.items():
        try:
            value = json.loads(record)
        except (TypeError, ValueError):
            continue
        if isinstance(value, dict):
            parsed[feed_id] = {re.sub("[^A-Za-z0-9]", "_", key.strip()): v for key, v in value.items()}
    text = lambda v: "" if v in (None, "None") else v.replace("\\", "")
    ids = {}
    for r in spark.read.parquet(f"{tables}/restaurants.parquet").collect():
        ids[r.uuid] = min(ids.get(r.uuid, r.id), r.id)
    new = {text(v.get("uuid")) for v in parsed.values() if v.get("SHEET") == "restaurants"}
    for feed_id, v in parsed.items():
        key = v.get("restaurant_uuid")
        if v.get("SHEET") == "menu_items" and key is not None and (key in ids or key in new):
            day = v.get("scraping_date")
            yield (feed_id, *(text(v.get(k)) for k in ("uuid", "restaurant_uuid")), ids.get(key),
                   *(text(v.get(k)) for k in ("name", "description")), v.get("images") or [],
                   date.fromisoformat(day) if day and re.fullmatch(r"\d{4}-\d\d-\d\d", day) else None)


@pytest.mark.parametrize("parts", [1, 4])
def test_menu_rows_are_complete_whatever_the_batches(spark, medium, scratch, parts):
    os.makedirs(f"{scratch}/in")
    for i, part in enumerate(_split(spark, f"{medium}/item_feed.parquet", f"{scratch}/parts", parts, "feed_id")):
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        os.link(f"{part}/{name}", f"{scratch}/in/part{i}.parquet")
    tables = [spark.read.parquet(f"{medium}/{name}.parquet") for name in ("geocodes", "restaurants")]
    for _ in range(2):
        ingest.incremental_ingest(spark, f"{scratch}/in", *tables, f"{scratch}/out", max_files_per_trigger=1)
    last = tables[1].agg(F.max("id")).first()[0]
    found = [tuple(r) for r in ingest.stored_menu_rows(spark, f"{scratch}/out").collect()]
    known = [(*r[:3], r[3] if r[3] <= last else None, *r[4:]) for r in found]
    assert sorted(map(repr, known)) == sorted(map(repr, _expected_menu(spark, medium)))


def test_extra_keys_may_have_the_names_of_stored_columns(spark, scratch):
    # Made-up records with members named like columns of the store.
    records = [{"SHEET": "restaurants", "uuid": "r", "name": "A", "id": "77", "location": "here"},
               {"SHEET": "menu_items", "uuid": "m", "restaurant_uuid": "r", "name": "Tea", "id": "5", "price": "2.50"}]
    rows = [(i, None, None, json.dumps(r)) for i, r in enumerate(records)]
    spark.createDataFrame(rows, "feed_id long, emitted_at timestamp_ntz, provider string, record string").write.parquet(f"{scratch}/in")
    geocodes = spark.createDataFrame([], "address string, latitude double, longitude double")
    ingest.incremental_ingest(spark, f"{scratch}/in", geocodes, spark.createDataFrame([], "id long, uuid string"), f"{scratch}/out")
    listing = spark.read.parquet(f"{scratch}/out/restaurants").first()
    assert (listing["id"], listing["extra_id"], listing["extra_location"]) == (1, "77", "here")
    dish = spark.read.parquet(f"{scratch}/out/menu_items").first()
    assert (dish["id"], dish["restaurant_id"], dish["extra_id"], dish["price"]) == (1, 1, "5", "2.50")
