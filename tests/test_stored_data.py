"""Stored data survives further loads, and values keep their spelling."""

import json

from pyspark.sql import functions as F

from tastebase.functions.text import repair_encoding
from tastebase.operators import feed
from tastebase.operators.captures import flatten_json
from tastebase.plans import catalog_build, jobs


def test_providers_and_crawls_share_one_store(spark, small, scratch):
    first = jobs.load_google(spark, small, out_dir=scratch).count()
    second = jobs.load_yelp(spark, small, out_dir=scratch).count()
    captures, geocodes = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("captures", "geocodes"))
    later = captures.withColumn("capture_id", F.col("capture_id") + 1_000_000)
    stored = spark.read.parquet(f"{small}/restaurants.parquet")
    for _ in range(2):
        third = catalog_build.load_provider(later, geocodes, stored, "google_restaurant", scratch, "2026-10-01 00:00:00").count()
    for table, rows in (("restaurants", first + second + third), ("rating", first + second + third)):
        ids = [r.id for r in spark.read.parquet(f"{scratch}/{table}").select("id").collect()]
        assert len(ids) == len(set(ids)) == rows
    menu = spark.read.parquet(f"{scratch}/menu_items")
    assert menu.select("id").distinct().count() == menu.count()


def test_ratings_are_appended_and_id_maps_stored(spark, small, scratch):
    before = spark.read.parquet(f"{small}/rating.parquet").count()
    new = jobs.rating_history(spark, small, out_dir=scratch).count()
    stored = spark.read.parquet(f"{scratch}/rating")
    assert stored.count() == before + new == stored.select("id").distinct().count()
    merged = jobs.merge_by_coordinates(spark, small, out_dir=scratch)
    assert merged.count() and spark.read.parquet(f"{scratch}/id_map").where("survivor_id > id").count() == 0


# Made-up feed records.
def _feed(spark, *records):
    rows = [(i, "p", r if isinstance(r, str) else json.dumps(r)) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "feed_id long, provider string, record string").withColumn("emitted_at", F.current_timestamp())


def test_keys_that_differ_in_case_stay_apart(spark):
    stored = spark.createDataFrame([(1, "kept")], "id long, name string")
    report, widened = feed.evolve_schema(stored, _feed(spark, {"SHEET": "restaurants", "Name": "x", "name": "y"}))
    assert {(r.column_name, r.is_new) for r in report.collect()} == {("id", False), ("name", False), ("Name", True)}
    assert [tuple(r) for r in widened.collect()] == [(1, "kept", None)]


def test_numbers_keep_their_spelling(spark):
    records = feed.distinct_records(_feed(spark, '{"a": 4.50, "b": 1e3, "c": true, "d": "x\\\\y", "rating": null, "e": [1]}'))
    found = {r.key: r.value for r in feed.conform_values(records).collect()}
    assert found == {"a": "4.50", "b": "1e3", "c": "true", "d": "xy", "rating": None}
    # A nested member of the same name, and a name that looks like a pattern.
    records = feed.distinct_records(_feed(spark, '{"a": {"price": 4.5}, "price": 4.50, "k\\\\E(": -0, "x": 1e3}'))
    found = {r.key: r.value for r in feed.conform_values(records).collect()}
    assert found == {"price": "4.50", "k\\E(": "-0", "x": "1e3"}


def test_menu_rows_follow_the_latest_listing_even_without_provider(spark):
    rows = _feed(spark, {"SHEET": "restaurants", "uuid": "u", "provider": "yelp_com"}, {"SHEET": "restaurants", "uuid": "u"},
                 {"SHEET": "menu_items", "restaurant_uuid": "u"})
    assert {r.feed_id: r.item_provider for r in feed.item_providers(rows).collect()} == {0: "yelp_com", 1: None, 2: None}


def test_surrogates_line_separators_and_empty_keys(spark):
    texts = spark.createDataFrame([("\\ud83c\\udf55 hot",), ("café ",), ("\\ud83c alone",)], "t string")
    assert [r[0] for r in texts.select(repair_encoding("t")).collect()] == ["🍕 hot", "café ", "� alone"]
    assert flatten_json('{"": {"a": 1}, "b": "\\ud83c"}') == [(".a", "1"), ("b", "�")]
