"""Properties of the per-provider loads and the whole catalog run."""

import pytest
from pyspark.sql import functions as F

from tastebase.plans import catalog_build, jobs


@pytest.mark.parametrize("provider", ["google", "grubhub", "tripadvisor", "ubereats", "yelp"])
def test_load_appends_consistent_rows(spark, small, scratch, provider):
    new = getattr(jobs, f"load_{provider}")(spark, small, out_dir=scratch)
    stored_max = spark.read.parquet(f"{small}/restaurants.parquet").agg(F.max("id")).first()[0]
    ids = [r.id for r in new.select("id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) == stored_max + 1 and max(ids) == stored_max + len(ids)
    rating = spark.read.parquet(f"{scratch}/rating")
    assert rating.count() == len(ids)
    assert rating.select("restaurant_id").distinct().count() == len(ids)
    assert rating.select("id").distinct().count() == len(ids)
    menu = spark.read.parquet(f"{scratch}/menu_items")
    known = spark.read.parquet(f"{small}/restaurants.parquet").select("id").unionByName(new.select("id"))
    assert menu.join(known.withColumnRenamed("id", "restaurant_id"), "restaurant_id", "left_anti").count() == 0
    assert menu.select("id").distinct().count() == menu.count()
    if provider == "ubereats":
        assert new.filter(F.array_contains("types", "Convenience") | F.array_contains("types", "Retail")).count() == 0


def test_build_catalog_is_consistent(spark, small, scratch):
    out = jobs.build_catalog(spark, small, out_dir=scratch)
    loaded = spark.read.parquet(f"{scratch}/loaded/restaurants")
    catalog = spark.read.parquet(f"{scratch}/catalog/restaurants")
    assert out.count() == catalog.count() <= loaded.count()
    rating = spark.read.parquet(f"{scratch}/catalog/rating")
    assert rating.count() == loaded.count()
    menu = spark.read.parquet(f"{scratch}/catalog/menu_items")
    assert menu.join(catalog.select(F.col("id").alias("restaurant_id")), "restaurant_id", "left_anti").count() == 0
    keyed = menu.filter(F.col("uuid").isNotNull())
    assert keyed.select("uuid").distinct().count() == keyed.count()


def test_partitioned_capture_store_prunes_and_matches(spark, small, scratch):
    from tastebase.operators.providers import grubhub
    from tastebase.sources.tables import write_capture_store

    flat = spark.read.parquet(f"{small}/captures.parquet")
    write_capture_store(flat, f"{scratch}/captures.parquet", num_partitions=4)
    stored = spark.read.parquet(f"{scratch}/captures.parquet")
    assert sorted(grubhub.listings(stored).collect()) == sorted(grubhub.listings(flat).collect())
    plan = grubhub.listings(stored)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(provider" in plan


def test_rerun_of_a_load_replaces_its_rows(spark, small, scratch):
    first = sorted(jobs.load_google(spark, small, out_dir=scratch).collect())
    again = sorted(jobs.load_google(spark, small, out_dir=scratch).collect())
    assert first == again
    assert spark.read.parquet(f"{scratch}/restaurants").count() == len(first)
    assert spark.read.parquet(f"{scratch}/rating").count() == len(first)


@pytest.mark.parametrize("provider", ["google_restaurant", "ubereats"])
def test_a_longer_crawl_adds_only_what_is_new(spark, small, scratch, provider):
    captures, geocodes = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("captures", "geocodes"))
    ids = sorted(r[0] for r in captures.where(F.col("provider") == provider).select("capture_id").collect())
    early = captures.where(F.col("capture_id") <= ids[len(ids) // 2])

    def stored(folder, table):
        # Details may come from another page of the longer crawl; which listings and dishes are stored may not differ.
        key = "restaurant_uuid" if table == "menu_items" else "uuid"
        return sorted(map(repr, spark.read.parquet(f"{folder}/{table}").select(key, "uuid").collect()))

    for crawl in (early, captures, captures):
        catalog_build.load_provider(crawl, geocodes, None, provider, f"{scratch}/steps", "2026-09-01 00:00:00")
    catalog_build.load_provider(captures, geocodes, None, provider, f"{scratch}/once", "2026-09-01 00:00:00")
    for table in ("restaurants", "rating", "menu_items"):
        assert stored(f"{scratch}/steps", table) == stored(f"{scratch}/once", table)
        both = spark.read.parquet(f"{scratch}/steps/{table}")
        assert both.select("id").distinct().count() == both.count()


def test_a_load_that_stopped_is_finished_by_the_next(spark, small, scratch):
    captures, geocodes = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("captures", "geocodes"))
    ids = sorted(r[0] for r in captures.where("provider = 'google_restaurant' and kind = 'detail'").select("capture_id").collect())
    early = captures.where(F.col("capture_id") <= ids[len(ids) // 2])
    half = catalog_build.load_provider(early, geocodes, None, "google_restaurant", f"{scratch}/other", "2026-09-01 00:00:00")
    half.write.parquet(f"{scratch}/store/restaurants/load=google_restaurant-1-9")
    found = catalog_build.load_provider(captures, geocodes, None, "google_restaurant", f"{scratch}/store", "2026-09-01 00:00:00")
    assert spark.read.parquet(f"{scratch}/store/restaurants").count() == found.count() > half.count()
