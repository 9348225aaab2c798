"""Distributed id assignment and the item budget against straightforward versions."""

from pyspark.sql import functions as F

from tastebase.operators import feed
from tastebase.operators.ids import ordered_index


def test_ordered_index_matches_sorting(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 1000).alias("k"), (F.col("id") % 3).alias("g")) \
        .repartition(9)
    got = sorted((r.g, r.k, r.idx) for r in ordered_index(df, "k", ("g",)).collect())
    want = []
    for g in range(3):
        keys = sorted(r.k for r in df.filter(F.col("g") == g).collect())
        want += [(g, k, i + 1) for i, k in enumerate(keys)]
    assert got == sorted(want)


def _feed(spark, records):
    # made-up feed records for the test
    import json
    rows = [(fid, None, None, json.dumps(rec)) for fid, rec in records]
    return spark.createDataFrame(rows, "feed_id long, emitted_at timestamp_ntz, provider string, record string")


def test_cap_items_budget(spark):
    records = [
        (1, {"SHEET": "restaurants", "provider": "yelp_com", "uuid": "a"}),
        (2, {"SHEET": "menu_items", "restaurant_uuid": "a"}),
        (3, {"SHEET": "restaurants", "provider": "grubhub", "uuid": "b"}),
        (4, {"SHEET": "menu_items", "restaurant_uuid": "a"}),
        (5, {"SHEET": "restaurants", "provider": "yelp_com", "uuid": "c"}),
        (6, {"SHEET": "menu_items", "restaurant_uuid": "zzz"}),
        (7, {"provider": "yelp_com", "uuid": "d"}),
        (8, {"SHEET": "menu_items", "restaurant_uuid": "b"}),
        (1, {"SHEET": "restaurants", "provider": "yelp_com", "uuid": "a"}),
    ]
    got = sorted((r.feed_id, r.item_provider) for r in feed.cap_items(_feed(spark, records), budget=2).collect())
    assert got == [(1, "yelp_com"), (2, "yelp_com"), (3, "grubhub"), (6, None), (7, None), (8, "grubhub")]


def test_assign_ids_continue_after_maximum(spark):
    stored = spark.createDataFrame([(10, "x"), (42, "y")], "id long, uuid string")
    records = [(fid, {"SHEET": "restaurants", "uuid": f"u{fid}"}) for fid in (9, 3, 7)] + [(5, {"SHEET": "menu_items"})]
    got = sorted(tuple(r) for r in feed.assign_listing_ids(stored, _feed(spark, records)).collect())
    assert got == [(3, 43), (7, 44), (9, 45)]


def test_cap_items_on_feed_matches_plain_python(spark, medium):
    import json

    import pyarrow.parquet as pq

    budget = 40
    rows = {}
    for r in pq.read_table(f"{medium}/item_feed.parquet").to_pylist():
        rows.setdefault(r["feed_id"], r)
    latest = {}
    counts = {"yelp_com": 0, "tripadvisor": 0}
    want = []
    for fid in sorted(rows):
        try:
            rec = json.loads(rows[fid]["record"])
        except ValueError:
            rec = None
        sheet = rec.get("SHEET") if isinstance(rec, dict) and isinstance(rec.get("SHEET"), str) else None
        if sheet == "restaurants":
            provider = rec.get("provider")
            if rec.get("uuid") is not None:
                latest[rec["uuid"]] = provider
        elif sheet == "menu_items":
            provider = latest.get(rec.get("restaurant_uuid"))
        else:
            provider = None
        if provider in counts:
            counts[provider] += 1
            if counts[provider] > budget:
                continue
        want.append((fid, provider))
    items = spark.read.parquet(f"{medium}/item_feed.parquet")
    got = sorted((r.feed_id, r.item_provider) for r in feed.cap_items(items, budget=budget).collect())
    assert got == sorted(want)
