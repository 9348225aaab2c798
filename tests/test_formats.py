"""Format rules of each provider and the shared text rules, on hand-made rows.

Every page and payload below is made up for the test.
"""

import json

from pyspark.sql import functions as F

from tastebase.functions import text
from tastebase.operators import captures as caps
from tastebase.operators import feed
from tastebase.operators import hours as week_hours
from tastebase.operators.providers import google, grubhub, tripadvisor, ubereats
from tests.pages import capture, captures_df


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_google_hours_label(spark):
    label = "11 AM to 10 PM"
    page = ('<table class="x fontBodyMedium"><tbody><tr><td><div>Sunday</div></td>'
            f'<td aria-label="{label}"></td></tr><tr><td><div>Monday</div></td><td></td></tr></tbody></table>')
    rows = google.hours(captures_df(spark, [capture(1, google.PROVIDER, "detail", page)])).collect()
    assert [(r.pos, r.day, r.ranges) for r in rows] == [(0, "Sunday", ["11AM - 10PM"]), (1, "Monday", [""])]


def test_grubhub_hours_shift(spark):
    body = json.dumps({"restaurant_availability": {"available_hours": [
        {"day_of_week": 1, "time_ranges": ["14:00-02:30", "x"]},
        {"day_of_week": 7, "time_ranges": ["Closed"]}]}})
    rows = grubhub.hours(captures_df(spark, [capture(1, grubhub.PROVIDER, "detail", body)])).collect()
    assert [(r.day, r.ranges) for r in rows] == [("Monday", ["9am - 9:30PM"]), ("Sunday", ["Closed"])]


def test_tripadvisor_hours(spark):
    listing = {"external_reference": {"id": "7"}, "name": "N", "localizedRealtimeAddress": "Address: 1 A St ",
               "reviewSummary": {"rating": -1}, "topTags": [],
               "open_hours": {"schedule": {"sun": [{"open_time": "11:00:00", "close_time": "14:30:00"},
                                                  {"open_time": "17:00:00", "close_time": "00:00:00"}],
                                           "mon": [], "xyz": []}},
               "menu": {"has_provider": False}}
    data = json.dumps({"RestaurantPresentation_searchRestaurantsByGeo": {"restaurants": [listing]}})
    manifest = json.dumps({"urqlCache": {"results": {"q1": {"data": data}}}})
    page = ("<div><div>About</div><div>Nice &amp; cosy</div></div><script>window.__WEB_CONTEXT__={pageManifest:"
            + manifest + "};</script><script>define('page-model', [], function() { return "
            '{"session": {"uid": "42"}}; });</script>')
    df = captures_df(spark, [capture(1, tripadvisor.PROVIDER, "detail", page)])
    got = sorted((r.day, r.ranges) for r in tripadvisor.hours(df).collect())
    assert got == [("Monday", [""]), ("Sunday", ["11am - 2:30pm, 5pm - 12am"])]
    listing_row = tripadvisor.listings(df).collect()[0]
    assert (listing_row.rating, listing_row.address, listing_row.description) == (0.0, "1 A St", "Nice & cosy")


def test_ubereats_hours_accumulate(spark):
    ld = {"@id": "https://x.test/store/1", "openingHoursSpecification": [
        {"dayOfWeek": ["Monday", "Tuesday"], "opens": "09:00", "closes": "12:00"},
        {"dayOfWeek": "Monday", "opens": "13:30", "closes": "18:00"}]}
    page = f'<main id="main-content"><script type="application/ld+json">{json.dumps(ld)}</script></main>'
    rows = ubereats.hours(captures_df(spark, [capture(1, ubereats.PROVIDER, "detail", page, parent_key="1")]))
    assert sorted((r.day, r.ranges) for r in rows.collect()) == [
        ("Monday", ["9am - 12pm", "1:30pm - 6pm"]), ("Tuesday", ["9am - 12pm"])]


def test_week_assembly_orders_days_and_last_wins(spark):
    rows = spark.createDataFrame(
        [("p", 1, None, 0, "Monday", ["a"]), ("p", 1, None, 1, "Sunday", ["b"]), ("p", 1, None, 2, "Monday", ["c"]),
         ("p", 1, None, 3, "Funday", ["d"]), ("p", 2, None, 0, "Funday", ["e"])],
        "provider string, capture_id long, uuid string, pos int, day string, ranges array<string>")
    out = week_hours.assemble_week_hours_from_rows(rows).select("capture_id", F.map_entries("open_closed_time").alias("e")).collect()
    assert [(r.capture_id, [(e.key, e.value) for e in r.e]) for r in out] == [(1, [("Sunday", ["b"]),
                                                                                  ("Monday", ["c"])])]


def test_url_attributes(spark):
    rows = [capture(1, "google_restaurant", "detail", None, url="https://m.test/place/Uno/@35.47,-97.51,17z/data",
                    final_url="https://m.test/place/Uno/@35.47,-97.51,17z/data"),
            capture(2, "tripadvisor", "detail", None, url="https://t.test/Restaurant_Review-g123-d456-Reviews")]
    got = sorted(tuple(r) for r in caps.url_attributes(captures_df(spark, rows)).collect())
    assert got == [(1, 35.47, -97.51, None, None), (2, None, None, "123", "456")]


def test_google_photo_urls(spark):
    page = ('<div role="img" style="background-image: url(&quot;https://p.test/p=w80-h92-k&quot;)"></div>'
            '<div role="img" style="color: red"></div>')
    got = google.normalize_images(captures_df(spark, [capture(1, google.PROVIDER, "detail", page)])).collect()
    assert got[0].images == ["https://p.test/p=w1920-h1080-k"]


def test_text_rules(spark):
    assert one_col(spark, ["  Pad Thai  ", "pad thai", "　PAD THAI\t"], text.content_key) == \
        ["59b7e8340426df80eeabe0a7942fb09f"] * 3
    assert one_col(spark, ["<p>a</p><p>b &amp; c</p>", None, "x ^ y"], text.html_to_text) == \
        ["a\nb &amp; c", "", "x\ny"]
    assert one_col(spark, ["-$1,234.50", None], text.number_chars) == ["1234.50", ""]
    assert one_col(spark, [" Café_1 "], text.letters_only) == ["Caf_"]
    assert one_col(spark, ["a\tb\r\nc   d\n"], text.one_line) == ["ab, c d,"]
    assert one_col(spark, ["CafÃ©", "Café", "x\\u00e9%5C", None, "ok"], text.repair_encoding) == \
        ["Café", "Café", "xé\\", None, "ok"]


def test_json_documents(spark):
    from tastebase.functions.jsontext import is_json_array, is_json_document
    docs = ['{"Monday": "9am"}', "{}", "{'Monday': '9am'}", "", None, ' ["a"] ', '{"a":1} x', '{"a":1,"a":2}']
    assert one_col(spark, docs, is_json_document) == [True, True, False, False, False, True, False, True]
    assert one_col(spark, ['["a.jpg"]', "[]", '[""]', "{}", "a.jpg", '["Joe"s"]'], is_json_array) == \
        [True, True, True, False, False, False]


def test_flatten(spark):
    body = '{"a": {"b": [1, null]}, "e": [], "f": 1.50, "g": true}'
    rows = caps.flatten_payloads(captures_df(spark, [capture(1, "grubhub", "search", body)])).collect()
    assert sorted((r.path, r.value) for r in rows) == [("a.b.0", "1"), ("a.b.1", None), ("f", "1.50"), ("g", "true")]


def test_profile_and_sanitise(spark):
    values = spark.createDataFrame([(1, "k", "12"), (2, "k", "1.5"), (3, "j", "1.2.3"), (4, "h", "-1"), (5, "i", ""),
                                    (6, "i", "."), (7, "i", None)], "feed_id long, key string, value string")
    got = {r.key: (r.data_type, r.int_count, r.float_count, r.text_count)
           for r in feed.profile_column_types(values).collect()}
    assert got == {"k": ("FLOAT", 1, 1, 0), "j": ("TEXT", 0, 0, 1), "h": ("TEXT", 0, 0, 1), "i": ("FLOAT", 1, 1, 0)}
    assert one_col(spark, [" scraping date", "phone number "], feed.sanitize_name) == ["scraping_date", "phone_number"]


def test_week_maps_within_pages_equal_grouped_day_rows(spark, medium):
    captures = spark.read.parquet(f"{medium}/captures.parquet")

    def entries(df):
        return sorted((r.provider, r.capture_id, r.uuid, tuple((e.key, tuple(e.value)) for e in r.e))
                      for r in df.select("provider", "capture_id", "uuid",
                                         F.map_entries("open_closed_time").alias("e")).collect())
    narrow = entries(week_hours.assemble_week_hours(captures))
    grouped = entries(week_hours.assemble_week_hours_from_rows(week_hours.day_rows(captures)))
    assert narrow == grouped and narrow
