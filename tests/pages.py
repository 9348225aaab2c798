"""Small capture rows built by the tests (made-up pages and payloads, not real responses)."""

from __future__ import annotations

import datetime

CAPTURE_SCHEMA = ("capture_id long, provider string, kind string, url string, final_url string, status int, "
                  "start_place string, parent_key string, page_no int, depth int, centre_lat double, "
                  "centre_lon double, scraping_date date, fetched_at timestamp_ntz, body string")

DAY = datetime.date(2026, 3, 1)
AT = datetime.datetime(2026, 3, 1, 12, 0, 0)


def capture(capture_id, provider, kind, body, url="https://host.test/x", final_url=None, status=200,
            start_place="Somewhere", parent_key=None, page_no=None, depth=1, centre=(None, None), day=DAY):
    return (capture_id, provider, kind, url, final_url or url, status, start_place, parent_key, page_no, depth,
            centre[0], centre[1], day, AT, body)


def captures_df(spark, rows):
    return spark.createDataFrame(rows, CAPTURE_SCHEMA)
