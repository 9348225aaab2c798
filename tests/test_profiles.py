"""Opening times, venue profiles and price rows against plain Python."""

import random
import re

import pytest

from tastebase.operators import hours
from tastebase.plans import jobs

DAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def open_stretches(week):
    """Minutes of the week in which a listing is open, as unbroken stretches."""
    minutes = set()
    for day, texts in (week or {}).items():
        for part in ",".join(texts or []).split(",") if day in DAYS else ():
            base = DAYS.index(day) * 1440
            found = re.fullmatch(r"\s*(\d\d?)(?::(\d\d))?\s*([ap])m\s*-\s*(\d\d?)(?::(\d\d))?\s*([ap])m\s*", part, re.I)
            if part.strip().lower() == "open 24 hours":
                minutes.update(range(base, base + 1440))
            elif found:
                g = found.groups()
                if all(0 < int(h) <= 12 and int(m or 0) < 60 for h, m in (g[:2], g[3:5])):
                    a, b = (int(h) % 12 * 60 + int(m or 0) + 720 * (x.lower() == "p") for h, m, x in (g[:3], g[3:]))
                    minutes.update(m % 10080 for m in range(base + a, base + b + 1440 * (b <= a)))
    if len(minutes) == 10080:
        return [(0, 10080)]
    starts = sorted(m for m in minutes if (m - 1) % 10080 not in minutes)
    return [(s, next(n for n in range(1, 10081) if (s + n) % 10080 not in minutes)) for s in starts]


def test_open_times_of_invented_weeks(spark):
    pick = random.Random(3)
    texts = ["9am - 9:30PM", "09:15am-1pm", "8 PM - 2 AM", "Closed", "open 24 HOURS", "1pm-1pm", "12am - 12am", "12:00pm - 11:59pm,1am-2am",
             "13pm - 2pm", "0am-5am", "9:60am - 1pm", "", "10pm - 12am", "12am - 3am", "9–5", None]
    rows = [(i, {pick.choice([*DAYS, "Holiday"]): pick.choices(texts, k=pick.randint(0, 3)) for _ in range(pick.randint(0, 9))})
            for i in range(400)]
    rows += [(900, dict.fromkeys(DAYS, ["Open 24 hours"])), (901, None), (902, {"Saturday": ["9pm - 3am"], "Sunday": ["3am - 4am"]})]
    rows = [(i, week and {day: [t for t in ts if t is not None] + [None] * (None in ts) for day, ts in week.items()}) for i, week in rows]
    table = spark.createDataFrame(rows, "id long, open_closed_time map<string,array<string>>")
    plain = {(i, *s) for i, week in rows for s in open_stretches({d: [t or "" for t in ts] for d, ts in (week or {}).items()})}
    found = [tuple(r) for r in hours.weekly_open_times(table).collect()]
    assert len(found) == len(set(found)) and set(found) == plain


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_open_times_of_stored_listings(spark, data_root, folder):
    stored = spark.read.parquet(f"{data_root}/{folder}/restaurants.parquet").select("id", "open_closed_time").collect()
    assert sorted(map(tuple, jobs.weekly_open_times(spark, f"{data_root}/{folder}").collect())) == sorted(
        (r["id"], *s) for r in stored for s in open_stretches(r["open_closed_time"]))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profiles_equal_a_plain_summary(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    venue = dict(jobs.resolve_venues(spark, tables).select("id", "venue_id").collect())
    listings, menus = {}, {}
    for r in sorted(spark.read.parquet(f"{tables}/restaurants.parquet").collect(), key=lambda r: (r["scraping_date"], r["id"]), reverse=True):
        if r["provider"] != "ubereats" or not {"Convenience", "Retail"} & set(r["types"] or []):
            listings.setdefault(venue[r["id"]], []).append(r)
    for r in sorted(spark.read.parquet(f"{tables}/menu_items.parquet").collect(), key=lambda r: r["id"]):
        menus.setdefault(r["restaurant_id"], []).append((r["id"], (r["name"] or "").strip()))
    found = {r["venue_id"]: r for r in jobs.venue_profiles(spark, tables).collect()}
    assert set(found) == set(listings)
    for venue_id, rows in listings.items():
        got = found[venue_id]
        for c in ("name", "address", "description"):
            assert got[c] == next((r[c].strip() for r in rows if (r[c] or "").strip()), "")
        assert got["open_closed_time"] == next((r["open_closed_time"] for r in rows if r["open_closed_time"]), {})
        assert (got["latitude"], got["longitude"]) == next(
            ((r["latitude"], r["longitude"]) for r in rows if None not in (r["latitude"], r["longitude"])), (None, None))
        ratings = {}
        for r in rows:
            if r["rating"] is not None and (r["provider"], r["rating"]) != ("tripadvisor", 0):
                ratings.setdefault(r["provider"], r["rating"] / (1 + (r["provider"] == "grubhub")))
        assert got["rating"] == (pytest.approx(sum(ratings.values()) / len(ratings)) if ratings else None)
        assert got["providers"] == sorted({r["provider"] for r in rows} - {None})
        for c in ("types", "images"):
            assert got[c] == sorted({t for r in rows for t in r[c] or [] if t and t.strip()})
        dishes = {}
        for _, name in sorted(d for r in rows for d in menus.get(r["id"], []) if d[1]):
            dishes.setdefault(name.upper(), name)
        assert got["dishes"] == [*dishes.values()]


def test_price_rows_match_the_menu(spark, small):
    prices, menu = jobs.menu_price_rows(spark, small).collect(), jobs.tripadvisor_menu(spark, small)
    key = ["capture_id", "restaurant_uuid", "menu_pos", "section_pos", "item_pos", "price_pos", "uuid", "name"]
    assert sorted(tuple(r[c] for c in key) for r in prices) == sorted(map(tuple, menu.select(key).collect()))
    assert all(r["name"] == " ".join(filter(None, r[-3:])).strip() for r in prices) and any(r["price_title"] for r in prices)
