"""Opening hours: per-provider day rows assembled into a week map."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from tastebase.functions.clock import WEEK_DAYS
from tastebase.functions.week import with_week
from tastebase.operators.providers import google, grubhub, tripadvisor, ubereats, yelp


def day_rows(captures: DataFrame) -> DataFrame:
    """(provider, capture_id, uuid, pos, day, ranges) from all five providers' hours jobs."""
    def tag(df: DataFrame, provider: str, with_uuid: bool = False) -> DataFrame:
        uuid = F.col("uuid") if with_uuid else F.lit(None).cast("string")
        return df.select(F.lit(provider).alias("provider"), "capture_id", uuid.alias("uuid"), "pos", "day", "ranges")
    return (tag(google.hours(captures), google.PROVIDER)
            .unionByName(tag(grubhub.hours(captures), grubhub.PROVIDER))
            .unionByName(tag(tripadvisor.hours(captures), tripadvisor.PROVIDER, with_uuid=True))
            .unionByName(tag(ubereats.hours(captures), ubereats.PROVIDER))
            .unionByName(tag(yelp.hours(captures), yelp.PROVIDER)))


def assemble_week_hours_from_rows(rows: DataFrame, keys=("provider", "capture_id", "uuid")) -> DataFrame:
    """Week maps from arbitrary day rows: Sunday to Saturday, unknown days dropped, highest pos wins.

    For day rows that do not come one page at a time.  Each key's rows are
    few (one per day), so the per-key list is bounded; the per-day winner is a
    decomposable ``max_by``.
    """
    week = F.array(*[F.lit(d) for d in WEEK_DAYS])
    known = rows.filter(F.col("day").isin(*WEEK_DAYS))
    per_day = (known.groupBy(*keys, "day")
               .agg(F.max_by(F.col("ranges"), F.col("pos")).alias("ranges")))
    ordered = (per_day.groupBy(*keys)
               .agg(F.array_sort(F.collect_list(F.struct(F.array_position(week, F.col("day")).alias("o"),
                                                        F.col("day").alias("key"),
                                                        F.col("ranges").alias("value")))).alias("e")))
    return ordered.select(*keys, F.map_from_entries(F.transform("e", lambda x: F.struct(x["key"], x["value"])))
                          .alias("open_closed_time"))


def assemble_week_hours(captures: DataFrame) -> DataFrame:
    """One week map per page (and listing, for Tripadvisor) with at least one known day.

    All of a week's day rows come from one page, so each map is built inside
    its row with no shuffle; the result equals grouping the day rows.  A
    filter on the map is pushed below the projections by the optimizer and
    would repeat the page parsing per day, so callers that filter on the map
    use :func:`assemble_week_hours_from_rows` instead.
    """
    none = F.lit(None).cast("string")
    parts = [
        google.week_hours(captures).select(F.lit(google.PROVIDER).alias("provider"), "capture_id",
                                           none.alias("uuid"), "open_closed_time"),
        with_week(grubhub.details(captures), grubhub.day_entries(F.col("j.restaurant_availability.available_hours")))
        .select(F.lit(grubhub.PROVIDER).alias("provider"), "capture_id", none.alias("uuid"), "open_closed_time"),
        with_week(tripadvisor.raw_listings(captures), tripadvisor.day_entries(F.col("r.open_hours.schedule")))
        .select(F.lit(tripadvisor.PROVIDER).alias("provider"), "capture_id",
                F.col("r.external_reference.id").alias("uuid"), "open_closed_time"),
        ubereats.structured_data(captures).select(F.lit(ubereats.PROVIDER).alias("provider"), "capture_id",
                                                  none.alias("uuid"), "open_closed_time"),
        yelp.week_hours(captures).select(F.lit(yelp.PROVIDER).alias("provider"), "capture_id", none.alias("uuid"),
                                         "open_closed_time"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.filter(F.size("open_closed_time") > 0)


DAY, WEEK = 1440, 10080        # minutes
_TIME = r"(1[0-2]|0?[1-9])(?::([0-5][0-9]))?\s*([ap])m"
_RANGE = rf"(?iU)^\s*{_TIME}\s*-\s*{_TIME}\s*$"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _stretch(day: Column, text: Column) -> Column:
    """A text such as '9am - 9:30pm' on a day of the week (0 is Sunday) as minutes of the week; NULL for other texts."""
    def minute_of_day(found: Column, first: int) -> Column:
        return (found[first].try_cast("int") % 12 * 60 + F.coalesce(found[first + 1].try_cast("int"), F.lit(0))
                + F.when(F.lower(found[first + 2]) == "p", DAY // 2).otherwise(0))

    def placed(times: Column) -> Column:
        closes = F.when(times[1] <= times[0], times[1] + DAY).otherwise(times[1])
        return F.when(times[0].isNotNull(), F.struct((day * DAY + times[0]).alias("start"), (day * DAY + closes).alias("end")))

    found = F.array(*[F.regexp_extract(text, _RANGE, group) for group in range(1, 7)])
    times = _once(found, lambda f: F.array(minute_of_day(f, 0), minute_of_day(f, 3)))
    whole_day = text.rlike(r"(?iU)^\s*open 24 hours\s*$")
    return F.when(whole_day, F.struct((day * DAY).alias("start"), ((day + 1) * DAY).alias("end"))).otherwise(_once(times, placed))


def _joined(stretches: Column) -> Column:
    """Sorted stretches with those that overlap or touch made one."""
    def add(done: Column, new: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], new["end"]).alias("end"))
        return F.when(new["start"] <= last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(new)))

    return F.aggregate(stretches, F.array().cast("array<struct<start:int,end:int>>"), add)


def weekly_open_times(restaurants: DataFrame) -> DataFrame:
    """Unbroken open stretches of every listing: ``id``, ``start_minute`` from Sunday 00:00, and ``minutes``.

    The week is laid out three times in a row, so that stretches join over
    Saturday midnight as over any other; those that begin in the middle week
    are the result.  Everything happens inside a listing's own row.
    """
    days = F.array(*[F.lit(day) for day in WEEK_DAYS])
    texts = F.flatten(F.transform(F.map_entries("open_closed_time"), lambda entry: F.transform(
        F.flatten(F.transform(F.coalesce(entry["value"], F.array().cast("array<string>")),
                              lambda text: F.split(F.coalesce(text, F.lit("")), ","))),
        lambda part: F.struct((F.array_position(days, entry["key"]) - 1).cast("int").alias("day"), part.alias("part")))))
    open_ = F.filter(F.transform(F.filter(texts, lambda t: t["day"] >= 0), lambda t: _stretch(t["day"], t["part"])),
                     lambda stretch: stretch.isNotNull())
    whole_week = F.array(F.struct(F.lit(WEEK).alias("start"), F.lit(2 * WEEK).alias("end")))

    def three_weeks(stretches: Column) -> Column:
        return F.flatten(F.transform(F.array(F.lit(0), F.lit(WEEK), F.lit(2 * WEEK)), lambda shift: F.transform(
            stretches, lambda s: F.struct((s["start"] + shift).alias("start"), (s["end"] + shift).alias("end")))))

    def middle_week(joined: Column) -> Column:
        return F.when(F.exists(joined, lambda s: s["end"] - s["start"] >= WEEK), whole_week).otherwise(
            F.filter(joined, lambda s: (s["start"] >= WEEK) & (s["start"] < 2 * WEEK)))

    joined = _joined(F.array_sort(_once(F.array_distinct(open_), three_weeks)))
    return (restaurants.select("id", F.explode(_once(joined, middle_week)).alias("s"))
            .select("id", (F.col("s.start") - WEEK).alias("start_minute"), (F.col("s.end") - F.col("s.start")).alias("minutes")))
