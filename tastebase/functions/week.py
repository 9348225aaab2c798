"""Week maps of opening hours built inside one row.

Every provider's hours for a listing come from one page or one listing
entry, so the week map is built per row with higher-order functions: no
explode, no shuffle, no regrouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tastebase.functions.clock import WEEK_DAYS


def week_map(entries: Column) -> Column:
    """Map of Sunday ... Saturday to ranges from ``array<struct<day, ranges>>`` in position order.

    Unknown day names are dropped; when a day appears more than once the last
    (highest position) entry wins.
    """
    def entry(day: str) -> Column:
        hits = F.filter(entries, lambda e: e["day"] == F.lit(day))
        return F.struct(F.lit(day).alias("key"), F.try_element_at(hits, F.lit(-1))["ranges"].alias("value"),
                        F.size(hits).alias("n"))
    found = F.filter(F.array(*[entry(d) for d in WEEK_DAYS]), lambda e: e["n"] > 0)
    return F.map_from_entries(F.transform(found, lambda e: F.struct(e["key"], e["value"])))


def day_groups(items: Column) -> Column:
    """``array<struct<day, range>>`` to one ``struct<day, ranges>`` per distinct day, ranges in order."""
    days = F.array_distinct(F.transform(items, lambda x: x["day"]))
    return F.transform(days, lambda d: F.struct(
        d.alias("day"), F.transform(F.filter(items, lambda x: x["day"] == d), lambda x: x["range"]).alias("ranges")))


def accumulated_week_map(items: Column) -> Column:
    """Map of Sunday ... Saturday to all of that day's ranges, in entry order, repeats kept."""
    def entry(day: str) -> Column:
        ranges = F.transform(F.filter(items, lambda x: x["day"] == F.lit(day)), lambda x: x["range"])
        return F.struct(F.lit(day).alias("key"), ranges.alias("value"))
    found = F.filter(F.array(*[entry(d) for d in WEEK_DAYS]), lambda e: F.size(e["value"]) > 0)
    return F.map_from_entries(found)


def with_week(df: DataFrame, entries: Column, out: str = "open_closed_time", accumulate: bool = False) -> DataFrame:
    """Add a week map built from ``entries``, computing ``entries`` once per row.

    ``entries`` (parsed day rows of one page) is placed in its own projection
    first; the map then reads that column, so the parsing expression is not
    repeated for every day of the week.
    """
    build = accumulated_week_map if accumulate else week_map
    return (df.withColumn("_week_entries", entries)
            .withColumn(out, build(F.col("_week_entries")))
            .drop("_week_entries"))
