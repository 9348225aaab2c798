"""Clock-time formatting used by the opening-hours jobs."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def twelve_hour(hour24: Column, minute: Column, upper_with_minutes: bool = False) -> Column:
    """Write a 24-hour time as 12-hour text: '9am', or '9:30pm' when minutes are set.

    Hours run 1-12 without a leading zero.  With ``upper_with_minutes`` the
    meridian is upper case when minutes are shown ('9:30PM'), as one provider
    writes it.
    """
    h12 = ((hour24 + 11) % 12) + 1
    is_am = hour24 < 12
    low = F.when(is_am, F.lit("am")).otherwise(F.lit("pm"))
    with_minutes = F.upper(low) if upper_with_minutes else low
    mm = F.lpad(minute.cast("string"), 2, "0")
    return F.when(minute == 0, F.concat(h12.cast("string"), low)).otherwise(
        F.concat(h12.cast("string"), F.lit(":"), mm, with_minutes))


def parse_hhmm(text: Column) -> tuple[Column, Column]:
    """Hour and minute of 'HH:MM' or 'HH:MM:SS' text, NULL when not numeric."""
    parts = F.split(text, ":")
    return (F.try_element_at(parts, F.lit(1)).try_cast("int"),
            F.try_element_at(parts, F.lit(2)).try_cast("int"))


def hhmm_to_twelve_hour(text: Column) -> Column:
    hour, minute = parse_hhmm(text)
    return twelve_hour(hour, minute)


# Day names in catalog order, Sunday first.
WEEK_DAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

# Three-letter day abbreviations and the day names they stand for.
DAY_ABBREVIATIONS = {"sun": "Sunday", "mon": "Monday", "tue": "Tuesday", "wed": "Wednesday",
                     "thu": "Thursday", "fri": "Friday", "sat": "Saturday"}


def day_from_abbreviation(text: Column) -> Column:
    lowered = F.lower(text)
    out = F.lit(None).cast("string")
    for abbr, day in DAY_ABBREVIATIONS.items():
        out = F.when(lowered == abbr, F.lit(day)).otherwise(out)
    return out
