"""Which stored listings are the same real venue, despite different spellings.

Listings are the same venue if they carry one provider key, or if both address
and name match.  Addresses match by house number and postcode, which every
provider writes alike; coordinates are not used, because geocoders give many
addresses the same point.  Names match if they are equal without accents and
punctuation, if one continues the other ("Roma", "Roma Pizzeria"), or if few
characters differ.

No two names are compared just because they stand at one address.  A name
within ``n`` edits of another one leaves at least one of the other's ``n + 1``
parts as it is, so names meet on such a part, its length and its place.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tastebase.functions.text import ustrip
from tastebase.operators.catalog import is_non_restaurant
from tastebase.operators.components import connected_components
from tastebase.session import cut_lineage

# One edit is allowed for this many characters of the longer name.
CHARS_PER_EDIT = 5


@F.pandas_udf(StringType())
def _decomposed(names: pd.Series) -> pd.Series:
    """Accented letters as a letter and its marks."""
    return names.map(lambda name: unicodedata.normalize("NFD", name), na_action="ignore")


def plain_name(name: Column) -> Column:
    """A name in lower case without accents, with one space for everything that is no letter or digit."""
    letters = F.lower(F.regexp_replace(_decomposed(name), r"\p{M}+", ""))
    return F.trim(F.regexp_replace(letters, r"[^\p{L}\p{Nd}]+", " "))


def _parts(length: int) -> Iterator[tuple[int, int]]:
    """Start and length of the parts of a name, one more than the edits it allows."""
    n, start = length // CHARS_PER_EDIT + 1, 0
    for i in range(n):
        size = (length + i) // n
        yield start, size
        start += size


def _own_keys(name: str) -> list[str]:
    """What other names find this one by: the whole name, and its parts."""
    parts = _parts(len(name)) if len(name) >= CHARS_PER_EDIT else ()
    return [f"={name}", *(f"{len(name)}:{i}:{name[start:start + size]}" for i, (start, size) in enumerate(parts))]


def _searched_keys(name: str) -> list[str]:
    """Keys of the names that this one continues, and of names of its length or longer that it may be a misspelling of.

    Edits before a part move it, and those after it must make up for the
    difference in length, which leaves few places for each part.
    """
    words = name.split(" ")
    keys = {"=" + " ".join(words[:i]) for i in range(1, len(words))}
    length = max(len(name), CHARS_PER_EDIT)
    while length - len(name) <= length // CHARS_PER_EDIT:
        edits, longer = length // CHARS_PER_EDIT, length - len(name)
        for i, (start, size) in enumerate(_parts(length)):
            first = max(start - i, start - longer - (edits - i), 0)
            last = min(start + i, start - longer + (edits - i), len(name) - size)
            keys.update(f"{length}:{i}:{name[at:at + size]}" for at in range(first, last + 1))
        length += 1
    return sorted(keys)


@F.pandas_udf(ArrayType(StringType()))
def _keys_to_find(names: pd.Series) -> pd.Series:
    return names.map(_own_keys)


@F.pandas_udf(ArrayType(StringType()))
def _keys_to_search(names: pd.Series) -> pd.Series:
    return names.map(_searched_keys)


def names_match(a: Column, b: Column) -> Column:
    """Whether two plain names may name one venue; an empty name matches none."""
    close = F.levenshtein(a, b) * CHARS_PER_EDIT <= F.greatest(F.length(a), F.length(b))
    continues = F.startswith(a, F.concat(b, F.lit(" "))) | F.startswith(b, F.concat(a, F.lit(" ")))
    return (a != "") & (b != "") & (close | continues)


def _to_lowest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Edges (a, b) from every row to the lowest id with equal, non-null keys."""
    groups = rows.groupBy(*keys).agg(F.min("id").alias("b"))
    return rows.join(groups, keys).where("id <> b").select(F.col("id").alias("a"), "b")


def venue_links(restaurants: DataFrame) -> DataFrame:
    """Edges (a, b) between listing ids that connect all listings of each venue."""
    numbers = F.regexp_extract_all("address", F.lit("([0-9]+)"))
    placed = cut_lineage(restaurants.select("id", numbers.alias("numbers"), plain_name(F.col("name")).alias("plain"))
                         .where("size(numbers) >= 2 and plain <> ''")
                         .select("id", F.element_at("numbers", 1).alias("house"), F.element_at("numbers", -1).alias("postcode"),
                                 "plain"))
    place = ["house", "postcode"]
    names = placed.groupBy(*place, "plain").agg(F.min("id").alias("id"))
    several = names.groupBy(*place).count().where("count > 1").select(*place)
    names = cut_lineage(names.join(several, place, "left_semi"))
    found, searched = (names.select(*place, F.explode(keys("plain")).alias("key"), F.col("id").alias(side),
                                    F.col("plain").alias(f"name_{side}"))
                       for side, keys in (("a", _keys_to_find), ("b", _keys_to_search)))
    alike = (found.join(searched, [*place, "key"]).where("a <> b").where(names_match(F.col("name_a"), F.col("name_b")))
             .select("a", "b"))
    return (_to_lowest(restaurants.select("id", "provider", "uuid"), ["provider", "uuid"])
            .unionByName(_to_lowest(placed, [*place, "plain"])).unionByName(alike).distinct())


def resolve_venues(restaurants: DataFrame) -> DataFrame:
    """The venue of every listing: ``id``, ``venue_id`` (its smallest listing id), and its ``listings`` and ``providers``."""
    venues = connected_components(venue_links(restaurants)).withColumnRenamed("component", "venue_id")
    rows = cut_lineage(restaurants.select("id", "provider").join(venues, "id", "left")
                       .withColumn("venue_id", F.coalesce("venue_id", "id")))
    sizes = rows.groupBy("venue_id").agg(F.count("*").alias("listings"), F.countDistinct("provider").alias("providers"))
    return rows.join(sizes, "venue_id").select("id", "venue_id", "listings", "providers")


def _different_texts(rows: DataFrame, column: str) -> DataFrame:
    """Per venue the different non-blank texts of an array column, sorted."""
    texts = rows.select("venue_id", F.explode(column).alias("text")).where(ustrip("text") != "").distinct()
    return texts.groupBy("venue_id").agg(F.array_sort(F.collect_list("text")).alias(column))


def venue_profiles(restaurants: DataFrame, menu_items: DataFrame) -> DataFrame:
    """One profile per real venue from all its listings: the newest value there is of every detail.

    Shops that are not restaurants do not count.  Ratings are brought to a
    scale of five and averaged over the providers' newest ones.  Texts are
    made distinct before they are gathered, so a venue with very many listings
    costs no more than its profile is long.
    """
    of_venue = resolve_venues(restaurants).select("id", "venue_id")
    kept = restaurants.where(~F.coalesce(is_non_restaurant(F.col("provider"), F.col("types")), F.lit(False)))
    rows = cut_lineage(kept.join(of_venue, "id").withColumn("age", F.struct("scraping_date", "id")))

    def newest(value: Column, usable: Column) -> Column:
        return F.max_by(value, F.when(usable, F.col("age")))

    texts = [F.coalesce(newest(ustrip(c), ustrip(c) != ""), F.lit("")).alias(c) for c in ("name", "address", "description")]
    point = newest(F.struct("latitude", "longitude"), F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    hours = newest(F.col("open_closed_time"), F.size("open_closed_time") > 0)
    profiles = rows.groupBy("venue_id").agg(*texts, point.alias("point"), hours.alias("open_closed_time"))

    rated = F.col("rating").isNotNull() & ~((F.col("provider") == "tripadvisor") & (F.col("rating") == 0))
    of_five = F.when(F.col("provider") == "grubhub", F.col("rating") / 2).otherwise(F.col("rating"))
    ratings = (rows.where(rated).groupBy("venue_id", "provider").agg(F.max_by(of_five, "age").alias("rating"))
               .groupBy("venue_id").agg(F.avg("rating").alias("rating")))

    named = (menu_items.select(F.col("restaurant_id").alias("id"), F.col("id").alias("menu_id"), ustrip("name").alias("name"))
             .where("name <> ''").join(rows.select("id", "venue_id"), "id"))
    dishes = (named.groupBy("venue_id", F.upper("name")).agg(F.min(F.struct("menu_id", "name")).alias("dish"))
              .groupBy("venue_id").agg(F.array_sort(F.collect_list("dish")).alias("dishes")))

    for part in (ratings, _different_texts(rows.withColumn("providers", F.array("provider")), "providers"),
                 _different_texts(rows, "types"), _different_texts(rows, "images"), dishes):
        profiles = profiles.join(part, "venue_id", "left")
    none = F.array().cast("array<string>")
    return profiles.select(
        "venue_id", "name", "address", "description", "point.latitude", "point.longitude", "rating",
        F.coalesce("open_closed_time", F.create_map().cast("map<string,array<string>>")).alias("open_closed_time"),
        *(F.coalesce(c, none).alias(c) for c in ("providers", "types", "images")),
        F.coalesce(F.col("dishes.name"), none).alias("dishes"))
