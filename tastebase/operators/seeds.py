"""Start places matched to the location suggestions the providers returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tastebase.operators.providers import captures_of, grubhub, tripadvisor, ubereats, with_valid_json

SUGGEST_PROVIDERS = (grubhub.PROVIDER, ubereats.PROVIDER, tripadvisor.PROVIDER)

UBEREATS_SUGGEST_SCHEMA = "data array<struct<id string, addressLine1 string, addressLine2 string>>"
TRIPADVISOR_SUGGEST_SCHEMA = ("array<struct<data struct<Typeahead_autocomplete struct<results array<struct<"
                              "details struct<localizedName string, RESTAURANTS_URL string>>>>>>>")
GEOCODE_SCHEMA = "array<struct<latitude string, longitude string>>"

# Country marker required in an Uber Eats suggestion's second address line.
UBEREATS_COUNTRY = "USA"


def match_start_places(start_places: DataFrame, captures: DataFrame) -> DataFrame:
    """Exact matches between start places and their suggestion lists.

    Grubhub additionally gets the search centre: the first point of the
    earliest geocode response for that start place.
    """
    places = start_places.select("provider", "place").distinct()
    suggest = with_valid_json(captures.filter((F.col("kind") == "suggest")
                                              & F.col("provider").isin(*SUGGEST_PROVIDERS)))
    cand = suggest.join(places, (suggest["provider"] == places["provider"]) & (suggest["start_place"] == places["place"]),
                        "inner").select(suggest["capture_id"], suggest["provider"], places["place"], suggest["body"])

    gh = (cand.filter(F.col("provider") == grubhub.PROVIDER)
          .select("provider", "place", "capture_id", F.posexplode(F.from_json("body", "array<string>")).alias("pos", "s"))
          .filter(F.substring_index(F.col("s"), ",", 1) == F.col("place"))
          .select("provider", "place", "capture_id", "pos", F.col("s").alias("matched")))
    centres = (with_valid_json(captures_of(captures, grubhub.PROVIDER, "geocode"))
               .groupBy(F.col("start_place").alias("place"))
               .agg(F.min_by(F.col("body"), F.col("capture_id")).alias("geo"))
               .select("place", F.try_element_at(F.from_json("geo", GEOCODE_SCHEMA), F.lit(1)).alias("g"))
               .select("place", F.col("g.latitude").try_cast("double").alias("latitude"),
                       F.col("g.longitude").try_cast("double").alias("longitude")))
    gh = gh.join(centres, "place", "left")

    ue = (cand.filter(F.col("provider") == ubereats.PROVIDER)
          .select("provider", "place", "capture_id",
                  F.posexplode(F.from_json("body", UBEREATS_SUGGEST_SCHEMA)["data"]).alias("pos", "d"))
          .filter((F.col("d.addressLine1") == F.col("place")) & F.col("d.addressLine2").contains(UBEREATS_COUNTRY))
          .select("provider", "place", "capture_id", "pos", F.col("d.id").alias("matched")))
    ta = (cand.filter(F.col("provider") == tripadvisor.PROVIDER)
          .select("provider", "place", "capture_id",
                  F.posexplode(F.try_element_at(F.from_json("body", TRIPADVISOR_SUGGEST_SCHEMA), F.lit(1))
                               ["data"]["Typeahead_autocomplete"]["results"]).alias("pos", "r"))
          .filter(F.col("r.details.localizedName") == F.col("place"))
          .select("provider", "place", "capture_id", "pos", F.col("r.details.RESTAURANTS_URL").alias("matched")))
    no_point = F.lit(None).cast("double")
    return (gh.select("provider", "place", "capture_id", F.col("pos").cast("int").alias("pos"), "matched",
                      "latitude", "longitude")
            .unionByName(ue.select("provider", "place", "capture_id", F.col("pos").cast("int").alias("pos"),
                                   "matched", no_point.alias("latitude"), no_point.alias("longitude")))
            .unionByName(ta.select("provider", "place", "capture_id", F.col("pos").cast("int").alias("pos"),
                                   "matched", no_point.alias("latitude"), no_point.alias("longitude"))))


def unmatched_start_places(start_places: DataFrame, captures: DataFrame) -> DataFrame:
    """Start places with no matched suggestion, and how many suggest captures they had."""
    places = start_places.filter(F.col("provider").isin(*SUGGEST_PROVIDERS)).select("provider", "place").distinct()
    matched = match_start_places(start_places, captures).select("provider", "place").distinct()
    counts = (captures.filter(F.col("kind") == "suggest")
              .groupBy("provider", F.col("start_place").alias("place"))
              .agg(F.count(F.lit(1)).alias("suggest_captures")))
    return (places.join(matched, ["provider", "place"], "left_anti")
            .join(counts, ["provider", "place"], "left")
            .select("provider", "place", F.coalesce("suggest_captures", F.lit(0)).cast("bigint").alias("suggest_captures")))
