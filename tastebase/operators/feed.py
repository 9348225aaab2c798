"""The item feed: JSON records as the extractors emit them.

Each record is one JSON object; ``SHEET`` names its target table.  Records
are redelivered unchanged under the same ``feed_id``, so every job first
keeps one copy per feed_id.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from tastebase.functions.jsontext import is_json_document
from tastebase.functions.text import ustrip
from tastebase.operators.ids import assign_ids, max_id, ordered_index

LISTINGS = "restaurants"
MENU_ITEMS = "menu_items"

# Keys whose empty or 'None' values mean "no number" rather than "no text".
NUMERIC_KEYS = ("rating", "latitude", "longitude")

# Item budget per capped provider, counting listings and menu rows together.
ITEM_BUDGET = 20000
CAPPED_PROVIDERS = ("yelp_com", "tripadvisor")


def sanitize_name(c: Column) -> Column:
    """Strip, then turn every character outside A-Z, a-z, 0-9 into '_'."""
    return F.regexp_replace(ustrip(c), "[^A-Za-z0-9]", "_")


def distinct_records(feed: DataFrame) -> DataFrame:
    """One copy per feed_id, parsed: (feed_id, emitted_at, provider, record, v, sheet)."""
    one = feed.dropDuplicates(["feed_id"])
    valid = is_json_document(F.col("record"))
    v = F.when(valid, F.try_parse_json(F.col("record")))
    sheet_v = F.try_variant_get(v, "$.SHEET", "variant")
    sheet = F.when(F.schema_of_variant(sheet_v) == "STRING", F.try_variant_get(sheet_v, "$", "string"))
    return one.select("feed_id", "emitted_at", "provider", "record", v.alias("v"), sheet.alias("sheet"))


def field(name: str) -> Column:
    """A record's string field by exact key (NULL when absent)."""
    return F.try_variant_get(F.col("v"), f"$['{name}']", "string")


def route_items(feed: DataFrame) -> DataFrame:
    """(feed_id, target_table, record): the SHEET value as written, NULL for rejected records."""
    return distinct_records(feed).select("feed_id", F.col("sheet").alias("target_table"), "record")


def members(records: DataFrame) -> DataFrame:
    """(feed_id, key, value variant) for every top-level member of object records."""
    as_map = F.try_variant_get(F.col("v"), "$", "map<string,variant>")
    return records.select("feed_id", "record", F.explode(as_map).alias("key", "value"))


@F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
def _written_numbers(records: pd.Series) -> pd.Series:
    """The numbers among a record's own members as the record spells them: 4.50 stays 4.50 and 1e3 stays 1e3."""

    class Number(str):
        pass

    def numbers(record: str | None) -> dict[str, str] | None:
        if record is None:
            return None
        members = json.loads(record, parse_int=Number, parse_float=Number)
        return {key.encode("utf-8", "replace").decode(): str(value) for key, value in members.items() if isinstance(value, Number)}

    return records.map(numbers)


def conform_values(records: DataFrame) -> DataFrame:
    """Scalar members conformed: numbers-as-text keys get NULL for blanks, text loses backslashes."""
    # Most records hold texts only and need no second look.
    with_number = F.when(F.col("v").isNotNull() & F.ltrim("record").startswith("{") & F.col("record").rlike(r":\s*-?[0-9]"), F.col("record"))
    as_map = F.try_variant_get(F.col("v"), "$", "map<string,variant>")
    m = (records.select("feed_id", as_map.alias("members"), _written_numbers(with_number).alias("numbers"))
         .select("feed_id", "numbers", F.explode("members").alias("key", "value")))
    kind = F.schema_of_variant(F.col("value"))
    scalar = ~(kind.startswith("OBJECT") | kind.startswith("ARRAY"))
    text = F.when(kind == "STRING", F.try_variant_get(F.col("value"), "$", "string")) \
        .when(kind != "VOID", F.coalesce(F.try_element_at("numbers", "key"), F.to_json("value")))
    numeric = F.when(text.isNull() | ustrip(text).isin("", "None"), F.lit(None).cast("string")).otherwise(text)
    other = F.when(text.isNull() | (text == "None"), F.lit("")).otherwise(F.replace(text, F.lit("\\"), F.lit("")))
    value = F.when(F.col("key").isin(*NUMERIC_KEYS), numeric).otherwise(other)
    return m.filter(scalar).select("feed_id", "key", value.alias("value"))


def profile_column_types(conformed: DataFrame) -> DataFrame:
    """Per key: counts of INT, FLOAT and TEXT values and the widest class."""
    v = ustrip(F.col("value"))
    cls = F.when(v.rlike("^[0-9]*$"), F.lit("INT")).when(v.rlike("^[0-9]*\\.[0-9]*$"), F.lit("FLOAT")) \
        .otherwise(F.lit("TEXT"))
    counts = (conformed.filter(F.col("value").isNotNull()).select("key", cls.alias("cls"))
              .groupBy("key")
              .agg(F.count_if(F.col("cls") == "INT").alias("int_count"),
                   F.count_if(F.col("cls") == "FLOAT").alias("float_count"),
                   F.count_if(F.col("cls") == "TEXT").alias("text_count")))
    widest = F.when(F.col("text_count") > 0, F.lit("TEXT")).when(F.col("float_count") > 0, F.lit("FLOAT")) \
        .otherwise(F.lit("INT"))
    return counts.select("key", widest.alias("data_type"), "int_count", "float_count", "text_count")


def listing_records(feed: DataFrame) -> DataFrame:
    return distinct_records(feed).filter(F.col("sheet") == LISTINGS)


def menu_records(feed: DataFrame) -> DataFrame:
    return distinct_records(feed).filter(F.col("sheet") == MENU_ITEMS)


def evolve_schema(stored: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(columns report, widened table): feed keys sanitised and added as nullable strings.

    The stored column list comes from the table schema (metadata, not data);
    the feed's keys are found with a distributed distinct.
    """
    spark = stored.sparkSession
    stored_cols = spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in stored.schema.fields],
                                        "column_name string, data_type string")
    keys = (members(listing_records(feed)).select(sanitize_name(F.col("key")).alias("column_name"))
            .filter(F.col("column_name") != "SHEET").distinct())
    report = (keys.join(stored_cols, "column_name", "full_outer")
              .select("column_name", F.coalesce("data_type", F.lit("string")).alias("data_type"),
                      F.col("data_type").isNull().alias("is_new")))
    new_names = [r.column_name for r in report.filter("is_new").select("column_name").collect()]
    widened = stored
    for name in sorted(new_names):
        widened = widened.withColumn(name, F.lit(None).cast("string"))
    return report, widened


def listing_fields(records: DataFrame) -> DataFrame:
    """Listing records as (feed_id, uuid, provider, name, address, rating) with text as written."""
    return records.select("feed_id", field("uuid").alias("uuid"), field("provider").alias("provider"),
                          field("name").alias("name"), field("address").alias("address"),
                          field("rating").try_cast("double").alias("rating"))


def upsert_by_uuid(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Stored listings merged with a batch by exact uuid; the latest record per uuid wins.

    Matched rows keep their id and take the batch values; unseen uuids are
    inserted with ids after the stored maximum, in feed order.
    """
    batch = listing_fields(listing_records(feed)).filter(F.col("uuid").isNotNull())
    winners = (batch.groupBy("uuid")
               .agg(F.max_by(F.struct("feed_id", "provider", "name", "address", "rating"), F.col("feed_id")).alias("w"))
               .select("uuid", "w.*"))
    current = stored.select("id", "uuid", "provider", "name", "address", "rating")
    updated = (current.join(winners.withColumnRenamed("provider", "_p").withColumnRenamed("name", "_n")
                            .withColumnRenamed("address", "_a").withColumnRenamed("rating", "_r"), "uuid", "left")
               .select("id", "uuid",
                       *[F.when(F.col("feed_id").isNotNull(), F.col(new)).otherwise(F.col(old)).alias(old)
                         for old, new in (("provider", "_p"), ("name", "_n"), ("address", "_a"), ("rating", "_r"))]))
    fresh = winners.join(current.select("uuid").distinct(), "uuid", "left_anti")
    inserted = assign_ids(fresh, "feed_id", max_id(stored)).select("id", "uuid", "provider", "name", "address",
                                                                   "rating")
    return updated.unionByName(inserted)


def assign_listing_ids(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """(feed_id, id): new listing ids after the stored maximum, in feed_id order."""
    batch = listing_records(feed).select("feed_id")
    return assign_ids(batch, "feed_id", max_id(stored)).select("feed_id", "id")


def first_listing_ids(stored: DataFrame) -> DataFrame:
    """(uuid, restaurant_id): the smallest stored id per exact uuid."""
    return stored.groupBy("uuid").agg(F.min("id").alias("restaurant_id"))


def resolve_menu_parent(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Menu records with the first stored listing id of their restaurant_uuid; others dropped."""
    menus = menu_records(feed).select("feed_id", field("restaurant_uuid").alias("restaurant_uuid"))
    parents = first_listing_ids(stored).withColumnRenamed("uuid", "restaurant_uuid")
    return menus.join(parents, "restaurant_uuid", "inner").select("feed_id", "restaurant_uuid", "restaurant_id")


def orphan_menu_rows(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Menu records whose restaurant_uuid names no stored listing (NULL included)."""
    menus = menu_records(feed).select("feed_id", field("restaurant_uuid").alias("restaurant_uuid"))
    known = stored.select(F.col("uuid").alias("restaurant_uuid")).filter(F.col("restaurant_uuid").isNotNull()).distinct()
    return menus.join(known, "restaurant_uuid", "left_anti").select("feed_id", "restaurant_uuid")


def item_providers(feed: DataFrame) -> DataFrame:
    """(feed_id, item_provider): a listing's own provider; a menu row's the latest earlier
    listing record of its restaurant_uuid; NULL when none applies."""
    recs = distinct_records(feed)
    listing = recs.filter(F.col("sheet") == LISTINGS).select(
        "feed_id", field("uuid").alias("_key"), field("provider").alias("_own"), F.lit(True).alias("_is_listing"))
    menu = recs.filter(F.col("sheet") == MENU_ITEMS).select(
        "feed_id", field("restaurant_uuid").alias("_key"), F.lit(None).cast("string").alias("_own"),
        F.lit(False).alias("_is_listing"))
    other = recs.filter(F.col("sheet").isNull() | ~F.col("sheet").isin(LISTINGS, MENU_ITEMS)).select(
        "feed_id", F.lit(None).cast("string").alias("_key"), F.lit(None).cast("string").alias("_own"),
        F.lit(False).alias("_is_listing"))
    earlier = Window.partitionBy("_key").orderBy("feed_id").rowsBetween(Window.unboundedPreceding, -1)
    keyed = listing.unionByName(menu).filter(F.col("_key").isNotNull())
    asof = keyed.withColumn("_prev", F.last(F.when(F.col("_is_listing"), F.struct("_own")), ignorenulls=True)
                            .over(earlier)["_own"])
    resolved = asof.select("feed_id", F.when(F.col("_is_listing"), F.col("_own")).otherwise(F.col("_prev"))
                           .alias("item_provider"))
    unkeyed = (listing.unionByName(menu).filter(F.col("_key").isNull())
               .select("feed_id", F.when(F.col("_is_listing"), F.col("_own")).alias("item_provider")))
    return resolved.unionByName(unkeyed).unionByName(other.select("feed_id", F.col("_own").alias("item_provider")))


def cap_items(feed: DataFrame, budget: int = ITEM_BUDGET, capped=CAPPED_PROVIDERS) -> DataFrame:
    """Items kept under the per-provider budget: the first ``budget`` of each capped provider."""
    items = item_providers(feed)
    is_capped = F.col("item_provider").isin(*capped)
    ranked = ordered_index(items.filter(is_capped), "feed_id", ("item_provider",), name="_rank")
    kept_capped = ranked.filter(F.col("_rank") <= budget).select("feed_id", "item_provider")
    rest = items.filter(~F.coalesce(is_capped, F.lit(False)))
    return kept_capped.unionByName(rest)


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB)

_ONE_COPY = "(SELECT * FROM item_feed QUALIFY row_number() OVER (PARTITION BY feed_id) = 1)"
_SHEET = ("CASE WHEN json_valid(record) AND json_type(record) = 'OBJECT' AND json_type(record, '$.SHEET') = 'VARCHAR' "
          "THEN json_extract_string(record, '$.SHEET') END")

ROUTE_ITEMS_SQL = f"""
SELECT feed_id, {_SHEET} AS target_table FROM {_ONE_COPY}
"""

ASSIGN_IDS_SQL = f"""
SELECT feed_id, (SELECT max(id) FROM restaurants) + row_number() OVER (ORDER BY feed_id) AS id
FROM {_ONE_COPY} WHERE {_SHEET} = 'restaurants'
"""

RESOLVE_MENU_PARENT_SQL = f"""
SELECT f.feed_id, f.restaurant_uuid, p.restaurant_id
FROM (SELECT feed_id, json_extract_string(record, '$.restaurant_uuid') AS restaurant_uuid
      FROM {_ONE_COPY} WHERE {_SHEET} = 'menu_items') f
JOIN (SELECT uuid, min(id) AS restaurant_id FROM restaurants GROUP BY uuid) p ON p.uuid = f.restaurant_uuid
"""

ORPHAN_MENU_ROWS_SQL = f"""
SELECT f.feed_id, f.restaurant_uuid
FROM (SELECT feed_id, json_extract_string(record, '$.restaurant_uuid') AS restaurant_uuid
      FROM {_ONE_COPY} WHERE {_SHEET} = 'menu_items') f
WHERE NOT EXISTS (SELECT 1 FROM restaurants r WHERE r.uuid = f.restaurant_uuid)
"""
