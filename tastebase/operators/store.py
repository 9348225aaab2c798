"""The relational store form of the catalog and checks on it.

Arrays and opening hours are stored as JSON text.  A day with exactly one
range is written as a plain string, a day with several as a list.  Text is
produced with ``to_json`` so quotes and apostrophes inside values always stay
valid JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tastebase.functions.jsontext import is_json_array, is_json_document


def _json_string(c: Column) -> Column:
    """A JSON string literal for one text value."""
    as_list = F.to_json(F.array(c))
    return F.substring(as_list, F.lit(2), F.length(as_list) - 2)


def hours_json(hours: Column) -> Column:
    """JSON object text of an hours map; one-range days become strings; empty map gives {}."""
    members = F.transform(
        F.map_entries(F.coalesce(hours, F.create_map().cast("map<string,array<string>>"))),
        lambda e: F.concat(_json_string(e["key"]), F.lit(":"),
                           F.when(F.size(e["value"]) == 1, _json_string(F.element_at(e["value"], 1)))
                           .otherwise(F.to_json(e["value"]))))
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def array_json(c: Column) -> Column:
    return F.to_json(F.coalesce(c, F.array().cast("array<string>")))


def to_store_form(restaurants: DataFrame) -> DataFrame:
    """Listing rows with ``images``, ``types`` and hours as JSON text."""
    return restaurants.select(
        "id",
        hours_json(F.col("open_closed_time")).alias("hours_json"),
        array_json(F.col("images")).alias("images_json"),
        array_json(F.col("types")).alias("types_json"))


def append_tables(df: DataFrame, path: str) -> DataFrame:
    """Append rows to a stored Parquet table and read the whole table back."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def audit_json_columns(restaurants_json: DataFrame, menu_items_json: DataFrame) -> DataFrame:
    """Violations of the stored JSON-text columns.

    Hours must be one complete JSON document; listing images and types and
    menu images must be JSON documents whose top level is a list.  NULL is a
    violation.  One aggregate per table, every row counted.
    """
    listing = restaurants_json.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~is_json_document(F.col("open_closed_time"))).alias("v_hours"),
        F.count_if(~is_json_array(F.col("images"))).alias("v_images"),
        F.count_if(~is_json_array(F.col("types"))).alias("v_types"))
    menu = menu_items_json.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~is_json_array(F.col("images"))).alias("v_images"))

    def row(df: DataFrame, table: str, column: str, violations: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                         F.col("rows").cast("bigint").alias("rows"),
                         F.col(violations).cast("bigint").alias("violations"))
    return (row(listing, "restaurants_json", "open_closed_time", "v_hours")
            .unionByName(row(listing, "restaurants_json", "images", "v_images"))
            .unionByName(row(listing, "restaurants_json", "types", "v_types"))
            .unionByName(row(menu, "menu_items_json", "images", "v_images")))


# ---------------------------------------------------------------- the same result stated in SQL (DuckDB)

AUDIT_JSON_COLUMNS_SQL = """
SELECT 'restaurants_json' AS table_name, 'open_closed_time' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE open_closed_time IS NULL OR NOT json_valid(open_closed_time)) AS violations
FROM restaurants_json
UNION ALL
SELECT 'restaurants_json', 'images', count(*),
       count(*) FILTER (WHERE NOT COALESCE(CASE WHEN json_valid(images) THEN json_type(images) = 'ARRAY' END, false))
FROM restaurants_json
UNION ALL
SELECT 'restaurants_json', 'types', count(*),
       count(*) FILTER (WHERE NOT COALESCE(CASE WHEN json_valid(types) THEN json_type(types) = 'ARRAY' END, false))
FROM restaurants_json
UNION ALL
SELECT 'menu_items_json', 'images', count(*),
       count(*) FILTER (WHERE NOT COALESCE(CASE WHEN json_valid(images) THEN json_type(images) = 'ARRAY' END, false))
FROM menu_items_json
"""
