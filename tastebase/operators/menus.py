"""How the menus of stored listings differ from crawl to crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastebase.functions.text import content_key


def menu_changes(menu_items: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Dishes that a listing added to or removed from its menu since the crawl before.

    The crawls of a listing are the stored rows with its provider and key that
    have a menu, by date.  A dish is known by its key, or by its name where it
    has none.  Every menu is dealt to the crawl it belongs to and to the one
    after it, so one grouping by crawl and dish shows which of the two have it.
    """
    key = F.coalesce("uuid", content_key(F.col("name")))
    dishes = (menu_items.select(F.col("restaurant_id").alias("menu"), key.alias("dish_key"), "id", "name")
              .groupBy("menu", "dish_key").agg(F.min_by("name", "id").alias("name")))
    captured = menu_items.select(F.col("restaurant_id").alias("id")).distinct()
    crawls = Window.partitionBy("provider", "uuid").orderBy("scraping_date", "id")
    steps = (restaurants.select("id", "provider", "uuid", "scraping_date").join(captured, "id", "left_semi")
             .select("provider", "uuid", F.lag("id").over(crawls).alias("from_id"), F.col("id").alias("to_id"))
             .where("from_id is not null and provider is not null and uuid is not null"))
    sides = steps.select("*", F.explode(F.array(F.struct(F.col("from_id").alias("menu"), F.lit("removed").alias("change")),
                                                F.struct(F.col("to_id").alias("menu"), F.lit("added").alias("change")))).alias("side"))
    return (sides.select("provider", "uuid", "from_id", "to_id", "side.menu", "side.change").join(dishes, "menu")
            .groupBy("provider", "uuid", "from_id", "to_id", "dish_key")
            .agg(F.count("*").alias("menus"), F.min("change").alias("change"), F.min("name").alias("name")).where("menus = 1")
            .select("provider", "uuid", "from_id", "to_id", "dish_key", "change", "name"))


MENU_CHANGES_SQL = r"""
WITH dishes AS (
  SELECT restaurant_id AS menu, coalesce(uuid, md5(upper(regexp_replace(name, '^\s+|\s+$', '', 'g')))) AS dish_key, min_by(name, id) AS name
  FROM menu_items GROUP BY ALL
), steps AS (
  SELECT provider, uuid, lag(id) OVER (PARTITION BY provider, uuid ORDER BY scraping_date, id) AS from_id, id AS to_id
  FROM restaurants WHERE id IN (SELECT restaurant_id FROM menu_items)
)
SELECT provider, uuid, from_id, to_id, d.dish_key, 'added' AS change, d.name
FROM steps s JOIN dishes d ON d.menu = s.to_id
WHERE from_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dishes e WHERE e.menu = s.from_id AND e.dish_key = d.dish_key)
UNION ALL
SELECT provider, uuid, from_id, to_id, d.dish_key, 'removed' AS change, d.name
FROM steps s JOIN dishes d ON d.menu = s.from_id
WHERE NOT EXISTS (SELECT 1 FROM dishes e WHERE e.menu = s.to_id AND e.dish_key = d.dish_key)
"""
