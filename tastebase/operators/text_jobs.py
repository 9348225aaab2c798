"""Text rules applied to menu text as table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tastebase.functions.text import letters_only, number_chars, one_line, repair_encoding


def clean_text_columns(menu: DataFrame) -> DataFrame:
    """Number characters and letters of the name, and the one-line description."""
    return menu.select("id",
                       number_chars(F.col("name")).alias("name_number"),
                       letters_only(F.col("name")).alias("name_letters"),
                       one_line(F.col("description")).alias("description_line"))


def repair_menu_encoding(menu: DataFrame) -> DataFrame:
    """Menu name and description with escapes decoded and mojibake re-read as UTF-8."""
    return menu.select("id", repair_encoding(F.col("name")).alias("name"),
                       repair_encoding(F.col("description")).alias("description"))


# ---------------------------------------------------------------- the same result stated in SQL (DuckDB)

CLEAN_TEXT_COLUMNS_SQL = """
SELECT id,
       regexp_replace(regexp_replace(COALESCE(name, ''), '^\\s+|\\s+$', '', 'g'), '[^0-9.]', '', 'g') AS name_number,
       regexp_replace(regexp_replace(COALESCE(name, ''), '^\\s+|\\s+$', '', 'g'), '[^A-Za-z_]', '', 'g') AS name_letters,
       regexp_replace(regexp_replace(
         replace(regexp_replace(COALESCE(description, ''), '[\\t\\r]', '', 'g'), chr(10), ', '),
         '\\s+', ' ', 'g'), '^\\s+|\\s+$', '', 'g') AS description_line
FROM menu_items
"""
