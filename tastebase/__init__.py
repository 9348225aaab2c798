"""tastebase: a Spark-native catalog builder for restaurant listings.

Stored provider responses (JSON APIs and HTML pages) are turned into one
catalog of venues, menu rows and rating observations, then merged and
audited.  Every job is a DataFrame-to-DataFrame function; the table-level
entry points in :mod:`tastebase.plans.jobs` read a folder of Parquet tables.
"""

__all__ = ["session"]
