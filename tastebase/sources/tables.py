"""Access to the Parquet tables a catalog run reads.

Each table is one Parquet file or folder named ``<table>.parquet`` below a
folder given by the caller.  Reading goes through ``spark.read.parquet`` so
that column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastebase.session import configure

# Tables of a catalog folder: raw responses and lookups, the stored catalog,
# its JSON-text form, and the item feed.
CATALOG_TABLES = (
    "captures", "start_places", "geocodes", "restaurants", "menu_items", "rating",
    "restaurants_json", "menu_items_json", "item_feed",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table from ``tables_dir``."""
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that the path names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a file stream.

    A folder streams its files as they appear.  A table stored as one file
    is streamed through a glob on its name, with its folder as base path.
    """
    configure(spark)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")


def write_capture_store(captures: DataFrame, path: str, num_partitions: int | None = None) -> None:
    """Write captures partitioned by provider and kind for partition pruning.

    Every extractor filters on (provider, kind); with this layout those
    filters prune whole folders instead of scanning all bodies.  Rows are
    range-partitioned on (provider, kind, capture_id) first, so a provider
    holding a large share of the captures is spread over many files and the
    files keep arrival order.
    """
    spark = captures.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (captures.repartitionByRange(n, "provider", "kind", "capture_id")
     .write.mode("overwrite").partitionBy("provider", "kind").parquet(path))
