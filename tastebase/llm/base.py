"""Helpers shared by the text operations."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebase.session import configure, scratch_dir

# Characters that one numpy step works on, so that its arrays stay small
# however long the texts of a batch are.
CHUNK_CHARS = 2_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table; Python workers get its rows in batches of bounded size."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back.

    The copy survives lost executors, and its size is known to the planner.
    """
    path = f"{scratch_dir(df.sparkSession, name)}/table.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a fixed fold of the documents."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def chunks(texts: pd.Series, size: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``size`` characters; a null text is empty."""
    part, held = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if part and held + len(text) > size:
            yield part
            part, held = [], 0
        part.append(text)
        held += len(text)
    if part:
        yield part
