"""Reading the feed tables with their declared schemas.

Declaring the schema instead of inferring it keeps every feed column as raw text, so
that parsing rules live in one place (``reelcat.functions``) and a bad value never
changes a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcat.schemas import CSV_LINES_SCHEMA, FEED_TEXT_SCHEMA, UPDATES_TEXT_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The full snapshot feed (``title_feed``): ``src_pos`` and the 27 text columns."""
    return spark.read.schema(FEED_TEXT_SCHEMA).parquet(table_path(folder, "title_feed"))


def read_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The daily delta lines (``feed_updates``) with their batch number and arrival time."""
    return spark.read.schema(UPDATES_TEXT_SCHEMA).parquet(table_path(folder, "feed_updates"))


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of CSV export files (``feed_csv_lines``): file name, line number, text."""
    return spark.read.schema(CSV_LINES_SCHEMA).parquet(table_path(folder, "feed_csv_lines"))
