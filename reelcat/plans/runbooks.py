"""End-to-end runbooks: load, build the mart, answer and export.

``full_rebuild`` loads the snapshot from scratch, ``daily_refresh`` applies the pending
delta batches and rebuilds the mart over every file, and ``legacy_answers`` reproduces
the legacy setup, in which the catalogue held only the first chunk of the feed while
the mart covered the whole feed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.operators.keys import materialise
from reelcat.operators.limits import first_rows
from reelcat.plans import analytics, load, mart
from reelcat.schemas import CATALOGUE_TABLES, MART_TABLE
from reelcat.sources.export import write_answers_json
from reelcat.sources.store import CatalogueStore

ENTRY_SCHEMA = "endpoint string, position int, label string, value double"


def first_lines(feed: DataFrame, lines: int, order: str = "src_pos") -> DataFrame:
    """The ``lines`` feed lines with the smallest ``order``, taken before any filtering.

    The cut-off position is found with bucket counts rather than a global top-k, and the
    lines are then selected with a range filter that reaches the Parquet scan.
    """
    return first_rows(feed, order, lines)


def first_chunk_load(feed: DataFrame, store: CatalogueStore, lines: int = 100_000) -> DataFrame:
    """Normalise the first ``lines`` lines exactly as a full load would; rows written per table."""
    return load.normalise_feed(first_lines(feed, lines), store)


def describe_tables(store: CatalogueStore) -> DataFrame:
    """(table_name, columns, row_count) of each catalogue table, scanned by name."""
    parts = []
    for name in CATALOGUE_TABLES:
        df = store.read(name)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(df.schema.simpleString()).alias("columns"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_answers(tables: dict[str, DataFrame], mart_table: DataFrame, folder: str) -> DataFrame:
    """Answer the five questions, write one JSON object per endpoint under ``folder`` and
    return the label-to-value entries."""
    ranked = analytics.answers(tables["contents"], tables["persons"], tables["person_content"],
                               tables["professions"], tables["content_genre"], tables["genres"], mart_table)
    entries = materialise(analytics.keyed_entries(ranked))
    write_answers_json(entries, folder)
    return entries


def answer_stored(store: CatalogueStore) -> DataFrame:
    """Answer and export the five questions from the tables that ``store`` holds, without loading anything."""
    return export_answers(store.tables(), store.read(MART_TABLE), f"{store.root}/answers/{uuid.uuid4().hex}")


def csv_load(feed: DataFrame, store: CatalogueStore) -> DataFrame:
    """Load ``feed`` into the eight tables and replace the mart; (table_name, row_count) of the rows written.

    The mart needs no validated catalogue, so it is written even when the tables are refused.
    """
    written = load.normalise_feed(feed, store)
    store.overwrite(MART_TABLE, mart.genre_votes(feed))
    return written.unionByName(store.read(MART_TABLE).agg(F.count("*").alias("row_count")).withColumn(
        "table_name", F.lit(MART_TABLE)))


def _no_entries(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ENTRY_SCHEMA)


def full_rebuild(feed: DataFrame, store: CatalogueStore) -> DataFrame:
    """Load the catalogue, replace the mart, then answer and export; no answers if the load fails."""
    if not load.normalise_into(feed, store):
        return _no_entries(feed.sparkSession)
    store.overwrite(MART_TABLE, mart.genre_votes(feed))
    return answer_stored(store)


def daily_refresh(spark: SparkSession, snapshot: DataFrame, updates: DataFrame, store: CatalogueStore) -> DataFrame:
    """Apply every pending delta batch, rebuild the mart over all files, answer and export."""
    load.incremental_load(spark, snapshot, updates, store)
    store.overwrite(MART_TABLE, mart.genre_votes(mart.all_files_feed(snapshot, updates)))
    return answer_stored(store)


def legacy_answers(feed: DataFrame, store: CatalogueStore, lines: int = 100_000) -> DataFrame:
    """The catalogue from the first ``lines`` lines, the mart from the whole feed, then the answers."""
    load.normalise_into(first_lines(feed, lines), store)
    store.overwrite(MART_TABLE, mart.genre_votes(feed))
    return answer_stored(store)
