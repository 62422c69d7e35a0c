"""Stable assignment of rows to shards by jump consistent hashing.

A row's shard depends on its key and the number of shards alone; there is no ring or table
to keep.  With one more shard, one row in (shards + 1) moves, and only into the new shard.

Within its shard each row has a slot, counted from 0 without gaps.  Rows are numbered in one
pass over a table sorted by shard and key, so a shard never has to fit into one task.

Results for unusual rows: a missing key is hashed like any other value; repeated rows share
a shard and get slots of their own; a missing text has no bytes; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.operators.keys import number_rows, sorted_table

SHARDS = 16


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key: it jumps ahead through shard counts until the next jump leaves the range."""
    state = keys.astype(np.uint64)
    shard, ahead = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        chance = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1)
        ahead[moving] = ((shard[moving] + 1) * chance).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def assign_shards(rows: DataFrame, key: str, counts: dict[str, int]) -> DataFrame:
    """``rows`` with a column for each entry of ``counts``: the shard among that many."""
    kept = [c for c in rows.columns if c not in counts]
    schema = T.StructType([*[rows.schema[c] for c in kept], *[T.StructField(c, T.IntegerType()) for c in counts]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.array(batch.column(0), np.int64).view(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], *[pa.array(jump_hash(keys, n).astype(np.int32)) for n in counts.values()]],
                names=schema.fieldNames())

    return rows.select(F.xxhash64(key).alias("_hash"), *kept).mapInArrow(run, schema)


def number_slots(rows: DataFrame, shard: str, order: list[str]) -> DataFrame:
    """``rows`` with ``slot``, the row's place in its shard by ``order``."""
    numbered = number_rows(sorted_table(rows, [shard, *order]), "_place", 0)
    first = numbered.groupBy(shard).agg(F.min("_place").alias("_first"))  # one row a shard
    return numbered.join(F.broadcast(first), shard).withColumn("slot", F.col("_place") - F.col("_first")).drop(
        "_place", "_first")


def document_shards(spark, folder: str) -> DataFrame:
    """Shard and slot of every document among 16 shards, and its shard if there were one more."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = assign_shards(docs, "doc_id", {"shard": SHARDS, "grown_shard": SHARDS + 1})
    return number_slots(placed, "shard", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
