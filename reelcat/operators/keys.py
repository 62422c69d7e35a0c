"""Surrogate ids, key lookups and the set operations of an idempotent load.

Ids are dense longs in natural-key order, assigned without funnelling rows through one
task.  The rows are range-partitioned and sorted by key and written once as a staging
table in the shared checkpoint folder; the part files then hold consecutive key ranges
in file-name order.  A row's id is the number of rows in the files before its own plus
its ``_metadata.row_index`` inside its file.  Only one count per file is combined in a
single task, and the result does not depend on how the staging table is read back.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcat.session import ensure_checkpoint_dir


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def staging_path(df: DataFrame) -> str:
    """A fresh folder for a staging table inside the session's shared checkpoint folder."""
    root = ensure_checkpoint_dir(df.sparkSession).rstrip("/")
    return f"{root}/reelcat-staging/{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a staging table and read it back, cutting its lineage.

    Unlike an RDD checkpoint this computes ``df`` a single time, and the staged table
    survives the loss of any executor.
    """
    path = staging_path(df)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sorted_table(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """``df`` range-partitioned and sorted by ``order``, staged as a table (see ``number_rows``)."""
    cols = _cols(order)
    return materialise(df.repartitionByRange(*cols).sortWithinPartitions(*cols))


def number_rows(table: DataFrame, id_col: str, start: int = 1) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... in the order of a ``sorted_table``; ``id_col`` comes first.

    ``table`` must be the staged table itself (a direct Parquet scan), since positions are
    read from its file metadata.
    """
    cols = table.columns
    located = table.select(F.col("_metadata.file_name").alias("_file"),
                           F.col("_metadata.row_index").alias("_row"), *cols)
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per staged file: its size is bounded by the number of write tasks.
    numbered = located.join(F.broadcast(offsets), "_file")
    return numbered.select((F.col("_offset") + F.col("_row") + F.lit(start)).cast("long").alias(id_col), *cols)


def assign_ids(df: DataFrame, order: Sequence[Column | str], id_col: str, start: int = 1) -> DataFrame:
    """Give each row of ``df`` a unique long id in ``order``, starting at ``start``."""
    return number_rows(sorted_table(df, order), id_col, start)


def max_id(df: DataFrame, id_col: str) -> int:
    """The largest id stored in ``df``, or 0 for an empty table."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def lookup(rows: DataFrame, dim: DataFrame, on: dict[str, str], id_col: str, id_alias: str | None = None) -> DataFrame:
    """Replace natural keys with the dimension's id; a key that the dimension lacks is an error, a NULL key has no id.

    ``on`` maps a column of ``rows`` to the dimension column it matches.  Adaptive execution
    picks the join from the sizes it measures.
    """
    alias = id_alias or id_col
    right = dim.select(*[F.col(d).alias(f"_k_{r}") for r, d in on.items()], F.col(id_col).alias("_id"))
    cond = [rows[r] == right[f"_k_{r}"] for r in on]
    key = F.concat_ws(", ", *[F.coalesce(F.col(r).cast("string"), F.lit("NULL")) for r in on])
    has_key = reduce(Column.__and__, [F.col(r).isNotNull() for r in on])
    missing = F.raise_error(F.concat(F.lit(f"no {alias} is stored for {', '.join(on)} = "), key)).cast("long")
    return rows.join(right, cond, "left").withColumn(alias, F.coalesce("_id", F.when(has_key, missing))).drop("_id", *[f"_k_{r}" for r in on])


def new_keys(batch: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``stored``: the effect of INSERT ... ON CONFLICT DO NOTHING."""
    return batch.join(stored.select(*keys), list(keys), "left_anti")
