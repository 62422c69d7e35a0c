"""Deduplication that chooses a defined row per key.

``dropDuplicates`` keeps an arbitrary row; the catalogue needs the first or the last row
in feed order.  Both choices are expressed as ``min_by``/``max_by`` over a struct of the
wanted columns, which Spark plans as a partial (map-side) aggregate followed by a final
one.  A hot key that holds a large share of the feed therefore leaves each map task as
a single row, so no reducer receives all of its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str


def _pick(df: DataFrame, keys: dict[str, ColumnLike], values: dict[str, ColumnLike], order: ColumnLike,
          agg) -> DataFrame:
    key_cols = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in keys.items()]
    row = F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in values.items()])
    order_col = F.col(order) if isinstance(order, str) else order
    picked = df.groupBy(*key_cols).agg(agg(row, order_col).alias("_row"))
    return picked.select(*keys.keys(), *[F.col("_row")[k].alias(k) for k in values])


def keep_last(df: DataFrame, keys: dict[str, ColumnLike], values: dict[str, ColumnLike],
              order: ColumnLike = "src_pos") -> DataFrame:
    """One row per key with every value taken from the key's row with the greatest ``order``.

    NULLs of that row are kept: earlier rows never fill them.
    """
    return _pick(df, keys, values, order, F.max_by)


def keep_first(df: DataFrame, keys: dict[str, ColumnLike], values: dict[str, ColumnLike],
               order: ColumnLike = "src_pos") -> DataFrame:
    """One row per key with every value taken from the key's row with the smallest ``order``."""
    return _pick(df, keys, values, order, F.min_by)

