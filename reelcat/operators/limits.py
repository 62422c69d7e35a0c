"""The first k rows of a large table by a unique integer position, without a global top-k.

``orderBy(pos).limit(k)`` keeps k rows per partition and merges them all in one task,
which at thousands of partitions is billions of values in one place.  Here the cut-off
position is found by narrowing a value range: each round counts rows per bucket of
the current range in one aggregate (at most ``buckets`` rows reach the driver), keeps
the bucket that holds the k-th row, and repeats.  Once the range holds few rows, an
exact top-k runs on those rows only.  Range filters on the position reach the Parquet
scan, so later rounds skip most row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kth_smallest(df: DataFrame, col: str, k: int, buckets: int = 1024, exact_rows: int = 1_000_000) -> int | None:
    """The k-th smallest value of the unique integer column ``col`` (its maximum if there are
    fewer than k rows), or None for no rows."""
    values = df.select(F.col(col).cast("long").alias("v")).where(F.col("v").isNotNull())
    lo, hi = values.agg(F.min("v"), F.max("v")).first()
    if lo is None or k <= 0:
        return None
    before = 0  # rows below lo
    while True:
        in_range = values.where(F.col("v").between(lo, hi))
        width = max(1, -(-(hi - lo + 1) // buckets))
        counts = sorted(in_range.groupBy(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).alias("b"))
                        .count().collect())
        total = sum(n for _, n in counts)
        if before + total <= k:
            return hi
        if total <= exact_rows or width == 1:
            need = k - before
            return in_range.orderBy("v").limit(need).agg(F.max("v")).first()[0]
        running = before
        for b, n in counts:
            if running + n >= k:
                lo, hi = lo + b * width, min(hi, lo + (b + 1) * width - 1)
                break
            running += n
        before = running


def first_rows(df: DataFrame, col: str, k: int) -> DataFrame:
    """The k rows of ``df`` with the smallest unique ``col``, taken with a range filter."""
    cutoff = kth_smallest(df, col, k)
    if cutoff is None:
        return df.limit(0)
    return df.where(F.col(col) <= F.lit(cutoff))
