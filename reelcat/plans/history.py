"""How titles' facts change from one delivery to the next.

A delivery repeats many lines of earlier ones.  Such replays say nothing new and are left out,
so that sending old lines again doesn't turn a title's facts back.  Equal lines are recognised by
128 bits of hash over all their fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcat.plans.normalise import typed_contents
from reelcat.schemas import FEED_COLUMNS, NULL_TOKEN

FACTS = {"type": "title_type", "primary_title": "primary_title", "original_title": "original_title",
         "runtime_minutes": "runtime_minutes", "average_rating": "avg_rating", "num_votes": "num_votes"}


def facts_per_batch(lines: DataFrame) -> DataFrame:
    """A title's facts after each batch that brought it a new line, from the last such line.

    ``lines`` are clean feed lines with ``batch_no``.  Of equal lines only those of their first batch
    count.  Both steps start with a partial aggregate, so a long series collapses before the shuffle.
    """
    fields = [F.coalesce(c, F.lit(NULL_TOKEN)) for c in FEED_COLUMNS]  # no clean cell holds the NULL token
    place = F.struct("batch_no", (-F.col("src_pos")).alias("back"), *[F.col(c).alias(f) for f, c in FACTS.items()])
    new_lines = lines.groupBy("tconst", F.xxhash64(*fields).alias("h1"), F.xxhash64(*reversed(fields)).alias("h2")).agg(
        F.min(place).alias("line"))
    last = new_lines.groupBy("tconst", F.col("line.batch_no").alias("batch_no")).agg(
        F.max_by(F.struct(*[F.col(f"line.{f}") for f in FACTS]), -F.col("line.back")).alias("facts"))
    return typed_contents(last.select("tconst", "batch_no", "facts.*"))


def title_versions(lines: DataFrame) -> DataFrame:
    """Every version of every title's facts: which batch brought it and which replaced it.

    A version starts with a title's first batch and whenever any fact changes, NULL being a value
    like any other.  A title has at most one row per batch here, so its window stays small.
    """
    by_batch = Window.partitionBy("tconst").orderBy("batch_no")
    facts = F.struct(*FACTS)
    changed = facts_per_batch(lines).withColumn("before", F.lag(facts).over(by_batch)).where(
        F.col("before").isNull() | ~F.col("before").eqNullSafe(facts))
    return changed.select("tconst", F.row_number().over(by_batch).alias("version"), F.col("batch_no").alias("from_batch"),
                          F.lead("batch_no").over(by_batch).alias("replaced_in"), *FACTS)


def trending_titles(versions: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` titles that gained the most votes with each batch; ties go to the smaller tconst.

    Spark keeps the best ``limit`` rows of each batch in every task before it merges them.
    """
    gain = F.col("num_votes").cast("long") - F.lag("num_votes").over(Window.partitionBy("tconst").orderBy("version"))
    gained = versions.withColumn("gained", gain).where("gained > 0")
    order = Window.partitionBy("from_batch").orderBy(F.desc("gained"), "tconst")
    return gained.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit).select(
        F.col("from_batch").alias("batch_no"), "rank", "tconst", "primary_title", "gained", "num_votes")
