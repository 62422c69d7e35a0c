"""The rating that a title's other facts suggest.

Each fact of a title (its type, each genre, each credited person) is judged by the mean rating of the
other titles that share it.  A fact that few others share counts little.  A title's own rating is taken
out of every sum, exactly, so it has no influence on what is expected of the title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.operators.keys import materialise
from reelcat.plans.normalise import content_genre_pairs, dedup_contents, typed_contents
from reelcat.schemas import NULL_TOKEN

SHARED_BY = 20  # other rated titles that make a fact count half
TYPE_WEIGHT = 3.0  # the type's mean rating, against 1 for a fact that very many titles share


def _facts(clean: DataFrame, contents: DataFrame) -> DataFrame:
    """Distinct (tconst, kind, fact)."""
    kinds = {"type": contents.select("tconst", F.coalesce("type", F.lit(NULL_TOKEN)).alias("fact")),  # no type is a type too
             "genre": content_genre_pairs(clean).withColumnRenamed("genre", "fact"),
             "person": clean.where("nconst IS NOT NULL").select("tconst", F.col("nconst").alias("fact")).distinct()}
    rows = [df.select("tconst", F.lit(kind).alias("kind"), "fact") for kind, df in kinds.items()]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def _mean_of_others(total: Column, n: Column) -> Column:
    """The mean after the title's own ``rating`` is taken out; NULL if nothing is left."""
    others = n - F.col("rating").isNotNull().cast("long")
    return F.try_divide((total - F.coalesce("rating", F.lit(0).cast("decimal(24,10)"))).cast("double"), others.cast("double"))


def expected_ratings(clean: DataFrame) -> DataFrame:
    """(tconst, average_rating, expected_rating) for every title of the clean feed lines.

    An expected rating is a weighted mean of other titles' ratings, so it lies between them.  It is NULL
    only where no other title has a rating.
    """
    contents = materialise(typed_contents(dedup_contents(clean)).select(
        "tconst", "type", "average_rating", F.col("average_rating").cast("decimal(24,10)").alias("rating")))
    total, n = contents.agg(F.coalesce(F.sum("rating"), F.lit(0)), F.count("rating")).first()
    anyone = _mean_of_others(F.lit(total), F.lit(n))

    facts = materialise(_facts(clean, contents).join(contents.select("tconst", "rating"), "tconst"))
    sums = facts.groupBy("kind", "fact").agg(F.sum("rating").alias("total"), F.count("rating").alias("n")).where("n > 0")
    judged = facts.join(sums, ["kind", "fact"]).withColumn("mean", _mean_of_others(F.col("total"), F.col("n")))
    others = F.col("n") - F.col("rating").isNotNull().cast("long")
    weight = F.when(F.col("kind") == "type", TYPE_WEIGHT).otherwise(others / (others + SHARED_BY))
    per_title = judged.where("mean IS NOT NULL").groupBy("tconst").agg(
        F.sum(weight * F.col("mean")).alias("weighted"), F.sum(weight).alias("weight"))
    # Rounding keeps a mean of equal ratings equal to them.
    expected = F.round(F.coalesce(F.col("weighted") / F.col("weight"), anyone), 9)
    return contents.join(per_title, "tconst", "left").select("tconst", "average_rating", expected.alias("expected_rating"))
