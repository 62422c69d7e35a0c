"""Facts on which the feed's lines disagree, and which the load settles by taking the last line's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TITLE_FACTS = ["title_type", "primary_title", "original_title", "runtime_minutes", "genres", "avg_rating", "num_votes"]
PERSON_FACTS = ["primary_name", "birth_year", "death_year", "primary_professions", "known_for_titles"]


def _variants(clean: DataFrame, key: str, facts: list[str]) -> DataFrame:
    """(id, fact, value, first, last): each value of a fact, NULL included, with the positions of its first and last line.

    Lines that agree on all facts are merged before columns turn into rows.
    """
    agreeing = clean.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id"), *facts).agg(
        F.min("src_pos").alias("first"), F.max("src_pos").alias("last"))
    per_fact = F.array(*[F.struct(F.lit(f).alias("fact"), F.col(f).alias("value")) for f in facts])
    return agreeing.select("id", "first", "last", F.inline(per_fact)).groupBy("id", "fact", "value").agg(
        F.min("first").alias("first"), F.max("last").alias("last"))


def fact_conflicts(clean: DataFrame) -> DataFrame:
    """Titles and persons with more than one value of a fact: how many, and the first and last line's own."""
    values = _variants(clean, "tconst", TITLE_FACTS).unionByName(_variants(clean, "nconst", PERSON_FACTS))
    return values.groupBy("id", "fact").agg(
        F.count("*").alias("variants"), F.min_by("value", "first").alias("first_value"),
        F.max_by("value", "last").alias("last_value")).where("variants > 1")
