"""Persons and their credits: profile documents, and how far people are apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.operators.keys import materialise, staging_path
from reelcat.plans.analytics import exact_mean
from reelcat.plans.normalise import NaturalBatch, typed_contents, typed_persons

CREDIT = ["tconst", "primary_title", "profession", "characters", "average_rating", "is_known_for"]


def person_profiles(batch: NaturalBatch) -> DataFrame:
    """One row per person: dates, sorted professions, credits by title id, and the mean rating of their titles.

    Credits are unique per person and title before they are gathered, so a profile grows with a
    career and not with the feed's repeated lines.
    """
    titles = typed_contents(batch.contents).select("tconst", "primary_title", "average_rating")
    credits = batch.person_content.where(F.col("nconst").isNotNull()).join(titles, "tconst").groupBy("nconst").agg(
        F.sort_array(F.collect_list(F.struct(*CREDIT))).alias("credits"), exact_mean("average_rating").alias("mean_rating"))
    professions = batch.person_profession.groupBy("nconst").agg(F.sort_array(F.collect_list("profession")).alias("professions"))
    persons = typed_persons(batch.persons).join(professions, "nconst", "left").join(credits, "nconst", "left")
    return persons.select("nconst", "name", "birth_year", "death_year", F.coalesce("professions", F.array().cast("array<string>"))
                          .alias("professions"), "credits", "mean_rating")


def write_profiles(profiles: DataFrame, folder: str) -> None:
    """Write one JSON document per person, a line each, with NULLs spelt out; ``folder`` must be new."""
    profiles.write.option("ignoreNullFields", False).json(folder)


def most_credited(credits: DataFrame) -> str | None:
    """The person with the most credits; among equals the smallest id."""
    first = credits.groupBy("nconst").count().orderBy(F.desc("count"), "nconst").first()
    return first["nconst"] if first else None


def degrees_of_separation(credits: DataFrame, start: str | None = None) -> DataFrame:
    """(nconst, degree): the fewest shared titles that lead from ``start`` to each person; NULL if none do.

    ``credits`` holds (tconst, nconst) rows.  The search goes from persons to their titles and on to
    the titles' persons, so colleagues are never paired up.  Whoever is one step away was met in this
    step or the last, so each step needs only the last one's persons and titles, not all seen so far.
    Every step's persons are stored, and a lost executor repeats one step at most.
    """
    credits = materialise(credits.where(F.col("nconst").isNotNull()).select("tconst", "nconst").distinct())
    start = most_credited(credits) if start is None else start
    everyone, found = credits.select("nconst").distinct(), staging_path(credits)
    persons, degree = everyone.where(F.col("nconst") == F.lit(start)), 0
    old_titles = credits.select("tconst").limit(0)
    while True:
        persons.write.parquet(f"{found}/degree={degree}")
        persons = credits.sparkSession.read.schema("nconst string").parquet(f"{found}/degree={degree}")
        if persons.isEmpty():
            break
        titles = materialise(credits.join(persons, "nconst", "left_semi").select("tconst").distinct()
                             .join(old_titles, "tconst", "left_anti"))
        persons = credits.join(titles, "tconst", "left_semi").select("nconst").distinct().join(persons, "nconst", "left_anti")
        old_titles, degree = titles, degree + 1
    reached = credits.sparkSession.read.schema("nconst string, degree int").parquet(found)
    return everyone.join(reached, "nconst", "left").select("nconst", "degree")
