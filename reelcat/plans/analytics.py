"""The catalogue's five ranking questions, and their label-to-value export form.

Each question takes catalogue tables (stored or freshly built), returns every ranked
row with its natural key and ``rank``, and breaks ties by natural key so that the
answer is deterministic.  Aggregates run before the joins to names, and top-k answers
use ``orderBy().limit(k)``, which Spark plans as a per-partition top-k followed by a
merge of at most k rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcat.operators.keys import number_rows, sorted_table

ACTING_ROLES = ("actor", "actress")
DIRECTOR_ROLE = "director"
MOVIE_TYPE = "movie"


def ranked(df: DataFrame, order: Sequence[Column], limit: int | None = None) -> DataFrame:
    """``df`` with ``rank`` = 1, 2, ... in ``order`` (which must be a total order).

    With a limit only the first ``limit`` rows are kept and numbered.  Without one the
    rows are range-sorted and numbered partition by partition, so even a long ranking
    never passes through one task.
    """
    if limit is not None:
        top = df.orderBy(*order).limit(limit)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    numbered = number_rows(sorted_table(df, order), "rank")
    return numbered.withColumn("rank", F.col("rank").cast("int"))


def exact_mean(c: str) -> Column:
    """Mean of the non-NULL values, summed exactly as decimals and divided once as doubles.

    A floating-point running sum depends on the order rows arrive in; the decimal sum
    does not, so near-ties rank the same on every run and partitioning.
    """
    total = F.sum(F.col(c).cast("decimal(24,10)")).cast("double")
    return F.try_divide(total, F.count(c).cast("double"))


def _credits_in_roles(person_content: DataFrame, professions: DataFrame, roles: Sequence[str]) -> DataFrame:
    wanted = professions.where(F.col("name").isin(*roles)).select(F.col("profession_id").alias("person_profession_id"))
    return person_content.join(wanted, "person_profession_id", "left_semi")


def worst_actors(contents: DataFrame, persons: DataFrame, person_content: DataFrame, professions: DataFrame,
                 limit: int = 10) -> DataFrame:
    """The persons with the lowest mean title rating over their acting credits.

    All title types count; a person whose titles are all unrated ranks last.
    """
    credits = _credits_in_roles(person_content, professions, ACTING_ROLES).select("person_id", "content_id")
    rated = credits.join(contents.select("content_id", "average_rating"), "content_id")
    per_person = rated.groupBy("person_id").agg(exact_mean("average_rating").alias("avg_rating"))
    named = per_person.join(persons.select("person_id", "nconst", "name"), "person_id")
    out = ranked(named, [F.col("avg_rating").asc_nulls_last(), F.col("nconst").asc()], limit)
    return out.select("rank", "nconst", "name", "avg_rating")


def top_directors(contents: DataFrame, persons: DataFrame, person_content: DataFrame, professions: DataFrame,
                  limit: int = 10) -> DataFrame:
    """The persons with the most director credits on titles of type movie."""
    credits = _credits_in_roles(person_content, professions, (DIRECTOR_ROLE,)).select("person_id", "content_id")
    movies = contents.where(F.col("type") == MOVIE_TYPE).select("content_id")
    on_movies = credits.join(movies, "content_id", "left_semi")
    per_person = on_movies.groupBy("person_id").agg(F.count(F.lit(1)).alias("number_of_movies"))
    named = per_person.join(persons.select("person_id", "nconst", "name"), "person_id")
    out = ranked(named, [F.col("number_of_movies").desc(), F.col("nconst").asc()], limit)
    return out.select("rank", "nconst", "name", "number_of_movies")


def genres_by_title_count(content_genre: DataFrame, genres: DataFrame) -> DataFrame:
    """Every linked genre with its number of titles, most common first."""
    per_genre = content_genre.groupBy("genre_id").agg(F.count(F.lit(1)).alias("title_count"))
    return ranked_genre_counts(per_genre.join(genres.select("genre_id", F.col("name").alias("genre")), "genre_id"))


def ranked_genre_counts(per_genre: DataFrame) -> DataFrame:
    """(genre, title_count) rows ranked, most common first."""
    out = ranked(per_genre, [F.col("title_count").desc(), F.col("genre").asc()])
    return out.select("rank", "genre", "title_count")


def genres_by_votes(mart: DataFrame) -> DataFrame:
    """The mart ranked by votes, NULL first, then by genre."""
    out = ranked(mart.select("genre", "num_votes"), [F.col("num_votes").desc_nulls_first(), F.col("genre").asc()])
    return out.select("rank", "genre", "num_votes")


def top_movies(contents: DataFrame, min_votes: int = 50_000, limit: int = 250) -> DataFrame:
    """The best-rated movies with more than ``min_votes`` votes; an unrated movie leads."""
    movies = contents.where((F.col("type") == MOVIE_TYPE) & (F.col("num_votes") > min_votes))
    out = ranked(movies.select("tconst", "primary_title", "average_rating"),
                 [F.col("average_rating").desc_nulls_first(), F.col("tconst").asc()], limit)
    return out.select("rank", "tconst", "primary_title", "average_rating")


# Label and value column of each answer, in the order the questions are listed.
ANSWER_FIELDS = {
    "worst_actors": ("name", "avg_rating"),
    "top_directors": ("name", "number_of_movies"),
    "genres_by_title_count": ("genre", "title_count"),
    "genres_by_votes": ("genre", "num_votes"),
    "top_movies": ("primary_title", "average_rating"),
}


def answers(contents: DataFrame, persons: DataFrame, person_content: DataFrame, professions: DataFrame,
            content_genre: DataFrame, genres: DataFrame, mart: DataFrame) -> dict[str, DataFrame]:
    """All five ranked answers, keyed by question name."""
    return {
        "worst_actors": worst_actors(contents, persons, person_content, professions),
        "top_directors": top_directors(contents, persons, person_content, professions),
        "genres_by_title_count": genres_by_title_count(content_genre, genres),
        "genres_by_votes": genres_by_votes(mart),
        "top_movies": top_movies(contents),
    }


def keyed_entries(ranked_answers: dict[str, DataFrame]) -> DataFrame:
    """Label-to-value entries: (endpoint, position, label, value).

    A label that occurs more than once in an answer (namesakes) gives one entry: its
    position is the label's smallest rank and its value comes from its largest rank,
    which is what building a dict from the ranked rows does.
    """
    parts = []
    for endpoint, df in ranked_answers.items():
        label, value = ANSWER_FIELDS[endpoint]
        entries = df.groupBy(F.col(label).alias("label")).agg(
            F.min("rank").alias("position"),
            F.max_by(F.col(value).cast("double"), "rank").alias("value"),
        )
        parts.append(entries.select(F.lit(endpoint).alias("endpoint"), F.col("position").cast("int"),
                                    "label", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
