"""The catalogue's building blocks, each run on its own over the whole feed.

Every function takes ``(spark, folder)`` like the questions in ``queries`` and applies
one operator of the load or the questions to the snapshot feed (or to tables derived
from it), so each step can be inspected and timed in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.functions import (
    flag_to_boolean,
    list_contains,
    none_key,
    null_token,
    slice_split,
    split_list,
    strip_split,
    to_double,
    to_int,
)
from reelcat.operators.keys import assign_ids, lookup, new_keys
from reelcat.operators.limits import first_rows
from reelcat.plans import analytics
from reelcat.plans.normalise import (
    clean_feed,
    content_genre_pairs,
    dedup_contents,
    dedup_person_content,
    dedup_titles,
    genre_names,
    profession_names,
    typed_contents,
)
from reelcat.sources.feed import read_snapshot, read_updates


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_feed(read_snapshot(spark, folder))


def _contents(spark: SparkSession, folder: str) -> DataFrame:
    return typed_contents(dedup_contents(_clean(spark, folder)))


# --- projections and filters ---------------------------------------------------------------

def filter_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines whose tconst starts with lower-case tt (the test reaches the Parquet scan)."""
    feed = read_snapshot(spark, folder)
    return feed.where(F.col("tconst").startswith("tt"))


def null_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed line with cells equal to ``\\N`` turned into NULL; no line is dropped."""
    feed = read_snapshot(spark, folder)
    return feed.select("src_pos", *[null_token(c).alias(c) for c in feed.columns if c != "src_pos"])


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines that list at least one genre."""
    return _clean(spark, folder).where(F.col("genres").isNotNull())


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines projected to the contents columns under their stored names."""
    return _clean(spark, folder).select(
        "src_pos", "tconst", F.col("title_type").alias("type"), "primary_title", "original_title",
        "runtime_minutes", F.col("avg_rating").alias("average_rating"), "num_votes")


def flag_to_boolean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(src_pos, text, flag): the original-title flag, true only for a number equal to 1."""
    clean = _clean(spark, folder)
    return clean.select("src_pos", "is_original_title", flag_to_boolean("is_original_title").alias("flag"))


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines with their numbers converted; text that is not such a number gives NULL."""
    clean = _clean(spark, folder)
    return clean.select("src_pos", to_int("runtime_minutes").alias("runtime_minutes"),
                        to_double("avg_rating").alias("average_rating"), to_int("num_votes").alias("num_votes"),
                        to_int("birth_year").alias("birth_year"), to_int("death_year").alias("death_year"))


def filter_in(spark: SparkSession, folder: str) -> DataFrame:
    """Credits (last line per person and title) whose role is actor or actress."""
    credits = dedup_person_content(_clean(spark, folder))
    return credits.where(F.col("profession").isin(*analytics.ACTING_ROLES))


def filter_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Titles of type movie with more than 50,000 votes (NULL fails both tests)."""
    contents = _contents(spark, folder)
    return contents.where((F.col("num_votes") > 50_000) & (F.col("type") == analytics.MOVIE_TYPE))


# --- joins ---------------------------------------------------------------------------------

def join_inner_on(spark: SparkSession, folder: str) -> DataFrame:
    """Credits joined to the profession vocabulary on differently named columns."""
    credits = dedup_person_content(_clean(spark, folder))
    roles = profession_names(_clean(spark, folder)).select(F.col("name").alias("role"))
    return credits.join(roles, credits["profession"] == roles["role"], "inner").select(
        "tconst", "nconst", "role")


def join_using_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Titles joined through the title-genre bridge to genre names."""
    clean = _clean(spark, folder)
    contents = _contents(spark, folder).select("tconst", "primary_title")
    return contents.join(content_genre_pairs(clean), "tconst").join(
        genre_names(clean).withColumnRenamed("name", "genre"), "genre").select("tconst", "primary_title", "genre")


def lookup_surrogate(spark: SparkSession, folder: str) -> DataFrame:
    """Title-genre pairs with both natural keys replaced by ids."""
    clean = _clean(spark, folder)
    contents = assign_ids(_contents(spark, folder), ["tconst"], "content_id")
    genres = assign_ids(genre_names(clean), ["name"], "genre_id")
    pairs = lookup(content_genre_pairs(clean), contents, {"tconst": "tconst"}, "content_id")
    return lookup(pairs, genres, {"genre": "name"}, "genre_id").select("content_id", "genre_id")


def join_semi(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot titles whose tconst also occurs in the delta files."""
    updates = clean_feed(read_updates(spark, folder)).select("tconst")
    return _contents(spark, folder).join(updates, "tconst", "left_semi")


def join_anti(spark: SparkSession, folder: str) -> DataFrame:
    """Titles of the delta files that the snapshot does not hold."""
    batch = typed_contents(dedup_contents(clean_feed(read_updates(spark, folder))))
    return new_keys(batch, _contents(spark, folder), ["tconst"])


# --- aggregates and deduplication ----------------------------------------------------------

def group_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean title rating per genre; NULL ratings are skipped and an all-NULL genre gets NULL."""
    clean = _clean(spark, folder)
    rated = content_genre_pairs(clean).join(_contents(spark, folder).select("tconst", "average_rating"), "tconst")
    return rated.groupBy("genre").agg(analytics.exact_mean("average_rating").alias("avg_rating"))


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Titles per title type."""
    return _contents(spark, folder).groupBy("type").agg(F.count(F.lit(1)).alias("titles"))


def group_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Votes per title type, as a long."""
    return _contents(spark, folder).groupBy("type").agg(F.sum("num_votes").cast("long").alias("num_votes"))


def group_first(spark: SparkSession, folder: str) -> DataFrame:
    """Per (genre, title), the vote count of the pair's first line."""
    feed = read_snapshot(spark, folder).where(F.col("genres").isNotNull() & (F.col("genres") != "\\N"))
    pairs = feed.select(F.explode(split_list("genres")).alias("genre"), "tconst",
                        to_int(null_token("num_votes")).alias("votes"), "src_pos")
    return pairs.groupBy("genre", "tconst").agg(F.min_by("votes", "src_pos").alias("num_votes"))


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (title type, genre) pairs over the clean lines."""
    clean = _clean(spark, folder)
    return clean.select("title_type", F.explode(split_list("genres")).alias("genre")).distinct()


def group_set_union(spark: SparkSession, folder: str) -> DataFrame:
    """Per title, the sorted set of genres over all its lines; a title with none gets an empty set."""
    clean = _clean(spark, folder)
    items = clean.select("tconst", F.explode_outer(split_list("genres")).alias("genre"))
    return items.groupBy("tconst").agg(F.sort_array(F.collect_set("genre")).alias("genres"))


def dedup_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """One row per title from its last line, NULLs of that line included."""
    return dedup_contents(_clean(spark, folder))


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """One row per alternative-title key from its first line; NULL and None are one key part."""
    return dedup_titles(_clean(spark, folder)).select(
        "tconst", "name", "type", "region", "language", "attributes", "is_original_title")


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense long ids for every distinct person id, in nconst order."""
    people = _clean(spark, folder).where(F.col("nconst").isNotNull()).select("nconst").distinct()
    return assign_ids(people, ["nconst"], "person_id")


def union_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Declared professions and credit roles merged into one vocabulary."""
    return profession_names(_clean(spark, folder))


# --- ordering ------------------------------------------------------------------------------

def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every title ranked by votes, most first, ties by tconst."""
    contents = _contents(spark, folder).select("tconst", "num_votes")
    return analytics.ranked(contents, [F.col("num_votes").desc_nulls_first(), F.col("tconst").asc()])


def top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k titles with the most votes, ties by tconst."""
    contents = _contents(spark, folder).select("tconst", "primary_title", "num_votes")
    return analytics.ranked(contents, [F.col("num_votes").desc_nulls_last(), F.col("tconst").asc()], k)


def head_rows(spark: SparkSession, folder: str, lines: int = 100_000) -> DataFrame:
    """The first ``lines`` feed lines in file order, before any filtering."""
    return first_rows(read_snapshot(spark, folder), "src_pos", lines)


# --- list and key expressions --------------------------------------------------------------

def split_list_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Genres of every clean line as an array; empty items kept, NULL stays NULL."""
    return _clean(spark, folder).select("src_pos", split_list("genres").alias("genres"))


def explode_list(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (line, genre item); a line without genres gives no row."""
    return _clean(spark, folder).select("src_pos", F.explode(split_list("genres")).alias("genre"))


def list_strip_split(spark: SparkSession, folder: str) -> DataFrame:
    """Characters parsed by removing brackets and quotes, then splitting at commas."""
    return _clean(spark, folder).select("src_pos", strip_split("characters").alias("characters"))


def list_slice_split(spark: SparkSession, folder: str) -> DataFrame:
    """Characters parsed by dropping two characters from each end, then splitting at ``","``."""
    return _clean(spark, folder).select("src_pos", slice_split("characters").alias("characters"))


def list_contains_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each line's title is one of the credited person's known-for titles."""
    return _clean(spark, folder).select("src_pos", "tconst", "nconst",
                                        list_contains(F.col("tconst"), "known_for_titles").alias("is_known_for"))


def composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """The credit key of every clean line as one text, title and person joined by an underscore."""
    return _clean(spark, folder).select("src_pos", F.concat_ws("_", "tconst", "nconst").alias("credit_key"))


def coalesce_key(spark: SparkSession, folder: str) -> DataFrame:
    """Key parts of the alternative titles, where NULL and the text None are equal."""
    return _clean(spark, folder).select("src_pos", none_key("types").alias("type_key"),
                                        none_key("region").alias("region_key"),
                                        none_key("language").alias("language_key"))

