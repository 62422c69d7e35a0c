"""Finding titles: by any word of their names, by the people they share, and those listed twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcat.functions import split_list
from reelcat.operators.dedup import keep_last
from reelcat.operators.keys import materialise

WORD = r"[\p{L}\p{M}\p{N}]+"


def search_words(contents: DataFrame, titles: DataFrame) -> DataFrame:
    """(word, tconst, names, num_votes): every word of a title's names, with the number of names that hold it."""
    own = contents.select("tconst", F.explode(F.array("primary_title", "original_title")).alias("name"))
    names = own.unionByName(titles.select("tconst", "name")).where("name IS NOT NULL").distinct()
    words = F.array_distinct(F.regexp_extract_all(F.lower("name"), F.lit(WORD), F.lit(0)))
    held = names.select("tconst", F.explode(words).alias("word")).groupBy("word", "tconst").agg(F.count("*").alias("names"))
    return held.join(contents.select("tconst", "num_votes"), "tconst").select("word", "tconst", "names", "num_votes")


def store_search_table(words: DataFrame, path: str) -> None:
    """Write the search table in word order, so that a lookup skips all files and row groups without its word.

    A word of very many titles is spread over several files.
    """
    words.repartitionByRange("word", "tconst").sortWithinPartitions("word", "tconst").write.parquet(path)


def find_titles(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The titles with ``word`` in a name, best known first."""
    found = spark.read.parquet(path).where(F.col("word") == F.lower(F.lit(word)))
    return found.orderBy(F.desc_nulls_last("num_votes"), "tconst")


def related_titles(clean: DataFrame, contents: DataFrame, limit: int = 10) -> DataFrame:
    """For each title, the ``limit`` others that most of the people known for it are known for too.

    A person is known for a handful of titles, so pairs are formed inside each person's own list.
    """
    persons = keep_last(clean.where(F.col("nconst").isNotNull()), {"nconst": "nconst"}, {"known": "known_for_titles"})
    known = persons.select("nconst", F.explode(F.array_distinct(split_list("known"))).alias("tconst"))
    lists = known.join(contents.select("tconst"), "tconst", "left_semi").groupBy("nconst").agg(F.collect_list("tconst").alias("known"))
    pairs = lists.select("known", F.explode("known").alias("tconst")).select("tconst", F.explode("known").alias("related_tconst"))
    shared = pairs.where("tconst != related_tconst").groupBy("tconst", "related_tconst").agg(F.count("*").alias("shared_persons"))
    votes = contents.select(F.col("tconst").alias("related_tconst"), "num_votes")
    order = Window.partitionBy("tconst").orderBy(F.desc("shared_persons"), F.desc_nulls_last("num_votes"), "related_tconst")
    return shared.join(votes, "related_tconst").withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= limit).select("tconst", "rank", "related_tconst", "shared_persons")


def _overlaps(pairs: DataFrame, items: DataFrame, item: str) -> DataFrame:
    """(tconst_a, tconst_b, a, b, shared): how many items the titles of each pair have, and how many both have.

    The items of the title with fewer are looked up among the other's, so a title with very many costs
    its partners no more than they have themselves.
    """
    sizes = items.groupBy("tconst").agg(F.count("*").alias("size"))
    sized = pairs.join(sizes.select(F.col("tconst").alias("tconst_a"), F.col("size").alias("a")), "tconst_a").join(
        sizes.select(F.col("tconst").alias("tconst_b"), F.col("size").alias("b")), "tconst_b")
    fewer, more = F.when(F.col("a") <= F.col("b"), F.col("tconst_a")), F.when(F.col("a") <= F.col("b"), F.col("tconst_b"))
    placed = sized.select("*", fewer.otherwise(F.col("tconst_b")).alias("fewer"), more.otherwise(F.col("tconst_a")).alias("more"))
    return placed.join(items.select(F.col("tconst").alias("fewer"), item), "fewer").join(
        items.select(F.col("tconst").alias("more"), item), ["more", item]).groupBy(
        "tconst_a", "tconst_b", "a", "b").agg(F.count("*").alias("shared"))


def duplicate_titles(clean: DataFrame) -> DataFrame:
    """Pairs of titles with a name and a person in common, and how much they share.

    Titles meet under a name and a person at once, so a name like "Pilot" alone brings no titles together.
    """
    written = clean.select("tconst", F.explode(F.array(*[F.trim(c) for c in ("title", "primary_title", "original_title")])).alias("name"))
    # Lower-casing is slow and most lines repeat the names of their title, so these are staged without repeats first.
    written = materialise(written.where("name != ''").distinct())
    names = materialise(written.select("tconst", F.lower("name").alias("name")).distinct())
    persons = materialise(clean.select("tconst", "nconst").where("nconst IS NOT NULL").distinct())
    meeting = names.join(persons, "tconst")
    pairs = materialise(meeting.select(F.col("tconst").alias("tconst_a"), "name", "nconst").join(
        meeting.select(F.col("tconst").alias("tconst_b"), "name", "nconst"), ["name", "nconst"]).where(
        "tconst_a < tconst_b").select("tconst_a", "tconst_b").distinct())

    shared_names = _overlaps(pairs, names, "name").select("tconst_a", "tconst_b", F.col("shared").alias("shared_names"))
    both = shared_names.join(_overlaps(pairs, persons, "nconst"), ["tconst_a", "tconst_b"])
    return both.select("tconst_a", "tconst_b", "shared_names", F.col("shared").alias("shared_persons"),
                       (F.col("shared") / (F.col("a") + F.col("b") - F.col("shared"))).alias("overlap"))
