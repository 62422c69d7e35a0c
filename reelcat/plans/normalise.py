"""From the wide feed to the eight catalogue tables.

The feed repeats title and person facts on every line, so each table is projected to
the few columns it needs (Catalyst prunes the Parquet scan to them) and deduplicated
with a partial aggregate before anything is joined.

Every builder takes ``by``: extra grouping columns such as ``batch_no``.  With
``by=("batch_no",)`` one pass deduplicates all delta batches at once, each batch on its
own, instead of looping over batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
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
from reelcat.operators.dedup import keep_first, keep_last
from reelcat.operators.keys import lookup, materialise, number_rows, sorted_table
from reelcat.schemas import (
    CATALOGUE_SCHEMAS,
    DOUBLE_COLUMNS,
    FEED_COLUMNS,
    FLAG_COLUMNS,
    INT_COLUMNS,
    LIST_COLUMNS,
)


def clean_feed(feed: DataFrame) -> DataFrame:
    """Lines whose tconst starts with lower-case ``tt``, with ``\\N`` cells turned into NULL.

    The prefix test is a plain ``startswith``, which reaches the Parquet scan as a pushed
    filter.  Columns other than the 27 feed columns (position, batch, arrival time) pass
    through unchanged.
    """
    kept = feed.where(F.col("tconst").startswith("tt"))
    return kept.select(*[null_token(c).alias(c) if c in FEED_COLUMNS else F.col(c) for c in feed.columns])


def parse_wide_feed(feed: DataFrame) -> DataFrame:
    """Type every feed line as the mart job reads it; no line is dropped.

    Numbers become int or double (text that is not such a number gives NULL), the
    original-title flag becomes boolean, comma lists become arrays and ``characters``
    is parsed by stripping brackets and quotes before splitting at commas.
    """
    cols = []
    for c in feed.columns:
        if c not in FEED_COLUMNS:
            cols.append(F.col(c))
            continue
        v = null_token(c)
        if c in INT_COLUMNS:
            v = to_int(v)
        elif c in DOUBLE_COLUMNS:
            v = to_double(v)
        elif c in FLAG_COLUMNS:
            v = flag_to_boolean(v)
        elif c in LIST_COLUMNS:
            v = split_list(v)
        elif c == "characters":
            v = strip_split(v)
        cols.append(v.alias(c))
    return feed.select(*cols)


# --- natural-key tables of one batch (or of several, grouped by ``by``) -------------------

def dedup_contents(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per tconst from its last line; numbers are still text."""
    keys = {b: b for b in by} | {"tconst": "tconst"}
    values = {"type": "title_type", "primary_title": "primary_title", "original_title": "original_title",
              "runtime_minutes": "runtime_minutes", "average_rating": "avg_rating", "num_votes": "num_votes"}
    return keep_last(clean, keys, values)


def typed_contents(contents: DataFrame) -> DataFrame:
    return contents.withColumns({
        "runtime_minutes": to_int("runtime_minutes"),
        "average_rating": to_double("average_rating"),
        "num_votes": to_int("num_votes"),
    })


TITLE_KEY = ["tconst", "name", "type_key", "region_key", "language_key"]


def dedup_titles(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per alternative-title key from its first line.

    The key treats NULL and the text ``None`` as equal in types, region and language
    (not in the title itself); the stored values are that first line's own.
    """
    keys = {b: b for b in by} | {"tconst": "tconst", "name": "title", "type_key": none_key("types"),
                                 "region_key": none_key("region"), "language_key": none_key("language")}
    values = {"type": "types", "region": "region", "language": "language", "attributes": "attributes",
              "is_original_title": flag_to_boolean("is_original_title")}
    return keep_first(clean, keys, values)


def dedup_persons(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL nconst from its last line; years are still text."""
    keys = {b: b for b in by} | {"nconst": "nconst"}
    values = {"name": "primary_name", "birth_year": "birth_year", "death_year": "death_year"}
    return keep_last(clean.where(F.col("nconst").isNotNull()), keys, values)


def typed_persons(persons: DataFrame) -> DataFrame:
    return persons.withColumns({"birth_year": to_int("birth_year"), "death_year": to_int("death_year")})


def last_roles(clean: DataFrame) -> DataFrame:
    """(tconst, nconst, profession): the role of each credit, for questions that need nothing else of it."""
    return keep_last(clean, {"tconst": "tconst", "nconst": "nconst"}, {"profession": "category"})


def dedup_person_content(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One credit per (tconst, nconst) from the pair's last line, so a later role replaces an earlier one."""
    keys = {b: b for b in by} | {"tconst": "tconst", "nconst": "nconst"}
    values = {
        "profession": "category",
        "person_job": "job",
        "characters": "characters",
        "is_known_for": list_contains(F.col("tconst"), "known_for_titles"),
    }
    # The characters text is carried through the aggregate and parsed once per credit.
    picked = keep_last(clean, keys, values)
    return picked.withColumn("characters", slice_split("characters"))


def content_genre_pairs(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (tconst, genre) pairs from every line, not only a title's last."""
    return (clean.select(*by, "tconst", F.explode(split_list("genres")).alias("genre"))
                 .distinct())


def genre_names(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return clean.select(*by, F.explode(split_list("genres")).alias("name")).distinct()


def profession_names(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Declared professions of persons plus every credit role, as one vocabulary."""
    declared = clean.select(*by, F.explode(split_list("primary_professions")).alias("name"))
    roles = clean.where(F.col("category").isNotNull()).select(*by, F.col("category").alias("name"))
    return declared.unionByName(roles).distinct()


def person_profession_pairs(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (nconst, profession) pairs from declared professions on every line of a person."""
    return (clean.where(F.col("nconst").isNotNull())
                 .select(*by, "nconst", F.explode(split_list("primary_professions")).alias("profession"))
                 .distinct())


@dataclass
class NaturalBatch:
    """The deduplicated rows of one batch, keyed by natural keys and not yet given ids."""

    contents: DataFrame
    titles: DataFrame
    persons: DataFrame
    person_content: DataFrame
    content_genre: DataFrame
    genres: DataFrame
    professions: DataFrame
    person_profession: DataFrame

    @classmethod
    def from_clean(cls, clean: DataFrame, by: Sequence[str] = ()) -> NaturalBatch:
        return cls(
            contents=dedup_contents(clean, by),
            titles=dedup_titles(clean, by),
            persons=dedup_persons(clean, by),
            person_content=dedup_person_content(clean, by),
            content_genre=content_genre_pairs(clean, by),
            genres=genre_names(clean, by),
            professions=profession_names(clean, by),
            person_profession=person_profession_pairs(clean, by),
        )

    def staged(self, names: Sequence[str]) -> NaturalBatch:
        """Only the tables named, each staged once; those with ids of their own are sorted by their natural key."""
        order = {"contents": ["tconst"], "titles": TITLE_KEY, "persons": ["nconst"], "genres": ["name"], "professions": ["name"]}
        return replace(self, **{t: sorted_table(getattr(self, t), order[t]) if t in order else materialise(getattr(self, t))
                                for t in names})

    def materialised(self, by: Sequence[str] = (), sort: bool = True, stage_pairs: bool = False) -> NaturalBatch:
        """The tables that validation and ids read, each staged once.

        Entity tables are range-sorted by their natural key (after ``by``) so that ids can
        be numbered straight from the staged files; with ``sort=False`` (when ids are
        assigned later, or need not follow key order) they are staged unsorted like the
        credits.  The two pair tables stay lazy unless ``stage_pairs`` asks for them to be
        staged too, so that their sizes can be checked cheaply.
        """
        def key_sorted(df: DataFrame, key: Sequence[str]) -> DataFrame:
            return sorted_table(df, [*by, *key]) if sort else materialise(df)

        return NaturalBatch(
            contents=key_sorted(self.contents, ["tconst"]),
            titles=key_sorted(self.titles, TITLE_KEY),
            persons=key_sorted(self.persons, ["nconst"]),
            person_content=materialise(self.person_content),
            content_genre=materialise(self.content_genre) if stage_pairs else self.content_genre,
            genres=key_sorted(self.genres, ["name"]),
            professions=key_sorted(self.professions, ["name"]),
            person_profession=materialise(self.person_profession) if stage_pairs else self.person_profession,
        )


# --- stored tables with ids --------------------------------------------------------------

class Catalogue:
    """The eight catalogue tables of one batch, with dense ids in natural-key order.

    ``batch`` must come from ``NaturalBatch.materialised()``: ids are numbered straight
    from its staged tables, in key order when they were staged sorted.  Tables are built on first use, so a question that
    needs four tables builds four.  ``starts`` gives the first id of each id-owning table.
    """

    def __init__(self, batch: NaturalBatch, starts: dict[str, int] | None = None):
        self.batch = batch
        self.starts = starts or {}

    def _start(self, table: str) -> int:
        return self.starts.get(table, 1)

    @cached_property
    def contents(self) -> DataFrame:
        rows = typed_contents(number_rows(self.batch.contents, "content_id", self._start("contents")))
        return rows.select(*CATALOGUE_SCHEMAS["contents"].fieldNames())

    @cached_property
    def genres(self) -> DataFrame:
        return number_rows(self.batch.genres, "genre_id", self._start("genres")).select("genre_id", "name")

    @cached_property
    def professions(self) -> DataFrame:
        return number_rows(self.batch.professions, "profession_id", self._start("professions")).select(
            "profession_id", "name")

    @cached_property
    def persons(self) -> DataFrame:
        rows = typed_persons(number_rows(self.batch.persons, "person_id", self._start("persons")))
        return rows.select(*CATALOGUE_SCHEMAS["persons"].fieldNames())

    @cached_property
    def titles(self) -> DataFrame:
        with_ids = number_rows(self.batch.titles, "title_id", self._start("titles"))
        linked = lookup(with_ids, self.contents, {"tconst": "tconst"}, "content_id")
        return linked.select(*CATALOGUE_SCHEMAS["titles"].fieldNames())

    @cached_property
    def content_genre(self) -> DataFrame:
        pairs = lookup(self.batch.content_genre, self.contents, {"tconst": "tconst"}, "content_id")
        pairs = lookup(pairs, self.genres, {"genre": "name"}, "genre_id")
        return pairs.select(*CATALOGUE_SCHEMAS["content_genre"].fieldNames())

    @cached_property
    def person_profession(self) -> DataFrame:
        pairs = lookup(self.batch.person_profession, self.persons, {"nconst": "nconst"}, "person_id")
        pairs = lookup(pairs, self.professions, {"profession": "name"}, "profession_id")
        return pairs.select(*CATALOGUE_SCHEMAS["person_profession"].fieldNames())

    @cached_property
    def person_content(self) -> DataFrame:
        # A credit without a person id has nobody to link to.
        rows = lookup(self.batch.person_content.where("nconst IS NOT NULL"), self.persons, {"nconst": "nconst"}, "person_id")
        rows = lookup(rows, self.contents, {"tconst": "tconst"}, "content_id")
        rows = lookup(rows, self.professions, {"profession": "name"}, "profession_id", "person_profession_id")
        return rows.select(*CATALOGUE_SCHEMAS["person_content"].fieldNames())

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def keyed_by_natural_keys(batch: NaturalBatch) -> dict[str, DataFrame]:
    """The eight tables with each id column holding the natural key it stands for.

    Ids are a one-to-one renaming of natural keys, so any question that joins on ids
    and never shows them gives the same answer on these tables as on the stored ones,
    without numbering anything.  Credits without a person are left out, as in the
    stored catalogue.
    """
    contents = typed_contents(batch.contents).select(F.col("tconst").alias("content_id"), "tconst", "type",
                                                     "primary_title", "original_title", "runtime_minutes",
                                                     "average_rating", "num_votes")
    persons = typed_persons(batch.persons).select(F.col("nconst").alias("person_id"), "nconst", "name",
                                                  "birth_year", "death_year")
    credits = batch.person_content.where(F.col("nconst").isNotNull() & F.col("profession").isNotNull())
    return {
        "contents": contents,
        "persons": persons,
        "person_content": credits.select(F.col("nconst").alias("person_id"), F.col("tconst").alias("content_id"),
                                         F.col("profession").alias("person_profession_id"), "person_job",
                                         "characters", "is_known_for"),
        "professions": batch.professions.select(F.col("name").alias("profession_id"), "name"),
        "genres": batch.genres.select(F.col("name").alias("genre_id"), "name"),
        "content_genre": batch.content_genre.select(F.col("tconst").alias("content_id"),
                                                    F.col("genre").alias("genre_id")),
        "person_profession": batch.person_profession.select(F.col("nconst").alias("person_id"),
                                                            F.col("profession").alias("profession_id")),
        "titles": batch.titles.select(F.lit(None).cast("long").alias("title_id"), "name", "type", "region",
                                      "language", "attributes", "is_original_title",
                                      F.col("tconst").alias("content_id")),
    }
