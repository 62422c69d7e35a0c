"""Runnable questions and jobs over a folder of feed tables.

Every function here takes ``(spark, folder)`` where ``folder`` holds ``title_feed``,
``feed_updates`` and ``feed_csv_lines`` as Parquet, and returns a DataFrame.  Jobs that
keep a catalogue or mart up to date work on the one that ``spark.reelcat.catalogue`` names;
where it is unset, and for one-off tables, they write to a fresh folder in the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.operators.keys import assign_ids, materialise, number_rows
from reelcat.operators.quality import foreign_key_orphans as count_orphans
from reelcat.plans import analytics, conflicts, history, load, lookalikes, people, ratings, runbooks, withdraw
from reelcat.plans.normalise import (
    NaturalBatch,
    clean_feed as clean_lines,
    keyed_by_natural_keys,
    last_roles,
    parse_wide_feed as parse_lines,
    typed_contents,
    typed_persons,
)
from reelcat.schemas import CATALOGUE_SCHEMAS, MART_TABLE
from reelcat.session import catalogue_folder, folder_catalogue, new_run_folder
from reelcat.sources import csv_feed
from reelcat.sources.feed import read_csv_lines, read_snapshot, read_updates
from reelcat.sources.store import CatalogueStore


def _snapshot_batch(spark: SparkSession, folder: str) -> NaturalBatch:
    return NaturalBatch.from_clean(clean_lines(read_snapshot(spark, folder)))


def _store(spark: SparkSession, job: str) -> CatalogueStore:
    return CatalogueStore(spark, new_run_folder(spark, job))


def _catalogue(spark: SparkSession, job: str) -> CatalogueStore:
    return CatalogueStore(spark, catalogue_folder(spark, job))


# --- feed shapes -------------------------------------------------------------------------

def clean_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned snapshot: lower-case tt ids only, ``\\N`` cells as NULL, all lines kept."""
    return clean_lines(read_snapshot(spark, folder))


def parse_wide_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot line typed as the mart job reads it."""
    return parse_lines(read_snapshot(spark, folder))


def csv_scan_schema(spark: SparkSession, folder: str) -> DataFrame:
    """CSV export lines parsed by position against the declared feed schema."""
    return csv_feed.parse_csv_lines(read_csv_lines(spark, folder))


def csv_scan_infer(spark: SparkSession, folder: str) -> DataFrame:
    """CSV export lines read by header name with column types inferred from the values."""
    return csv_feed.parse_csv_lines_inferred(read_csv_lines(spark, folder))


# --- the catalogue tables of the snapshot --------------------------------------------------

def build_contents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per title from its last line, with a dense id in tconst order."""
    rows = typed_contents(_snapshot_batch(spark, folder).contents)
    return assign_ids(rows, ["tconst"], "content_id").select(*CATALOGUE_SCHEMAS["contents"].fieldNames())


def build_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct genre name of the clean lines, with an id."""
    return assign_ids(_snapshot_batch(spark, folder).genres, ["name"], "genre_id")


def build_professions(spark: SparkSession, folder: str) -> DataFrame:
    """Declared professions plus every credit role, with an id."""
    return assign_ids(_snapshot_batch(spark, folder).professions, ["name"], "profession_id")


def build_persons(spark: SparkSession, folder: str) -> DataFrame:
    """One row per person id from its last line, with a dense id in nconst order."""
    rows = typed_persons(_snapshot_batch(spark, folder).persons)
    return assign_ids(rows, ["nconst"], "person_id").select(*CATALOGUE_SCHEMAS["persons"].fieldNames())


def build_titles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per alternative-title key from its first line, with an id; stored with their titles' ids."""
    batch = load.store_with_parents(_snapshot_batch(spark, folder), _store(spark, "build_titles"), "titles")
    return number_rows(batch.titles, "title_id").select(
        "title_id", "tconst", "name", "type", "region", "language", "attributes", "is_original_title")


def build_content_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (tconst, genre) pairs from every clean line; stored as pairs of ids."""
    return load.store_with_parents(_snapshot_batch(spark, folder), _store(spark, "build_content_genre"),
                                   "content_genre").content_genre


def build_person_profession(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (nconst, profession) pairs from declared professions; stored as pairs of ids."""
    return load.store_with_parents(_snapshot_batch(spark, folder), _store(spark, "build_person_profession"),
                                   "person_profession").person_profession


def build_person_content(spark: SparkSession, folder: str) -> DataFrame:
    """One credit per (tconst, nconst) from the pair's last line; those with a person are stored by ids."""
    batch = load.store_with_parents(_snapshot_batch(spark, folder), _store(spark, "build_person_content"), "person_content")
    return batch.person_content.select("tconst", "nconst", "profession", "person_job", "characters", "is_known_for")


# --- loads -------------------------------------------------------------------------------

def normalise_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole snapshot as one validated batch; (table_name, row_count) written."""
    return load.normalise_feed(read_snapshot(spark, folder), _catalogue(spark, "normalise_feed"))


def first_chunk_load(spark: SparkSession, folder: str, lines: int = 100_000) -> DataFrame:
    """Normalise only the first ``lines`` snapshot lines in file order."""
    return runbooks.first_chunk_load(read_snapshot(spark, folder), _store(spark, "first_chunk_load"), lines)


def table_create_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Create the eight tables empty, load the snapshot into them and scan each by name."""
    store = _store(spark, "table_create_scan")
    store.create_empty()
    load.normalise_feed(read_snapshot(spark, folder), store)
    return runbooks.describe_tables(store)


def csv_catalogue_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV export's lines as one validated batch into the eight tables; (table_name, row_count) written."""
    feed = csv_feed.feed_from_csv_lines(read_csv_lines(spark, folder))
    return load.normalise_feed(feed, _store(spark, "csv_catalogue_load"))


def csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV export's lines into the eight tables and the mart; (table_name, row_count) written."""
    feed = csv_feed.feed_from_csv_lines(read_csv_lines(spark, folder))
    return runbooks.csv_load(feed, CatalogueStore(spark, folder_catalogue(spark, "csv", folder)))


def stored_answers(spark: SparkSession, folder: str) -> DataFrame:
    """The five answers from the tables that ``csv_load`` stored; it runs first only if nothing is stored yet."""
    store = CatalogueStore(spark, folder_catalogue(spark, "csv", folder))
    if not store.exists(MART_TABLE):
        csv_load(spark, folder)
    return runbooks.answer_stored(CatalogueStore(spark, store.root))


def quarantine_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sound lines of every batch; the faulty ones with the rules they break."""
    return load.quarantine_load(read_snapshot(spark, folder), read_updates(spark, folder), _store(spark, "quarantine_load"))


def constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rule violations per batch (0 is the snapshot) after each batch's own deduplication."""
    return load.report_all_batches(read_snapshot(spark, folder), read_updates(spark, folder))


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the snapshot and every delta batch in order; one log row per batch."""
    store = _catalogue(spark, "incremental_load")
    return load.incremental_load(spark, read_snapshot(spark, folder), read_updates(spark, folder), store)


def withdraw_batch(spark: SparkSession, folder: str, batch_no: int = 10) -> DataFrame:
    """Load the snapshot and all batches, then take one batch back out; the keys that this removes or changes."""
    store, lines = _store(spark, "withdraw_batch"), load.all_batches(read_snapshot(spark, folder), read_updates(spark, folder))
    load.apply_batches(store, lines)
    return withdraw.withdraw_batch(store, lines, batch_no)


def insert_ignore(spark: SparkSession, folder: str) -> DataFrame:
    """Append the delta files' new titles to the snapshot's stored contents; the appended rows."""
    store = _store(spark, "insert_ignore")
    snapshot_contents = build_contents(spark, folder)
    store.overwrite("contents", snapshot_contents)
    return load.insert_new_contents(store, read_updates(spark, folder))


def _refreshed(spark: SparkSession, folder: str) -> load.RefreshedTables:
    return load.RefreshedTables(read_snapshot(spark, folder), read_updates(spark, folder))


def updated_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Contents after the snapshot and every accepted delta batch; stored titles never change."""
    return _refreshed(spark, folder).contents()


def updated_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Alternative titles after the snapshot and every accepted delta batch."""
    return _refreshed(spark, folder).titles()


def updated_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Persons after the snapshot and every accepted delta batch; stored persons never change."""
    return _refreshed(spark, folder).persons()


def updated_person_content(spark: SparkSession, folder: str) -> DataFrame:
    """Credits after the snapshot and every accepted delta batch; a stored credit keeps its role."""
    return _refreshed(spark, folder).person_content()


def updated_content_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Title-genre pairs from the snapshot and every accepted delta batch."""
    return _refreshed(spark, folder).content_genre()


def updated_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """(kind, name, nconst): genre and profession names and person-profession links after all accepted batches."""
    return _refreshed(spark, folder).vocabularies()


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan counts per reference in the catalogue that the incremental load leaves."""
    store = _catalogue(spark, "foreign_key_orphans")
    load.incremental_load(spark, read_snapshot(spark, folder), read_updates(spark, folder), store)
    return count_orphans(store.tables())


# --- history and contradictions -------------------------------------------------------------

def title_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each title's facts, with the batches between which it held."""
    return history.title_versions(clean_lines(load.all_batches(read_snapshot(spark, folder), read_updates(spark, folder))))


def trending_titles(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """The ``limit`` titles that gained the most votes with each batch."""
    return history.trending_titles(title_history(spark, folder), limit)


def fact_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Titles and persons whose repeated facts differ between the snapshot's lines."""
    return conflicts.fact_conflicts(clean_feed(spark, folder))


def expected_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each title's rating beside the one that titles like it suggest."""
    return ratings.expected_ratings(clean_feed(spark, folder))


# --- finding titles --------------------------------------------------------------------------

def title_search(spark: SparkSession, folder: str) -> DataFrame:
    """The titles under each word of any of their names, stored so that one word is found quickly."""
    batch, path = _snapshot_batch(spark, folder), f"{new_run_folder(spark, 'title_search')}/title_words"
    lookalikes.store_search_table(lookalikes.search_words(typed_contents(batch.contents), batch.titles), path)
    return spark.read.parquet(path)


def related_titles(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """The ``limit`` titles most often known for the same people, for each title."""
    return lookalikes.related_titles(clean_feed(spark, folder), typed_contents(_snapshot_batch(spark, folder).contents), limit)


def duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of titles in the snapshot and the CSV export that may be the same work."""
    exported = csv_feed.feed_from_csv_lines(read_csv_lines(spark, folder))
    return lookalikes.duplicate_titles(clean_lines(read_snapshot(spark, folder).unionByName(exported)))


# --- people ----------------------------------------------------------------------------------

def person_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per person, also written as JSON documents."""
    profiles = materialise(people.person_profiles(_snapshot_batch(spark, folder)))
    people.write_profiles(profiles, f"{new_run_folder(spark, 'person_profiles')}/profiles")
    return profiles


def degrees_of_separation(spark: SparkSession, folder: str, start: str | None = None) -> DataFrame:
    """How many shared titles separate each person from ``start``, by default the person with the most credits."""
    return people.degrees_of_separation(clean_feed(spark, folder).select("tconst", "nconst"), start)


# --- the mart ----------------------------------------------------------------------------


# --- the five questions --------------------------------------------------------------------

def _snapshot_catalogue(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The snapshot catalogue the questions read: validated, and without links if validation fails.

    The titles are there in either case, since ranking movies needs no validated catalogue.

    The questions join on ids but never show them, so they run on the natural-key
    tables with the natural keys standing in for ids (``keyed_by_natural_keys``); the
    answers equal those on the stored catalogue, and nothing is staged or numbered.
    """
    if load.feed_report(read_snapshot(spark, folder)).limit(1).count() > 0:
        empty = {t: spark.createDataFrame([], s) for t, s in CATALOGUE_SCHEMAS.items()}
        return empty | {"contents": keyed_by_natural_keys(_snapshot_batch(spark, folder))["contents"]}
    # Credits name their role, so the questions need no more of the vocabulary than the roles they ask for.
    roles = [(r, r) for r in (*analytics.ACTING_ROLES, analytics.DIRECTOR_ROLE)]
    professions = spark.createDataFrame(roles, "profession_id string, name string")
    credits = last_roles(clean_feed(spark, folder)).dropna().select(
        F.col("nconst").alias("person_id"), F.col("tconst").alias("content_id"), F.col("profession").alias("person_profession_id"))
    return keyed_by_natural_keys(_snapshot_batch(spark, folder)) | {"professions": professions, "person_content": credits}


def worst_actors(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """The ``limit`` persons with the lowest mean title rating over their acting credits."""
    t = _snapshot_catalogue(spark, folder)
    return analytics.worst_actors(t["contents"], t["persons"], t["person_content"], t["professions"], limit)


def top_directors(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """The ``limit`` persons with the most director credits on movies."""
    t = _snapshot_catalogue(spark, folder)
    return analytics.top_directors(t["contents"], t["persons"], t["person_content"], t["professions"], limit)


def genres_by_title_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every linked genre with its number of titles, most common first."""
    links = _snapshot_catalogue(spark, folder)["content_genre"]  # holds genre names in place of ids
    return analytics.ranked_genre_counts(links.groupBy(F.col("genre_id").cast("string").alias("genre")).agg(
        F.count("*").alias("title_count")))


def top_movies(spark: SparkSession, folder: str, min_votes: int = 50_000, limit: int = 250) -> DataFrame:
    """The ``limit`` best-rated movies with more than ``min_votes`` votes; unrated ones lead."""
    contents = keyed_by_natural_keys(_snapshot_batch(spark, folder))["contents"]
    return analytics.top_movies(contents, min_votes, limit)


# --- runbooks ------------------------------------------------------------------------------

def full_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Load the catalogue from scratch, replace the mart, then answer and export the five questions."""
    return runbooks.full_rebuild(read_snapshot(spark, folder), _catalogue(spark, "full_rebuild"))


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every delta batch, rebuild the mart over all files, then answer and export."""
    return runbooks.daily_refresh(spark, read_snapshot(spark, folder), read_updates(spark, folder),
                                  _catalogue(spark, "daily_refresh"))


def legacy_answers(spark: SparkSession, folder: str, lines: int = 100_000) -> DataFrame:
    """The answers of a catalogue holding only the first ``lines`` lines, with the mart over all lines."""
    return runbooks.legacy_answers(read_snapshot(spark, folder), _store(spark, "legacy_answers"), lines)

