"""Loading the catalogue: one full batch, later delta batches, and the tables they leave.

Batch semantics:

* a batch is cleaned and deduplicated on its own (last line wins for titles, persons and
  credits; first line wins for alternative titles);
* it is validated as a whole and rejected whole on any violation;
* an accepted batch only appends rows whose natural key is not stored yet, so stored
  rows and ids never change and replaying a batch adds nothing;
* new ids continue from the stored maximum, in natural-key order.

``apply_batches`` applies pending batches to a stored catalogue in batch order and
records each applied batch, so a rerun after a stop skips what is done; all pending
batches are deduplicated and validated in one pass grouped by ``batch_no``, and each
table gets one append.  ``RefreshedTables`` computes the same end state without writing,
which is what the read-only ``updated_*`` questions use.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.functions import none_key
from reelcat.operators.keys import assign_ids, lookup, materialise, max_id, new_keys
from reelcat.operators.quality import constraint_report, is_faulty_line, line_constraint_report, line_faults
from reelcat.plans.normalise import (
    TITLE_KEY,
    Catalogue,
    NaturalBatch,
    clean_feed,
    dedup_contents,
    typed_contents,
    typed_persons,
)
from reelcat.schemas import CATALOGUE_SCHEMAS, CATALOGUE_TABLES, FEED_COLUMNS, ID_COLUMNS, REFERENCES, WRITE_ORDER
from reelcat.sources.store import BATCH_LOG_SCHEMA, LOADED_LINES, PLANNED_GAINS, QUARANTINE, CatalogueStore

log = logging.getLogger(__name__)

_RULE_TABLES = ["contents", "titles", "persons", "person_content", "genres", "professions"]


def batch_report(batch: NaturalBatch, batch_no: int) -> DataFrame:
    """Constraint violations of one deduplicated batch, as (batch_no, rule, violations)."""
    tables = {t: getattr(batch, t).withColumn("batch_no", F.lit(batch_no)) for t in _RULE_TABLES}
    return constraint_report(tables, by=("batch_no",))


def all_batches(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Snapshot lines as batch 0 followed by the delta lines with their own batch numbers."""
    cols = ["src_pos", *FEED_COLUMNS]
    return (snapshot.select(F.lit(0).alias("batch_no"), *cols)
                    .unionByName(updates.select(F.col("batch_no").cast("int").alias("batch_no"), *cols)))


def report_all_batches(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Violations of every batch in one pass: each batch is deduplicated on its own by
    grouping on ``batch_no`` together with the natural key."""
    return line_constraint_report(clean_feed(all_batches(snapshot, updates)), by=("batch_no",))


def feed_report(feed: DataFrame, batch_no: int = 0) -> DataFrame:
    """Violations of one batch of raw feed lines, without staging its deduplicated tables."""
    return line_constraint_report(clean_feed(feed).withColumn("batch_no", F.lit(batch_no)), by=("batch_no",))


# --- one batch onto a stored catalogue --------------------------------------------------

def normalise_into(feed: DataFrame, store: CatalogueStore, batch_no: int = 0) -> bool:
    """Load ``feed`` as one batch into fresh tables, replacing what ``store`` held.

    The batch is validated before any write; on a violation nothing is written and the
    result is False.
    """
    batch = NaturalBatch.from_clean(clean_feed(feed)).materialised()
    if batch_report(batch, batch_no).limit(1).count() > 0:
        return False
    catalogue = Catalogue(batch)
    # Later batches have to be applied to the new tables again.
    store.replace({name: catalogue.table(name) for name in WRITE_ORDER} | store.forget_batches())
    return True


def normalise_feed(feed: DataFrame, store: CatalogueStore, batch_no: int = 0) -> DataFrame:
    """``normalise_into``, reported as (table_name, row_count) of the rows written (all 0 on failure)."""
    if not normalise_into(feed, store, batch_no):
        spark = feed.sparkSession
        return spark.createDataFrame([(t, 0) for t in CATALOGUE_TABLES], "table_name string, row_count bigint")
    return store.row_counts()


def with_title_key(titles: DataFrame) -> DataFrame:
    return titles.withColumns({"type_key": none_key("type"), "region_key": none_key("region"),
                               "language_key": none_key("language")})


def _first_batch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per natural key, the row of the earliest batch holding it (rows are one per batch and key).

    The result carries that batch as ``first_batch``.
    """
    values = [c for c in df.columns if c not in keys and c != "batch_no"]
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(F.col("batch_no").alias("first_batch"), *values), "batch_no").alias("_p"))
    return picked.select(*keys, "_p.*")


def _first_batch_of_pairs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.min("batch_no").alias("first_batch"))


def _gained(rows: DataFrame) -> dict[int, int]:
    """New rows per first batch; one row per batch reaches the driver."""
    return {b: n for b, n in rows.groupBy("first_batch").count().collect()}


def apply_batches(store: CatalogueStore, lines: DataFrame) -> DataFrame:
    """Apply the batches in ``lines`` (raw feed lines with ``batch_no``) to ``store``, in batch order.

    Batches already in the store's log are skipped.  Every remaining batch is
    deduplicated and validated on its own, all of them in the same grouped pass; failing
    batches are rejected whole.  Each key new to the store is taken from the earliest
    accepted batch holding it and appended once, with ids continuing from the stored
    maximum in (batch, key) order: exactly the tables and ids that applying the accepted
    batches one after another gives.  Parents are appended before children and the log
    is written last, so a stop at any point is completed by a rerun.  What each batch adds to a
    table is noted before it is added, so a rerun logs the same numbers.

    Returns the log rows written now: (batch_no, accepted, new_<table>...).
    """
    spark = lines.sparkSession
    done = [r[0] for r in store.applied_batches().select("batch_no").collect()]
    waiting = lines.where(~F.col("batch_no").isin(done)) if done else lines
    present = [r[0] for r in waiting.select("batch_no").distinct().collect()]  # also those that cleaning empties
    pending = clean_feed(waiting)
    if not present:
        return spark.createDataFrame([], BATCH_LOG_SCHEMA)

    batch = NaturalBatch.from_clean(pending, by=("batch_no",)).materialised(by=("batch_no",), sort=False,
                                                                           stage_pairs=True)
    report = constraint_report({t: getattr(batch, t) for t in _RULE_TABLES}, by=("batch_no",))
    rejected = sorted(r[0] for r in report.select("batch_no").distinct().collect())
    accepted = sorted(set(present) - set(rejected))
    gained: dict[str, dict[int, int]] = {t: {} for t in CATALOGUE_TABLES}
    planned = {(r.table_name, r.batch_no): r.new_rows
               for r in store.read(PLANNED_GAINS).where(F.col("batch_no").isin(accepted)).distinct().collect()}

    def add(tables: dict[str, tuple[DataFrame, DataFrame]]) -> None:
        """Append rows to tables, each given with the staged rows that they come from, which are counted first."""
        for name, (fresh, _) in tables.items():
            counts = _gained(fresh)
            gained[name] = {b: planned.get((name, b), counts.get(b, 0)) for b in accepted}
        new = [(name, b, n) for name in tables for b, n in gained[name].items() if (name, b) not in planned]
        if new:
            store.append(PLANNED_GAINS, spark.createDataFrame(new, "table_name string, batch_no int, new_rows long").coalesce(1))
        for name, (_, rows) in tables.items():
            store.append(name, rows)

    def keep(df: DataFrame) -> DataFrame:
        return df.where(F.col("batch_no").isin(accepted))

    def entities(name: str, rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        stored = store.read(name)
        fresh = materialise(new_keys(_first_batch(keep(rows), keys), stored, keys))
        id_col = ID_COLUMNS[name]
        return fresh, assign_ids(fresh, ["first_batch", *keys], id_col, max_id(stored, id_col) + 1)

    def links(name: str, rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        fresh = materialise(new_keys(rows, store.read(name), keys))
        return fresh, fresh

    if accepted:
        add({"contents": entities("contents", typed_contents(batch.contents), ["tconst"]),
             "genres": entities("genres", batch.genres, ["name"]),
             "professions": entities("professions", batch.professions, ["name"]),
             "persons": entities("persons", typed_persons(batch.persons), ["nconst"])})
        contents, genres = store.read("contents"), store.read("genres")
        persons, professions = store.read("persons"), store.read("professions")

        titles = lookup(_first_batch(keep(batch.titles), TITLE_KEY), contents, {"tconst": "tconst"}, "content_id")
        stored_titles = with_title_key(store.read("titles"))
        title_key = ["content_id", "name", "type_key", "region_key", "language_key"]
        fresh_titles = materialise(new_keys(titles, stored_titles, title_key))
        title_rows = assign_ids(fresh_titles, ["first_batch", *TITLE_KEY], "title_id", max_id(stored_titles, "title_id") + 1)

        cg = _first_batch_of_pairs(keep(batch.content_genre), ["tconst", "genre"])
        cg = lookup(lookup(cg, contents, {"tconst": "tconst"}, "content_id"),
                    genres, {"genre": "name"}, "genre_id")
        pp = _first_batch_of_pairs(keep(batch.person_profession), ["nconst", "profession"])
        pp = lookup(lookup(pp, persons, {"nconst": "nconst"}, "person_id"),
                    professions, {"profession": "name"}, "profession_id")
        pc = _first_batch(keep(batch.person_content), ["tconst", "nconst"])
        pc = lookup(pc.where("nconst IS NOT NULL"), persons, {"nconst": "nconst"}, "person_id")
        pc = lookup(pc, contents, {"tconst": "tconst"}, "content_id")
        pc = lookup(pc, professions, {"profession": "name"}, "profession_id", "person_profession_id")
        add({"titles": (fresh_titles, title_rows), "content_genre": links("content_genre", cg, ["content_id", "genre_id"]),
             "person_profession": links("person_profession", pp, ["person_id", "profession_id"]),
             "person_content": links("person_content", pc, ["person_id", "content_id"])})

    store.append(LOADED_LINES, waiting.select("src_pos", "batch_no"))
    rows = [[b, b in accepted] + [gained[t].get(b, 0) for t in CATALOGUE_TABLES] for b in sorted(present)]
    store.record_batches(rows)
    return spark.createDataFrame(rows, BATCH_LOG_SCHEMA)


def incremental_load(spark: SparkSession, snapshot: DataFrame, updates: DataFrame,
                     store: CatalogueStore) -> DataFrame:
    """Apply the snapshot as batch 0 and then every delta batch, in ascending batch order.

    Batches already in the store's log are skipped, so a rerun after a stop resumes.
    Returns the whole log: one row per batch with ``accepted`` and the rows each table gained.
    """
    apply_batches(store, all_batches(snapshot, updates))
    return store.applied_batches()


def store_with_parents(batch: NaturalBatch, store: CatalogueStore, name: str) -> NaturalBatch:
    """Store one table in its id form together with the tables that its ids point to, without validation.

    A credit needs a person, so those without one aren't stored; their number is logged.
    Returns the batch with these tables staged, for reading their natural keys.
    """
    tables = [*dict.fromkeys(parent for child, _, parent, _ in REFERENCES if child == name), name]
    staged = batch.staged(tables)
    catalogue = Catalogue(staged)
    store.replace({t: catalogue.table(t) for t in tables})
    if name == "person_content":
        log.info("%d credits without a person were not stored", staged.person_content.where("nconst IS NULL").count())
    return staged


def quarantine_load(snapshot: DataFrame, updates: DataFrame, store: CatalogueStore) -> DataFrame:
    """Load all sound lines of every batch and set the faulty ones aside, each with the rules it breaks.

    Every stored row comes from a single line, so batches without faulty lines are never rejected.
    Batches in the store's log are skipped, and a faulty line is stored once however often this runs.
    Returns (batch_no, src_pos, rules) for all lines set aside so far.
    """
    done = [r[0] for r in store.applied_batches().select("batch_no").collect()]
    # Every line is checked once; the load reads the checked lines many times.
    lines = materialise(all_batches(snapshot, updates).where(
        F.col("tconst").startswith("tt") & ~F.col("batch_no").isin(done)).withColumn("faulty", is_faulty_line()))
    known = store.read(QUARANTINE).select("batch_no", "src_pos")
    faulty = clean_feed(lines.where("faulty")).withColumn("rules", line_faults())
    store.append(QUARANTINE, faulty.join(known, ["batch_no", "src_pos"], "left_anti"))
    apply_batches(store, lines.where("NOT faulty").drop("faulty"))
    return store.read(QUARANTINE).select("batch_no", "src_pos", "rules")


def insert_new_contents(store: CatalogueStore, rows: DataFrame) -> DataFrame:
    """Append the titles of ``rows`` whose tconst is not stored; return the appended rows.

    No validation is done.  Stored rows are neither returned nor changed, even when the
    batch has newer values, and new ids continue from the stored maximum.
    """
    contents = typed_contents(dedup_contents(clean_feed(rows)))
    stored = store.read("contents")
    fresh = materialise(new_keys(contents, stored, ["tconst"]))
    with_ids = assign_ids(fresh, ["tconst"], "content_id", max_id(stored, "content_id") + 1)
    out = materialise(with_ids.select(*CATALOGUE_SCHEMAS["contents"].fieldNames()))
    store.append("contents", out)
    return out


# --- the end state of all accepted batches, in one pass ----------------------------------

class RefreshedTables:
    """Natural-key tables after the snapshot and every accepted delta batch, computed in one
    grouped pass without writing to a catalogue.  Ids are those that applying the batches
    in order assigns: batch 0 keys first in key order, then each later batch's new keys
    in key order."""

    def __init__(self, snapshot: DataFrame, updates: DataFrame):
        lines = clean_feed(all_batches(snapshot, updates))
        # The snapshot always counts; only delta batches can be rejected.
        report = line_constraint_report(lines.where("batch_no > 0"), by=("batch_no",))
        rejected = sorted(r[0] for r in report.select("batch_no").distinct().collect())  # one row per rejected batch
        accepted = lines.where(~F.col("batch_no").isin(rejected)) if rejected else lines
        self.batch = NaturalBatch.from_clean(accepted, by=("batch_no",))  # only the table asked for is computed

    def contents(self) -> DataFrame:
        rows = _first_batch(typed_contents(self.batch.contents), ["tconst"])
        return assign_ids(rows, ["first_batch", "tconst"], "content_id").select(
            *CATALOGUE_SCHEMAS["contents"].fieldNames())

    def persons(self) -> DataFrame:
        rows = _first_batch(typed_persons(self.batch.persons), ["nconst"])
        return assign_ids(rows, ["first_batch", "nconst"], "person_id").select(
            *CATALOGUE_SCHEMAS["persons"].fieldNames())

    def titles(self) -> DataFrame:
        rows = _first_batch(self.batch.titles, TITLE_KEY)
        return assign_ids(rows, ["first_batch", *TITLE_KEY], "title_id").select(
            "title_id", "tconst", "name", "type", "region", "language", "attributes", "is_original_title")

    def person_content(self) -> DataFrame:
        rows = _first_batch(self.batch.person_content, ["tconst", "nconst"])
        return rows.select("tconst", "nconst", "profession", "person_job", "characters", "is_known_for")

    def content_genre(self) -> DataFrame:
        return self.batch.content_genre.select("tconst", "genre").distinct()

    def vocabularies(self) -> DataFrame:
        nobody = F.lit(None).cast("string").alias("nconst")
        genres = self.batch.genres.select(F.lit("genre").alias("kind"), "name", nobody)
        professions = self.batch.professions.select(F.lit("profession").alias("kind"), "name", nobody)
        links = self.batch.person_profession.select(F.lit("person_profession").alias("kind"),
                                                    F.col("profession").alias("name"), "nconst")
        return genres.unionByName(professions).unionByName(links).distinct()
