"""Taking a delivered batch back out of a stored catalogue.

A stored row comes from the first accepted batch that held its key.  Only the keys that the withdrawn
batch brought first can therefore change: another batch's row takes their place or, where no other
accepted batch holds the key, they go.  The feed is searched for the withdrawn batch's titles and
persons alone, all other stored rows keep their values, and every row that stays keeps its id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.operators.keys import lookup, materialise
from reelcat.plans.load import with_title_key
from reelcat.plans.normalise import TITLE_KEY, NaturalBatch, clean_feed, typed_contents, typed_persons
from reelcat.schemas import CATALOGUE_TABLES, NATURAL_KEYS
from reelcat.sources.store import BATCH_LOG, BATCH_LOG_SCHEMA, LOADED_LINES, PLANNED_GAINS, QUARANTINE, CatalogueStore

KEYS = NATURAL_KEYS | {"titles": TITLE_KEY}
SENT_KEYS = 2_000_000  # so many keys are sent to all tasks; more are joined by a shuffle


def _sent(keys: DataFrame) -> DataFrame:
    """Staged ``keys`` to join feed lines with; the lines are wide, so they stay where they are unless the keys are very many."""
    keys = materialise(keys)
    return F.broadcast(keys) if keys.count() <= SENT_KEYS else keys


def _rows_near(lines: DataFrame, batch_no: int) -> dict[str, DataFrame]:
    """Every batch's rows of each table, for the titles, persons and names in the lines of ``batch_no``."""
    withdrawn = lines.where(F.col("batch_no") == batch_no)

    def near(key: str) -> NaturalBatch:
        return NaturalBatch.from_clean(lines.join(_sent(withdrawn.select(key).distinct()), key, "left_semi"), by=("batch_no",))

    titles, persons, names = near("tconst"), near("nconst"), NaturalBatch.from_clean(lines, by=("batch_no",))
    return {"contents": typed_contents(titles.contents), "titles": titles.titles, "content_genre": titles.content_genre,
            "person_content": titles.person_content.where("nconst IS NOT NULL"), "persons": typed_persons(persons.persons),
            "person_profession": persons.person_profession, "genres": names.genres, "professions": names.professions}


def replacements(rows: DataFrame, keys: list[str], batch_no: int) -> DataFrame:
    """The keys that ``batch_no`` brought first: (keys, new, change).

    ``new`` is the row, with its ``batch_no``, of the next batch that holds the key, NULL if there is none.
    ``change`` is ``removed``, ``changed``, or NULL where the next batch has the same values.
    """
    row, others = F.struct("batch_no", *[c for c in rows.columns if c not in (*keys, "batch_no")]), F.col("batch_no") != batch_no
    held = rows.groupBy(*keys).agg(F.min_by(row, "batch_no").alias("old"),
                                   F.min_by(row, F.when(others, F.col("batch_no"))).alias("new"))
    same = F.col("new").withField("batch_no", F.col("old.batch_no")).eqNullSafe(F.col("old"))
    return held.where(F.col("old.batch_no") == batch_no).select(
        *keys, "new", F.when(F.col("new").isNull(), "removed").when(~same, "changed").alias("change"))


def _corrected(store: CatalogueStore, table: str, fixes: DataFrame) -> DataFrame:
    """The stored table with its changed rows replaced and its removed rows left out."""
    stored, keys = store.read(table), KEYS[table]
    columns = stored.columns
    fixes = fixes.where("change IS NOT NULL")
    for part, parent, id_col in (("tconst", "contents", "content_id"), ("nconst", "persons", "person_id"),
                                 ("genre", "genres", "genre_id"), ("profession", "professions", "profession_id")):
        if part in keys and table != parent:  # stored links hold ids
            fixes = lookup(fixes, store.read(parent), {part: "name" if parent in ("genres", "professions") else part}, id_col)
            keys = [id_col if k == part else k for k in keys]
    values = [c for c in fixes.schema["new"].dataType.names if c != "batch_no"]
    fixes = fixes.select(*keys, "change", *[F.col(f"new.{c}").alias(f"new_{c}") for c in values])
    if table == "person_content":
        fixes = lookup(fixes, store.read("professions"), {"new_profession": "name"}, "profession_id", "new_person_profession_id")
        values = ["person_profession_id", *[c for c in values if c != "profession"]]
    rows = (with_title_key(stored) if table == "titles" else stored).join(fixes, keys, "left")
    return rows.where("change IS NULL OR change = 'changed'").select(
        *[F.when(F.col("change").isNotNull(), F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) if c in values else c
          for c in columns])


def withdraw_batch(store: CatalogueStore, lines: DataFrame, batch_no: int) -> DataFrame:
    """Leave the catalogue as if ``batch_no`` had never been delivered; (table_name, key_values, change) of what that alters.

    ``lines`` are the raw feed lines, with ``batch_no``, that the catalogue was loaded from.  The tables and the
    batch log change together or, after a stop, not at all.  A batch that was rejected, isn't known or has
    been withdrawn already changes nothing.  A later load that is given the batch again applies it again.
    """
    log = store.applied_batches().collect()  # one row a batch
    accepted = [r.batch_no for r in log if r.accepted]
    if batch_no not in accepted:
        return store.spark.createDataFrame([], "table_name string, key_values array<string>, change string")
    used = lines.where(F.col("batch_no").isin(accepted)).join(
        _sent(store.read(QUARANTINE).select("batch_no", "src_pos")), ["batch_no", "src_pos"], "left_anti")
    rows = _rows_near(clean_feed(used), batch_no)
    fixes = {t: materialise(replacements(rows[t], KEYS[t], batch_no)) for t in CATALOGUE_TABLES}

    counts = reduce(DataFrame.unionByName, [
        f.groupBy(F.lit(t).alias("table_name"), F.col("new.batch_no").alias("heir")).agg(
            F.count("*").alias("keys"), F.count("change").alias("changes")) for t, f in fixes.items()]).collect()
    altered = {r.table_name for r in counts if r.changes}
    inherited = {(r.table_name, r.heir): r["keys"] for r in counts}
    gains = [[r.batch_no, r.accepted, *[r[f"new_{t}"] + inherited.get((t, r.batch_no), 0) for t in CATALOGUE_TABLES]]
             for r in log if r.batch_no != batch_no]
    store.replace({t: _corrected(store, t, fixes[t]) for t in CATALOGUE_TABLES if t in altered}
                  | {t: store.read(t).where(F.col("batch_no") != batch_no) for t in (LOADED_LINES, PLANNED_GAINS, QUARANTINE)}
                  | {BATCH_LOG: store.spark.createDataFrame(gains, BATCH_LOG_SCHEMA)})
    return reduce(DataFrame.unionByName, [
        f.where("change IS NOT NULL").select(F.lit(t).alias("table_name"), F.array(*KEYS[t]).alias("key_values"), "change")
        for t, f in fixes.items()])
