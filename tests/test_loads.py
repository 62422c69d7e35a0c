"""Laws of the batch loads: validation, replay, resume, and the one-pass refreshed tables."""

import pytest
from pyspark.sql import functions as F

from reelcat.operators.quality import foreign_key_orphans
from reelcat.plans import load
from reelcat.plans import queries as q
from reelcat.schemas import CATALOGUE_TABLES
from reelcat.sources.feed import read_snapshot, read_updates
from reelcat.sources.store import CatalogueStore
from tests.feeds import golden_rows, write_feed


def table_rows(store, name):
    return sorted(tuple(r) for r in store.read(name).collect())


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def loaded(spark, scratch, small):
    store = CatalogueStore(spark, f"{scratch}/loads/full")
    log = load.incremental_load(spark, read_snapshot(spark, small), read_updates(spark, small), store)
    return store, sorted(tuple(r) for r in log.collect())


def test_invalid_batches_are_rejected_whole(loaded):
    _, log = loaded
    rejected = {r[0] for r in log if not r[1]}
    assert rejected == {6, 14, 23}
    assert all(sum(r[2:]) == 0 for r in log if not r[1])


def test_replaying_every_batch_adds_nothing(spark, loaded, small):
    store, _ = loaded
    before = {t: table_rows(store, t) for t in CATALOGUE_TABLES}
    lines = load.all_batches(read_snapshot(spark, small), read_updates(spark, small))
    # The log makes a rerun skip everything; applying to a store without a log must also add nothing.
    assert load.apply_batches(store, lines).count() == 0
    assert {t: table_rows(store, t) for t in CATALOGUE_TABLES} == before


def test_resuming_after_a_stop_gives_the_same_tables(spark, scratch, loaded, small):
    store, _ = loaded
    resumed = CatalogueStore(spark, f"{scratch}/loads/resumed")
    lines = load.all_batches(read_snapshot(spark, small), read_updates(spark, small))
    load.apply_batches(resumed, lines.where(F.col("batch_no") <= 9))
    load.apply_batches(resumed, lines)
    for t in CATALOGUE_TABLES:
        assert table_rows(resumed, t) == table_rows(store, t), t


def test_batches_applied_one_by_one_match_all_at_once(spark, scratch, loaded, small):
    store, _ = loaded
    stepwise = CatalogueStore(spark, f"{scratch}/loads/stepwise")
    lines = load.all_batches(read_snapshot(spark, small), read_updates(spark, small))
    for first, last in [(0, 0), (1, 1), (2, 7), (8, 30)]:
        load.apply_batches(stepwise, lines.where(F.col("batch_no").between(first, last)))
    for t in CATALOGUE_TABLES:
        assert table_rows(stepwise, t) == table_rows(store, t), t


def test_loaded_catalogue_has_no_orphans(loaded):
    store, _ = loaded
    assert all(r.orphans == 0 for r in foreign_key_orphans(store.tables()).collect())


def test_refreshed_tables_equal_the_loaded_catalogue(spark, loaded, small):
    store, _ = loaded
    contents = store.read("contents")
    assert sorted(tuple(r) for r in q.updated_contents(spark, small).collect()) == table_rows(store, "contents")
    assert sorted(tuple(r) for r in q.updated_persons(spark, small).collect()) == table_rows(store, "persons")
    titles = store.read("titles").join(contents.select("content_id", "tconst"), "content_id").select(
        "title_id", "tconst", "name", "type", "region", "language", "attributes", "is_original_title")
    assert sorted(tuple(r) for r in q.updated_titles(spark, small).collect()) == sorted(
        tuple(r) for r in titles.collect())
    pairs = store.read("content_genre").join(contents, "content_id").join(
        store.read("genres").withColumnRenamed("name", "genre"), "genre_id").select("tconst", "genre")
    assert sorted(tuple(r) for r in q.updated_content_genre(spark, small).collect()) == sorted(
        tuple(r) for r in pairs.collect())


def test_stored_rows_never_change(spark, loaded, small):
    store, _ = loaded
    snapshot = {r.tconst: r for r in q.build_contents(spark, small).collect()}
    for r in store.read("contents").collect():
        if r.tconst in snapshot:
            assert r == snapshot[r.tconst]


def test_a_violation_writes_nothing(spark, scratch):
    rows = golden_rows()
    rows[2]["num_votes"] = "n/a"  # made-up bad value on tt1's last line: text where a number belongs
    folder = write_feed(spark, f"{scratch}/bad_feed", rows[:9])
    counts = {r.table_name: r.row_count for r in q.normalise_feed(spark, folder).collect()}
    assert set(counts.values()) == {0}
    assert q.full_rebuild(spark, folder).count() == 0
    report = {(r.batch_no, r.rule): r.violations for r in q.constraint_report(spark, folder).collect()}
    assert report == {(0, "contents.num_votes:cast"): 1}


def test_insert_ignore_returns_only_new_titles_and_nothing_on_rerun(spark, scratch, small):
    store = CatalogueStore(spark, f"{scratch}/loads/insert")
    store.overwrite("contents", q.build_contents(spark, small))
    stored = {r.tconst for r in store.read("contents").collect()}
    max_before = max(r.content_id for r in store.read("contents").collect())
    added = load.insert_new_contents(store, read_updates(spark, small)).collect()
    assert added and all(r.tconst not in stored and r.content_id > max_before for r in added)
    assert load.insert_new_contents(store, read_updates(spark, small)).count() == 0


def test_first_chunk_takes_lines_before_filtering(spark, scratch):
    folder = write_feed(spark, f"{scratch}/chunk_feed", golden_rows())
    counts = {r.table_name: r.row_count for r in q.first_chunk_load(spark, folder, lines=3).collect()}
    assert counts["contents"] == 1 and counts["persons"] == 2 and counts["person_content"] == 2


def test_a_full_reload_lets_the_batches_apply_again(spark, scratch, loaded, small):
    store, log = loaded
    reloaded = CatalogueStore(spark, f"{scratch}/loads/reloaded")
    few = read_updates(spark, small).where("batch_no <= 2")
    load.incremental_load(spark, read_snapshot(spark, small), few, reloaded)
    grown = reloaded.read("contents").count()
    load.normalise_into(read_snapshot(spark, small), reloaded)
    assert reloaded.read("contents").count() < grown
    load.incremental_load(spark, read_snapshot(spark, small), few, reloaded)
    assert reloaded.read("contents").count() == grown


def test_a_batch_without_title_lines_is_logged(spark, scratch, small):
    store = CatalogueStore(spark, f"{scratch}/loads/emptied")
    lines = load.all_batches(read_snapshot(spark, small), read_updates(spark, small).where("batch_no = 1"))
    log = load.apply_batches(store, lines.where("batch_no = 1").withColumn("tconst", F.lit("xx1")))
    assert [tuple(r) for r in log.collect()] == [(1, True, *[0] * len(CATALOGUE_TABLES))]
