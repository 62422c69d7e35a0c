"""What deliveries change: title history, quarantined lines, the merged mart, and loads that stop half-way.

All titles and numbers are made up.
"""

import logging

import pytest
from pyspark.sql import functions as F

from reelcat.operators.quality import duplicate_keys, line_constraint_report, natural_keys
from reelcat.plans import history, load
from reelcat.plans import queries as q
from reelcat.plans.normalise import NaturalBatch, clean_feed
from reelcat.schemas import CATALOGUE_TABLES
from reelcat.sources.export import answers_as_json
from reelcat.sources.feed import read_snapshot, read_updates
from reelcat.sources.store import CatalogueStore
from tests.feeds import golden_rows, write_feed


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def lines_of(spark, folder):
    return load.all_batches(read_snapshot(spark, folder), read_updates(spark, folder))


def test_replayed_lines_start_no_version(spark, scratch):
    old = {"tconst": "tt1", "num_votes": "10"}
    updates = [{**old, "src_pos": 10, "batch_no": 1, "num_votes": "15"},
               {**old, "src_pos": 20, "batch_no": 2},  # replay of the snapshot's line
               {**old, "src_pos": 30, "batch_no": 3, "num_votes": "\\N"},
               {**old, "src_pos": 41, "batch_no": 4, "num_votes": "40"}, {**old, "src_pos": 40, "batch_no": 4, "num_votes": "90"},
               {**old, "src_pos": 50, "batch_no": 5, "num_votes": "40", "region": "DE"},  # a new line, the same facts
               {**old, "src_pos": 60, "batch_no": 6, "num_votes": "70"}]
    folder = write_feed(spark, f"{scratch}/batches/history", [{**old, "src_pos": 1}], updates)
    versions = q.title_history(spark, folder)
    got = [(r.version, r.from_batch, r.replaced_in, r.num_votes) for r in versions.orderBy("version").collect()]
    assert got == [(1, 0, 1, 10), (2, 1, 3, 15), (3, 3, 4, None), (4, 4, 6, 40), (5, 6, None, 70)]
    assert rows_of(history.trending_titles(versions)) == [(1, 1, "tt1", "T", 5, 15), (6, 1, "tt1", "T", 30, 70)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_faulty_lines_are_those_that_break_a_rule_alone(spark, scratch, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    store = CatalogueStore(spark, f"{scratch}/batches/quarantine-{scale}")
    snapshot, updates = read_snapshot(spark, folder), read_updates(spark, folder)
    found = load.quarantine_load(snapshot, updates, store).collect()
    alone = clean_feed(load.all_batches(snapshot, updates)).withColumn("line", F.col("src_pos"))
    expected = {}
    for r in line_constraint_report(alone, by=("batch_no", "line")).collect():
        expected.setdefault((r.batch_no, r.line), []).append(r.rule)
    assert {(r.batch_no, r.src_pos): r.rules for r in found} == {k: sorted(v) for k, v in expected.items()}
    assert len(found) == len(expected) > 0
    sizes = rows_of(store.row_counts())
    assert all(r.accepted for r in store.applied_batches().collect())
    sound = alone.join(spark.createDataFrame(list(expected), "batch_no int, line long"), ["batch_no", "line"], "left_anti")
    assert dict(sizes)["contents"] == sound.select("tconst").distinct().count()
    assert load.quarantine_load(snapshot, updates, store).count() == len(found)
    assert rows_of(store.row_counts()) == sizes


def test_keys_held_twice(spark, scratch):
    folder = write_feed(spark, f"{scratch}/batches/keys", golden_rows())
    store = CatalogueStore(spark, f"{scratch}/batches/keys-stored")
    load.normalise_into(read_snapshot(spark, folder), store)
    assert duplicate_keys(natural_keys(store.tables())).count() == 0
    store.append("contents", store.read("contents").where("tconst = 'tt1'").withColumn("content_id", F.lit(99)))  # a second writer
    store.append("titles", store.read("titles").withColumn("language", F.lit("None")).limit(1))
    store.append("titles", store.read("titles").where("language = 'None'").withColumn("language", F.lit(None).cast("string")))
    store.append("person_content", store.read("person_content"))
    found = {(r.table_name, tuple(r.key_values)): r.copies for r in duplicate_keys(natural_keys(store.tables())).collect()}
    assert found.pop(("contents", ("tt1",))) == 2
    [title] = [k for k in found if k[0] == "titles"]
    assert title[1][-1] == "None" and found.pop(title) == 2
    assert len(found) == 8 and set(found.values()) == {2} and {t for t, _ in found} == {"person_content"}


@pytest.mark.parametrize("name", ["titles", "content_genre", "person_profession", "person_content"])
def test_tables_are_stored_by_ids(spark, scratch, caplog, name):
    rows = [*golden_rows(), {"src_pos": 11, "tconst": "tt1", "nconst": "\\N"}, {"src_pos": 12, "tconst": "tt2", "nconst": "nm8", "category": "\\N"}]
    folder = write_feed(spark, f"{scratch}/batches/ids-{name}", rows)
    store = CatalogueStore(spark, f"{scratch}/batches/ids-{name}-stored")
    batch = NaturalBatch.from_clean(clean_feed(read_snapshot(spark, folder)))
    with caplog.at_level(logging.INFO, logger="reelcat.plans.load"):
        staged = getattr(load.store_with_parents(batch, store, name), name)
    stored = store.tables()
    assert stored[name].count() == staged.where("nconst IS NOT NULL").count() if name == "person_content" else staged.count()
    for parent in {"titles": ["contents"], "content_genre": ["contents", "genres"]}.get(name, ["persons", "professions"]):
        assert stored[parent].count() > 0
    keyed = natural_keys(stored | {t: store.empty(t) for t in CATALOGUE_TABLES if not store.exists(t)})[name]
    if name != "titles":
        key = [c for c in ("tconst", "nconst", "genre") if c in keyed.columns]
        assert rows_of(keyed.select(*key)) == rows_of(staged.select(*key).where(" AND ".join(f"{c} IS NOT NULL" for c in key)))
    assert ("1 credits without a person" in caplog.text) == (name == "person_content")


def test_missing_label_beside_the_text_null(spark):
    entries = [("a", 1, None, 1.0), ("a", 2, "null", 2.0), ("b", 1, None, None)]
    table = spark.createDataFrame(entries, "endpoint string, position int, label string, value double")
    assert rows_of(answers_as_json(table)) == [("a", '{"\\\\N":1.0,"null":2.0}'), ("b", '{"null":null}')]


def test_created_tables_are_scanned_with_their_schemas(spark, data_dir):
    found = {r.table_name: r for r in q.table_create_scan(spark, f"{data_dir}/sf0.001").collect()}
    sizes = dict(rows_of(q.normalise_feed(spark, f"{data_dir}/sf0.001")))
    assert {t: r.row_count for t, r in found.items()} == sizes
    assert found["genres"]["columns"] == "struct<genre_id:bigint,name:string>"


def test_lines_are_checked_once_before_they_are_loaded(spark, scratch, monkeypatch):
    folder = write_feed(spark, f"{scratch}/batches/checked", golden_rows())
    loaded = []
    monkeypatch.setattr(load, "apply_batches", lambda store, lines: loaded.append(lines))
    load.quarantine_load(read_snapshot(spark, folder), read_updates(spark, folder), CatalogueStore(spark, f"{scratch}/batches/checked-stored"))
    assert loaded[0].count() == 9 and "RLIKE" not in loaded[0]._jdf.queryExecution().toString()
