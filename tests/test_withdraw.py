"""Taking a batch back gives the tables of a load that never had it, and keeps the ids of rows that stay."""

import pytest
from pyspark.sql import functions as F

from reelcat.operators.quality import foreign_key_orphans, natural_keys
from reelcat.plans import load
from reelcat.plans.withdraw import _rows_near, withdraw_batch
from reelcat.schemas import CATALOGUE_TABLES, ID_COLUMNS, NATURAL_KEYS
from reelcat.sources.feed import read_snapshot, read_updates
from reelcat.sources.store import CatalogueStore

IDS = {"content_id", "genre_id", "title_id", "profession_id", "person_id"}


def rows_by_name(store):
    """Each table's rows as sets, with ids replaced by the names they stand for."""
    named = natural_keys(store.tables())
    roles = store.read("professions").select(F.col("profession_id").alias("person_profession_id"), F.col("name").alias("role"))
    named["person_content"] = named["person_content"].join(roles, "person_profession_id").drop("person_profession_id")
    return {t: sorted(repr(sorted(r.asDict().items())) for r in df.drop(*IDS).collect()) for t, df in named.items()}


def key_ids(store, table):
    id_col, key = ID_COLUMNS[table], NATURAL_KEYS[table]
    rows = natural_keys(store.tables())[table].select(id_col, *key).collect()
    return {tuple(r[1:]): r[0] for r in rows}


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    """A few deliveries without most of the snapshot, so that they bring many rows first and share some."""
    folder = f"{data_dir}/sf0.01"
    return load.all_batches(read_snapshot(spark, folder), read_updates(spark, folder)).where(
        "batch_no IN (6, 9, 10, 11, 12) OR batch_no = 0 AND src_pos % 50 = 0")


def test_withdrawing_equals_never_having_had_the_batch(spark, scratch, lines):
    store = CatalogueStore(spark, f"{scratch}/withdraw/full")
    load.apply_batches(store, lines)
    before, old_ids = rows_by_name(store), {t: key_ids(store, t) for t in ID_COLUMNS if t != "titles"}

    altered = [tuple(r) for r in withdraw_batch(store, lines, 10).collect()]
    never = CatalogueStore(spark, f"{scratch}/withdraw/never")
    load.apply_batches(never, lines.where("batch_no <> 10"))
    after = rows_by_name(store)
    assert after == rows_by_name(never)
    assert sorted(map(tuple, store.applied_batches().collect())) == sorted(map(tuple, never.applied_batches().collect()))

    assert {c for _, _, c in altered} == {"removed", "changed"}
    for table in CATALOGUE_TABLES:
        removed = sum(t == table and c == "removed" for t, _, c in altered)
        changed = sum(t == table and c == "changed" for t, _, c in altered)
        assert len(before[table]) - len(after[table]) == removed, table
        assert len(set(before[table]) - set(after[table])) == removed + changed, table
    for table, ids in old_ids.items():
        assert key_ids(store, table).items() <= ids.items()
    assert {r.orphans for r in foreign_key_orphans(store.tables()).collect()} == {0}

    assert withdraw_batch(store, lines, 10).count() == 0  # a second time
    assert withdraw_batch(store, lines, 6).count() == 0  # rejected when it was delivered
    assert withdraw_batch(store, lines, 99).count() == 0  # never delivered
    assert rows_by_name(store) == after


def test_feed_lines_are_not_dealt_out_anew_for_a_small_delivery(spark, lines):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _rows_near(load.clean_feed(lines), 10)["contents"]._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
