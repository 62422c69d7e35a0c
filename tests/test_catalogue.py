"""The stored catalogue: versions, a named catalogue, late lines of the stream, and loading from CSV."""

import csv
import io

import pytest

from reelcat.plans import load
from reelcat.plans import queries as q
from reelcat.schemas import CSV_HEADER, CSV_LINES_SCHEMA, FEED_COLUMNS, MART_TABLE
from reelcat.sources import csv_feed
from reelcat.sources.store import CatalogueStore
from tests.feeds import DEFAULTS, golden_rows, write_feed

# Rows of each table that the ten-line feed gives.
SIZES = {"contents": 4, "genres": 2, "content_genre": 4, "titles": 4, "professions": 4, "persons": 5,
         "person_profession": 5, "person_content": 8}


def sizes(df):
    return {r.table_name: r.row_count for r in df.collect()}


@pytest.fixture(scope="module")
def feed(spark, scratch):
    new_title = {"src_pos": 20, "batch_no": 1, "tconst": "tt9", "nconst": "nm9"}
    return write_feed(spark, f"{scratch}/catalogue/feed", golden_rows(), [new_title])


def test_replaced_tables_switch_together_and_leave_open_readers_alone(spark, scratch):
    store = CatalogueStore(spark, f"{scratch}/catalogue/versions")
    old = spark.createDataFrame([("Drama", 1)], "genre string, num_votes long")
    store.overwrite(MART_TABLE, old)
    reader = store.read(MART_TABLE)
    broken = spark.range(1).selectExpr("cast(raise_error('stopped') as bigint) genre_id", "'x' name")
    with pytest.raises(Exception, match="stopped"):
        store.replace({MART_TABLE: old.where("false"), "genres": broken})
    assert CatalogueStore(spark, store.root).read(MART_TABLE).count() == 1
    store.overwrite(MART_TABLE, old.where("false"))
    assert CatalogueStore(spark, store.root).read(MART_TABLE).count() == 0
    assert reader.count() == 1


def csv_line(values):
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(values)
    return out.getvalue()


def test_csv_export_loads_into_the_eight_tables(spark, scratch):
    rows = [CSV_HEADER] + [[(DEFAULTS | r)[c] for c in FEED_COLUMNS] for r in golden_rows()]
    lines = [(i, "a.csv", i, csv_line(r)) for i, r in enumerate(rows, 1)]
    folder = f"{scratch}/catalogue/csv"
    spark.createDataFrame(lines, CSV_LINES_SCHEMA).write.parquet(f"{folder}/feed_csv_lines.parquet")
    assert sizes(q.csv_catalogue_load(spark, folder)) == SIZES


def test_each_csv_file_is_read_by_its_own_header(spark):
    lines = [(1, "a.csv", 1, "tconst,numVotes"), (2, "a.csv", 2, "tt1,7"),
             (3, "b.csv", 1, "numVotes,tconst"), (4, "b.csv", 2, "8,tt2")]
    df = csv_feed.parse_csv_lines_inferred(spark.createDataFrame(lines, CSV_LINES_SCHEMA))
    assert sorted((r.line_id, r.tconst, r.numVotes) for r in df.collect()) == [(2, "tt1", 7), (4, "tt2", 8)]
