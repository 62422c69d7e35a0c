"""Values of the filters, joins, aggregates and rankings on the ten-line feed, worked out by hand."""

import pytest

from reelcat.operators.quality import foreign_key_orphans
from reelcat.plans import building_blocks as b
from reelcat.plans import queries as q
from reelcat.schemas import CATALOGUE_SCHEMAS
from tests.feeds import golden_rows, write_feed

ON_GENRE_LINES = [(1, "Comedy"), (1, "Drama"), (2, "Comedy"), (2, "Drama"), (3, "Comedy"), (3, "Drama"),
                  (4, "Drama"), (5, "Drama"), (6, "Comedy"), (7, "Comedy")]
BY_VOTES = [(1, "tt4", 90_000), (2, "tt3", 70_000), (3, "tt1", 60_000), (4, "tt2", 50_000)]

EXPECTED = [
    (b.filter_prefix, ["src_pos"], [(i,) for i in range(1, 10)]),
    (b.filter_not_null, ["src_pos"], [(i,) for i in range(1, 8)]),
    (b.project_rename, ["src_pos", "type", "average_rating"],
     [(i, "movie", "8.0") for i in (1, 2, 3)] + [(i, "movie", "4.0") for i in (4, 5)]
     + [(i, "short", "2.0") for i in (6, 7)] + [(i, "movie", None) for i in (8, 9)]),
    (b.filter_in, ["tconst", "nconst"], [("tt1", "nm1"), ("tt2", "nm1"), ("tt3", "nm3"), ("tt4", "nm4")]),
    (b.filter_compare, ["tconst"], [("tt1",), ("tt4",)]),
    (b.join_inner_on, ["tconst", "nconst", "role"],
     [("tt1", "nm1", "actress"), ("tt1", "nm2", "director"), ("tt2", "nm1", "actress"), ("tt2", "nm2", "director"),
      ("tt3", "nm2", "director"), ("tt3", "nm3", "actor"), ("tt4", "nm4", "actor"), ("tt4", "nm5", "producer")]),
    (b.join_using_bridge, ["tconst", "primary_title", "genre"],
     [("tt1", "Alpha", "Comedy"), ("tt1", "Alpha", "Drama"), ("tt2", "Beta", "Drama"), ("tt3", "Gamma", "Comedy")]),
    (b.lookup_surrogate, ["content_id", "genre_id"], [(1, 1), (1, 2), (2, 2), (3, 1)]),
    (b.join_semi, ["tconst"], [("tt1",)]),
    (b.join_anti, ["tconst"], [("tt9",)]),
    (b.group_avg, ["genre", "avg_rating"], [("Comedy", 5.0), ("Drama", 6.0)]),
    (b.group_count, ["type", "titles"], [("movie", 3), ("short", 1)]),
    (b.group_sum, ["type", "num_votes"], [("movie", 200_000), ("short", 70_000)]),
    (b.group_first, ["genre", "tconst", "num_votes"],
     [("Comedy", "tt1", 60_000), ("Comedy", "tt3", 70_000), ("Drama", "tt1", 60_000), ("Drama", "tt2", 50_000),
      ("Drama", "xx5", 5)]),
    (b.distinct_values, ["title_type", "genre"], [("movie", "Comedy"), ("movie", "Drama"), ("short", "Comedy")]),
    (b.group_set_union, ["tconst", "genres"],
     [("tt1", ["Comedy", "Drama"]), ("tt2", ["Drama"]), ("tt3", ["Comedy"]), ("tt4", [])]),
    (b.sort_rows, ["rank", "tconst", "num_votes"], BY_VOTES),
    (b.top_k, ["rank", "tconst", "num_votes"], BY_VOTES),
    (b.explode_list, ["src_pos", "genre"], ON_GENRE_LINES),
    (b.composite_key, ["src_pos", "credit_key"],
     [(1, "tt1_nm1"), (2, "tt1_nm2"), (3, "tt1_nm2"), (4, "tt2_nm1"), (5, "tt2_nm2"), (6, "tt3_nm3"), (7, "tt3_nm2"),
      (8, "tt4_nm4"), (9, "tt4_nm5")]),
    (q.parse_wide_feed, ["src_pos", "tconst"],
     [(r["src_pos"], r["tconst"]) for r in golden_rows()]),
]


@pytest.fixture(scope="module")
def feed(spark, scratch):
    updates = [{"src_pos": 20, "batch_no": 1, "tconst": "tt1"}, {"src_pos": 21, "batch_no": 1, "tconst": "tt9"}]
    return write_feed(spark, f"{scratch}/blocks/feed", golden_rows(), updates)


@pytest.mark.parametrize("job, columns, rows", EXPECTED, ids=[e[0].__name__ for e in EXPECTED])
def test_values(spark, feed, job, columns, rows):
    found = [tuple(r) for r in job(spark, feed).select(*columns).collect()]
    assert sorted(found, key=repr) == sorted(rows, key=repr)


def test_orphans_are_counted(spark):
    tables = {name: spark.createDataFrame([], schema) for name, schema in CATALOGUE_SCHEMAS.items()}
    tables["contents"] = spark.range(1, 2).withColumnRenamed("id", "content_id")
    tables["content_genre"] = spark.createDataFrame([(1, 7), (None, 7)], "content_id long, genre_id long")
    found = {r.child: r.orphans for r in foreign_key_orphans(tables).collect() if r.orphans}
    assert found == {"content_genre.content_id": 1, "content_genre.genre_id": 2}
