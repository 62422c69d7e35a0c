"""A ten-line feed whose catalogue and answers are worked out by hand."""

import pytest

from reelcat.plans import queries as q
from tests.feeds import golden_rows, write_feed


@pytest.fixture(scope="module")
def golden(spark, scratch):
    return write_feed(spark, f"{scratch}/golden", golden_rows())


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("rank").collect()]


def test_row_counts(spark, golden):
    counts = {r.table_name: r.row_count for r in q.normalise_feed(spark, golden).collect()}
    assert counts["contents"] == 4
    assert counts["persons"] == 5
    assert counts["genres"] == 2
    assert counts["content_genre"] == 4
    assert counts["person_content"] == 8


def test_worst_actors_keeps_namesakes_apart_and_puts_null_last(spark, golden):
    got = rows(q.worst_actors(spark, golden), "nconst", "name", "avg_rating")
    assert got == [("nm3", "Ann", 2.0), ("nm1", "Ann", 6.0), ("nm4", "Cy", None)]


def test_top_directors_counts_movies_only(spark, golden):
    assert rows(q.top_directors(spark, golden), "nconst", "name", "number_of_movies") == [("nm2", "Bo", 2)]


def test_genres_by_title_count_breaks_ties_by_name(spark, golden):
    assert rows(q.genres_by_title_count(spark, golden), "genre", "title_count") == [("Comedy", 2), ("Drama", 2)]


def test_top_movies_puts_unrated_first_and_excludes_the_threshold(spark, golden):
    got = rows(q.top_movies(spark, golden), "tconst", "primary_title", "average_rating")
    assert got == [("tt4", "Delta", None), ("tt1", "Alpha", 8.0)]
