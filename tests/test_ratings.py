"""Expected ratings: better than a plain guess, between the others' ratings, and blind to a title's own."""

from collections import defaultdict

import pytest

from reelcat.plans.normalise import clean_feed
from reelcat.plans.ratings import expected_ratings
from reelcat.schemas import FEED_COLUMNS
from reelcat.sources.feed import read_snapshot


def feed(spark, titles):
    """Made-up titles (tconst, type, genres, nconst, rating), one line each."""
    names = ["tconst", "title_type", "genres", "nconst", "avg_rating"]
    rows = [(i, *[dict(zip(names, t, strict=True)).get(c) for c in FEED_COLUMNS]) for i, t in enumerate(titles)]
    return clean_feed(spark.createDataFrame(rows, "src_pos long, " + ", ".join(f"{c} string" for c in FEED_COLUMNS)))


def expected(lines):
    return {r.tconst: r.expected_rating for r in expected_ratings(lines).collect()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_error_is_at_most_a_tenth_above_a_plain_guess(spark, data_dir, name):
    lines = clean_feed(read_snapshot(spark, f"{data_dir}/{name}"))
    kinds = {r.tconst: r.title_type for r in lines.selectExpr("tconst", "title_type").groupBy("tconst").agg(
        {"title_type": "max"}).toDF("tconst", "title_type").collect()}
    rows = [r for r in expected_ratings(lines).collect() if r.average_rating is not None]
    by_kind = defaultdict(list)
    for r in rows:
        by_kind[kinds[r.tconst]].append(r.average_rating)

    def plain(r):
        same = by_kind[kinds[r.tconst]]
        pool = same if len(same) > 1 else [x.average_rating for x in rows]
        return (sum(pool) - r.average_rating) / (len(pool) - 1)

    error = sum(abs(r.expected_rating - r.average_rating) for r in rows)
    assert error <= 1.1 * sum(abs(plain(r) - r.average_rating) for r in rows)


def test_a_title_does_not_influence_its_own_expectation(spark):
    titles = [("tt1", "movie", "Drama", "nm1", "7.1"), ("tt2", "movie", "Drama,War", "nm1", "3.3"),
              ("tt3", "short", "War", "nm2", "9.9"), ("tt4", None, None, None, "5.0"), ("tt5", "movie", "Drama", "nm2", "\\N")]
    first = expected(feed(spark, titles))
    for i, changed in enumerate(("1.7", "9.2", "\\N", "8.8")):
        others = titles[:i] + [(*titles[i][:4], changed)] + titles[i + 1:]
        assert expected(feed(spark, others))[titles[i][0]] == first[titles[i][0]]
        rest = [float(t[4]) for t in titles if t[0] != titles[i][0] and t[4] != "\\N"]
        assert min(rest) <= first[titles[i][0]] <= max(rest)
    assert expected(feed(spark, [*titles, titles[-1]])) == first  # a line twice


def test_without_other_ratings_nothing_is_expected(spark):
    assert expected(feed(spark, [("tt1", "movie", "Drama", "nm1", "7.1"), ("tt2", "movie", None, None, None)])) == {
        "tt1": None, "tt2": 7.1}
    same = expected(feed(spark, [(f"tt{i}", "movie", "Drama,War", "nm1", "7.1") for i in range(7)]))
    assert set(same.values()) == {7.1}
