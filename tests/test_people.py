"""Profiles and degrees of separation, against a plain search and hand-worked careers. All persons are made up."""

import json
import random
from collections import defaultdict, deque

import pytest

from reelcat.plans import people
from reelcat.plans import queries as q
from reelcat.plans.normalise import NaturalBatch, clean_feed
from reelcat.sources.feed import read_snapshot
from tests.feeds import golden_rows, write_feed


def plain_search(credits, start):
    titles, persons = defaultdict(set), defaultdict(set)
    for title, person in credits:
        if person is not None:
            titles[person].add(title)
            persons[title].add(person)
    degree, waiting = {start: 0}, deque([start])
    while waiting:
        person = waiting.popleft()
        for title in titles[person]:
            for other in persons[title] - degree.keys():
                degree[other] = degree[person] + 1
                waiting.append(other)
    return {p: degree.get(p) for p in titles}


def test_degrees_equal_a_plain_search(spark):
    r = random.Random(1)
    credits = [(f"tt{r.randrange(60)}", f"nm{r.randrange(90)}") for _ in range(110)]
    credits += [(f"chain{i}", f"link{i + k}") for i in range(12) for k in (0, 1)] + [("chain0", "nm1")]  # a long chain
    credits += [("island", "nmx"), ("island", "nmy"), ("tt1", None), ("island", None), *credits[:20]]
    table = spark.createDataFrame(credits, "tconst string, nconst string")
    for start in ("nm1", "link12", "nmx"):
        assert dict(people.degrees_of_separation(table, start).collect()) == plain_search(credits, start)
    assert set(dict(people.degrees_of_separation(table, "nobody").collect()).values()) == {None}
    assert people.degrees_of_separation(table.limit(0)).count() == 0


def test_search_starts_from_the_most_credited_person(spark):
    table = spark.createDataFrame([("t1", "b"), ("t2", "b"), ("t1", "a"), ("t3", "a"), ("t3", "a"), ("t4", "c")], "tconst string, nconst string")
    assert dict(people.degrees_of_separation(table).collect()) == {"a": 0, "b": 1, "c": None}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_degrees_over_the_feed(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    credits = [tuple(r) for r in clean_feed(read_snapshot(spark, folder)).select("tconst", "nconst").distinct().collect()]
    counts = defaultdict(int)
    for _, person in credits:
        if person is not None:
            counts[person] += 1
    start = min(counts, key=lambda p: (-counts[p], p))
    assert dict(q.degrees_of_separation(spark, folder).collect()) == plain_search(credits, start)


def test_profile_documents(spark, scratch):
    feed = read_snapshot(spark, write_feed(spark, f"{scratch}/people/feed", golden_rows()))
    profiles = people.person_profiles(NaturalBatch.from_clean(clean_feed(feed)))
    people.write_profiles(profiles, f"{scratch}/people/profiles")
    documents = {}
    for line in spark.read.text(f"{scratch}/people/profiles").collect():
        document = json.loads(line[0])
        documents[document["nconst"]] = document
    assert len(documents) == 5
    bo = documents["nm2"]
    assert (bo["name"], bo["birth_year"], bo["death_year"], bo["professions"]) == ("Bo", 1970, None, ["actor"])
    assert [(c["tconst"], c["profession"], c["average_rating"]) for c in bo["credits"]] == [
        ("tt1", "director", 8.0), ("tt2", "director", 4.0), ("tt3", "director", 2.0)]
    assert bo["mean_rating"] == pytest.approx(14 / 3)
    assert documents["nm4"]["mean_rating"] is None and documents["nm4"]["credits"][0]["average_rating"] is None
