"""Title search, related titles and doubles against plain Python over the feed. Hand-made titles are made up."""

import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reelcat.plans import lookalikes
from reelcat.plans import queries as q
from reelcat.plans.normalise import clean_feed
from reelcat.sources import csv_feed
from reelcat.sources.feed import read_csv_lines, read_snapshot

NAMES = ("title", "primary_title", "original_title")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def lines(spark, folder):
    return sorted(clean_feed(read_snapshot(spark, folder)).collect(), key=lambda r: r.src_pos)


def words(name):
    marked = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in name.lower())
    return set(marked.split())


def test_search_table(spark, folder, lines):
    last, names = {r.tconst: r for r in lines}, defaultdict(set)
    for r in lines:
        names[r.tconst].add(r.title)
    expected = Counter((w, t) for t, r in last.items()
                       for n in (names[t] | {r.primary_title, r.original_title}) - {None} for w in words(n))
    found = q.title_search(spark, folder).collect()
    assert {(r.word, r.tconst): r.names for r in found} == expected and len(found) == len(expected)
    votes = {t: int(r.num_votes) if re.fullmatch(r"\s*\d+\s*", r.num_votes or "") else None for t, r in last.items()}
    assert all(r.num_votes == votes[r.tconst] for r in found)


def test_lookup_skips_other_words(spark, scratch):
    table = spark.createDataFrame([(f"w{i % 50}", f"tt{i}", 1, i) for i in range(500)], "word string, tconst string, names long, num_votes int")
    lookalikes.store_search_table(table, f"{scratch}/search/words")
    found = lookalikes.find_titles(spark, f"{scratch}/search/words", "W7")
    assert [r.num_votes for r in found.collect()] == list(range(457, 0, -50))
    assert "EqualTo(word,w7)" in found._jdf.queryExecution().toString()


def test_related_titles(spark, folder, lines):
    last, known, shared = {r.tconst: r for r in lines}, {}, Counter()
    for r in lines:
        if r.nconst is not None:
            known[r.nconst] = {t for t in (r.known_for_titles or "").split(",") if t in last}
    for titles in known.values():
        shared.update((a, b) for a in titles for b in titles if a != b)
    votes = {t: int(r.num_votes) if re.fullmatch(r"\s*\d+\s*", r.num_votes or "") else -1 for t, r in last.items()}
    per_title = defaultdict(list)
    for (a, b), n in shared.items():
        per_title[a].append((-n, -votes[b], b))
    expected = {(a, k, b, -n) for a, found in per_title.items() for k, (n, _, b) in enumerate(sorted(found)[:10], 1)}
    assert {tuple(r) for r in q.related_titles(spark, folder).collect()} == expected


def test_titles_listed_twice(spark, folder, lines):
    names, persons = defaultdict(set), defaultdict(set)
    for r in [*lines, *clean_feed(csv_feed.feed_from_csv_lines(read_csv_lines(spark, folder))).collect()]:
        names[r.tconst] |= {r[c].strip(" ").lower() for c in NAMES if r[c] is not None} - {""}
        persons[r.tconst] |= {r.nconst} - {None}
    expected = {}
    for a, b in combinations(sorted(names), 2):
        n, p = len(names[a] & names[b]), len(persons[a] & persons[b])
        if n and p:
            expected[a, b] = (n, p, pytest.approx(p / len(persons[a] | persons[b])))
    found = q.duplicate_titles(spark, folder).collect()
    assert {(r.tconst_a, r.tconst_b): tuple(r)[2:] for r in found} == expected and len(found) == len(expected)


def test_made_up_doubles(spark):
    rows = [("tt1", " The River", None, "nm1"), ("tt1", "Fluss", None, "nm2"), ("tt2", "the river ", "FLUSS", "nm2"),
            ("tt3", "the river", None, "nm9"), ("tt4", "other", None, "nm2"), ("tt5", " ", None, "nm2"), ("tt6", " ", None, None)]
    table = spark.createDataFrame([(t, a, b, None, p) for t, a, b, p in rows * 2],
                                  "tconst string, title string, primary_title string, original_title string, nconst string")
    assert [tuple(r) for r in lookalikes.duplicate_titles(table).collect()] == [("tt1", "tt2", 2, 1, 0.5)]


def test_names_are_lower_cased_once_per_title(spark):
    rows = [(f"tt{i % 2}", "The River", "The River", None, f"nm{i % 7}") for i in range(700)]
    table = spark.createDataFrame(rows, "tconst string, title string, primary_title string, original_title string, nconst string")
    lowered = spark.sparkContext.accumulator(0)

    class Counting:
        """Counts the rows that reach the lower-casing."""

        def __call__(self, name):
            lowered.add(1)
            return name.lower()

    count = F.udf(Counting())
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lookalikes.F, "lower", lambda c: count(c))
        assert [tuple(r) for r in lookalikes.duplicate_titles(table).collect()] == [("tt0", "tt1", 1, 7, 1.0)]
    assert lowered.value == 2
