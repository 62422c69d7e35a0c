"""Ranked search against a plain scoring of every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

from reelcat.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
WORDS = "river stone light paper garden window silver morning Über naïve 中文 42 İ".split()


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, best):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = set()
    for item_id, text in set(items):
        scored = []
        for doc_id, c in counts:
            m = 25 + 75 * c.total() * n_docs // n_terms if n_terms else 25
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if c[t])
            if score:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out |= {(item_id, rank, s[-1], -s[0]) for rank, s in enumerate(sorted(scored)[:best], 1)}
    return out


def test_ranking_equals_plain_scoring(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "CELLS", 40)
    r = random.Random(5)
    docs = [(i, " ".join(r.choices(WORDS, k=r.randrange(1, 40)))) for i in range(300)]
    docs += [(1000 + i, "River, STONE!") for i in range(30)] + [(7, "river stone"), (7, "river stone"), (None, "river stone")]
    docs += [(2000, None), (2001, ""), (2002, "?!"), (2003, "light " * 50_000)]
    items = [(1, "river STONE river"), (2, "naïve Über light"), (3, None), (4, "..."), (5, "absent"), (6, "42 中文 İ paper"),
             (6, "garden"), (1, "river STONE river"), (None, "window")]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string").repartition(5)
    queries = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int")
    expected = ranked(docs, [i for i in items if i[1] is not None], 10)
    found = lexical_search.search(table, queries).collect()
    assert len(found) == len(expected)
    assert {tuple(f) for f in found} == expected
    monkeypatch.setattr(lexical_search, "MAX_ITEMS", 3)  # several passes
    assert {tuple(f) for f in lexical_search.search(table, queries).collect()} == expected
    assert lexical_search.search(table.limit(0), queries).count() == 0
    assert lexical_search.search(table, queries.limit(0)).count() == 0
