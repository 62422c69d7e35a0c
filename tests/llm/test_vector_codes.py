"""Vector codes and cover trees against plain comparisons with every entry. All vectors are made up for the tests."""

import numpy as np
import pytest

from reelcat.llm import vector_codes
from reelcat.llm.cover_trees import CoverForest


def plain_codes(rows, parts, entries, rounds):
    kept = sorted((i, v) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v))
    whole = np.floor(256 * np.array([v for _, v in kept], np.float64)).astype(np.int64).reshape(len(kept), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        away = ((whole[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        nearest = away.argmin(axis=2)
        if turn < rounds:
            for p in range(parts):
                for e in range(books.shape[1]):
                    mine = whole[nearest[:, p] == e, p]
                    if len(mine):
                        books[p, e] = mine.sum(axis=0) // len(mine)
    return {(i, bytes(c.astype(np.uint8)).hex(), int(a)) for (i, _), c, a in zip(kept, nearest, away.min(axis=2).sum(axis=1), strict=True)}, books


def test_codes_equal_plain_comparison(spark):
    r = np.random.default_rng(2)
    clusters = r.normal(0, 1, (12, 32))
    vectors = np.concatenate([clusters[r.integers(0, 12, 900)] + r.normal(0, 0.02, (900, 32)), np.tile(clusters[3], (200, 1)),
                              r.normal(0, 50, (100, 32))]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5001, [None] * 32), (5002, [float("nan")] * 32), (5003, [1.0] * 31 + [float("-inf")])]
    table = spark.createDataFrame([(*row, None if row[0] % 3 else "x", "clash") for row in rows],
                                  "vec_id long, embedding array<float>, label string, code string").repartition(4)
    for entries in (64, 3, 1):
        expected, books = plain_codes(rows, 8, entries, 2)
        coded = vector_codes.compress(table, parts=8, entries=entries)
        found = coded.rows.collect()
        assert len(found) == 1200
        assert {(f.vec_id, f.code, f.error) for f in found} == expected
        assert (coded.codebooks == books).all()
        assert all((f.label == "x") == (f.vec_id % 3 == 0) for f in found)
    few = vector_codes.compress(table.where("vec_id < 5"), parts=8)
    assert {(f.vec_id, f.code, f.error) for f in few.rows.collect()} == plain_codes(rows[:5], 8, 64, 2)[0]
    assert vector_codes.compress(table.where("vec_id >= 5000")).rows.count() == 0


def test_whole_subtrees_are_decided_at_once():
    r = np.random.default_rng(4)
    groups = (r.integers(0, 5, (2, 3000, 1)) * 1000 + r.integers(0, 20, (2, 3000, 3))).astype(np.int64)
    forest = CoverForest.grow(groups)
    centres = np.repeat((np.arange(5) * 1000)[None, :, None], 2, axis=0).repeat(3, axis=2)
    first, last, centre = forest.nearest_runs(centres)
    assert (last - first).sum() == 6000
    assert len(first) <= 40
    assert (forest.points[first] // 1000 == centre[:, None]).all()


def test_unequal_vectors_are_an_error(spark):
    table = spark.createDataFrame([(1, [1.0] * 16), (2, [1.0] * 17)], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="one length"):
        vector_codes.compress(table)
