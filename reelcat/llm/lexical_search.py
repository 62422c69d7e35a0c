"""Ranked lexical search turned round: the documents stream past an index of the queries.

The terms of all items form a small inverted index that every task holds.  A first scan counts
documents, terms and how many documents hold each of the items' terms; a second one scores every
document against the items that share a term with it and keeps the best few of each item in the
task.  The tasks' lists are then merged, first in buckets and then per item, so no task receives
a list from every other.  Items that exceed ``MAX_CHARS`` or ``MAX_ITEMS`` are searched in
several passes, each with an index of bounded size.

All scores are whole numbers, so they don't depend on the order in which terms are added.

Results for unusual rows: a missing text has no terms; an item without terms, or whose terms no
document holds, has no results; equal items count once, and items that share an id but not their
text are ranked apart; a document without an id comes last among equal scores; repeated documents
are ranked one by one; without documents there are no results.  Other columns don't matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcat.llm.text_arrays import ALPHANUMERIC, gather_runs, hash_words, split_words, text_blocks

BEST = 10
MAX_CHARS, MAX_ITEMS = 20_000_000, 20_000  # of the items in one index
CELLS = 1 << 22  # scores of one block of documents held at once
MERGE_BUCKETS = 64
NO_ID = np.iinfo(np.int64).max

_COUNT_SCHEMA = "term int, documents long"  # term -1 counts the documents, -2 their terms
_FOUND_SCHEMA = "item int, doc_id long, score long"


class ItemIndex:
    """For each distinct term of the items: the items that hold it, and how often."""

    def __init__(self, texts: list[str]):
        hashes, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for block in text_blocks(pa.array(texts, pa.string())):
            words = split_words(block, ALPHANUMERIC)
            hashes.append(hash_words(words))
            owners.append(words.text_index() + block.first)
        self.n_items = len(texts)
        self.terms, place = np.unique(np.concatenate(hashes), return_inverse=True)
        pairs, self.times = np.unique(place * max(self.n_items, 1) + np.concatenate(owners), return_counts=True)
        self.items = pairs % max(self.n_items, 1)
        self.bounds = np.searchsorted(pairs, np.arange(len(self.terms) + 1) * max(self.n_items, 1))
        self.weights = np.zeros(len(self.terms), np.int64)

    def find(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per block: its first row, each row's number of terms, and (row, known term, occurrences) in row order."""
        for block in text_blocks(texts):
            words = split_words(block, ALPHANUMERIC)
            hashes = hash_words(words)
            at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
            known = np.flatnonzero(self.terms[at] == hashes)
            rows = np.searchsorted(words.bounds, known, side="right") - 1
            pairs, times = np.unique(rows * len(self.terms) + at[known], return_counts=True)
            yield block.first, np.diff(words.bounds), pairs // len(self.terms), pairs % len(self.terms), times


def _count(docs: DataFrame, index) -> tuple[int, int, np.ndarray]:
    """Documents with a term, their terms, and how many documents hold each term of the index."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs, n_terms, holding = 0, 0, np.zeros(len(index.value.terms), np.int64)
        for batch in batches:
            for _, lengths, _, terms, _ in index.value.find(batch.column(0)):
                n_docs += int(np.count_nonzero(lengths))
                n_terms += int(lengths.sum())
                holding += np.bincount(terms, minlength=len(holding))
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[-1, -2], held]), pa.int32()),
                                          pa.array(np.concatenate([[n_docs, n_terms], holding[held]]), pa.int64())],
                                         names=["term", "documents"])

    counts = docs.select("text").mapInArrow(run, _COUNT_SCHEMA).groupBy("term").agg(F.sum("documents")).collect()
    found = {r[0]: r[1] for r in counts}  # one row a term of the index
    holding = np.zeros(len(index.value.terms), np.int64)
    for term, n in found.items():
        if term >= 0:
            holding[term] = n
    return found.get(-1, 0), found.get(-2, 0), holding


class BestDocuments:
    """The best few documents of each item seen so far: score first, then the smaller id."""

    def __init__(self, n_items: int, best: int):
        self.best = best
        self.least = np.ones(n_items, np.int64)  # what a score must reach to matter
        self.items, self.scores, self.ids = (np.empty(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores``: one row per document, one column per item."""
        rows, items = np.nonzero(scores >= self.least)
        items = np.concatenate([self.items, items])
        found = np.concatenate([self.scores, scores[rows, items[len(self.items):]]])
        ids = np.concatenate([self.ids, ids[rows]])
        order = np.lexsort((ids, -found, items))
        items, found, ids = items[order], found[order], ids[order]
        rank = np.arange(len(items)) - np.searchsorted(items, items)
        kept = rank < self.best
        last = rank == self.best - 1
        self.least[items[last]] = found[last]
        self.items, self.scores, self.ids = items[kept], found[kept], ids[kept]


def _best_rows(found: DataFrame, by: list[str], best: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _search(docs: DataFrame, items: list[tuple[int, str]], best: int) -> DataFrame:
    session = docs.sparkSession
    index = ItemIndex([text for _, text in items])
    if not len(index.terms):
        return session.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    n_docs, n_terms, holding = _count(docs, session.sparkContext.broadcast(index))
    index.weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    shared = session.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        heaps = BestDocuments(index.n_items, best)
        step = max(1, CELLS // index.n_items)
        for batch in batches:
            all_ids = batch.column(0).fill_null(NO_ID).to_numpy()
            for first, lengths, rows, terms, times in index.find(batch.column(1)):
                size = 25 + (75 * lengths * n_docs) // max(n_terms, 1)
                worth = index.weights[terms] * ((1_000_000_000 * times) // (1000 * times + 8 * size[rows]))
                for start in range(0, len(lengths), step):
                    end = min(start + step, len(lengths))
                    part = slice(*np.searchsorted(rows, [start, end]))
                    opens = index.bounds[terms[part]]
                    n = index.bounds[terms[part] + 1] - opens
                    scores = np.zeros((end - start) * index.n_items, np.int64)
                    np.add.at(scores, np.repeat((rows[part] - start) * index.n_items, n) + gather_runs(index.items, opens, n),
                              np.repeat(worth[part], n) * gather_runs(index.times, opens, n))
                    heaps.add(scores.reshape(end - start, -1), all_ids[first + start:first + end])
        yield pa.RecordBatch.from_arrays([pa.array(heaps.items, pa.int32()), pa.array(heaps.ids, mask=heaps.ids == NO_ID),
                                          pa.array(heaps.scores)], names=["item", "doc_id", "score"])

    found = docs.select("doc_id", "text").mapInArrow(run, _FOUND_SCHEMA)
    found = _best_rows(found.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_BUCKETS))), ["item", "bucket"], best)
    ids = session.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item int, item_id long")
    return _best_rows(found, ["item"], best).join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents for the text of every item."""
    texts = items.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    size = texts.agg(F.sum(F.length("text")), F.count("*")).first()
    passes = max((size[0] or 0) // MAX_CHARS, size[1] // MAX_ITEMS) + 1
    results = None
    for part in range(passes):
        own = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part) if passes > 1 else texts
        found = _search(docs, sorted((tuple(r) for r in own.collect()), key=lambda r: (r[0] is None, r)), best)
        results = found if results is None else results.unionByName(found)
    return results


def benchmark_matches(spark, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return search(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
