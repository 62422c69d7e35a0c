"""Finding evaluation passages in training text.

The windows of ``width`` consecutive words of every benchmark item, lower-cased, become a
hash set that is sent to all tasks; every document is scanned once, window by window, and
each hit is verified word by word.  A shorter item is a single window of its own length.
Benchmarks larger than ``max_words`` are scanned in several passes, each with a set of
bounded size, and the spans found are merged.

Results for unusual rows: a missing or empty text has no words and no hits; a missing or
wordless item is never found; repeated items are all reported; the words of an item without
an id count as hits, but add nothing to the ids found; an empty benchmark finds nothing.  Other columns are kept and may have any name except those of the results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.llm.arrow_columns import add_columns
from reelcat.llm.text_arrays import ALPHANUMERIC, Words, hash_windows, hash_words, split_words, text_blocks

WINDOW_WORDS = 10
MAX_WORDS = 5_000_000  # benchmark words in one broadcast set

_SPAN = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("first_word", T.LongType()),
                      T.StructField("n_words", T.LongType())])
FIELDS = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
          T.StructField("item_ids", T.ArrayType(T.LongType()))]


class WindowSet:
    """Hashes of benchmark windows by length, with the words and items behind each."""

    def __init__(self, items: Iterable[tuple[int | None, str]], width: int):
        found: dict[int, dict[int, dict[bytes, set[int]]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
        ids, texts = zip(*items, strict=True) if items else ((), ())
        for block in text_blocks(pa.array(texts, pa.string())):
            words = split_words(block, ALPHANUMERIC)
            for size in {min(int(n), width) for n in np.diff(words.bounds)} - {0}:
                hashes, bounds = hash_windows(hash_words(words), words.bounds, size)
                for i in range(block.size):
                    n = int(words.bounds[i + 1] - words.bounds[i])
                    if min(n, width) == size:
                        for k in range(n - size + 1):
                            first = int(words.bounds[i]) + k
                            found[size][int(hashes[bounds[i] + k])][window_text(words, first, size)].add(
                                ids[block.first + i])
        self.by_size = {size: (np.array(sorted(hashes), np.uint64), {h: dict(t) for h, t in hashes.items()})
                        for size, hashes in found.items()}
        self.may_hold = {}
        for size, (hashes, _) in self.by_size.items():
            self.may_hold[size] = np.zeros(1 << 16, bool)
            self.may_hold[size][hashes & np.uint64(0xFFFF)] = True

    def spans(self, words: Words) -> list[tuple[int, int, int, int | None]]:
        """(text, first word, words, item) of every window found."""
        out = []
        word_hashes = hash_words(words) if self.by_size else None
        for size, (known, windows) in self.by_size.items():
            hashes, bounds = hash_windows(word_hashes, words.bounds, size)
            maybe = np.flatnonzero(self.may_hold[size][hashes & np.uint64(0xFFFF)])
            at = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
            maybe = maybe[known[at] == hashes[maybe]]
            text = np.searchsorted(bounds, maybe, side="right") - 1
            first = words.bounds[text] + maybe - bounds[text]
            whole = words.bounds[text + 1] - first >= size
            for i, word, h in zip(text[whole].tolist(), first[whole].tolist(), hashes[maybe[whole]].tolist(), strict=True):
                for item in windows[h].get(window_text(words, word, size), ()):
                    out.append((i, word - int(words.bounds[i]), size, item))
        return out


def window_text(words: Words, first: int, size: int) -> bytes:
    data = words.data
    return b" ".join([data[a:b].tobytes() for a, b in zip(words.starts[first:first + size].tolist(),
                                                          words.ends[first:first + size].tolist(), strict=True)])


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, max_words: int = MAX_WORDS,
                  text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside any benchmark window) and ``item_ids`` found."""
    session = docs.sparkSession
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    sizes = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = sizes // (2 * max_words) + 1  # a word and its separator take two characters at least
    spans_column = "_benchmark_spans"
    for part in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part) if passes > 1 else items
        windows = session.sparkContext.broadcast(WindowSet([tuple(r) for r in own.collect()], width))

        def spans(texts: pa.Array, windows=windows) -> list[pa.Array]:
            out: list[list[dict]] = [[] for _ in texts]
            for block in text_blocks(texts):
                for i, first, size, item in windows.value.spans(split_words(block, ALPHANUMERIC)):
                    out[block.first + i].append({"item_id": item, "first_word": first, "n_words": size})
            return [pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()),
                                                      ("n_words", pa.int64())])))]

        def summary(texts: pa.Array, windows=windows) -> list[pa.Array]:
            n_words, n_hit, item_ids = [], [], []
            for block in text_blocks(texts):
                words = split_words(block, ALPHANUMERIC)
                hit, items_of = np.zeros(len(words.starts) + 1, np.int64), defaultdict(set)
                for i, first, size, item in windows.value.spans(words):
                    at = int(words.bounds[i]) + first
                    hit[at:at + size] = 1
                    if item is not None:
                        items_of[i].add(item)
                total = np.concatenate([[0], np.cumsum(hit)])
                n_words.append(np.diff(words.bounds))
                n_hit.append(total[words.bounds[1:]] - total[words.bounds[:-1]])
                item_ids += [sorted(items_of.get(i, ())) for i in range(block.size)]
            return [pa.array(np.concatenate(n_words), pa.int64()), pa.array(np.concatenate(n_hit), pa.int64()),
                    pa.array(item_ids, pa.list_(pa.int64()))]

        if passes == 1:
            return add_columns(docs, FIELDS, summary, text)
        docs = add_columns(docs, [T.StructField(f"{spans_column}_{part}", T.ArrayType(_SPAN))], spans, text)
    found = [f"{spans_column}_{part}" for part in range(passes)]
    covered = F.array_distinct(F.flatten(F.transform(F.col("_all"), lambda s: F.sequence(
        s.first_word, s.first_word + s.n_words - 1))))
    return (add_columns(docs, FIELDS[:1], lambda texts: [pa.array(np.concatenate(
                [np.diff(split_words(b, ALPHANUMERIC).bounds) for b in text_blocks(texts)]), pa.int64())], text)
            .withColumn("_all", F.flatten(F.array(*found)))
            .withColumns({"n_hit": F.size(covered).cast("long"),
                          "item_ids": F.array_sort(F.array_distinct(F.array_compact(F.transform("_all", lambda s: s.item_id))))})
            .drop("_all", *found))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    own = docs.columns
    renamed = docs.toDF(*[f"c{i}" for i in range(len(own))])
    clean = find_passages(renamed, benchmark, text=f"c{own.index('text')}").where("n_hit = 0")
    return clean.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(own)])


def contamination_report(spark, folder: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages, and of which items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    items = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(items.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
