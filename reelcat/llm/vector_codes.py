"""Compressing vectors to a byte for each of their parts.

Components become whole numbers (``SCALE`` times the value, rounded down) and every vector is cut
into equal parts.  Each part position has a codebook, refined by Lloyd's method: parts go to their
nearest entry, and each entry moves to the mean of its parts.  Every block of vectors keeps its
parts in cover trees, which are grown once, stored, and used in each round; a round sends the
sums of every entry's parts, never the vectors.

Results for unusual rows: a vector that is missing or holds a missing, infinite or undefined
component is dropped; equal vectors get equal codes; with fewer vectors than entries the codebooks
are smaller; an empty table gives an empty table.  Vectors of different lengths, a length that
the parts don't divide, and components beyond ``LARGEST`` are errors.  Other columns are kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.llm.cover_trees import NODE, CoverForest
from reelcat.operators.keys import materialise

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 17  # keeps squared distances within 64 bits

_TREES = [T.StructField("_points", T.BinaryType()), T.StructField("_places", T.BinaryType()), T.StructField("_nodes", T.BinaryType())]
FIELDS = [T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]


def whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """A list column as an array of vector x part x component."""
    sizes = np.unique(vectors.value_lengths().to_numpy(zero_copy_only=False))
    if len(sizes) != 1 or sizes[0] % parts:
        raise ValueError(f"vectors must have one length that {parts} divides, not {sizes.tolist()}")
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if len(values) and np.abs(values).max() > SCALE * LARGEST:
        raise ValueError(f"vector components must lie within {LARGEST}")
    return values.astype(np.int64).reshape(len(vectors), parts, int(sizes[0]) // parts)


@dataclass
class CodedVectors:
    """``rows``: the vectors' other columns with ``code`` and ``error``; ``codebooks``: part x entry x component."""

    rows: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def _grow_trees(vectors: DataFrame, vector: str, parts: int) -> DataFrame:
    """One row per block of vectors: their other columns as lists, and the trees over their parts."""
    kept = [c for c in vectors.columns if c != vector]
    schema = T.StructType([T.StructField(c, T.ArrayType(vectors.schema[c].dataType)) for c in kept] + _TREES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            forest = CoverForest.grow(whole_numbers(batch.column(0), parts).transpose(1, 0, 2))
            lists = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), c) for c in batch.columns[1:]]
            trees = [forest.points.astype("<i4"), forest.places.astype("<i4"), forest.nodes]
            yield pa.RecordBatch.from_arrays([*lists, *[pa.array([t.tobytes()], pa.binary()) for t in trees]],
                                             names=[*kept, *[f.name for f in _TREES]])

    return vectors.select(vector, *kept).mapInArrow(run, schema)


def _forests(batch: pa.RecordBatch, parts: int) -> Iterator[CoverForest]:
    for points, places, nodes in zip(*[batch.column(f.name) for f in _TREES], strict=True):
        at = np.frombuffer(places.as_buffer(), "<i4")
        yield CoverForest(np.frombuffer(points.as_buffer(), "<i4").astype(np.int64).reshape(len(at), -1), at,
                          np.frombuffer(nodes.as_buffer(), NODE), parts)


def _refine(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every used entry moves to the mean of its parts."""
    parts, entries, width = codebooks.shape
    sums = [f"s{k}" for k in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            for forest in _forests(batch, parts):
                first, last, entry = forest.nearest_runs(codebooks)
                running = np.concatenate([np.zeros((1, width), np.int64), np.cumsum(forest.points, axis=0)])
                key = forest.group_of(first) * entries + entry
                np.add.at(totals, key, np.column_stack([last - first, running[last] - running[first]]))
        used = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *[pa.array(c) for c in totals[used].T]],
                                         names=["entry", "n", *sums])

    schema = "entry int, n long, " + ", ".join(f"{s} long" for s in sums)
    found = blocks.select(*[f.name for f in _TREES]).mapInArrow(run, schema).groupBy("entry").agg(
        *[F.sum(c).alias(c) for c in ("n", *sums)]).collect()  # one row an entry
    moved = codebooks.reshape(-1, width).copy()
    for row in found:
        moved[row["entry"]] = [row[s] // row["n"] for s in sums]
    return moved.reshape(codebooks.shape)


def _encode(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    parts = len(codebooks)
    kept = [f for f in blocks.schema.fields if f not in _TREES]
    schema = T.StructType([T.StructField(f.name, f.dataType.elementType) for f in kept] + FIELDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, forest in enumerate(_forests(batch, parts)):
                first, last, entry = forest.nearest_runs(codebooks)
                order = np.argsort(first)
                nearest = np.repeat(entry[order], (last - first)[order])
                group = forest.group_of(np.arange(len(nearest)))
                n = len(nearest) // parts
                codes, error = np.zeros((n, parts), np.uint8), np.zeros(n, np.int64)
                codes[forest.places, group] = nearest
                np.add.at(error, forest.places, ((forest.points - codebooks[group, nearest]) ** 2).sum(axis=1))
                digits = codes.tobytes().hex()
                text = [digits[at:at + 2 * parts] for at in range(0, len(digits), 2 * parts)]
                others = [batch.column(f.name).slice(i, 1).flatten() for f in kept]
                yield pa.RecordBatch.from_arrays([*others, pa.array(text, pa.string()), pa.array(error)], names=schema.names)

    return blocks.mapInArrow(run, schema)


def compress(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS) -> CodedVectors:
    """Code every vector; the codebooks start from the ``entries`` (256 at most) vectors of the smallest ids."""
    vectors = vectors.select(*[c for c in vectors.columns if c not in [f.name for f in FIELDS]])
    sound = vectors.where(F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    start = sound.orderBy(F.asc_nulls_last(id_column), vector).select(vector).limit(entries).toArrow()[vector].combine_chunks()
    if not len(start):
        schema = T.StructType([vectors.schema[c] for c in vectors.columns if c != vector] + FIELDS)
        return CodedVectors(vectors.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64))
    codebooks = whole_numbers(start, parts).transpose(1, 0, 2)
    blocks = materialise(_grow_trees(sound, vector, parts))
    for _ in range(rounds):
        codebooks = _refine(blocks, codebooks)
    return CodedVectors(_encode(blocks, codebooks), codebooks)


def embedding_codes(spark, folder: str) -> DataFrame:
    """Every embedding's code and error, with the total error of its label and a digest of the codebooks."""
    coded = compress(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "label", "embedding"))
    rows = materialise(coded.rows)
    per_label = rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(per_label, rows["label"].eqNullSafe(per_label["_label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(coded.digest()).alias("codebooks_sha256"))
