"""Adding computed columns to a table of texts, and bounded samples of labelled texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.llm.text_arrays import text_blocks


def add_columns(docs: DataFrame, fields: list[T.StructField], compute: Callable[[pa.Array], list[pa.Array]],
                text: str = "text") -> DataFrame:
    """``docs`` with the columns that ``compute`` returns for runs of whole texts, a few megabytes at a time.

    The other columns pass through untouched; one that has the name of a result is replaced.
    """
    names = [f.name for f in fields]
    kept = [c for c in docs.columns if c not in names]
    schema = T.StructType([docs.schema[c] for c in kept] + fields)
    at = kept.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(at)):
                part = batch.slice(block.first, block.size)
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(part.column(at))], names=kept + names)

    return docs.select(*kept).mapInArrow(run, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, rows_per_class: int,
                    max_chars: int) -> tuple[list[str], list[int]]:
    """At most ``rows_per_class`` texts of each class, picked by a hash of their id among the rows that ``learn`` allows.

    Texts longer than ``max_chars`` are left out, so the sample has a proven size.
    """
    known = labels.where(learn & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select("doc_id", label).distinct()
    order = F.xxhash64("doc_id")
    picked = [known.where(F.col(label) == c).orderBy(order, "doc_id").limit(rows_per_class) for c in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))  # at most twice rows_per_class ids
    rows = (docs.select("doc_id", "text").where(F.col("text").isNotNull() & (F.length("text") <= max_chars))
            .join(chosen, "doc_id").select("doc_id", "text", label).toArrow().sort_by([("doc_id", "ascending")]))
    return rows["text"].to_pylist(), rows[label].to_pylist()


def text_sample(docs: DataFrame, rows: int, max_chars: int) -> list[str]:
    """At most ``rows`` texts of up to ``max_chars`` characters, picked by a hash of their id."""
    short = docs.where(F.length("text") <= max_chars)
    ids = short.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = short.select("doc_id", "text").join(F.broadcast(ids), "doc_id").limit(2 * rows).toArrow()
    return found.sort_by([("doc_id", "ascending"), ("text", "ascending")])["text"].to_pylist()
