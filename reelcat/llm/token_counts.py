"""Token counts of a text's sections, from one encoding of the whole text.

A text is encoded once, as a model would see it.  The byte span of every token is then
matched with the spans of the sections, here the lines.  A token belongs to the section
that holds its first byte, also where it runs over a boundary, so the counts of all
sections add up to the tokens of the text.

Results for unusual rows: a missing or empty text is one empty section without tokens; an
empty line owns only its line break, which may belong to a token that began before it;
repeated rows are counted alike; an empty table gives an empty table.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.llm.arrow_columns import add_columns

# How the vocabulary parts a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FIELDS = [T.StructField("section_tokens", T.ArrayType(T.LongType()))]

_encodings: dict[int, tuple[tiktoken.Encoding, np.ndarray]] = {}


def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding and the length in bytes of each token, once per worker process."""
    key = hash(ranks)
    if key not in _encodings:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        sizes = np.zeros(max(table.values()) + 1, np.int64)
        for token, rank in table.items():
            sizes[rank] = len(token)
        _encodings[key] = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=table, special_tokens={}), sizes
    return _encodings[key]


def count_by_line(text: str, encoding: tiktoken.Encoding, sizes: np.ndarray) -> np.ndarray:
    """Tokens of each line of ``text``."""
    lengths = sizes[np.array(encoding.encode_ordinary(text), np.int64)]
    data = np.frombuffer(text.encode(), np.uint8)
    line_starts = np.concatenate([[0], np.flatnonzero(data == 0x0A) + 1])
    owner = np.searchsorted(line_starts, np.cumsum(lengths) - lengths, side="right") - 1
    return np.bincount(owner, minlength=len(line_starts))


def count_section_tokens(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``section_tokens``, the number of tokens of each line."""
    with open(ranks_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(texts: pa.Array) -> list[pa.Array]:
        encoding, sizes = _encoding(ranks.value)
        return [pa.array([count_by_line(t or "", encoding, sizes) for t in texts.to_pylist()], pa.list_(pa.int64()))]

    return add_columns(docs, FIELDS, run, text)


def document_section_tokens(spark, folder: str) -> DataFrame:
    """Every line of every document with its number of tokens and their share of the document's."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted = count_section_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    total = F.aggregate("section_tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    return counted.select("doc_id", total.alias("document_tokens"), F.posexplode("section_tokens").alias("section", "n_tokens"))
