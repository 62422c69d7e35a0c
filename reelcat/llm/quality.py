"""Text quality from a convolutional network over bytes, written in NumPy.

Learned filters slide over the UTF-8 bytes of the whole text.  The text is cut into
overlapping chunks; the strongest response of every filter in each chunk is kept, and the
mean and the maximum of these over all chunks are combined into one probability.  Each text
is scored from its first byte to its last, whatever its length.

The filters are learned by gradient descent from a bounded sample of labelled texts
(``SAMPLE_ROWS`` of each class at most).

Results for unusual rows: a missing or empty text has the score of a text in which no
filter responds; with labels of only one class every text gets that class; repeated rows
are scored alike.  Other columns are kept and may have any name except those of the results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.llm.arrow_columns import add_columns, labelled_sample
from reelcat.llm.text_arrays import TextBlock, join_texts, text_blocks

SAMPLE_ROWS = 1_200
SAMPLE_CHARS = 20_000
FIELDS = [T.StructField("quality", T.DoubleType())]

PAIRS = 3  # a filter spans this many pairs of bytes
FILTERS = 16
EMBEDDING = 6
HALF_CHUNK = 128  # bytes; chunks are twice as long and overlap by half


@dataclass
class ByteNetwork:
    """Byte embedding, filters over the embedded bytes, and the output layer."""

    embedding: np.ndarray  # 256 x EMBEDDING
    filters: np.ndarray  # 2 * PAIRS x EMBEDDING x FILTERS
    bias: np.ndarray  # FILTERS
    output: np.ndarray  # 2 * FILTERS
    offset: np.ndarray  # 1

    @classmethod
    def fresh(cls, seed: int = 0) -> ByteNetwork:
        r = np.random.default_rng(seed)
        return cls(r.normal(0, 0.5, (256, EMBEDDING)), r.normal(0, 0.3, (2 * PAIRS, EMBEDDING, FILTERS)),
                   np.zeros(FILTERS), np.zeros(2 * FILTERS), np.zeros(1))

    def responses(self) -> np.ndarray:
        """Every filter's response to each pair of bytes at each place: PAIRS x 65536 x FILTERS."""
        single = np.einsum("be,kef->kbf", self.embedding, self.filters).astype(np.float32)
        return (single[0::2, :, None, :] + single[1::2, None, :, :]).reshape(PAIRS, 65536, FILTERS)

    def pool(self, block: TextBlock, table: np.ndarray, places: bool = False):
        """Strongest response of each filter in each chunk, the chunks' bounds per text, and where it was."""
        sizes = np.diff(block.offsets)
        n_halves = np.maximum(2, -(-(sizes + 2 * PAIRS - 1) // HALF_CHUNK))  # the last byte has a whole filter behind it
        half_bounds = np.concatenate([[0], np.cumsum(n_halves)])
        n = int(half_bounds[-1]) * HALF_CHUNK
        padded = np.zeros(n + 2 * PAIRS, np.uint8)
        shift = half_bounds[:-1] * HALF_CHUNK - block.offsets[:-1]
        padded[np.repeat(shift, sizes) + np.arange(len(block.data))] = block.data
        pairs = padded[:-1].astype(np.uint16) << 8 | padded[1:]  # one starts at every byte
        out = table[0][pairs[:n]]
        for k in range(1, PAIRS):
            out += table[k][pairs[2 * k:n + 2 * k]]
        out[(half_bounds[1:, None] * HALF_CHUNK - np.arange(1, 2 * PAIRS)).ravel()] = -np.inf  # would read the next text
        halves = out.reshape(-1, HALF_CHUNK, FILTERS)
        best = halves.max(axis=1)
        first = np.delete(np.arange(len(best)), half_bounds[1:] - 1)
        chunks = np.maximum(best[first], best[first + 1])
        bounds = half_bounds - np.arange(len(half_bounds))
        if not places:
            return chunks, bounds
        at = halves.argmax(axis=1) + np.arange(len(best))[:, None] * HALF_CHUNK
        return chunks, bounds, np.where(best[first] >= best[first + 1], at[first], at[first + 1]), padded

    def combine(self, chunks: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's features and its probability."""
        active = np.maximum(chunks + self.bias, 0)
        mean = np.add.reduceat(active, bounds[:-1]) / np.diff(bounds)[:, None]
        features = np.concatenate([mean, np.maximum.reduceat(active, bounds[:-1])], axis=1)
        return features, 1 / (1 + np.exp(-np.clip(features @ self.output + self.offset, -30, 30)))

    def score(self, block: TextBlock, table: np.ndarray) -> np.ndarray:
        return self.combine(*self.pool(block, table))[1]

    def gradients(self, block: TextBlock, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss; only the pooled places pass them on."""
        chunks, bounds, places, data = self.pool(block, self.responses(), places=True)
        features, p = self.combine(chunks, bounds)
        slope = (p - labels) / len(labels)
        of_text = np.repeat(np.arange(len(labels)), np.diff(bounds))
        active = np.maximum(chunks + self.bias, 0)
        top = active >= features[of_text, FILTERS:]
        share = self.output[:FILTERS] / np.diff(bounds)[of_text][:, None] + self.output[FILTERS:] * top
        back = slope[of_text][:, None] * share * (active > 0)
        filters, embedding = np.zeros_like(self.filters), np.zeros_like(self.embedding)
        for k in range(2 * PAIRS):
            seen = data[places + k]
            by_byte = np.zeros((256, FILTERS))
            np.add.at(by_byte, (seen, np.arange(FILTERS)[None, :]), back)
            filters[k] = self.embedding.T @ by_byte
            embedding += by_byte @ self.filters[k].T
        return [embedding, filters, back.sum(0), features.T @ slope, slope.sum(keepdims=True)]


def train_network(texts: list[str], labels: list[int], good_rate: float = 0.5, steps: int = 500, batch: int = 64,
                  rate: float = 0.02, seed: int = 0) -> ByteNetwork:
    """Adam on batches of whole texts.

    The sample may hold the classes in other shares than the corpus; ``good_rate`` is the share
    of good texts there, and the output is shifted to it.
    """
    net = ByteNetwork.fresh(seed)
    y = np.array(labels, float)
    if len(y) == 0 or y.min() == y.max():
        net.offset[:] = 0.0 if len(y) == 0 else 4.0 * (2 * y[0] - 1)
        return net
    parameters = [net.embedding, net.filters, net.bias, net.output, net.offset]
    m, v = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    encoded, order = [t.encode() for t in texts], np.random.default_rng(seed)
    queue = np.empty(0, np.int64)
    for step in range(1, steps + 1):
        if len(queue) < batch:
            queue = np.concatenate([queue, order.permutation(len(y))])
        rows, queue = queue[:batch], queue[batch:]
        block = join_texts([encoded[i] for i in rows])
        pace = rate * (1 - step / (steps + 1))
        for p, g, m1, m2 in zip(parameters, net.gradients(block, y[rows]), m, v, strict=True):
            m1 += 0.1 * (g - m1)
            m2 += 0.01 * (g * g - m2)
            p -= pace * (m1 / (1 - 0.9 ** step)) / (np.sqrt(m2 / (1 - 0.99 ** step)) + 1e-8)
    net.offset += np.log(good_rate / (1 - good_rate)) - np.log(y.mean() / (1 - y.mean()))
    return net


def fit_network(docs: DataFrame, labels: DataFrame, learn: Column, sample_rows: int = SAMPLE_ROWS) -> ByteNetwork:
    """Learn from the labelled rows that ``learn`` (a condition on ``doc_id``) allows."""
    good, known = labels.where(learn).agg(F.count_if(F.col("quality") == 1), F.count("quality")).first()
    texts, classes = labelled_sample(docs, labels, "quality", learn, sample_rows, SAMPLE_CHARS)
    return train_network(texts, classes, (good + 1) / (known + 2))


def score_quality(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """``docs`` with ``quality``, the probability that a text is good."""
    sent = docs.sparkSession.sparkContext.broadcast((network, network.responses()))

    def run(texts: pa.Array) -> list[pa.Array]:
        net, table = sent.value
        return [pa.array(np.concatenate([net.score(b, table) for b in text_blocks(texts, 1 << 18)]), pa.float64())]

    return add_columns(docs, FIELDS, run, text)


def held_out() -> Column:
    """Rows kept for measuring accuracy; nothing is learned from them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True))


def quality_scores(spark, folder: str) -> DataFrame:
    """The quality of every document, and whether its label was kept for measuring."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    network = fit_network(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out())
    return score_quality(docs, network).select(
        "doc_id", held_out().alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).cast("int").alias("predicted"))
