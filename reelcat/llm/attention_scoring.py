"""Language-model scores of whole texts.

A word's probability is the mean of two.  One is its share of the words of all training
texts; a word never seen has the weight of one sighting.  The other comes from a causal
self-attention model, written in NumPy, over the subwords of the text: the product of the
probabilities of the word's subwords, each given the subwords before it.

Texts are cut into windows that overlap by half: the first half is context, and each subword
is scored once, in the second half.

The model learns from every training text.  Its weights start from a short fit to a sample.
Then all stretches of words of every text are dealt to many training parts; each part improves a
copy of the model, and the copies are averaged by the number of subwords they have seen.  The parts
depend on the texts alone, not on how tasks are dealt.

Words are told apart by a hash of their own letters.  Counts of words that make up at least one
in ``FREQUENT`` tokens, of which there can't be more than ``FREQUENT``, are sent to all tasks; the
rest are joined.

Results for unusual rows: a missing or empty text is its end token alone; repeated rows are
scored alike; without training texts every token is unknown and the model is uniform.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.llm.arrow_columns import text_sample
from reelcat.llm.text_arrays import TextBlock, Words, gather_runs, hash_words, join_texts, split_words, text_blocks
from reelcat.operators.keys import materialise

SAMPLE_ROWS = 2_000
SAMPLE_CHARS = 20_000
FREQUENT = 1_000_000
STRETCH = 64  # words that are dealt to a training part together
PART_SUBWORDS = 2_000_000  # subwords that one copy of the model learns from
HEAD = 32  # most common subwords, which the output layer tells apart in one step
CHUNK = 128  # windows scored at a time
HALF = 32  # subwords scored in a window, and subwords of context before them
WIDTH = 16
MERGED = 32  # copies of the model that are added up in one task
PIECE = 1 << 16  # weights sent as one value
END_HASH = np.uint64(0)  # stands for the end of a text among word hashes

# How a text is split before its pieces are merged; it belongs to the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in any order, and the place of each value among them; found without sorting."""
    encoded = pa.array(hashes).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


class SubwordSplitter:
    """Cuts words into the subwords of a byte-level vocabulary, given as the content of its rank file."""

    def __init__(self, content: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        self.encoding = tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.end = max(ranks.values()) + 1  # stands behind each text
        self.blank = self.end + 1  # a word whose first byte went into the word before
        self.size = self.end + 2
        self.bytes_of = np.zeros(self.size, np.int64)
        for token, rank in ranks.items():
            self.bytes_of[rank] = len(token)

    def split(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The subword ids of all words and of an end behind each text; where each of these begins; each text's range of ids."""
        found, which = distinct(hashes)
        order = np.argsort(found)
        rank, first = np.empty_like(order), np.empty_like(order)
        rank[order] = np.arange(len(order))
        which = rank[which]
        first[which] = np.arange(len(which))  # any place of the word will do
        lengths = words.ends[first] - words.starts[first] + 1
        spaced = gather_runs(words.data, words.starts[first] - 1, lengths)  # the byte before a word, made a space below
        opens = np.cumsum(lengths) - lengths
        spaced[opens] = ord(" ")
        ids = np.array(self.encoding.encode_ordinary(spaced.tobytes().decode()), np.int64)
        begins = np.cumsum(self.bytes_of[ids]) - self.bytes_of[ids]
        starts = np.searchsorted(begins, np.append(opens, len(spaced)))
        sizes = np.diff(starts)
        starts = np.append(np.where(sizes > 0, starts[:-1], len(ids) + 1), len(ids))
        sizes = np.append(np.maximum(sizes, 1), 1)
        which = np.insert(which, words.bounds[1:], len(first))
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        found = gather_runs(np.append(ids, [self.end, self.blank]), starts[which], sizes[which])
        return found, ends[:-1], ends[words.bounds + np.arange(len(words.bounds))]


_splitters: dict[int, SubwordSplitter] = {}


def _splitter(content: bytes) -> SubwordSplitter:
    """One splitter per worker process and vocabulary."""
    key = hash(content)
    if key not in _splitters:
        _splitters[key] = SubwordSplitter(content)
    return _splitters[key]


def words_of(block: TextBlock) -> tuple[Words, np.ndarray]:
    """The words of a block and their hashes; the block's first byte is never part of a word."""
    padded = TextBlock(block.first, np.concatenate([[np.uint8(ord(" "))], block.data]), np.append(0, block.offsets[1:] + 1))
    words = split_words(padded)
    return words, hash_words(words)


class Units:
    """Numbers of the subwords in a sample, most common first; all others share the last number."""

    def __init__(self, ids: np.ndarray, vocabulary: int):
        seen, counts = np.unique(ids, return_counts=True)
        order = np.lexsort((seen, -counts))
        self.counts = np.append(counts[order], 1)
        self.size = len(seen) + 1
        self.unseen = max(vocabulary - len(seen), 1)  # they are equally likely
        self.table = np.full(vocabulary, len(seen), np.int64)
        self.table[seen[order]] = np.arange(len(seen))

    def windows(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return windows(self.table[ids], bounds, self.size)


def windows(ids: np.ndarray, bounds: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(inputs, targets, positions): each row scores ``HALF`` tokens from those before them.

    The input at a place is the token before the target there; ``start`` stands before a text,
    and -1 fills places outside it.
    """
    sizes = np.diff(bounds)
    n = -(-sizes // HALF)
    text = np.repeat(np.arange(len(sizes)), n)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * HALF
    place = first[:, None] + np.arange(-HALF, HALF)[None]
    at = bounds[text][:, None] + place
    inputs = np.where(place > 0, ids[np.clip(at - 1, 0, len(ids) - 1)], np.where(place == 0, start, -1))
    inputs = np.where(place < sizes[text][:, None], inputs, -1)
    targets = np.where(place[:, HALF:] < sizes[text][:, None], ids[np.minimum(at[:, HALF:], len(ids) - 1)], -1)
    return inputs, targets, at[:, HALF:]


class AttentionModel:
    """One causal attention layer: embeddings, query, key and value maps, distance bias and output layer.

    The output layer first picks one of the ``HEAD`` lowest numbers or a group of higher ones, and
    then a number in that group.  A group is half as large as all before it, so rare subwords,
    which are many, add few groups, and common ones share small groups.  The last row of ``first``
    and ``second``, the maps of the two choices, is added to the logits.
    """

    def __init__(self, size: int, seed: int = 0):
        r = np.random.default_rng(seed)
        edges = [min(size, HEAD)]
        while edges[-1] < size:
            edges.append(min(edges[-1] + max(edges[-1] // 2, HEAD), size))
        self.head, self.groups = edges[0], [(a - edges[0], b - edges[0]) for a, b in pairwise(edges)]
        top = self.head + len(self.groups)
        self.p = {"embed": r.normal(0, 0.5, (size + 2, WIDTH)), "query": r.normal(0, 0.2, (WIDTH, WIDTH)),
                  "key": r.normal(0, 0.2, (WIDTH, WIDTH)), "value": r.normal(0, 0.3, (WIDTH, WIDTH)),
                  "far": np.zeros(2 * HALF), "first": np.vstack([r.normal(0, 0.05, (WIDTH, top)), np.zeros(top)])}
        if self.groups:
            maps = [r.normal(0, 0.05, (WIDTH, b - a)) for a, b in self.groups]
            self.p["second"] = np.vstack([np.hstack(maps), np.zeros(size - self.head)])
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}
        i, j = np.arange(HALF)[:, None] + HALF, np.arange(2 * HALF)[None]
        self.distance, self.earlier = np.clip(i - j, 0, 2 * HALF - 1), j <= i
        group = np.searchsorted(edges, np.arange(size), side="right")
        self.group = np.append(group, 0).astype(np.uint8)  # 0: no second choice; the last place is for missing targets
        self.choice = np.append(np.where(group, self.head + group - 1, np.arange(size)), 0)
        self.cells = np.arange((size + 2) * WIDTH).reshape(-1, WIDTH)

    def expect(self, counts: np.ndarray) -> None:
        """Start from the shares that the numbers have without any context."""
        rest = counts[self.head:]
        parts = [rest[a:b].sum() for a, b in self.groups]
        self.p["first"][-1] = np.log(np.append(counts[:self.head], parts) / counts.sum())
        for (a, b), part in zip(self.groups, parts, strict=True):
            self.p["second"][-1, a:b] = np.log(rest[a:b] / part)

    def tables(self) -> tuple[np.ndarray, ...]:
        """Query, key and value of each subword, the same wherever it stands; weights of distances; maps of both choices.

        An extra column carries the sums that weights are divided by; it is 0 for places outside a
        text, which thus take no part.  Another, and the last rows of the maps, keep powers from
        overflowing.
        """
        p, one = self.p, np.ones((WIDTH, 1), self.p["embed"].dtype)
        q, k, v = (np.ones((len(p["embed"]), WIDTH + 1), one.dtype) for _ in range(3))
        q[:, :-1] = p["embed"] @ (p["query"] * np.float32(WIDTH ** -0.5))
        k[:, :-1] = p["embed"] @ p["key"]
        v[:, :-1] = p["embed"] @ p["value"]
        q[:, -1:] = -np.sqrt((q[:, :-1] ** 2 @ one) * (k[:, :-1] ** 2 @ one).max())
        v[-1] = 0
        maps = [p["first"].copy(), p["second"].copy() if self.groups else None]
        for each, starts in zip(maps, ([0], [a for a, _ in self.groups]), strict=True):
            if starts:
                most = np.maximum.reduceat(np.abs(each[:-1]).sum(axis=0) + each[-1], starts)
                each[-1] -= np.repeat(most, np.diff([*starts, each.shape[1]]))
        return q, k, v, np.exp(p["far"] - p["far"].max())[self.distance] * self.earlier, *maps

    def attend(self, inputs: np.ndarray, tables: tuple[np.ndarray, ...]):
        """Queries, keys, values, weights, weighted values, their divisors, and a row of hidden values with a 1 behind them."""
        q, k, v = (t.take(at, axis=0, mode="wrap") for t, at in zip(tables, (inputs[:, HALF:], inputs, inputs), strict=False))
        weights = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
        np.exp(weights, out=weights)
        weights *= tables[3]
        mixed = weights @ v
        sums = np.maximum(mixed[..., -1:], 1e-30)
        hidden = mixed / sums
        np.tanh(hidden, out=hidden)
        hidden[..., -1] = 1
        return q, k, v, weights, mixed, sums, hidden.reshape(-1, WIDTH + 1)

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values and logits of the first choice."""
        tables = self.tables()
        hidden = self.attend(inputs, tables)[-1]
        return hidden, (hidden @ tables[4]).reshape(len(inputs), HALF, -1)

    def _by_group(self, targets: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int, int]]]:
        """The places of targets that have a second choice, group by group; each group's range of places and of numbers."""
        group = self.group.take(targets, mode="wrap")
        cuts = np.cumsum(np.bincount(group, minlength=len(self.groups) + 1))
        order = np.argsort(group, kind="stable")[cuts[0]:]
        return order, [(i, j, a, b) for (i, j), (a, b) in zip(pairwise((cuts - cuts[0]).tolist()), self.groups, strict=True) if i < j]

    def log_probability(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log probability of each target; 0 where there is none."""
        tables, out = self.tables(), np.zeros(targets.shape)

        def chosen(logits: np.ndarray, choice: np.ndarray) -> np.ndarray:
            found = logits[np.arange(len(choice)), choice]
            return found - np.log(np.exp(logits, out=logits) @ np.ones(logits.shape[1], logits.dtype))

        for at in range(0, len(inputs), CHUNK):
            wanted = targets[at:at + CHUNK].ravel()
            hidden = self.attend(inputs[at:at + CHUNK], tables)[-1]
            found = chosen(hidden @ tables[4], self.choice.take(wanted, mode="wrap"))
            order, groups = self._by_group(wanted)
            hidden, numbers = hidden.take(order, axis=0), wanted[order] - self.head
            for i, j, a, b in groups:
                found[order[i:j]] += chosen(hidden[i:j] @ tables[5][:, a:b], numbers[i:j] - a)
            out[at:at + CHUNK] = found.reshape(-1, HALF)
        out[targets < 0] = 0
        return out

    def gradients(self, inputs: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        """The slope of the targets' mean negative log probability for each weight."""
        p, tables = self.p, self.tables()
        q, k, v, weights, mixed, sums, hidden = self.attend(inputs, tables)
        targets = targets.ravel()
        shares = np.where(targets >= 0, 1 / max(1, np.count_nonzero(targets >= 0)), 0).astype(hidden.dtype)

        def slopes(hidden: np.ndarray, to_logits: np.ndarray, choice: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The slopes of a map to logits and of the hidden values."""
            d = hidden @ to_logits
            np.exp(d, out=d)
            total = d @ np.ones(d.shape[1], d.dtype)
            d[np.arange(len(d)), choice] -= total
            shares = (shares / total)[:, None]
            back = d @ to_logits.T
            back *= shares
            return (hidden * shares).T @ d, back

        g = {}
        g["first"], back = slopes(hidden, tables[4], self.choice.take(targets, mode="wrap"), shares)
        if self.groups:
            order, groups = self._by_group(targets)
            own, numbers, shares, more = hidden.take(order, axis=0), targets[order] - self.head, shares[order], []
            g["second"] = np.zeros_like(p["second"])
            for i, j, a, b in groups:
                g["second"][:, a:b], found = slopes(own[i:j], tables[5][:, a:b], numbers[i:j] - a, shares[i:j])
                more.append(found)
            if more:
                back[order] += np.concatenate(more)
        back *= 1 - hidden * hidden  # 0 in the last column
        d = back.reshape(mixed.shape) / sums
        d[..., -1] = -np.einsum("bij,bij->bi", d, mixed) / sums[..., 0]
        dv = weights.transpose(0, 2, 1) @ d
        dv[inputs < 0] = 0
        ds = d @ np.ascontiguousarray(v.transpose(0, 2, 1))
        ds *= weights
        g["far"] = np.bincount(self.distance.ravel(), ds.sum(0).ravel(), 2 * HALF)
        dq, dk = ds @ k, ds.transpose(0, 2, 1) @ q
        x = p["embed"].take(inputs, axis=0, mode="wrap")
        dx = np.zeros_like(x)
        for name, seen, each in (("key", x, dk), ("value", x, dv), ("query", x[:, HALF:], dq * np.float32(WIDTH ** -0.5))):
            g[name] = (seen.transpose(0, 2, 1) @ each).sum(axis=0)[:, :-1]
            dx[:, -seen.shape[1]:] += (each.reshape(-1, WIDTH + 1)[:, :-1] @ p[name].T).reshape(seen.shape)
        cells = self.cells.take(inputs, axis=0, mode="wrap")
        g["embed"] = np.bincount(cells.ravel(), dx.ravel(), p["embed"].size).reshape(p["embed"].shape)
        return g


class Adam:
    """Changes a model's weights step by step; they are kept in one array."""

    def __init__(self, model: AttentionModel):
        self.model, self.steps = model, 0
        self.weights = np.concatenate([p.ravel() for p in model.p.values()])
        at = 0
        for name, p in model.p.items():
            model.p[name] = self.weights[at:at + p.size].reshape(p.shape)
            at += p.size
        self.m, self.v = np.zeros_like(self.weights), np.zeros_like(self.weights)

    def step(self, inputs: np.ndarray, targets: np.ndarray, rate: float) -> None:
        self.steps += 1
        found = self.model.gradients(inputs, targets)
        g = np.concatenate([found[name].ravel() for name in self.model.p], dtype=self.m.dtype, casting="same_kind")
        self.m *= np.float32(0.9)
        self.m += np.float32(0.1) * g
        g *= g
        g *= np.float32(0.01)
        self.v *= np.float32(0.99)
        self.v += g
        spread = (1 - 0.99 ** self.steps) ** 0.5
        np.sqrt(self.v, out=g)
        g += np.float32(1e-8 * spread)
        np.divide(self.m, g, out=g)
        g *= np.float32(rate * spread / (1 - 0.9 ** self.steps))
        self.weights -= g


def first_weights(ids: np.ndarray, bounds: np.ndarray, units: Units, steps: int = 400, batch: int = 96, rate: float = 0.02,
                  seed: int = 0) -> AttentionModel:
    """A model fitted to batches of windows drawn from the texts given."""
    model = AttentionModel(units.size, seed)
    model.expect(units.counts)
    if not len(ids):
        return model
    inputs, targets, _ = units.windows(ids, bounds)
    r, adam = np.random.default_rng(seed), Adam(model)
    for step in range(1, steps + 1):
        rows = r.integers(0, len(inputs), batch)
        adam.step(inputs[rows], targets[rows], rate * (1 - step / (steps + 1)))
    return model


def _stretches(docs: DataFrame, vocabulary) -> DataFrame:
    """(place, ids): every stretch of words in ``docs``, as packed subwords; ``place`` sorts them at random."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = _splitter(vocabulary.value)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words, hashes = words_of(block)
                keys = batch.column(0).slice(block.first, block.size).to_numpy().view(np.uint64)
                n = np.maximum(-(-np.diff(words.bounds) // STRETCH), 1)
                text = np.repeat(np.arange(block.size), n)
                number = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
                first = words.bounds[text] + number * STRETCH
                sizes = np.minimum(first + STRETCH, words.bounds[text + 1]) - first
                at = gather_runs(np.arange(len(hashes)), first, sizes)
                part = Words(words.data, words.starts[at], words.ends[at], np.concatenate([[0], np.cumsum(sizes)]))
                ids, _, bounds = splitter.split(part, hashes[at])
                packed = pa.Array.from_buffers(pa.binary(), len(text), [
                    None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                place = (keys[text] + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(place), packed], names=["place", "ids"])

    return docs.select(F.xxhash64("doc_id", "text"), "text").mapInArrow(run, "place long, ids binary")


def _add_up(copies: DataFrame, parts: int) -> DataFrame:
    """The sum of all copies' weights, piece by piece: each task adds up ``MERGED`` values, and so on until one is left."""

    def add(values: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(v.as_buffer(), np.float64) for v in values["weights"]], axis=0)
        return pa.table({"part": values["part"][:1], "piece": values["piece"][:1], "weights": pa.array([total.tobytes()], pa.binary())})

    while parts > 1:
        copies = copies.withColumn("part", F.floor(F.col("part") / MERGED).cast("int")).groupBy("part", "piece").applyInArrow(
            add, copies.schema)
        parts = -(-parts // MERGED)
    return copies


def train_attention(docs: DataFrame, vocabulary, model: AttentionModel, units: Units, batch: int = 192, rate: float = 0.002) -> int:
    """Improve ``model`` by stretches of all texts in ``docs``; returns the number of subwords learned from."""
    session = docs.sparkSession
    stretches = materialise(_stretches(docs, vocabulary))
    parts = (stretches.agg(F.sum(F.octet_length("ids"))).first()[0] or 0) // (4 * PART_SUBWORDS) + 1
    sent = session.sparkContext.broadcast((model, units))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, units = sent.value
        model = AttentionModel(units.size)
        model.p = {k: p.copy() for k, p in start.p.items()}
        r, adam, seen = np.random.default_rng(0), Adam(model), 0
        for rows in batches:
            packed = rows.column(0).to_pylist()
            ids, bounds = np.frombuffer(b"".join(packed), "<u4"), np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])])
            inputs, targets, _ = units.windows(ids, bounds)
            order = r.permutation(len(inputs))
            for a in range(0, len(order), batch):
                adam.step(inputs[order[a:a + batch]], targets[order[a:a + batch]], rate)
            seen += len(ids)
        if seen:
            change = np.concatenate([[1.0], *[(model.p[k] - start.p[k]).ravel() for k in start.p]]).astype(np.float64) * seen
            pieces = [change[a:a + PIECE].tobytes() for a in range(0, len(change), PIECE)]
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays([pa.array([part] * len(pieces), pa.int32()), pa.array(range(len(pieces)), pa.int32()),
                                              pa.array(pieces, pa.binary())], names=["part", "piece", "weights"])

    dealt = stretches.repartition(parts, "place").sortWithinPartitions("place").select("ids")
    copies = dealt.mapInArrow(run, "part int, piece int, weights binary")
    most = max(parts, int(session.conf.get("spark.sql.shuffle.partitions")))
    found = sorted(_add_up(copies, most).select("piece", "weights").collect())  # the size of one model
    if not found:
        return 0
    changes, at = np.frombuffer(b"".join(bytes(w) for _, w in found)), 1
    for p in model.p.values():
        p += (changes[at:at + p.size] / changes[0]).reshape(p.shape).astype(np.float32)
        at += p.size
    return int(changes[0])


def count_words(docs: DataFrame) -> DataFrame:
    """(id, n): how often each word, by its hash, and the end of a text occur in ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                words, hashes = words_of(block)
                ids = np.concatenate([ids, hashes, [END_HASH]])
                counts = np.concatenate([counts, np.ones(len(hashes), np.int64), [block.size]])
                ids, place = distinct(ids)
                counts = np.bincount(place, counts, len(ids)).astype(np.int64)
                if len(ids) > FREQUENT:
                    yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), pa.array(counts)], names=["id", "n"])
                    ids, counts = ids[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), pa.array(counts)], names=["id", "n"])

    return docs.select("text").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


RARE = T.StructType([T.StructField("id", T.LongType()), T.StructField("chance", T.DoubleType())])
SCORES = [T.StructField("row", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("known", T.LongType()),
          T.StructField("seen", T.DoubleType()), T.StructField("whole", T.DoubleType()), T.StructField("rare", T.ArrayType(RARE))]


def score_texts(docs: DataFrame, learn: Column, vocabulary: str) -> DataFrame:
    """``docs`` without ``text``, with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``learn`` picks the training rows, and ``vocabulary`` is the rank file of a byte-level vocabulary.
    ``base_score`` is the log10 probability under word counts alone, ``score`` that under the whole model.
    """
    session = docs.sparkSession
    kept = [c for c in docs.columns if c != "text" and c not in [f.name for f in SCORES]]
    training = docs.where(F.coalesce(learn, F.lit(False)))
    with open(vocabulary, "rb") as f:
        content = f.read()
    ranks, splitter = session.sparkContext.broadcast(content), SubwordSplitter(content)
    words, hashes = words_of(join_texts([t.encode() for t in text_sample(training, SAMPLE_ROWS, SAMPLE_CHARS)]))
    ids, _, bounds = splitter.split(words, hashes)
    units = Units(ids, splitter.size)
    model = first_weights(ids, bounds, units)
    train_attention(training, ranks, model, units)

    counts = materialise(count_words(training).where("n > 0"))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    every = float(total + distinct + 1)
    often = counts.where(F.col("n") * FREQUENT >= max(total, 1)).toArrow()
    keys = np.array(often["id"], np.int64).view(np.uint64)
    order = np.argsort(keys)
    sent = session.sparkContext.broadcast((units, model, keys[order], np.array(often["n"], np.int64)[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, model, often, n_often = sent.value
        splitter, rows = _splitter(ranks.value), TaskContext.get().partitionId() << 40
        for batch in batches:
            for block in text_blocks(batch.column(len(kept))):
                words, hashes = words_of(block)
                ids, starts, bounds = splitter.split(words, hashes)
                inputs, targets, places = units.windows(ids, bounds)
                chance, real = np.zeros(len(ids)), targets >= 0
                chance[places[real]] = model.log_probability(inputs, targets)[real]
                chance[units.table[ids] == units.size - 1] -= np.log(units.unseen)
                chance = np.exp(np.add.reduceat(chance, starts))
                hashes = np.insert(hashes, words.bounds[1:], END_HASH)
                texts = words.bounds + np.arange(block.size + 1)
                n = np.zeros(len(hashes))
                if len(often):
                    at = np.minimum(np.searchsorted(often, hashes), len(often) - 1)
                    n = np.where(often[at] == hashes, n_often[at], 0)
                rare = n == 0
                part = batch.slice(block.first, block.size)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(rows + np.arange(block.size)), pa.array(np.diff(texts)),
                     pa.array(np.add.reduceat(~rare, texts[:-1], dtype=np.int64)),
                     pa.array(np.add.reduceat(np.log10(n + 1), texts[:-1])),
                     pa.array(np.add.reduceat(np.log10((n + 1) / every / 2 + chance / 2), texts[:-1])),
                     pa.ListArray.from_arrays(
                         pa.array(np.concatenate([[0], np.cumsum(rare)])[texts], pa.int32()),
                         pa.StructArray.from_arrays([pa.array(hashes[rare].view(np.int64)), pa.array(chance[rare])], ["id", "chance"]))],
                    names=[*kept, *[f.name for f in SCORES]])
                rows += block.size

    fields = T.StructType([docs.schema[c] for c in kept] + SCORES)
    scored = materialise(docs.select(*kept, "text").mapInArrow(run, fields))
    share = (F.col("n") + 1) / every / 2 + F.col("chance") / 2
    joined = scored.select("row", F.inline("rare")).join(counts, "id").groupBy("row").agg(
        F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_seen"),
        F.sum(F.log10(share) - F.log10(F.lit(1 / every / 2) + F.col("chance") / 2)).alias("more"))
    return scored.join(joined, "row", "left").select(
        *kept, "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("seen") + F.coalesce("more_seen", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(every))).alias("base_score"),
        (F.col("whole") + F.coalesce("more", F.lit(0.0))).alias("score"))


def held_out() -> Column:
    """Rows kept for measuring; nothing is learned from them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(True))


def document_scores(spark, folder: str) -> DataFrame:
    """The log10 probability of every document under word counts and under the whole model."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_texts(docs, ~held_out(), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
