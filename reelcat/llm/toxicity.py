"""Toxicity scores from a weighted lexicon.

Texts are folded first: letters of other scripts, digits and signs that stand in for Latin
letters become those letters, and invisible characters go.  An Aho-Corasick automaton then
finds all lexicon entries in one scan: whole words, and word beginnings for languages that
inflect.  Exception phrases, such as a harmless word that begins like an entry, take the
weight of the entries inside them back.  The sum is set against the length of the text and
turned into a probability.

The lexicon is learned from a bounded sample of labelled texts (``SAMPLE_ROWS`` of each
class at most); scoring covers every text in full.

Results for unusual rows: a missing or empty text has the score of a text without matches;
without toxic examples every text gets the same low score; repeated rows are scored alike.
Other columns are kept and may have any name except those of the results.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.llm.arrow_columns import add_columns, labelled_sample
from reelcat.llm.text_arrays import hash_windows, hash_words, sorted_sets, split_words, text_blocks

SAMPLE_ROWS = 4_000
SAMPLE_CHARS = 40_000
MIN_SURPRISE = 5.0
FIELDS = [T.StructField("toxicity", T.DoubleType())]

# Characters that are written in place of Latin letters.
LOOKALIKES = {
    "а": "a", "α": "a", "в": "b", "β": "b", "с": "c", "ϲ": "c", "ԁ": "d", "е": "e", "ε": "e", "һ": "h", "і": "i",
    "ι": "i", "ı": "i", "ј": "j", "к": "k", "κ": "k", "м": "m", "η": "n", "п": "n", "о": "o", "ο": "o", "р": "p",
    "ρ": "p", "ѕ": "s", "т": "t", "τ": "t", "υ": "u", "ѵ": "v", "ν": "v", "ԝ": "w", "х": "x", "χ": "x", "у": "y",
    "γ": "y",
}
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
INVISIBLE = "­​‌‍⁠﻿"


def _folding() -> dict[int, str | None]:
    table: dict[int, str | None] = {c: " " for c in range(128) if not chr(c).isalnum()}
    table |= {ord(k): v for k, v in (LOOKALIKES | SUBSTITUTES).items()}
    table |= {0xFF21 + i: chr(97 + i) for i in range(26)} | {0xFF41 + i: chr(97 + i) for i in range(26)}  # full-width
    return table | {ord(c): None for c in INVISIBLE}


FOLDING = _folding()


def fold(text: str) -> str:
    """The text in lower case with stand-ins replaced, words parted and enclosed by spaces.

    Signs that close a word are punctuation, not letters, so ``$`` and ``@`` only count inside.
    """
    text = text.lower()
    if "$" in text or "@" in text:
        text = re.sub(r"[$@]+(?!\w)", " ", text)
    return f" {text.translate(FOLDING)} "


@dataclass
class Lexicon:
    """Weights of entries, exception phrases, and the scale from match density to probability.

    Entries start with a space where a word must start, and end with one where it must end.
    """

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    slope: float = 1.0
    offset: float = -1.0
    _automaton: object = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def matches(self, folded: str) -> float:
        """The weights of all entries in a folded text, less those inside exception phrases."""
        if not self.weights:
            return 0.0
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for phrase in {*self.weights, *self.exceptions}:
                own = self.weights.get(phrase, 0.0)
                if phrase in self.exceptions:  # everything found inside the phrase, its own entry included
                    own -= sum(w * len(re.findall(f"(?={re.escape(e)})", phrase)) for e, w in self.weights.items())
                self._automaton.add_word(phrase, own)
            self._automaton.make_automaton()
        return max(0.0, sum([w for _, w in self._automaton.iter(folded)]))

    def density(self, text: str) -> float:
        """Weight found, set against length: a text ten times as long needs somewhat more of it."""
        folded = fold(text)
        return self.matches(folded) / (1.0 + math.log10(1.0 + len(folded) / 1000.0))

    def score(self, text: str) -> float:
        return 1.0 / (1.0 + math.exp(-max(-30.0, min(30.0, self.slope * self.density(text) + self.offset))))


def without_copies(texts: list[str], labels: list[int]) -> tuple[list[str], list[int]]:
    """Leave out texts that share one of their smallest passage hashes with an earlier one.

    The words of a text that was copied many times would otherwise look like lexicon entries.
    """
    seen: set[int] = set()
    kept = []
    for block in text_blocks(pa.array(texts, pa.string())):
        words = split_words(block)
        hashes, bounds = sorted_sets(*hash_windows(hash_words(words), words.bounds, 5))
        for i in range(block.size):
            own = set(hashes[bounds[i]:min(bounds[i] + 4, bounds[i + 1])].tolist())
            if own.isdisjoint(seen):
                kept.append(block.first + i)
            seen |= own
    return [texts[i] for i in kept], [labels[i] for i in kept]


def _beginnings(word: str) -> list[str]:
    """The entries that match a word: its beginnings of 4 to 8 letters and the whole word."""
    return [f" {word[:n]}" for n in range(4, min(len(word), 9))] + [f" {word} "]


def _common_beginnings(texts: list[str], least: float) -> dict[str, int]:
    """Number of texts for each entry found in at least ``least``; longer ones are only counted under common shorter ones."""
    common: dict[str, int] = {}
    for length in [*range(4, 9), None]:
        found: Counter[str] = Counter()
        for text in texts:
            words = set(text.split())
            if length:
                found.update({f" {w[:length]}" for w in words if len(w) > length and (length == 4 or f" {w[:length - 1]}" in common)})
            else:
                found.update(f" {w} " for w in words if len(w) <= 4 or f" {w[:min(len(w) - 1, 8)]}" in common)
        common |= {entry: n for entry, n in found.items() if n >= least}
    return common


def learn_lexicon(texts: list[str], toxic: list[int], exceptions: tuple[str, ...] = ()) -> Lexicon:
    """Choose entries that mark toxic texts far beyond chance, and fit the scale."""
    texts, toxic = without_copies(texts, toxic)
    n_toxic = sum(toxic)
    n_clean = len(toxic) - n_toxic
    rate = (n_toxic + 1) / (n_clean + n_toxic + 2)
    toxic_texts = [fold(t) for t, label in zip(texts, toxic, strict=True) if label]
    clean_words: Counter[str] = Counter()
    for text, label in zip(texts, toxic, strict=True):
        if not label:
            clean_words.update(set(fold(text).split()))
    in_toxic = _common_beginnings(toxic_texts, MIN_SURPRISE / math.log(1 / rate))
    in_clean: Counter[str] = Counter()
    for word, n in clean_words.items():
        for entry in _beginnings(word):
            if entry in in_toxic:
                in_clean[entry] += n
    # Surprise of seeing an entry only this often in clean texts; it must outweigh the number of entries there are.
    needed = math.log(1 + sum(len(set(t.split())) for t in toxic_texts)) + MIN_SURPRISE
    candidates = []
    for entry, a in in_toxic.items():
        b = in_clean[entry]
        share = a / (a + b)
        surprise = a * math.log(share / rate) + (b * math.log((1 - share) / (1 - rate)) if b else 0)
        if share > 0.9 and surprise > needed:
            candidates.append((-surprise, len(entry), entry))
    weights: dict[str, float] = {}
    for _, _, entry in sorted(candidates):
        if not any(entry.startswith(e) or e.startswith(entry.rstrip()) for e in weights):
            weights[entry] = math.log((in_toxic[entry] + 0.5) / (in_clean[entry] + 0.5) * (1 - rate) / rate)
    harmless = [f" {word} " for word, n in clean_words.items() if n >= 2 and any(f" {word} ".startswith(e) for e in weights)]
    harmless = [phrase for phrase in harmless if not any(phrase in text for text in toxic_texts)]
    lexicon = Lexicon(weights, frozenset(fold(e) for e in exceptions) | frozenset(harmless))
    x = np.array([lexicon.density(t) for t in texts])
    lexicon.slope, lexicon.offset = _fit_scale(x, np.array(toxic, float), rate)
    return lexicon


def _fit_scale(x: np.ndarray, y: np.ndarray, rate: float) -> tuple[float, float]:
    """Logistic regression on one feature by Newton steps, with a weak pull that keeps it finite."""
    slope, offset = 1.0, math.log(rate / (1 - rate))
    for _ in range(30 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        r, v = p - y, p * (1 - p) + 1e-9
        gradient = np.array([(r * x).sum() + 0.01 * slope, r.sum() + 0.01 * offset])
        curve = np.array([[(v * x * x).sum() + 0.01, (v * x).sum()], [(v * x).sum(), v.sum() + 0.01]])
        step = np.clip(np.linalg.solve(curve, gradient), -2, 2)
        slope, offset = max(0.0, slope - step[0]), offset - step[1]
    return float(slope), float(offset)


def fit_lexicon(docs: DataFrame, labels: DataFrame, learn: Column, sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """Learn from the labelled rows that ``learn`` (a condition on ``doc_id``) allows."""
    return learn_lexicon(*labelled_sample(docs, labels, "toxic", learn, sample_rows, SAMPLE_CHARS))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, the probability that a text is toxic."""
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([sent.value.score(t or "") for t in texts.to_pylist()], pa.float64())]

    return add_columns(docs, FIELDS, run, text)


def held_out() -> Column:
    """Rows kept for measuring accuracy; nothing is learned from them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def toxicity_scores(spark, folder: str) -> DataFrame:
    """The toxicity of every document, and whether its label was kept for measuring."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    lexicon = fit_lexicon(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out())
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
