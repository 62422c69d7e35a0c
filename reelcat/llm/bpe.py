"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The merge procedure of a BPE vocabulary gives every prefix of a word exactly one last
token: the token that ends there and may stand after the last token of the prefix before
it.  An automaton over the vocabulary lists, through its suffix links, all tokens that end
at each position; a pair test that looks only at the merge table picks the one
that holds.  Following the stored tokens back from the end of a word gives the same ids as
running its merges one by one.

The vocabulary is a file of the ``tokenizers`` library with word-end tokens, NFC and
lower-case normalisation and white space dropped.  Its path is an argument; executors read
the file's content, which travels with the job.

Results for unusual rows: a missing or empty text has no tokens and decodes to an empty
string, as missing ids do; repeated rows are encoded alike; an empty table gives an empty table.  Other
columns are kept and may have any name except those of the results.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.llm.arrow_columns import add_columns
from reelcat.llm.text_arrays import gather_runs, hash_words, join_texts, split_words

WORD_END = "</w>"
_END = "\x00"  # stands for the word end while scanning; no byte symbol maps to it
_SPECIAL = "TOKEN"
_START = -2  # marks the start of a word among last tokens
_NEVER = 1 << 60
CACHED_WORDS = 400_000  # words whose ids a worker remembers before it starts afresh

PACKED = [T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType())]
DECODED = [T.StructField("decoded", T.StringType())]


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the others take characters from 256 up.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class PrefixEncoder:
    """Encodes texts with one vocabulary file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        self.vocab: dict[str, int] = dict(model["vocab"])
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.vocab.update(self.specials)
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")") if self.specials else None
        self.word_pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.symbols = str.maketrans(dict(enumerate(byte_symbols())))
        self.merged: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.born: dict[int, int] = {}  # merge step that creates a token; single symbols exist from the start
        for step, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            a, b, whole = self.vocab[left], self.vocab[right], self.vocab[left + right]
            self.merged[a, b] = step
            self.parts[whole], self.born[whole] = (a, b), step
        self._build_automaton(model["vocab"])
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.runs: dict[int, bytes] = {}
        self.specials_at = {f"{_SPECIAL}{i}": name for name, i in self.specials.items()}

    def _edge(self, token: int, side: int) -> list[tuple[int, int, int]]:
        """Tokens at one edge of ``token`` while it is being built: (token, first step, step that absorbs it)."""
        out, until = [], _NEVER
        while True:
            since = self.born.get(token, -1)
            out.append((token, since, until))
            if token not in self.parts:
                return out
            token, until = self.parts[token][side], since

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two tokens leaves exactly these two tokens.

        It fails if some merge joins the tokens that meet at the boundary at the time of that
        merge.  Equal merges run from left to right, so one inside ``left`` comes first and one
        inside ``right`` comes later.
        """
        key = left << 17 | right
        known = self.pairs.get(key)
        if known is None:
            starts = self._edge(right, 0)
            known = not any(
                (step := self.merged.get((a, b))) is not None and a_since < step < a_until and b_since < step <= b_until
                for a, a_since, a_until in self._edge(left, 1) for b, b_since, b_until in starts)
            self.pairs[key] = known
        return known

    def _learn(self, runs: list[str]) -> list[bytes]:
        """The packed ids of runs between white space."""
        split = [[] if run in self.specials_at else self.word_pattern.findall(run) for run in runs]
        self._solve(list(set().union(*split).difference(self.words)))
        known = self.words
        out = []
        for run, words in zip(runs, split, strict=True):
            if len(words) == 1:
                out.append(known[words[0]])
            elif run in self.specials_at:
                out.append(pack("<I", self.specials[self.specials_at[run]]))
            else:
                out.append(b"".join([known[w] for w in words]))
        return out

    def _build_automaton(self, tokens: dict[str, int]) -> None:
        """States are the prefixes of tokens; ``ending[s]`` lists the tokens that end state s, longest first."""
        self.move: dict[int, int] = {}
        move, depth, token_at = self.move, [0], [None]
        for token, i in tokens.items():
            state = 0
            for c in token[:-len(WORD_END)] + _END if token.endswith(WORD_END) else token:
                key = state << 9 | ord(c)
                state = move.get(key) or move.setdefault(key, len(depth))
                if state == len(depth):
                    depth.append(0)
                    token_at.append(None)
            token_at[state] = i
        self.shorter = [0] * len(depth)  # state of the longest proper suffix
        self.ending: list[tuple[tuple[int, int], ...]] = [()] * len(depth)
        for key, state in list(move.items()):  # a state's prefixes were all made before it ...
            depth[state] = depth[key >> 9] + 1
        for key, state in sorted(move.items(), key=lambda edge: depth[edge[1]]):  # ... but suffixes go by length
            if depth[state] > 1:
                self.shorter[state] = self._step(self.shorter[key >> 9], key & 511)
            own = ((depth[state], token_at[state]),) if token_at[state] is not None else ()
            self.ending[state] = own + self.ending[self.shorter[state]]

    def _step(self, state: int, symbol: int) -> int:
        """The state after one more symbol: the longest suffix read so far that starts some token."""
        while (to := self.move.get(state << 9 | symbol)) is None and state:
            state = self.shorter[state]
        return to or 0

    def _solve(self, words: list[str]) -> None:
        """Encode single words in sorted order, so that what is stored for a shared prefix serves all its words."""
        pairs, missing, ending, step = self.pairs, self.may_follow, self.ending, self._step
        steps: dict[int, int] = {}
        states, last, size = [0], [_START], [0]  # for each prefix of the current word
        before = ""
        for symbols, word in sorted((w.encode().decode("latin-1").translate(self.symbols) + _END, w) for w in words):
            shared = 0
            for a, b in zip(before, symbols, strict=False):
                if a != b:
                    break
                shared += 1
            before = symbols
            del states[shared + 1:], last[shared + 1:], size[shared + 1:]
            state = states[-1]
            for end in range(shared + 1, len(symbols) + 1):
                key = state << 9 | ord(symbols[end - 1])
                state = steps.get(key)
                if state is None:
                    state = steps[key] = step(key >> 9, key & 511)
                for length, token in ending[state]:
                    left = last[end - length]
                    if left != _START:
                        key = left << 17 | token
                        if not (pairs[key] if key in pairs else missing(left, token)):
                            continue
                    break
                states.append(state)
                last.append(token)
                size.append(length)
            ids, end = [], len(symbols)
            while end:
                ids.append(last[end])
                end -= size[end]
            ids.reverse()
            self.words[word] = pack("<%dI" % len(ids), *ids)

    def normalise(self, text: str) -> bytes:
        """The text as the vocabulary sees it; special tokens become words in capitals, which nothing else has."""
        pieces = [text]
        if any(name in text for name in self.specials):
            pieces = self.special_pattern.split(text)
        if not text.isascii():
            pieces = [unicodedata.normalize("NFC", p).replace("Σ", "σ") for p in pieces]
        pieces = [f" {_SPECIAL}{self.specials[p]} " if k % 2 else p.lower() for k, p in enumerate(pieces)]
        return "".join(pieces).encode()

    def encode(self, texts: Iterable[str]) -> pa.Array:
        """Each text's ids as little-endian unsigned 32-bit integers.

        Equal runs between white space are encoded once in each block and remembered.
        """
        words = split_words(join_texts([self.normalise(t) for t in texts]), lower=False)
        keys, first, which = np.unique(hash_words(words), return_index=True, return_inverse=True)
        if len(self.runs) > CACHED_WORDS or len(self.words) > CACHED_WORDS:
            self.runs.clear()
            self.words.clear()
        keys, runs = keys.tolist(), self.runs
        new = [k for k, key in enumerate(keys) if key not in runs]
        if new:
            data, at = words.data.tobytes(), first[new]
            spans = zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)
            runs.update(zip([keys[k] for k in new], self._learn([data[a:b].decode() for a, b in spans]), strict=True))
        return _joined([runs[key] for key in keys], which, words.bounds, pa.binary(), 0)


def token_pieces(content: str) -> list[bytes]:
    """What each id of a vocabulary file stands for in a decoded text: its token and a space."""
    spec = json.loads(content)
    tokens = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    pieces = [b""] * (max(tokens.values()) + 1)
    for token, i in tokens.items():
        pieces[i] = f"{token} ".encode()
    return pieces


def decode(packed: pa.Array, pieces: list[bytes]) -> pa.Array:
    """The texts of packed ids: their tokens joined by spaces, as a vocabulary without a decoder gives them."""
    runs = [ids or b"" for ids in packed.to_pylist()]
    bounds = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in runs], dtype=np.int64)])
    return _joined(pieces, np.frombuffer(b"".join(runs), "<u4"), bounds, pa.string(), 1)


def _joined(pieces: list[bytes], which: np.ndarray, bounds: np.ndarray, kind: pa.DataType, cut: int) -> pa.Array:
    """Texts made of ``pieces[which]``, one for each range in ``bounds``, less ``cut`` bytes at each end."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    starts, lengths = np.cumsum(sizes) - sizes, sizes[which]
    if cut:  # the last piece of a text that has any bytes
        some = np.flatnonzero(lengths)
        last = np.searchsorted(some, bounds[1:]) - 1
        has = (last >= 0) & (some[last] >= bounds[:-1]) if len(some) else np.zeros(len(last), bool)
        lengths[some[last[has]]] -= cut
    width = 1 if cut else 4  # ids are moved whole
    flat = np.frombuffer(b"".join(pieces), f"<u{width}")
    data = gather_runs(flat, starts[which] // width, lengths // width)
    offsets = np.concatenate([[0], np.cumsum(lengths)])[bounds].astype(np.int32)
    return pa.Array.from_buffers(kind, len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


_encoders: dict[int, PrefixEncoder] = {}
_pieces: dict[int, list[bytes]] = {}


def _encoder(content: str) -> PrefixEncoder:
    """One encoder per worker process and vocabulary; it keeps the words it has met."""
    key = hash(content)
    if key not in _encoders:
        _encoders[key] = PrefixEncoder(content)
    return _encoders[key]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _broadcast_file(docs: DataFrame, path: str) -> Broadcast[str]:
    with open(path, encoding="utf-8") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``token_ids`` (packed little-endian uint32)."""
    content = _broadcast_file(docs, vocabulary)

    def run(texts: pa.Array) -> list[pa.Array]:
        ids = _encoder(content.value).encode([t or "" for t in texts.to_pylist()])
        return [pc.divide(pc.binary_length(ids), 4).cast(pa.int64()), ids]

    return add_columns(docs, PACKED, run, text)


def decode_texts(encoded: DataFrame, vocabulary: str, token_ids: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text that its packed ids stand for."""
    content = _broadcast_file(encoded, vocabulary)

    def run(packed: pa.Array) -> list[pa.Array]:
        key = hash(content.value)
        if key not in _pieces:
            _pieces[key] = token_pieces(content.value)
        return [decode(packed, _pieces[key])]

    return add_columns(encoded, DECODED, run, token_ids)


def token_digests(spark, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return decode_texts(encode_texts(docs, default_vocabulary()).drop("text"), default_vocabulary()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
