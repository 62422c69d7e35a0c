"""Each operator against plain Python on small rows, odd ones included. All texts are made up for the tests."""

import math
import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelcat.llm import (
    attention_scoring,
    bpe,
    decontamination,
    fingerprints,
    near_duplicates,
    quality,
    sharding,
    token_counts,
    toxicity,
    web_archive,
)
from reelcat.llm.text_arrays import join_texts

WORDS = "river stone light paper garden window silver morning letter bridge copper winter".split()


def prose(seed: int, n: int = 60) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(n))


ODD = [(1, prose(1)), (2, prose(1)), (2, prose(1)), (3, None), (None, "Only  a few\twords"), (5, ""), (6, "\n \n"),
       (7, prose(7, 20_000)), (8, "ΑΣ İstanbul <|endoftext|> I'm ½ 中文 \x1c x"), (9, prose(9) + " changed0"), (10, prose(9))]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string").withColumn("n_tokens", F.lit("clash")).withColumn(
        "set_key", F.lit("clash")).repartition(3)


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_encoding_equals_the_tokenizers_library(odd, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    rows = bpe.decode_texts(bpe.encode_texts(odd, path), path).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)
    assert bpe.decode_texts(bpe.encode_texts(odd.limit(0), path), path).count() == 0
    ids = odd.sparkSession.createDataFrame([(None,), (b"",), (np.array([7, 300], "<u4").tobytes(),)], "token_ids binary")
    assert [r.decoded for r in bpe.decode_texts(ids, path).collect()] == ["", "", library.decode([7, 300], skip_special_tokens=False)]


def test_benchmark_passages_are_found_and_removed(spark, odd):
    passage = prose(1).split()[20:32]
    items = [(1, " ".join(passage).upper()), (2, "only a few"), (3, None), (4, "..."), (4, "not in any text at all here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.n_hit, tuple(r.item_ids)) for r in decontamination.find_passages(odd, benchmark).collect()}
    assert {f for f in found if f[1]} == {(1, 12, (1,)), (2, 12, (1,)), (None, 3, (2,))}
    several = decontamination.find_passages(odd, benchmark, max_words=10)
    assert {(r.doc_id, r.n_hit, tuple(r.item_ids)) for r in several.collect()} == found
    left = decontamination.remove_contaminated(odd, benchmark)
    assert left.columns == odd.columns
    assert left.count() == len(ODD) - 4
    assert decontamination.remove_contaminated(odd, benchmark.limit(0)).count() == len(ODD)


def test_benchmark_items_without_an_id_count(spark, odd):
    items = [(None, " ".join(prose(1).split()[20:32])), (2, "only a few")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (decontamination.MAX_WORDS, 10):  # one pass, then several
        rows = decontamination.find_passages(odd, benchmark, max_words=size).where("n_hit > 0").collect()
        assert {(r.doc_id, r.n_hit, tuple(r.item_ids)) for r in rows} == {(1, 12, ()), (2, 12, ()), (None, 3, (2,))}
    assert decontamination.remove_contaminated(odd, benchmark).count() == len(ODD) - 4


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
    n = min(width, len(words))
    return frozenset(tuple(words[i:i + n]) for i in range(len(words) - n + 1)) if words else frozenset()


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 8)
    r = random.Random(3)
    rows = [(i, prose(i)) for i in range(100, 110)] + [(1, None), (2, ""), (3, "two words"), (4, "Two  words")]
    base = prose(50, 120).split()
    for i in range(40):  # copies with a few words changed, some close to the threshold
        words = list(base)
        for at in r.sample(range(120), r.randrange(1, 7)):
            words[at] = f"other{i}_{at}"
        rows.append((i + 10, " ".join(words)))
    sets = [shingles(t, 5) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 80 * len(sets[i] | sets[j]):
                group = [group[i] if g == group[j] else g for g in group]
    expected = {rows[i][0]: min(rows[j][0] for j in range(len(rows)) if group[j] == group[i]) for i in range(len(rows))}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == expected


def test_few_pairs_miss_every_tree():
    """The chance at similarity 0.8 when all nodes are large and branch to the last level."""
    met = 1.0
    for _ in range(near_duplicates.DEPTH):
        met = 1 - (1 - 0.8 * met) ** near_duplicates.BRANCHES
    assert (1 - 0.8 * met) ** near_duplicates.TREES < 3.4e-6


def test_one_of_each_group_stays(odd):
    left = near_duplicates.drop_near_duplicates(odd)
    assert left.columns == odd.columns
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 1, 3, 5, 6, 7, 8, 9]
    assert near_duplicates.drop_near_duplicates(odd.limit(0)).count() == 0


def test_wordless_rows_all_stay(spark):
    rows = [(None, None, "a"), (None, "", "b"), (None, " \n", "c"), (4, "", "d"), (4, "", "e"), (5, "é", "f"), (6, "é", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(r.source for r in near_duplicates.drop_near_duplicates(docs).collect()) == list("abcdef")


def test_lexicon_sees_through_disguises():
    bad = [f"{prose(i)} you gloober {prose(i + 500)}" for i in range(40)]
    lexicon = toxicity.learn_lexicon(bad + [prose(i) for i in range(1000, 1200)], [1] * 40 + [0] * 200, ("gloober fish",))
    assert lexicon.score(prose(1) + " gl00b3r " + prose(2)) > 0.5
    assert lexicon.score(prose(1) + " GLООBER. " + prose(2)) > 0.5  # Cyrillic letters
    assert lexicon.score(prose(1) + " gloober fish " + prose(2)) < 0.5
    assert lexicon.score("") < 0.5
    assert toxicity.learn_lexicon([], []).score("anything") <= 0.5


def test_quality_network_tells_held_out_texts(odd):
    texts = [prose(i) for i in range(120)] + [prose(i).replace(" ", "### ") for i in range(120)]
    net = quality.train_network(texts, [1] * 120 + [0] * 120, steps=150)
    held_out = [(1, prose(900, 5_000)), (0, prose(901, 5_000).replace(" ", "### "))]
    table = net.responses()
    for good, text in held_out:
        assert (net.score(quality.join_texts([text.encode()]), table)[0] > 0.5) == bool(good)
    scores = quality.score_quality(odd, net).collect()
    assert len(scores) == len(ODD) and all(0 <= r.quality <= 1 for r in scores)


def test_filters_respond_at_every_byte():
    net = quality.ByteNetwork.fresh(3)
    net.output[:] = np.linspace(-1, 1, len(net.output))
    width, half = 2 * quality.PAIRS, quality.HALF_CHUNK
    texts = ["", "a", prose(1)[:200], "é" + prose(2)[:700], prose(3)[:2 * half]]
    scores = net.score(quality.join_texts([t.encode() for t in texts]), net.responses())
    for text, score in zip(texts, scores, strict=True):
        data = text.encode()
        n_halves = max(2, -(-(len(data) + width - 1) // half))
        data = data.ljust(n_halves * half, b"\0")
        at = np.full((len(data), quality.FILTERS), -np.inf)
        for i in range(len(data) - width + 1):
            at[i] = sum(net.embedding[data[i + k]] @ net.filters[k] for k in range(width))
        chunks = np.array([at[i * half:(i + 2) * half].max(axis=0) for i in range(n_halves - 1)])
        active = np.maximum(chunks + net.bias, 0)
        features = np.concatenate([active.mean(axis=0), active.max(axis=0)])
        assert score == pytest.approx(1 / (1 + np.exp(-np.clip(features @ net.output + net.offset[0], -30, 30))), abs=1e-4)


def test_fingerprints_add_up(spark):
    texts = ["one two three\nfour five six seven", "four five six seven\none two three", "one two three", "four five six seven", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    sums = {r.id: r for r in fingerprints.fingerprint_sums(rows, ["id"]).collect()}
    assert sums[0].exact == sums[1].exact and sums[0].counts == sums[1].counts
    assert sums[0].exact == [(a + b) % fingerprints.MODULUS for a, b in zip(sums[2].exact, sums[3].exact, strict=True)]
    assert sums[0].counts == [a + b for a, b in zip(sums[2].counts, sums[3].counts, strict=True)]
    assert sums[4].runs == 0


def test_every_row_meets_its_successor(spark, odd, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_RANGE", 3)
    rows = [(i, prose(i, 5)) for i in range(0, 40, 2)]
    got = {r.doc_id: r.next_text for r in fingerprints.with_next(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {a[0]: b[1] for a, b in pairwise([*rows, rows[0]])}
    assert fingerprints.with_next(odd).count() == len(ODD)
    assert fingerprints.with_next(odd.limit(0)).count() == 0


def test_more_shards_take_rows_only_into_the_new_one():
    keys = np.random.default_rng(0).integers(0, 2**63, 20_000).astype(np.uint64)
    before, after = sharding.jump_hash(keys, 16), sharding.jump_hash(keys, 17)
    assert set(after[before != after]) == {16}
    assert 0.04 < (before != after).mean() < 0.08
    assert np.bincount(before).min() > 1_000


def test_slots_have_no_gaps(odd):
    placed = sharding.assign_shards(odd.select("doc_id"), "doc_id", {"shard": 3})
    slots: dict[int, list[int]] = {}
    for r in sharding.number_slots(placed, "shard", ["doc_id"]).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(map(len, slots.values())) == len(ODD)


def test_section_tokens_add_up(odd, tokenizer_dir):
    rows = token_counts.count_section_tokens(odd, f"{tokenizer_dir}/byte_bpe_50k.tiktoken").collect()
    with open(f"{tokenizer_dir}/byte_bpe_50k.tiktoken", "rb") as f:
        encoding, _ = token_counts._encoding(f.read())
    for r in rows:
        assert sum(r.section_tokens) == len(encoding.encode_ordinary(r.text or ""))
        assert len(r.section_tokens) == (r.text or "").count("\n") + 1


def test_archive_round_trip(spark, scratch):
    pages = [(1, "http://a/1", "<p>same</p>"), (2, "http://a/2", "<p>same</p>"), (3, None, None), (4, "http://a b", ""),
             (5, "u", "WARC/1.1\r\n\r\nä"), (2, "http://a/2", "<p>same</p>")]
    path = f"{scratch}/archive"
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = web_archive.resolve_revisits(web_archive.read_headers(spark, path)).collect()
    assert sorted((int(r.page_id), r.record_type, int(r.original_page_id or 0), r.payload_bytes) for r in rows) == [
        (1, "revisit", 2, 11), (2, "response", 0, 11), (2, "revisit", 2, 11), (3, "revisit", 4, 0), (4, "response", 0, 0),
        (5, "response", 0, 14)]
    assert len({r.record_id for r in rows}) == len(pages)


def test_attention_gradients():
    """Each gradient equals the slope of the loss."""
    model = attention_scoring.AttentionModel(7)
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    ids, bounds = np.random.default_rng(1).integers(0, 7, 90), np.array([0, 50, 51, 90])
    inputs, targets, places = attention_scoring.windows(ids, bounds, 7)
    assert sorted(places[targets >= 0].tolist()) == list(range(90))  # each token once

    def loss() -> float:
        logits = model.forward(inputs)[-1]
        p = np.take_along_axis(logits, np.maximum(targets, 0)[..., None], 2)[..., 0] - np.log(np.exp(logits).sum(2))
        return -p[targets >= 0].mean()

    for name, g in model.gradients(inputs, targets).items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        start = model.p[name][at]
        model.p[name][at] = start + 1e-5
        above = loss()
        model.p[name][at] = start - 1e-5
        assert (above - loss()) / 2e-5 == pytest.approx(g[at], rel=1e-3)
        model.p[name][at] = start


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"


def test_word_counts_behind_attention_scores(spark, ranks):
    """Token counts and base scores against plain Python; words that differ in one accented capital are two words."""
    texts = [t for _, t in ODD] + ["für fÜr FüR", "Für", prose(2) + "\u00a0 \u00a0x"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(3)
    tokens = [[re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[^\x20\x09-\x0D]+", t or "")] + [None] for t in texts]
    for frequent in (attention_scoring.FREQUENT, 10):  # with and without joined counts
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(attention_scoring, "FREQUENT", frequent)
            rows = attention_scoring.score_texts(docs, F.col("doc_id") % 3 != 1, ranks).collect()
        counts = Counter(t for i, own in enumerate(tokens) if i % 3 != 1 for t in own)
        assert len(rows) == len(texts)
        for row in rows:
            own = tokens[row.doc_id]
            assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), counts.total())
            assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1)) for t in own))
            assert row.score < 0
    assert attention_scoring.score_texts(docs, F.lit(False), ranks).count() == len(texts)
    assert attention_scoring.score_texts(docs.limit(0), F.lit(True), ranks).count() == 0


def test_attention_model_is_a_distribution(monkeypatch):
    """Probabilities of all subwords add up to 1, and gradients hold, when the output layer has groups."""
    monkeypatch.setattr(attention_scoring, "HEAD", 2)
    model = attention_scoring.AttentionModel(7)
    model.expect(np.arange(7, 0, -1))
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    inputs = np.tile(np.random.default_rng(2).integers(0, 7, 64), (7, 1))
    targets = np.repeat(np.arange(7)[:, None], 32, 1)
    assert np.exp(model.log_probability(inputs, targets)).sum(0) == pytest.approx(np.ones(32))
    for name, g in model.gradients(inputs, targets).items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        before = model.log_probability(inputs, targets).mean()
        model.p[name][at] += 1e-5
        assert (before - model.log_probability(inputs, targets).mean()) / 1e-5 == pytest.approx(g[at], rel=1e-3)
        model.p[name][at] -= 1e-5


def test_attention_sees_whole_words(spark, ranks):
    """New words that begin alike get scores of their own, in any script."""
    texts = [prose(i) + " école église привет" for i in range(20)] + ["stonebridge", "stoqxzvkj", "école2", "église2", "привет2", "мир2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.score for r in attention_scoring.score_texts(docs, F.col("doc_id") < 20, ranks).collect()}
    assert len({round(rows[i], 12) for i in range(20, 26)}) == 6  # small differences: a share of the counts comes on top


def test_subwords_add_up_to_their_words(ranks):
    with open(ranks, "rb") as f:
        splitter = attention_scoring.SubwordSplitter(f.read())
    texts = ["Stone  für\u00a0 \u00a0x中文!? stone", "", " 12345678 <|endoftext|>"]
    words, hashes = attention_scoring.words_of(join_texts([t.encode() for t in texts]))
    ids, starts, bounds = splitter.split(words, hashes)
    assert len(starts) == len(hashes) + 3 and bounds[-1] == len(ids)
    spelled = [splitter.encoding.decode([i for i in ids[a:b].tolist() if i < splitter.end]) for a, b in pairwise([*bounds])]
    assert spelled[1:] == ["", " 12345678 <|endoftext|>"]
    assert sorted(spelled[0].split()) == sorted("stone für\u00a0 \u00a0x中文!? stone".split())


def test_attention_learns_from_every_text(spark, ranks, monkeypatch):
    """Long texts too, which no sample holds; the weights don't depend on how rows are dealt to tasks."""
    monkeypatch.setattr(attention_scoring, "PART_SUBWORDS", 2_000)
    monkeypatch.setattr(attention_scoring, "MERGED", 2)
    with open(ranks, "rb") as f:
        content = f.read()
    texts = [prose(i, 20_000 if i == 3 else 100) for i in range(30)]
    words, hashes = attention_scoring.words_of(join_texts([t.encode() for t in texts]))
    splitter = attention_scoring.SubwordSplitter(content)
    ids, _, bounds = splitter.split(words, hashes)
    units = attention_scoring.Units(ids, splitter.size)
    windows = units.windows(ids, bounds)[:2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    places = attention_scoring._stretches(docs, spark.sparkContext.broadcast(content)).count()
    models = []
    for tasks in (1, 5):
        model = attention_scoring.first_weights(ids[:0], bounds[:1], units)
        before = model.log_probability(*windows).sum()
        seen = attention_scoring.train_attention(docs.repartition(tasks), spark.sparkContext.broadcast(content), model, units)
        assert 0 <= seen - len(ids) <= places  # every subword, and an end behind each stretch
        assert model.log_probability(*windows).sum() > before
        models.append(model)
    assert all(np.allclose(models[0].p[k], models[1].p[k]) for k in models[0].p)
    assert places >= len(texts)


def test_pipeline_keeps_columns_and_clean_texts(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialise(stage(spark, docs, folder))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert 0.7 * rows < docs.count() < rows
        rows = docs.count()
