"""The attention model learns from whole texts. The texts are made up."""

import base64

import numpy as np

from reelcat.llm.attention_scoring import _stretches, distinct


def test_every_word_is_learned_from(spark):
    texts = [" ".join(f"w{i}" for i in range(n)) for n in (0, 5, 64, 1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    single_bytes = b"\n".join(base64.b64encode(bytes([b])) + f" {b}".encode() for b in range(256))
    found = _stretches(docs, spark.sparkContext.broadcast(single_bytes)).collect()
    learned = np.concatenate([np.frombuffer(r.ids, "<u4") for r in found])
    assert np.count_nonzero(learned == ord("w")) == 5 + 64 + 1500


def test_distinct_values_are_found_without_sorting():
    hashes = np.array([2**64 - 1, 0, 7, 0, 2**64 - 1], np.uint64)
    values, places = distinct(hashes)
    assert values.tolist() == [2**64 - 1, 0, 7]  # as they come
    assert (values[places] == hashes).all()
    assert [len(found) for found in distinct(hashes[:0])] == [0, 0]
