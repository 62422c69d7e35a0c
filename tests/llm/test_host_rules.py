"""Host-level quality rules against plain Python. All texts are made up for the tests."""

import re
from collections import Counter

import pytest

from reelcat.llm import host_rules

SPACE = "\x20\x09-\x0D"
PROSE = "one two three four five six seven eight nine ten eleven twelve"
TEXTS = [None, "", " \n\t ", "a b c d", "a b c d e a b c d e", "x x x x x x x", PROSE, PROSE + "\n" + PROSE, "\n\n" + PROSE + "\r\n" + PROSE,
         "# <b> 100% $5 & | *", "中文   \x1c é́\x0bİ", "same\nsame \nsame\n\nsame\n", " ".join(f"w{i % 997}" for i in range(30_000)),
         "a b c d e f a b c d e g b c d e g"]


def counts(text):
    words = re.findall(f"[^{SPACE}]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    found = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(f"[^{SPACE}]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_python(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    got = host_rules.count_words_and_lines(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        assert tuple(row[c] for c in host_rules.COUNTS) == counts(TEXTS[row.doc_id])


def test_bad_hosts_lose_all_documents_and_small_hosts_borrow(spark):
    good, bad = " ".join(f"word{i}" for i in range(30)), "too short"
    rows = [(h, good) for h in range(20) for _ in range(40)]
    rows += [(100, bad)] * 50 + [(100, good)] * 5  # mostly junk
    rows += [(200, bad)]  # a single document says little about its host
    rows += [(None, good), (None, bad), (None, None)]
    docs = spark.createDataFrame([(i, h, t, "clash") for i, (h, t) in enumerate(rows)], "doc_id long, source int, text string, kept string")
    judged = host_rules.judge(docs).collect()
    assert len(judged) == len(rows)
    for row in judged:
        host, text = rows[row.doc_id]
        assert row.base_failed == (text != good)
        if host != 200:
            assert row.host_failed == (host == 100)
        assert row.kept == (text == good and host != 100)
    rates = {r.host: r.few_words for r in host_rules.host_rates(host_rules.count_words_and_lines(docs)).collect()}
    assert rates[100] == pytest.approx(50 / 55, abs=0.05)
    assert 0 < rates[0] < 0.05 < rates[200] < 1  # own rates: 0 and 1
    assert host_rules.judge(docs.limit(0)).count() == 0
