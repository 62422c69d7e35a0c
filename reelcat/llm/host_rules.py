"""Quality rules judged by host, in Spark's built-in functions alone.

Every text is measured once and tested against a few rules.  Failures are then counted per
host, and each host's failure rate is drawn towards the rate of all hosts: the fewer documents
a host has, the more it borrows.  How strongly follows from the hosts themselves, by fitting a
beta distribution to the spread of their rates.  A host that breaks a rule more often than
``MOST_FAILURES`` loses all its documents; other hosts lose only those that break one of the
``DECISIVE`` rules.

A host's failures are counted before the shuffle, so a host that holds much of the corpus is
one row per task.  Repeated windows of words are found by 64-bit hashes.

Results for unusual rows: a missing or empty text has no words and fails for that; a document
without a host is judged on its own; repeated rows are judged alike; an empty table gives an
empty table.  Columns that have the name of a result are replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.operators.keys import materialise

WINDOW_WORDS = 5
MOST_FAILURES = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
DECISIVE = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
}
RULES = DECISIVE | {
    "repeated_lines": "10 * n_dup_lines > n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}


def count_words_and_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``COUNTS`` in place of the text.

    An array that a lambda looks into is a column of its own and is named more than once in the
    next step, so Spark computes it once a row and not once an element.
    """
    kept = [F.col(c) for c in docs.columns if c not in (text, *COUNTS)]
    whole = F.coalesce(F.col(text), F.lit(""))
    spaced = F.translate(whole, "\t\n\x0b\x0c\r", "     ")
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(*kept, spaced.alias("_spaced"), lines.alias("_lines"),
                       (F.char_length(whole) - F.char_length(F.translate(whole, "#*$%&|<>", ""))).alias("n_symbols"))
    rows = rows.select(*kept, "n_symbols", (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
                       F.char_length(F.replace("_spaced", F.lit(" "), F.lit(""))).alias("word_chars"),
                       F.array_remove(F.split("_spaced", " ", -1), "").alias("_words"))
    counts = ["n_symbols", "n_dup_lines", "word_chars", "n_words"]
    last = F.size("_words") - WINDOW_WORDS
    windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        *[F.get("_words", i + k) for k in range(WINDOW_WORDS)]))
    rows = rows.select(*kept, *counts[:3], F.size("_words").alias("n_words"), F.when(last >= 0, windows).alias("_windows"))

    # Sorted by hash, equal windows are neighbours; most texts have none and skip the sorting.
    by_hash = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    rows = rows.select(*kept, *counts, F.when(repeats, by_hash).alias("_windows"))
    again = F.filter("_windows", lambda w, i: F.coalesce(F.get("_windows", i - 1)["h"] == w["h"], F.lit(False))
                     | F.coalesce(F.get("_windows", i + 1)["h"] == w["h"], F.lit(False)))
    rows = rows.select(*kept, *counts, F.sort_array(F.transform(again, lambda w: w["i"])).alias("_starts"))
    covered = F.transform("_starts", lambda at, i: F.least(
        F.lit(WINDOW_WORDS), F.coalesce(F.get("_starts", i + 1) - at, F.lit(WINDOW_WORDS))))
    n_repeated = F.aggregate(covered, F.lit(0), lambda total, n: total + n)
    rows = rows.select(*kept, *counts, F.coalesce(n_repeated, F.lit(0)).alias("n_repeat_words"))
    return rows.select(*kept, *[F.col(c).cast("long").alias(c) for c in COUNTS])


def _shrunk(failures: str, documents: Column, total: int, rate: float, likeness: float) -> Column:
    """A host's failure rate, drawn towards ``rate`` as far as its few documents and the hosts' ``likeness`` suggest."""
    own = documents * likeness / (1 + (documents - 1) * likeness)
    return own * F.col(failures) / documents + (1 - own) * rate if total else F.lit(0.0)


def host_rates(counted: DataFrame, host: str = "source", rules: dict[str, str] = RULES) -> DataFrame:
    """(host, n_documents, a shrunk failure rate per rule) for every host of ``counted``."""
    hosts = materialise(counted.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n_documents"), *[F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items()]))
    n = F.col("n_documents")
    overall = hosts.agg(F.sum(n).alias("n"), F.count("*").alias("hosts"), F.sum(n * n / F.lit(1.0)).alias("squares"),
                        *[F.sum(r).alias(r) for r in rules]).first()
    total = overall["n"] or 0
    rates = {r: overall[r] / total if total else 0.0 for r in rules}
    spread = hosts.agg(*[F.sum(n * F.pow(F.col(r) / n - rates[r], F.lit(2))).alias(r) for r in rules]).first()
    shrunk = []
    for r, rate in rates.items():
        chance = rate * (1 - rate)
        room = (total - overall["squares"] / total) * chance if total else 0.0
        # Spread of the hosts' rates beyond what chance explains, as a share of its largest possible value.
        likeness = (spread[r] - chance * (overall["hosts"] - 1)) / room if room > 0 else 0.0
        shrunk.append(_shrunk(r, n, total, rate, min(max(likeness, 0.0), 1.0)).alias(r))
    return hosts.select("host", "n_documents", *shrunk)


def judge(docs: DataFrame, host: str = "source", text: str = "text", most_failures: float = MOST_FAILURES) -> DataFrame:
    """``docs`` without the text, with ``COUNTS``, ``base_failed``, ``host_failed`` and ``kept``."""
    counted = materialise(count_words_and_lines(docs, text))
    results = ["base_failed", "host_failed", "kept"]
    rejected = reduce(Column.__or__, [F.col(r) > most_failures for r in RULES])
    verdicts = host_rates(counted, host).where(rejected).select(F.col("host").alias("_host"))
    base = reduce(Column.__or__, [F.expr(rule) for rule in DECISIVE.values()])
    own = [c for c in counted.columns if c not in results]
    judged = counted.join(verdicts, counted[host] == verdicts["_host"], "left").select(
        *own, base.alias("base_failed"), F.col("_host").isNotNull().alias("host_failed"))
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))


def document_verdicts(spark, folder: str) -> DataFrame:
    """Every document's counts and whether it passes its own and its host's quality rules."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return judge(docs).select("doc_id", *COUNTS, "base_failed", "kept", "host_failed")
