"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Every paragraph is hashed to a wide vector, and a text's fingerprint is the sum of its
paragraphs' vectors modulo powers of two.  The order of paragraphs doesn't matter, and a
paragraph can be added or taken out by adding or subtracting its vector alone.

A vector has two parts.  Four 32-bit lanes come from a hash of the whole paragraph and tell
equal texts from all others.  The other 64 lanes count the set bits in the hashes of the
paragraph's runs of three words; texts that share many runs have similar counts, which gives
the likeness of two fingerprints.

Everything runs in Spark's built-in functions.

Results for unusual rows: a missing text counts as empty; an empty text has one empty
paragraph; two texts without any words are fully alike if equal and not alike otherwise;
repeated rows get equal fingerprints, each with its own successor; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcat.operators.keys import materialise

MODULUS = 1 << 32
EXACT, COUNTS = 4, 32  # summed columns; each of COUNTS holds two lanes
ROWS_PER_RANGE = 4_096
MOST_RANGES = 8_192

_TWO_BITS = (1 << 31) | 1


def fingerprint_sums(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` with ``exact`` (lane sums modulo 2^32), ``counts`` (set bits per lane) and ``runs`` (runs of words).

    ``keys`` must tell rows apart.  All sums are formed before the shuffle, so a long text
    arrives as a few partial vectors.
    """
    paragraphs = texts.select(*keys, F.explode(F.split(F.coalesce(text, F.lit("")), "\n")).alias("p"))
    words = paragraphs.select(*keys, F.xxhash64("p").alias("h0"), F.xxhash64("p", F.lit(1)).alias("h1"),
                              F.split("p", " ").alias("w"))
    n = F.size("w")
    runs = words.select(*keys, "h0", "h1", F.posexplode(F.arrays_zip(
        F.col("w").alias("a"), F.slice("w", 2, F.greatest(n - 1, F.lit(0))).alias("b"),
        F.slice("w", 3, F.greatest(n - 2, F.lit(0))).alias("c"))).alias("at", "run"))
    hashed = runs.select(*keys, "at", "h0", "h1", (F.length("run.a") > 0).cast("long").alias("real"),
                         F.xxhash64("run.a", "run.b", "run.c").alias("h"))
    low = F.lit(MODULUS - 1)
    lanes = [F.col(h).bitwiseAND(low) if k == 0 else F.shiftrightunsigned(h, 32) for h in ("h0", "h1") for k in (0, 1)]
    bits = [F.shiftrightunsigned("h", i).bitwiseAND(F.lit(_TWO_BITS)) * F.col("real") for i in range(31)]
    bits.append((F.shiftrightunsigned("h", 62).bitwiseAND(F.lit(1)) + F.shiftrightunsigned("h", 63) * (1 << 31)) * F.col("real"))
    sums = hashed.groupBy(*keys).agg(
        F.sum("real").alias("runs"), *[F.sum(F.when(F.col("at") == 0, lane)).alias(f"e{i}") for i, lane in enumerate(lanes)],
        *[F.sum(b).alias(f"b{i}") for i, b in enumerate(bits)])
    halves = [half for i in range(COUNTS) for half in (
        F.col(f"b{i}").bitwiseAND(F.lit((1 << 31) - 1)), F.shiftrightunsigned(f"b{i}", 31))]
    return sums.select(*keys, "runs", F.array(*[F.pmod(f"e{i}", F.lit(MODULUS)) for i in range(EXACT)]).alias("exact"),
                       F.array(*halves).alias("counts"))


def fingerprint_text(exact: str, counts: str) -> Column:
    """A fingerprint in hexadecimal: the exact lanes, then the count lanes modulo 2^16."""
    return F.array_join(F.concat(
        F.transform(exact, lambda v: F.lpad(F.hex(v), 8, "0")),
        F.transform(counts, lambda v: F.lpad(F.hex(F.pmod(v, F.lit(1 << 16))), 4, "0"))), "")


def likeness(a: str, b: str) -> Column:
    """Cosine of two fingerprints' counts, each less half its runs, from 0 to 1; 1 for equal fingerprints.

    ``a`` and ``b`` name structs of exact, counts and runs.
    """
    def centred(side: str) -> Column:
        return F.transform(f"{side}.counts", lambda v: v * 2 - F.col(f"{side}.runs"))

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q), F.lit(0.0), lambda s, v: s + v)

    size = F.sqrt(product(centred(a), centred(a)) * product(centred(b), centred(b)))
    cosine = F.when(size > 0, product(centred(a), centred(b)) / size).otherwise(0.0)
    return F.when(F.col(f"{a}.exact") == F.col(f"{b}.exact"), 1.0).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), cosine)))


def _range_of(doc_id: str, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most the id, by halving steps; a missing id comes first."""
    if not bounds:
        return F.lit(0)
    limits = F.array(*[F.lit(b).cast("long") for b in bounds])
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= len(bounds)) & (F.get(limits, at + step - 1) <= F.coalesce(doc_id, F.lit(-(1 << 63)))), at + step).otherwise(at))


def with_next(docs: DataFrame) -> DataFrame:
    """(range, place, next_range, next_place, doc_id, text, next_text): each row with the one after it by id.

    Rows are dealt into ranges of ids of about equal size.  The first row of each range is also
    sent to the range before it, so no task needs more than its own range.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = docs.count()
    parts = min(MOST_RANGES, rows // ROWS_PER_RANGE + 1)
    cuts = docs.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)], 100 * parts)).first()[0] if (
        parts > 1) else []
    placed = docs.withColumn("range", _range_of("doc_id", sorted(set(cuts or []))))
    key = F.xxhash64("text")
    firsts = sorted(placed.groupBy("range").agg(F.min(F.struct("doc_id", key.alias("key"))).alias("f")).collect())  # one a range
    if not firsts:
        return docs.select(*[F.lit(0).alias(c) for c in ("range", "place", "next_range", "next_place")], "doc_id", "text",
                           F.col("text").alias("next_text"))
    order = docs.sparkSession.createDataFrame(
        [(r.range, r.f.doc_id, r.f.key, firsts[i - 1].range) for i, r in enumerate(firsts)],
        "first_range int, first_id long, first_key long, before int")
    guests = placed.join(F.broadcast(order), (F.col("range") == F.col("first_range")) & (key == F.col("first_key"))
                         & F.col("doc_id").eqNullSafe(F.col("first_id"))).select(
        "doc_id", "text", F.col("before").alias("range"), F.lit(1).alias("guest"), F.col("first_range"))
    both = placed.withColumn("guest", F.lit(0)).withColumn("first_range", F.lit(None).cast("int")).unionByName(guests)
    window = Window.partitionBy("range").orderBy("guest", "doc_id", F.xxhash64("text"))
    following = F.lead("guest").over(window)
    return both.select("range", F.row_number().over(window).alias("place"), "doc_id", "text", "guest",
                       F.lead("text").over(window).alias("next_text"), following.alias("next_guest"),
                       F.lead("first_range").over(window).alias("next_first")).where("guest = 0").select(
        "range", "place", F.coalesce("next_first", "range").alias("next_range"),
        F.when(F.col("next_guest") == 1, 1).otherwise(F.col("place") + 1).alias("next_place"), "doc_id", "text", "next_text")


def document_fingerprints(spark, folder: str) -> DataFrame:
    """Every document's fingerprint, that of an edited text, and how alike both and its successor are.

    The edited text has its last quarter replaced by the beginning of the next document.
    """
    rows = with_next(spark.read.parquet(f"{folder}/documents.parquet"))
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - cut).cast("int")), F.substring("next_text", F.lit(1), cut))
    versions = rows.withColumn("n_chars", F.char_length("text").cast("long")).withColumn("edited", edited)
    keys = ["range", "place", "next_range", "next_place", "doc_id", "n_chars", "edited_sha256", "version"]
    both = versions.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256)).select(
        *keys[:-1], F.posexplode(F.array("text", "edited")).alias("version", "text"))
    sums = fingerprint_sums(both, keys).withColumn("f", F.struct("exact", "counts", "runs"))
    table = materialise(sums.groupBy(*keys[:-1]).agg(
        F.max(F.when(F.col("version") == 0, F.col("f"))).alias("own"), F.max(F.when(F.col("version") == 1, F.col("f"))).alias("new")))
    after = table.select(F.col("range").alias("next_range"), F.col("place").alias("next_place"), F.col("own").alias("next"))
    return table.join(after, ["next_range", "next_place"]).select(
        "doc_id", "n_chars", "edited_sha256", fingerprint_text("own.exact", "own.counts").alias("fingerprint"),
        fingerprint_text("new.exact", "new.counts").alias("edited_fingerprint"), likeness("own", "new").alias("near_edited"),
        likeness("own", "next").alias("near_next"))
