"""Near-duplicate documents by a chosen-path similarity join on word shingles.

1. Each text becomes its set of shingles, a few minwise tokens of that set, which start the
   trees, and a sketch of 64 further minwise tokens.  Equal sets are handled as one from here on.
2. Every tree puts a set into the node of its chosen token.  Small nodes are compared
   exhaustively by their sketches; large ones branch on further tokens that the node chooses,
   and what still shares them all after the last branching is taken as alike.  Independent
   trees repeat this: a pair at similarity 0.8 misses all nine with a chance of 0.2^9 (5e-7)
   if its nodes are small, and of 3e-6 if all of them are large.
3. The links found so far only gather candidates.  Within each gathered cluster the full sets
   are compared until every member's links are settled, so no link is taken on trust.  Members
   of a large cluster are spread over blocks.  Each block also gets the cluster's leaders;
   whoever isn't connected through them is then compared with every block.

Results for unusual rows: a text with fewer words than a shingle has its whole sequence as
one; a missing or wordless text has an empty set and is linked with nothing; repeated rows
are copies of each other; a row without an id is only linked with rows of an equal set; an empty table gives an empty table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.llm.arrow_columns import add_columns
from reelcat.llm.graph import connected_components
from reelcat.llm.text_arrays import hash_windows, hash_words, mix, sorted_sets, split_words, text_blocks
from reelcat.operators.keys import materialise

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
TREES = 9
SKETCH = 64
SMALL_NODE = 48
BRANCHES, DEPTH = 2, 2
ALIKE = 0.55  # share of equal sketch bytes; five deviations below a similarity of 0.8
BLOCK_ROWS, BLOCK_SHINGLES = 512, 2_000_000
LEADERS = 8

_ODD = (mix(np.arange(1, TREES + SKETCH + 1, dtype=np.uint64)) | np.uint64(1))
SET = [T.StructField("set_key", T.LongType()), T.StructField("n_shingles", T.LongType())]


def _sets(texts: pa.Array, width: int):
    for block in text_blocks(texts):
        words = split_words(block)
        yield sorted_sets(*hash_windows(hash_words(words), words.bounds, width))


def _keys(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A 64-bit key for each set; none for an empty one."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(values + np.uint64(1)))])
    sizes = np.diff(bounds)
    keys = mix(total[bounds[1:]] - total[bounds[:-1]] + sizes.astype(np.uint64)).view(np.int64)
    return pa.array(keys, mask=sizes == 0)


def shingle_keys(docs: DataFrame, width: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """``docs`` with ``set_key`` (equal for equal shingle sets) and ``n_shingles``."""

    def run(texts: pa.Array) -> list[pa.Array]:
        parts = [(_keys(v, b), np.diff(b)) for v, b in _sets(texts, width)]
        return [pa.concat_arrays([p[0] for p in parts]), pa.array(np.concatenate([p[1] for p in parts]), pa.int64())]

    return add_columns(docs, SET, run, text)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, set_key, n_shingles, tokens, sketch) of each text."""

    def run(texts: pa.Array) -> list[pa.Array]:
        out: list[list[pa.Array]] = []
        for values, bounds in _sets(texts, width):
            some = np.flatnonzero(np.diff(bounds))
            tokens = np.zeros((len(bounds) - 1, TREES), np.uint64)
            sketch = np.zeros((len(bounds) - 1, SKETCH), np.uint8)
            if len(some):
                starts = bounds[some]
                for i in range(TREES):
                    tokens[some, i] = np.minimum.reduceat(values * _ODD[i], starts)
                short = (values >> np.uint64(32)).astype(np.uint32)
                for i in range(SKETCH):
                    factor = np.uint32(_ODD[TREES + i] & np.uint64(0xFFFFFFFF))
                    low = np.minimum.reduceat((short * factor) ^ (short >> np.uint32(15)), starts)
                    sketch[some, i] = (low * np.uint32(0x9E3779B1)) >> np.uint32(24)
            sizes = np.diff(bounds)
            out.append([_keys(values, bounds), pa.array(sizes, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(bounds)) * TREES, pa.int32()),
                                                 pa.array(tokens.reshape(-1).view(np.int64))),
                        pa.array([row.tobytes() for row in sketch], pa.binary())])
        return [pa.concat_arrays(column) for column in zip(*out, strict=True)]

    fields = [*SET, T.StructField("tokens", T.ArrayType(T.LongType())), T.StructField("sketch", T.BinaryType())]
    return add_columns(docs.select("doc_id", "text"), fields, run).drop("text")


def _compare_nodes(batches):
    """Links between members of small nodes whose sketches are alike."""
    for batch in batches:
        pairs = [np.empty((0, 2), np.int64)]
        keys, members = batch.column(0), batch.column(1)
        flat = np.array(keys.flatten(), np.int64)
        sketch = np.frombuffer(b"".join(members.flatten().to_pylist()), np.uint8).reshape(-1, SKETCH)
        at = 0
        for n in keys.value_lengths().to_pylist():
            own, rows = flat[at:at + n], sketch[at:at + n]
            at += n
            alike = (rows[:, None] == rows[None]).mean(axis=2) >= ALIKE
            first, before = alike.argmax(axis=1), None
            while before is None or (first != before).any():  # the first member that each one reaches
                first, before = np.where(alike, first[None], n).min(axis=1), first
            later = np.flatnonzero(first < np.arange(n))
            pairs.append(np.stack([own[first[later]], own[later]], axis=1))
        found = np.concatenate(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) between set keys that the trees find alike."""
    nodes = sets.select(F.posexplode("tokens").alias("tree", "token"), "set_key").select(
        F.xxhash64("tree", "token").alias("node"), "set_key")
    found = None
    for depth in range(DEPTH + 1):
        sizes = nodes.groupBy("node").agg(F.count("*").alias("members"), F.min("set_key").alias("least"))
        shared = materialise(nodes.join(sizes.where("members > 1"), "node"))
        small = (shared.where(F.col("members") <= SMALL_NODE).join(sets.select("set_key", "sketch"), "set_key")
                 .groupBy("node").agg(F.collect_list("set_key").alias("keys"), F.collect_list("sketch").alias("rows"))
                 .select("keys", "rows").mapInArrow(_compare_nodes, "a long, b long"))
        found = small if found is None else found.unionByName(small)
        large = shared.where(F.col("members") > SMALL_NODE)
        if depth == DEPTH:
            return found.unionByName(large.select(F.col("least").alias("a"), F.col("set_key").alias("b")))
        place = F.pmod(F.xxhash64("node", "branch"), F.lit(SKETCH)).cast("int") + 1
        nodes = (large.join(sets.select("set_key", "sketch"), "set_key")
                 .withColumn("branch", F.explode(F.array(*map(F.lit, range(BRANCHES)))))
                 .select(F.xxhash64("node", "branch", F.substring("sketch", place, F.lit(1))).alias("node"), "set_key"))
    return found


def link_members(keys: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The smallest key that each set reaches through links, by full comparison.

    A member's set is compared with all members not reached yet, whose number falls quickly
    where many are alike.
    """
    order = np.argsort(keys, kind="stable")
    keys, sets = keys[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    universe, values = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    root = np.full(len(keys), -1)
    left, left_values, left_starts = np.arange(len(keys)), values, bounds[:-1]
    inside = np.zeros(len(universe), bool)
    for start in range(len(keys)):
        if root[start] >= 0:
            continue
        root[start] = start
        queue = [start]
        while queue:
            one = queue.pop()
            if (root[left] >= 0).mean() > 0.3:
                left = left[root[left] < 0]
                if not len(left):
                    break
                left_values = np.concatenate([values[bounds[i]:bounds[i + 1]] for i in left])
                left_starts = np.concatenate([[0], np.cumsum(sizes[left])[:-1]])
            own = values[bounds[one]:bounds[one + 1]]
            inside[own] = True
            common = np.add.reduceat(inside[left_values], left_starts, dtype=np.int64)
            inside[own] = False
            linked = left[(100 * common >= percent * (sizes[left] + sizes[one] - common)) & (root[left] < 0)]
            root[linked] = start
            queue += linked.tolist()
        if not len(left):
            break
    out = np.empty(len(keys), np.int64)
    out[order] = keys[root]
    return out


def _link_blocks(rows: DataFrame, percent: int) -> DataFrame:
    """Links from each member to the smallest one reached within its (cluster, block, guests)."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_key")
        keys = group["set_key"].to_numpy()
        roots = link_members(keys, [np.frombuffer(s, np.uint64) for s in group["shingles"]], percent)
        return pd.DataFrame({"a": keys, "b": roots})

    return rows.groupBy("cluster", "block", "guests").applyInPandas(run, "a long, b long")


def confirmed_components(docs: DataFrame, sets: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, root) of the sets that full comparison links, given candidate ``clusters`` (node, root)."""
    members = sets.join(clusters.select(F.col("node").alias("set_key"), F.col("root").alias("cluster")), "set_key")
    sizes = members.groupBy("cluster").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    wanted = members.join(sizes, "cluster").select("doc_id", F.col("set_key").alias("wanted"), "cluster", "blocks")

    def full(texts: pa.Array) -> list[pa.Array]:
        keys, shingles = [], []
        for values, bounds in _sets(texts, width):
            keys.append(_keys(values, bounds))
            shingles += [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return [pa.concat_arrays(keys), pa.array(shingles, pa.binary())]

    rows = add_columns(docs.select("doc_id", "text").join(wanted, "doc_id"),
                       [SET[0], T.StructField("shingles", T.BinaryType())], full)
    rows = materialise(rows.where("set_key = wanted").select(
        "cluster", "blocks", "set_key", "shingles", F.pmod(F.xxhash64("set_key"), "blocks").alias("block")))
    guests = F.lit(-1).cast("long")
    single = _link_blocks(rows.where("blocks = 1").withColumn("guests", guests), percent)
    spread = rows.where("blocks > 1")
    if spread.isEmpty():
        return materialise(single).select(F.col("a").alias("node"), F.col("b").alias("root"))
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    # A leader is the first member of its share of the cluster, so there are few whatever the cluster's size.
    share = F.pmod(F.xxhash64("set_key", F.lit(1)), F.lit(LEADERS))
    chosen = spread.groupBy("cluster", share.alias("share")).agg(F.min("set_key").alias("set_key"))
    leaders = spread.join(chosen.select("cluster", "set_key"), ["cluster", "set_key"]).drop("block")
    columns = ["cluster", "block", "set_key", "shingles"]
    met = spread.select(columns).unionByName(leaders.select("cluster", every_block, "set_key", "shingles"))
    links = materialise(_link_blocks(met.withColumn("guests", guests), percent))
    roots = links.select(F.col("a").alias("node")).distinct().join(connected_components(links), "node", "left").select(
        F.col("node").alias("set_key"), F.coalesce("root", "node").alias("root"))
    placed = spread.select("cluster", "set_key").distinct().join(roots, "set_key")
    main = placed.groupBy("cluster", "root").count().groupBy("cluster").agg(F.max_by("root", "count").alias("main"))
    apart = placed.join(main, "cluster").where("root != main").select("cluster", "set_key")
    groups = apart.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("groups"))
    visitors = spread.drop("block").join(apart, ["cluster", "set_key"]).join(groups, "cluster").withColumn(
        "guests", F.pmod(F.xxhash64("set_key", F.lit(2)), "groups"))
    hosts = spread.join(groups, "cluster").withColumn(
        "guests", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)))
    met = hosts.select(*columns, "guests").unionByName(
        visitors.select("cluster", every_block, "set_key", "shingles", "guests"))
    joined = connected_components(links.unionByName(_link_blocks(met, percent)))
    return materialise(single).select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(joined)


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(doc_id, set_key, group_key, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked where their sets of ``width``-word shingles overlap by ``percent`` of
    their union.  ``component_id`` is the smallest id reachable, ``kept`` marks that document.
    """
    rows = materialise(sketches(docs, width))
    sets = materialise(rows.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens"),
        F.first("sketch").alias("sketch")))
    clusters = connected_components(candidate_links(sets))
    roots = confirmed_components(docs, sets, clusters, width, percent).where("node != root")
    placed = sets.select("set_key", "doc_id").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "set_key", "doc_id", F.coalesce("root", "set_key").alias("root"))
    least = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_set = placed.join(least, "root").select("set_key", F.col("root").alias("group_key"), "component_id")
    component = F.coalesce("component_id", "doc_id")
    return rows.select("doc_id", "set_key", "n_shingles").join(of_set, "set_key", "left").select(
        "doc_id", "set_key", "group_key", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near duplicates; rows with wordless texts all stay."""
    names = docs.columns
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])
    doc_id, text = f"c{names.index('doc_id')}", f"c{names.index('text')}"
    found = near_duplicates(plain.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), width, percent)
    kept = found.where("group_key IS NOT NULL").groupBy("group_key").agg(
        F.min(F.struct("doc_id", "set_key")).alias("k")).select(
        F.col("k.doc_id").alias("kept_id"), F.col("k.set_key").alias("kept_key"))
    keyed = shingle_keys(plain, width, text)
    same = (keyed.set_key == kept.kept_key) & keyed[doc_id].eqNullSafe(kept.kept_id)
    one = keyed.join(kept, same).dropDuplicates(["set_key", doc_id]).select(*plain.columns)
    wordless = plain.where(~F.coalesce(F.col(text).rlike(r"[^\x09-\x0D\x20]"), F.lit(False)))
    return one.unionByName(wordless).select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(names)])


def duplicate_groups(spark, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, on shingles of four words."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs, width=4).select("doc_id", "n_shingles", "component_id", "kept")
