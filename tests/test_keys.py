"""Dense ids in key order, whatever the partitioning of the input."""

import pytest
from pyspark.sql import functions as F

from reelcat.operators.keys import assign_ids, lookup, new_keys, number_rows


def test_ids_are_dense_and_follow_key_order(spark):
    keys = spark.range(0, 20_000).select(F.format_string("k%07d", (F.col("id") * 7919) % 20_000).alias("k"))
    ids = assign_ids(keys.repartition(13), ["k"], "kid", start=101)
    rows = sorted((r.k, r.kid) for r in ids.collect())
    assert [kid for _, kid in rows] == list(range(101, 20_101))


def test_numbering_counts_rows_across_row_groups(spark, scratch):
    path = f"{scratch}/row_groups"
    data = spark.range(0, 50_000).select(F.col("id").alias("v"), F.repeat(F.lit("x"), 50).alias("pad"))
    # Small row groups, so that several row groups share a file.
    data.repartitionByRange(4, "v").sortWithinPartitions("v").write.option("parquet.block.size", 65536).parquet(path)
    numbered = number_rows(spark.read.parquet(path), "n", start=0)
    assert all(r.n == r.v for r in numbered.select("n", "v").collect())


def test_new_keys_keeps_only_unstored_keys(spark):
    stored = spark.createDataFrame([("a",), ("b",)], "k string")
    batch = spark.createDataFrame([("b", 1), ("c", 2), ("c", 3)], "k string, v int")
    assert sorted(tuple(r) for r in new_keys(batch, stored, ["k"]).collect()) == [("c", 2), ("c", 3)]


def test_a_key_without_an_id_is_an_error(spark):
    genres = spark.createDataFrame([(7, "Drama")], "genre_id long, name string")
    pairs = spark.createDataFrame([("Drama",), ("Noir",)], "genre string")
    assert lookup(pairs.limit(1), genres, {"genre": "name"}, "genre_id").collect() == [("Drama", 7)]
    with pytest.raises(Exception, match="no genre_id is stored for genre = Noir"):
        lookup(pairs, genres, {"genre": "name"}, "genre_id").collect()
