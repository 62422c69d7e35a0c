"""The streaming load across a restart, the CSV readers and the JDBC sink."""

import pytest
from pyspark.sql import functions as F

from reelcat.plans import load
from reelcat.plans import queries as q
from reelcat.sources import csv_feed
from reelcat.sources.feed import read_csv_lines


def table_rows(store, name):
    return sorted(tuple(r) for r in store.read(name).collect())


def test_csv_lines_parse_like_the_csv_files(spark, scratch, data_dir):
    lines = read_csv_lines(spark, f"{data_dir}/sf0.01")
    folder = f"{scratch}/csv_files"
    for name in [r[0] for r in lines.select("file_name").distinct().collect()]:
        one = lines.where(F.col("file_name") == name).orderBy("line_no").select("line")
        one.coalesce(1).write.text(f"{folder}/{name}")
    from_files = csv_feed.read_feed_csv(spark, f"{folder}/*/*.txt")
    from_lines = csv_feed.parse_csv_lines(lines).drop("line_id")
    assert sorted(map(tuple, from_files.collect()), key=repr) == sorted(map(tuple, from_lines.collect()), key=repr)
    inferred = dict(csv_feed.read_feed_csv_inferred(spark, f"{folder}/*/*.txt").dtypes)
    assert inferred["numVotes"] == "int" and inferred["averageRating"] == "double"
    assert inferred["tconst"] == "string" and inferred["characters"] == "string"


def test_csv_quoting_and_nulls(spark):
    # A made-up export line with quoted commas, doubled quotes, bare \N, empty and quoted-empty fields.
    line = ('1,"Doe, ""J""",NA,None,"",,1.0,tt1,movie," x ",O,90,"Drama,Comedy",7.5,12,\\N,\\N,2,nm1,actor,'
            '\\N,"[""Doe, Jane"",""Self""]",Ann,19xx,\\N,actor,tt1')
    lines = spark.createDataFrame([(1, "f.csv", 1, "header"), (2, "f.csv", 2, line)],
                                  "line_id long, file_name string, line_no int, line string")
    r = csv_feed.parse_csv_lines(lines).first()
    assert r.line_id == 2 and r.title == 'Doe, "J"' and r.region == "NA" and r.language == "None"
    assert r.types == "" and r.attributes is None and r.is_original_title is True
    assert r.primary_title == " x " and r.genres == "Drama,Comedy" and r.avg_rating == 7.5
    assert r.characters == '["Doe, Jane","Self"]' and r.birth_year is None and r.directors is None


def test_csv_inference_types_columns_by_header(spark, data_dir):
    df = q.csv_scan_infer(spark, f"{data_dir}/sf0.01")
    types = dict(df.dtypes)
    assert types["numVotes"] == "int" and types["averageRating"] == "double" and types["tconst"] == "string"
