"""CSV export files of the feed.

The export quotes a field holding a comma, a quote or surrounding spaces and doubles
inner quotes; ``\\N`` is written bare for NULL, an unquoted empty field is NULL and a
quoted empty field is the empty string.  Spark's CSV reader handles all of this with
``escape='"'`` and ``nullValue='\\N'``; without the escape setting a doubled quote next
to a comma shifts the later columns.

Files can be read straight from storage (``read_feed_csv``), or, when the lines are
already in a table with their file and line number, parsed line by line with
``from_csv`` (``parse_csv_lines``), which keeps each line's id.  No field holds a line
break, so a line is always a whole record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.functions import flag_to_boolean, to_double, to_int
from reelcat.schemas import CSV_HEADER, DOUBLE_COLUMNS, FEED_COLUMNS, FLAG_COLUMNS, INT_COLUMNS

CSV_OPTIONS = {"nullValue": "\\N", "escape": '"', "quote": '"', "sep": ","}

FEED_CSV_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FEED_COLUMNS])
FEED_CSV_TEXT_DDL = ", ".join(f"{c} string" for c in FEED_COLUMNS)


def type_feed_columns(df: DataFrame) -> DataFrame:
    """Feed text typed by the declared schema: whole numbers as int, the rating as double,
    the original-title flag as boolean; text that is not such a number gives NULL.
    Everything else, nconst and the lists included, stays text."""
    cols = []
    for c in df.columns:
        if c in INT_COLUMNS:
            cols.append(to_int(c).alias(c))
        elif c in DOUBLE_COLUMNS:
            cols.append(to_double(c).alias(c))
        elif c in FLAG_COLUMNS:
            cols.append(flag_to_boolean(c).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def read_feed_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read CSV export files by position against the declared feed schema; the header is skipped."""
    raw = spark.read.schema(FEED_CSV_TEXT_SCHEMA).options(header=True, **CSV_OPTIONS).csv(paths)
    return type_feed_columns(raw)


def read_feed_csv_inferred(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read CSV export files by header name, letting Spark infer column types from the values."""
    return spark.read.options(header=True, inferSchema=True, **CSV_OPTIONS).csv(paths)


def feed_from_csv_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines as raw feed lines, by position; ``line_id`` becomes the feed position."""
    data = lines.where(F.col("line_no") > 1)
    parsed = data.select(F.col("line_id").alias("src_pos"), F.from_csv("line", FEED_CSV_TEXT_DDL, CSV_OPTIONS).alias("r"))
    return parsed.select("src_pos", "r.*")


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header lines by position against the declared feed schema, keyed by ``line_id``."""
    return type_feed_columns(feed_from_csv_lines(lines)).withColumnRenamed("src_pos", "line_id")


# Inferred types, narrowest first, each with the test a value must pass to fit it.
_INFERRED = [
    ("int", lambda c: to_int(c).isNotNull()),
    ("bigint", lambda c: c.rlike(r"^\s*[+-]?[0-9]+\s*$") & F.trim(c).try_cast("bigint").isNotNull()),
    ("double", lambda c: to_double(c).isNotNull()),
    ("boolean", lambda c: F.lower(F.trim(c)).isin("true", "false")),
]


def parse_csv_lines_inferred(lines: DataFrame, header_line: int = 1) -> DataFrame:
    """Parse lines by the column names of their own file's header and infer each column's type from its values.

    A column gets the narrowest of int, bigint, double and boolean that every non-NULL
    value fits, else string.  The test is one aggregate over all lines, so inference
    covers every value, not a sample.
    """
    headers = lines.where(F.col("line_no") == header_line).groupBy("file_name").agg(F.min("line").alias("header"))
    data = lines.where(F.col("line_no") != header_line).join(headers, "file_name", "left").withColumn(
        "header", F.coalesce("header", F.lit(",".join(CSV_HEADER))))
    layouts = [r[0] for r in headers.select("header").distinct().orderBy("header").collect()]  # a few column orders
    text = None
    for header in dict.fromkeys([*layouts, ",".join(CSV_HEADER)]):
        schema = ", ".join(f"`{n}` string" for n in _header_names(header))
        part = data.where(F.col("header") == header).select(
            "line_id", F.from_csv("line", schema, CSV_OPTIONS).alias("r")).select("line_id", "r.*")
        text = part if text is None else text.unionByName(part, allowMissingColumns=True)
    names = text.columns[1:]
    checks = []
    for i, n in enumerate(names):
        c = F.col(f"`{n}`")
        checks.append(F.count(c).alias(f"c{i}_present"))
        checks += [F.count_if(c.isNotNull() & ~test(c)).alias(f"c{i}_{kind}") for kind, test in _INFERRED]
    misfits = text.agg(*checks).first().asDict()
    typed = [F.col("line_id")]
    for i, n in enumerate(names):
        # A column without any value stays text, as Spark's own inference does.
        fits = [k for k, _ in _INFERRED if misfits[f"c{i}_{k}"] == 0] if misfits[f"c{i}_present"] else []
        kind = fits[0] if fits else "string"
        c = F.col(f"`{n}`")
        typed.append((F.lower(F.trim(c)) == "true" if kind == "boolean" else F.trim(c).try_cast(kind)
                      if kind != "string" else c).alias(n))
    return text.select(*typed)


def _header_names(header: str) -> list[str]:
    return [h.strip().strip('"') for h in header.split(",")]
