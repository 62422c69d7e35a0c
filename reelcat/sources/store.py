"""The stored catalogue: eight Parquet tables, the mart and the batch log under one folder.

Tables are created and scanned by name with their declared schemas.  Writes either
replace tables or append new rows; the load jobs only ever append rows whose key is
new, so a stored row is never rewritten.

A replaced table is written beside its old version, and one small file appended to the
version table then makes the new versions current, all at once.  Old versions stay, so
whoever reads one can finish.  One job at a time may write to a catalogue.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.schemas import (
    CATALOGUE_SCHEMAS,
    CATALOGUE_TABLES,
    FEED_COLUMNS,
    MART_SCHEMA,
    MART_TABLE,
    UPDATES_TEXT_SCHEMA,
    table_schema,
)

BATCH_LOG = "_applied_batches"
RECEIVED_LINES = "_received_lines"  # delta lines received by the stream before their batch was applied
LATE_LINES = "_late_lines"  # delta lines received after it
LOADED_LINES = "_loaded_lines"  # positions of the lines that applied batches held
PLANNED_GAINS = "_planned_gains"  # rows that a batch adds to each table, noted before they are added
QUARANTINE = "_quarantined_lines"  # faulty lines with the rules they break
MART_PAIRS = "_mart_pairs"  # (genre, title) pairs that the mart has counted, with the batch that brought them
MART_LOG = "_mart_log"  # what each merged batch changed in the mart
MART_MERGED = "_mart_merged"  # batches that the mart holds
VERSIONS = "_versions"
VERSIONS_SCHEMA = "version long, table_name string, folder string"
FIRST_VERSION = "first"
BATCH_LOG_SCHEMA = T.StructType(
    [T.StructField("batch_no", T.IntegerType()), T.StructField("accepted", T.BooleanType())]
    + [T.StructField(f"new_{t}", T.LongType()) for t in CATALOGUE_TABLES])

_QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("batch_no", T.IntegerType()), T.StructField("src_pos", T.LongType()),
     T.StructField("rules", T.ArrayType(T.StringType()))] + [T.StructField(c, T.StringType()) for c in FEED_COLUMNS])

_SCHEMAS = {**CATALOGUE_SCHEMAS, MART_TABLE: MART_SCHEMA, BATCH_LOG: BATCH_LOG_SCHEMA,
            RECEIVED_LINES: UPDATES_TEXT_SCHEMA, LATE_LINES: UPDATES_TEXT_SCHEMA, QUARANTINE: _QUARANTINE_SCHEMA,
            LOADED_LINES: table_schema(("src_pos", "long"), ("batch_no", "int")),
            PLANNED_GAINS: table_schema(("table_name", "string"), ("batch_no", "int"), ("new_rows", "long")),
            MART_PAIRS: table_schema(("genre", "string"), ("tconst", "string"), ("batch_no", "int")),
            MART_LOG: table_schema(("batch_no", "int"), ("genre", "string"), ("new_titles", "long"), ("num_votes", "long")),
            MART_MERGED: table_schema(("batch_no", "int"))}
_PARTITIONED_BY = dict.fromkeys([RECEIVED_LINES, LATE_LINES], ["batch_no"])


class CatalogueStore:
    """Named Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._version, self._current = self._read_versions()

    def _read_versions(self) -> tuple[int, dict[str, str]]:
        """The newest version number and the current folder of each replaced table; one row a table is collected."""
        try:
            versions = self.spark.read.schema(VERSIONS_SCHEMA).parquet(f"{self.root}/{VERSIONS}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        newest = versions.groupBy("table_name").agg(F.max(F.struct("version", "folder")).alias("v"))
        rows = newest.select("table_name", "v.version", "v.folder").collect()
        return max((r.version for r in rows), default=0), {r.table_name: r.folder for r in rows}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}/{self._current.get(name, FIRST_VERSION)}"

    def stream_checkpoint(self) -> str:
        """Where the stream remembers the files that it has put into the current received lines."""
        return f"{self.root}/_stream_checkpoint/{self._current.get(RECEIVED_LINES, FIRST_VERSION)}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.schema(_SCHEMAS[name]).parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return True

    def empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], _SCHEMAS[name])

    def forget_batches(self) -> dict[str, DataFrame]:
        """Empty tables for all that is known about applied batches, to go with a catalogue loaded anew."""
        return {n: self.empty(n) for n in (BATCH_LOG, RECEIVED_LINES, LATE_LINES, LOADED_LINES, PLANNED_GAINS, QUARANTINE)}

    def create_empty(self, names: list[str] | None = None) -> None:
        """Create tables empty with their declared schemas, replacing any old ones."""
        self.replace({n: self.empty(n) for n in names} if names else {
            n: self.empty(n) for n in CATALOGUE_TABLES} | self.forget_batches())

    def read(self, name: str) -> DataFrame:
        """Scan a stored table by name; a table never written reads as empty."""
        if not self.exists(name):
            return self.empty(name)
        stored = self.spark.read.schema(_SCHEMAS[name]).parquet(self.path(name))
        return stored.select(*_SCHEMAS[name].fieldNames())

    def _write(self, df: DataFrame, name: str, path: str) -> None:
        writer = df.select(*_SCHEMAS[name].fieldNames()).write.mode("append")
        writer.partitionBy(*_PARTITIONED_BY.get(name, [])).parquet(path)

    def replace(self, tables: dict[str, DataFrame]) -> None:
        """Replace all of ``tables`` or, after a stop, none of them."""
        folder = uuid.uuid4().hex
        for name, df in tables.items():
            self._write(df, name, f"{self.root}/{name}/{folder}")
        rows = [(self._version + 1, name, folder) for name in tables]
        self.spark.createDataFrame(rows, VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/{VERSIONS}")
        self._version += 1
        self._current |= dict.fromkeys(tables, folder)

    def overwrite(self, name: str, df: DataFrame) -> None:
        self.replace({name: df})

    def append(self, name: str, df: DataFrame) -> None:
        self._write(df, name, self.path(name))

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in CATALOGUE_TABLES}

    def row_counts(self) -> DataFrame:
        """(table_name, row_count) for the eight catalogue tables."""
        parts = [self.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count") for n in CATALOGUE_TABLES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def applied_batches(self) -> DataFrame:
        return self.read(BATCH_LOG)

    def late_lines(self) -> DataFrame:
        """(batch_no, late_lines): lines that came after their batch had been applied, and so weren't loaded."""
        return self.read(LATE_LINES).groupBy("batch_no").agg(F.count("*").alias("late_lines"))

    def record_batches(self, rows: list[list]) -> None:
        """Append log rows (batch_no, accepted, new_<table>...) for batches just applied."""
        self.spark.createDataFrame(rows, BATCH_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.path(BATCH_LOG))
