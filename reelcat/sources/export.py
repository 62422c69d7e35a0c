"""JSON export of the keyed answers: one JSON object per endpoint, keys in position order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.schemas import NULL_TOKEN


def answers_as_json(entries: DataFrame) -> DataFrame:
    """(endpoint, json): each endpoint's entries as one JSON object ordered by position.

    An endpoint's object is built in one task, like the single response it replaces;
    its size is that of the answer (at most the top-k, or the genre vocabulary).  A NULL label
    becomes the key ``null``, or the feed's own NULL token where the text ``null`` is a label too.
    """
    ordered = F.array_sort(F.collect_list(F.struct("position", "label", "value")))
    answers = entries.groupBy("endpoint").agg(ordered.alias("entries"))
    missing = F.when(F.exists("entries", lambda e: F.coalesce(e["label"] == "null", F.lit(False))), NULL_TOKEN).otherwise("null")
    as_map = F.map_from_entries(F.transform("entries", lambda e: F.struct(F.coalesce(e["label"], "missing"), e["value"])))
    return answers.withColumn("missing", missing).select("endpoint", F.to_json(as_map).alias("json"))


def write_answers_json(entries: DataFrame, folder: str) -> None:
    """Write one JSON document per endpoint under ``folder/endpoint=<name>/``; ``folder`` must be new."""
    answers_as_json(entries).write.partitionBy("endpoint").text(folder)
