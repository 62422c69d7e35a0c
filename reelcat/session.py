"""Session-level settings the jobs rely on: the shared checkpoint and output folders."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``; it is only set here when it is
    unset, to ``fallback`` (a folder the caller chose, for example in tests).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    target = configured or fallback
    if not target:
        raise RuntimeError("spark.checkpoint.dir is unset; name a shared folder for checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where jobs without an explicit output folder write."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def catalogue_folder(spark: SparkSession, job: str) -> str:
    """The catalogue that ``spark.reelcat.catalogue`` names, or a fresh folder for ``job`` where it is unset."""
    return spark.conf.get("spark.reelcat.catalogue", None) or new_run_folder(spark, job)


def new_run_folder(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh output folder for one run of ``job`` under ``root`` (the warehouse by default)."""
    base = (root or warehouse_root(spark)).rstrip("/")
    return f"{base}/reelcat_runs/{job}-{uuid.uuid4().hex[:12]}"


def folder_catalogue(spark: SparkSession, job: str, folder: str) -> str:
    """The catalogue that ``spark.reelcat.catalogue`` names, or the one kept in the warehouse for the feed in ``folder``."""
    named = spark.conf.get("spark.reelcat.catalogue", None)
    return named or f"{warehouse_root(spark)}/reelcat_catalogues/{job}-{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
