"""Reading the project's tables and choosing a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.schemas import FEED_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def feed_as_text(feed: DataFrame, keep: list[str]) -> DataFrame:
    """Feed records with every feed field cast to text, as a parsed JSON Lines file holds
    them; conversions then treat archived and freshly parsed records alike."""
    return feed.select(*keep, *[F.col(c).cast("string").alias(c) for c in FEED_COLUMNS])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    On a local-mode session without one, a fresh folder is created and set, so tests and
    single-machine runs work; a cluster session without the setting is refused.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if named and not current:
        spark.sparkContext.setCheckpointDir(named)
    if named or current:
        return named or current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def kept_folder(spark: SparkSession, name: str) -> str:
    """The folder below the shared checkpoint root of a table that every run adds to."""
    return f"{checkpoint_root(spark).rstrip('/')}/orderlake/{name}"


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared checkpoint root for one run's outputs."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/orderlake/{purpose}-{uuid.uuid4().hex}"
