"""The shared folder where jobs keep the tables they write."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

from estatelens.sources.storage import join_path, unique_name


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor sees.  Only
    a local session without it gets a private folder, which is then registered
    as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="estatelens-"))
    return sc.getCheckpointDir()


def work_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's tables."""
    return join_path(checkpoint_root(spark), "estatelens", unique_name(name))


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and continue from there.

    Used where one intermediate result feeds several later steps: without it
    Spark would plan (and run) the whole upstream pipeline once per use.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
