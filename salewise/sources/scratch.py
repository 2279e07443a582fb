"""Where jobs put intermediate data: the cluster's shared checkpoint folder.

On a cluster, jobs never pick a machine-local folder: they read ``spark.checkpoint.dir``
(or the directory set with ``SparkContext.setCheckpointDir``) from the session and create
a fresh, uniquely named folder below it for each run.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    On a cluster it must be configured (``spark.checkpoint.dir``); a session with a
    ``local`` master runs on one machine, so there a temporary folder is set when none is.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d and sc.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="salewise-checkpoints-")
        sc.setCheckpointDir(d)
    if not d:
        raise RuntimeError(
            "No checkpoint folder configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder shared by all executors."
        )
    return d.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/salewise-{purpose}-{uuid.uuid4().hex[:12]}"


def at_once(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps that don't need each other at the same time, so that small ones don't leave executors idle; returns their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def stage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the checkpoint root and
    return it read back: the lineage is cut, the rows are computed once, and later
    steps read them columnar (with pruning) instead of recomputing them. A lost
    executor only loses the step it was running.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
