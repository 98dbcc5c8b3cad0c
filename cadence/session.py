"""Session helpers: shared work folders and lineage cuts.

Jobs that materialise intermediate results write them under the folder the
cluster names in ``spark.checkpoint.dir``, a location every executor can
reach.  The setting is read from the session; only a local session without
one gets a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if missing.

    A local session without ``spark.checkpoint.dir`` gets a fresh temporary
    folder; a cluster session without it is an error, since a machine-local
    folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current is None and configured:
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    if current is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        folder = tempfile.mkdtemp(prefix="cadence-ckpt-")
        sc.setCheckpointDir(folder)
        return folder
    return configured or current


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job, under the shared root."""
    root = checkpoint_root(spark)
    return os.path.join(_plain(root), "cadence-work", f"{name}-{uuid.uuid4().hex[:12]}")


def _plain(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows and partitioning as
    earlier ones (for example non-deterministic tags), and to make long jobs
    survive the loss of an executor without recomputing from the sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def by_range(df: DataFrame, columns: list, tasks: int | None = None) -> DataFrame:
    """``df`` dealt into ranges of ``columns``.

    Without ``tasks`` the exchange starts at the session's partition count
    (``spark.sql.adaptive.coalescePartitions.initialPartitionNum`` where set,
    else ``spark.sql.shuffle.partitions``), and adaptive execution merges
    small ranges by their measured size.
    """
    return df.repartitionByRange(*([tasks] if tasks else []), *columns)


def task_count(spark: SparkSession) -> int:
    """How many tasks share work whose time depends on the number of files, not on their size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
