"""Shared storage for written tables, checkpoints and outputs of a run.

Jobs that write intermediate tables or keep streaming progress put them under
the folder the cluster names in ``spark.checkpoint.dir``, which must be on
storage every executor can reach, so work survives the loss of an executor.
Only a local session with no such folder configured gets a fresh temporary one.
"""

from __future__ import annotations

import os
import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh temporary one for an unset local session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CONF} to a folder on shared storage before running on a cluster"
            )
        root = tempfile.mkdtemp(prefix="cardflow-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/cardflow/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """The DataFrame written as Parquet to a fresh folder, once, and read from there."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame to the shared checkpoint folder and cut its lineage.

    Used between rounds of iterative jobs so a lost executor costs one round,
    not the whole history of the plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def same_or_inside(candidate: str, other: str) -> bool:
    """True when ``candidate`` equals ``other`` or contains it (after normalising)."""
    a = _normalise(candidate)
    b = _normalise(other)
    return a == b or b.startswith(a + "/")


def _normalise(path: str) -> str:
    if path.startswith("file://"):
        path = path[len("file://"):]
    elif path.startswith("file:"):
        path = path[len("file:"):]
    if "://" in path:
        scheme, rest = path.split("://", 1)
        authority, _, tail = rest.partition("/")
        return f"{scheme}://{authority}" + posixpath.normpath("/" + tail)
    return os.path.normpath(os.path.abspath(path))
