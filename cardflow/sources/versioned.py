"""Tables replaced atomically by writing numbered versions side by side.

A table folder holds ``version=<n>`` sub-folders. Publishing writes the next
number in full; Spark's commit protocol drops ``_SUCCESS`` into it only after
every file is in place. Readers take the highest version with ``_SUCCESS``,
so they see either the old table or the new one, never a mix, and a failed
publish leaves the previous version current. Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers under a table folder whose write completed, ascending."""
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/{_PREFIX}{version:08d}"


def publish(df: DataFrame, table_dir: str, version: int | None = None) -> int:
    """Write ``df`` as the next version (or the given one) of the table; return its number."""
    spark = df.sparkSession
    if version is None:
        existing = committed_versions(spark, table_dir)
        version = (existing[-1] + 1) if existing else 0
    df.write.mode("overwrite").parquet(version_path(table_dir, version))
    return version


def read_current(spark: SparkSession, table_dir: str, below: int | None = None) -> DataFrame | None:
    """The latest committed version (optionally the latest below a number), or None."""
    versions = committed_versions(spark, table_dir)
    if below is not None:
        versions = [v for v in versions if v < below]
    if not versions:
        return None
    return spark.read.parquet(version_path(table_dir, versions[-1]))
