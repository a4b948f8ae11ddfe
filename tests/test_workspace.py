"""Shared folders, path checks and versioned tables."""

from __future__ import annotations

import os

from cardflow import workspace
from cardflow.sources import versioned


def test_same_or_inside():
    assert workspace.same_or_inside("/data/in", "/data/in")
    assert workspace.same_or_inside("/data", "/data/in/clients")
    assert workspace.same_or_inside("/data/in/", "/data/in/a.csv")
    assert not workspace.same_or_inside("/data/in2", "/data/in")
    assert not workspace.same_or_inside("/data/out", "/data/in")
    assert workspace.same_or_inside("file:/data/in", "/data/in/x")
    assert workspace.same_or_inside("s3a://bucket/a", "s3a://bucket/a/b/../c")
    assert not workspace.same_or_inside("s3a://bucket/a", "s3a://other/a")


def test_new_folders_are_distinct_and_under_the_checkpoint_root(spark):
    a = workspace.new_folder(spark, "job")
    b = workspace.new_folder(spark, "job")
    assert a != b
    assert a.startswith(workspace.checkpoint_root(spark))


def test_readers_ignore_a_version_that_never_completed(spark, scratch):
    table = f"{scratch}/t"
    versioned.publish(spark.range(3), table)
    versioned.publish(spark.range(5), table)
    # A version folder without its completion marker, as a crashed write leaves it.
    os.makedirs(versioned.version_path(table, 2))
    assert versioned.committed_versions(spark, table) == [0, 1]
    assert versioned.read_current(spark, table).count() == 5
    assert versioned.read_current(spark, table, below=1).count() == 3
    assert versioned.read_current(spark, f"{scratch}/missing") is None
    assert versioned.publish(spark.range(7), table) == 2
    assert versioned.read_current(spark, table).count() == 7
