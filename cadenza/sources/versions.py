"""Versioned table folders: each write goes to a new `v=<time>-<id>` folder
and readers take the newest one with a _SUCCESS marker, so a new version
replaces the old one for readers without anything being deleted, and an
interrupted write is never read."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def new_version(folder: str) -> str:
    return f"{folder.rstrip('/')}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The newest version folder holding a _SUCCESS marker."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory() and s.getPath().getName().startswith("v=")),
        reverse=True,
    )
    for name in names:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}/_SUCCESS")):
            return f"{folder.rstrip('/')}/{name}"
    return None
