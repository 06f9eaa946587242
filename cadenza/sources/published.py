"""Folders that always show their newest version, with the earlier ones kept beside them.

A new version is written in full under `<folder>-versions` and then takes the folder's
place, while the one that was there moves back under `<folder>-versions`. So a plain read
of the folder never sees two versions, and any earlier one can still be read by time.
Nothing is deleted. A version carries its time in a hidden file, which Spark's readers
skip.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import SparkSession

STAMP = "_version-"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def micros(at: dt.datetime) -> int:
    """Microseconds since 1970 of a time with a zone."""
    return (at - EPOCH) // dt.timedelta(microseconds=1)


class _Files:
    """The file system that holds a folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.fs = self.path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(self, folder: str) -> list[str]:
        path = self.path(folder)
        return [s.getPath().getName() for s in self.fs.listStatus(path)] if self.fs.exists(path) else []

    def version(self, folder: str) -> str | None:
        """The name of the complete version in a folder."""
        names = self.names(folder)
        return next((n[len(STAMP) :] for n in names if n.startswith(STAMP) and "_SUCCESS" in names), None)

    def move(self, source: str, target: str) -> None:
        self.fs.mkdirs(self.path(target).getParent())
        if not self.fs.rename(self.path(source), self.path(target)):
            raise OSError(f"cannot move {source} to {target}")


def publish(spark: SparkSession, folder: str, write: Callable[[str], None], at: dt.datetime | None = None) -> None:
    """Replace what `folder` shows by what `write` puts into the path it is given. The
    version counts as made `at` that time, by default now."""
    folder = folder.rstrip("/")
    files = _Files(spark, folder)
    shown = files.version(folder)
    if shown is None and files.names(folder):
        raise FileExistsError(f"{folder} holds files that are no published version")
    name = f"{micros(at or dt.datetime.now(dt.timezone.utc)):020d}-{time.time_ns():020d}"
    new = f"{folder}-versions/{name}"
    write(new)
    files.fs.create(files.path(f"{new}/{STAMP}{name}")).close()
    if shown is not None:
        files.move(folder, f"{folder}-versions/{shown}")
    files.move(new, folder)


def version_at(spark: SparkSession, folder: str, at: dt.datetime | None = None) -> tuple[str, dt.datetime] | None:
    """The path and time of the newest version not made after `at`."""
    folder = folder.rstrip("/")
    files = _Files(spark, folder)
    places = [folder, *(f"{folder}-versions/{n}" for n in files.names(f"{folder}-versions"))]
    found = [(name, place) for place in places if (name := files.version(place)) and (at is None or int(name[:20]) <= micros(at))]
    if not found:
        return None
    name, place = max(found)
    return place, EPOCH + dt.timedelta(microseconds=int(name[:20]))
