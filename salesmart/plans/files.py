"""Small files in any file system that Spark can reach, read and written by Spark's driver."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class Files:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, path: str):
        place = self._jvm.org.apache.hadoop.fs.Path(path)
        return place, place.getFileSystem(self._conf)

    def full_path(self, path: str) -> str:
        """The path with its file system, which Python code on other machines could not tell from a short one."""
        place, system = self._at(path)
        full = system.makeQualified(place).toString()
        return full.replace("file:/", "file:///", 1) if re.match("file:/[^/]", full) else full

    def write(self, path: str, text: str) -> None:
        """Write a new file whole: readers see all of it or nothing."""
        place, system = self._at(path)
        draft = self._jvm.org.apache.hadoop.fs.Path(place.getParent(), f".{place.getName()}-{uuid.uuid4().hex}")
        out = system.create(draft, False)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()
        if not system.rename(draft, place):
            raise OSError(f"could not write {path}")

    def exists(self, path: str) -> bool:
        place, system = self._at(path)
        return system.exists(place)

    def folders(self, path: str) -> list[str]:
        """Full paths of the folders in a folder; none if there is no such folder."""
        place, system = self._at(path)
        if not system.exists(place):
            return []
        return sorted(status.getPath().toString() for status in system.listStatus(place) if status.isDirectory())

    def remove_own(self, path: str) -> None:
        """Delete a folder that the caller made itself in this run."""
        place, system = self._at(path)
        system.delete(place, True)
