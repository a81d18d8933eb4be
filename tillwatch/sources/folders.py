"""Hadoop FileSystem operations that PySpark does not expose."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat every path as a glob."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


class Folder:
    """A directory that may not exist yet. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._java = spark._jvm
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._files.globStatus(
            self._new_path(f"{literal_path(self.path)}/{pattern}")
        )
        if not statuses:
            return []
        # Fetch all paths as one string to avoid a Py4J round trip per path.
        paths = getattr(self._java, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        paths_str = getattr(self._java, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        uris = re.split(r",(?=[\w+.-]+:/)", paths_str[1:-1])
        depth = pattern.count("/") + 1
        return sorted("/".join(uri.split("/")[-depth:]) for uri in uris)

    def make(self, name: str = "") -> None:
        self._files.mkdirs(self._at(name))

    def move(self, src: str, dst: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the destination exists."""
        moved = not self.exists(dst) and self._files.rename(
            self._at(src), self._at(dst)
        )
        # If a directory was created at dst after the existence check, Hadoop moved src into it.
        if not moved or self.exists(f"{dst}/{src.rpartition('/')[2]}"):
            error_cls = FileExistsError if self.exists(dst) else OSError
            raise error_cls(f"could not move {src} to {dst} in {self.path}")

    @contextmanager
    def staged(self, name: str, keep_empty: bool = True) -> Iterator[str]:
        """Yield a hidden staging path and atomically rename it to ``name`` on success."""
        staging_dir = f"_staged-{uuid.uuid4().hex}"
        yield f"{self.path}/{staging_dir}"
        if keep_empty or self.matching(f"{staging_dir}/*"):
            self.make(name.rpartition("/")[0])
            self.move(staging_dir, name)
        else:
            self._files.delete(self._at(staging_dir), False)
