"""Directory operations on any Hadoop-compatible file system, so no cloud SDK is needed."""

from __future__ import annotations

import fnmatch
import os
import re
from functools import cache, reduce

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters in a path, for readers that treat paths as patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _glob_local(directory: str, pattern: str, *subpatterns: str) -> list[str]:
    """Return the relative paths that match one glob pattern per directory level, excluding hidden entries."""
    try:
        names = [
            name
            for name in fnmatch.filter(os.listdir(directory), pattern)
            if not name.startswith((".", "_"))
        ]
    except (FileNotFoundError, NotADirectoryError):
        return []
    if not subpatterns:
        return names
    return [
        f"{name}/{path}"
        for name in names
        for path in _glob_local(f"{directory}/{name}", *subpatterns)
    ]


@cache
def _get_java_member(jvm, name: str, *members: str):
    """Look up a Java class or one of its static methods. Cached because each lookup takes Py4J round trips."""
    return reduce(getattr, members, getattr(jvm, name))


class Folder:
    """A file system location, given as a path or URI. It need not exist."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._new_path = _get_java_member(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(path).toString()

    def __truediv__(self, relative_path: str) -> Folder:
        return self._at(f"{self.uri}/{relative_path}" if relative_path else self.uri)

    @property
    def parent(self) -> Folder:
        return self._at(self.uri.rpartition("/")[0])

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file at this location."""
        return self._fs.getFileStatus(self._path).getLen()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._path)

    def shares_file_system(self, other: Folder) -> bool:
        """Return whether ``other`` is on the same file system, so files can be renamed between the two."""
        return self._fs.getUri().equals(other._fs.getUri())

    def rename(self, target: Folder) -> None:
        """Move this directory or file to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        target.parent.create()
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.uri} to {target.uri}")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file in this directory. The file must not already exist."""
        stream = self._fs.create((self / name)._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._fs.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, excluding those that Spark treats as hidden."""
        if self.uri.startswith("file:"):
            # Hadoop would stat every entry it traverses, which is slow for tables with many partitions.
            return sorted(
                _glob_local(re.sub("^file:/+", "/", self.uri), *pattern.split("/"))
            )
        statuses = self._fs.globStatus(
            self._new_path(f"{escape_glob(self.uri)}/{pattern}")
        )
        if not statuses:
            return []
        # Concatenate the paths in the JVM to avoid one Py4J round trip per entry.
        paths = _get_java_member(
            self._jvm, "org.apache.hadoop.fs.FileUtil", "stat2Paths"
        )(statuses)
        joined = _get_java_member(
            self._jvm, "scala.runtime.ScalaRunTime", "genericWrapArray"
        )(paths).mkString("\0")
        matches = (
            path.split("/")[-1 - pattern.count("/") :] for path in joined.split("\0")
        )
        return sorted(
            "/".join(names)
            for names in matches
            if not any(name.startswith((".", "_")) for name in names)
        )

    def partitions(self) -> list[str]:
        """Return the names of the top-level ``column=value`` partition directories, using a single listing."""
        return self.find("*=*")

    def partition_columns(self) -> list[str]:
        """Infer the partition columns from the directory layout, outermost first."""
        for partition in self.partitions():
            if children := (self / partition).find("*=*") or (self / partition).find(
                "*.parquet"
            ):
                return [
                    name.split("=")[0]
                    for name in (partition, children[0])
                    if "=" in name
                ]
        return []

    @property
    def _path(self):
        return self._new_path(self.uri)

    def _at(self, uri: str) -> Folder:
        """Return another location on the same file system, reusing the handle to avoid another lookup."""
        other = object.__new__(Folder)
        vars(other).update(vars(self), uri=uri)
        return other


class OwnedFolder(Folder):
    """A directory created by this process. Only these directories may be deleted."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        if self.exists():
            raise FileExistsError(self.uri)
        self.create()

    def remove(self) -> None:
        self._fs.delete(self._path, True)
