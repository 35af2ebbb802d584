"""Helpers for the Hadoop file system that Spark reads and writes, for any URI scheme.

These handle paths, markers and manifests. Table data is only ever copied by Spark.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from ringledger.functions.object_keys import SUCCESS_MARKER

# These schemes rename a folder atomically, whatever its size. Object stores copy file by file.
RENAMING_SCHEMES = ("file", "hdfs")


def glob_escape(path: str) -> str:
    """Escape ``path`` so that it matches literally in a Hadoop glob."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


class Folder:
    """A folder whose files are accessed by relative path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._new_path(path).getFileSystem(hadoop_conf)
        self._claimed: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified(self) -> str:
        """Return the absolute path with its scheme, as it appears in Spark's file listings."""
        return self._files.makeQualified(self._locate("")).toString().rstrip("/")

    def holds(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths that match a glob."""
        statuses = self._files.globStatus(
            self._new_path(f"{glob_escape(self.path)}/{pattern}")
        )
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in statuses or ())
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def finished(self, pattern: str = "*") -> list[str]:
        """Return the folders that match a glob and contain a success marker."""
        markers = self.names(f"{pattern}/{SUCCESS_MARKER}")
        return [marker.removesuffix(f"/{SUCCESS_MARKER}") for marker in markers]

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file, or ``None`` if it does not exist."""
        if not self.holds(name):
            return None
        stream = self._files.open(self._locate(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        stream = self._files.create(self._locate(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def claim(self, name: str) -> None:
        """Create a subfolder that :meth:`release` can delete. Do nothing if it already exists."""
        if not self.holds(name):
            self._files.mkdirs(self._locate(name))
            self._claimed.add(name)

    def release(self, name: str) -> None:
        """Delete a subfolder only if this instance created it with :meth:`claim`."""
        if name in self._claimed:
            self._files.delete(self._locate(name), True)
            self._claimed.remove(name)

    def temporary(self) -> str:
        """Create a subfolder that is deleted on application exit, and return its name."""
        name = f"temporary-{uuid.uuid4().hex}"
        temp_path = self._locate(name)
        self._files.mkdirs(temp_path)
        self._files.deleteOnExit(temp_path)
        return name

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield the name of a new subfolder that listings skip, and delete it on context exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        self.claim(name)
        try:
            yield name
        finally:
            self.release(name)

    def rename_staged(self, name: str, target: str) -> bool:
        """Try to rename a folder in this instance's :meth:`staging`, returning ``True`` on success.

        Never overwrites or copies: the target must not exist, and renames must be atomic.
        """
        is_owned = name.partition("/")[0] in self._claimed
        can_rename = self._files.getUri().getScheme() in RENAMING_SCHEMES
        if not (is_owned and can_rename) or self.holds(target):
            return False
        self._files.mkdirs(self._locate(target).getParent())
        return self._files.rename(self._locate(name), self._locate(target))

    def _locate(self, name: str) -> JavaObject:
        return self._new_path(self / name)
