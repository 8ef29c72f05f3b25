"""Directory listings, small metadata files and staged overwrites on any file system that Spark supports."""

from __future__ import annotations

import json
import time
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple
from urllib.parse import quote

from pyspark.sql import SparkSession

from claimsift.runtime import require_path


class JsonFolder:
    """A directory of small JSON documents, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, require_path(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The normalized, fully qualified path."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    @property
    def name(self) -> str:
        """The final path component."""
        return self._hadoop_path(self.uri).getName()

    @property
    def parent(self) -> JsonFolder:
        """The parent directory."""
        return JsonFolder(
            self._spark, self._hadoop_path(self.uri).getParent().toString()
        )

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob, returning 0 if the directory does not exist."""
        return len(self._glob(pattern))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob."""
        return sorted(status.getPath().getName() for status in self._glob(pattern))

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._hadoop_path(self.path))

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._fs.isFile(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        entry = self._hadoop_path(self.path, f"./{name}")
        return self._fs.isDirectory(entry.getParent()) and self._fs.exists(entry)

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON document."""
        stream = self._fs.open(self._hadoop_path(self.path, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def first_bytes(self, num_bytes: int) -> bytes:
        """Read the first ``num_bytes`` of the file at this path, decompressing it if its extension matches a codec."""
        path = self._hadoop_path(self.path)
        compress_package = self._spark._jvm.org.apache.hadoop.io.compress
        codec = compress_package.CompressionCodecFactory(self._fs.getConf()).getCodec(
            path
        )
        stream = (
            codec.createInputStream(self._fs.open(path))
            if codec
            else self._fs.open(path)
        )
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def add_json(self, name: str, value: Any) -> None:
        """Create a JSON document atomically by writing a temporary file and renaming it."""
        temp_path = self._hadoop_path(self.path, f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._hadoop_path(self.path, name)
        ):
            raise FileExistsError(f"Another writer created {self.path}/{name}")

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if ``new_name`` already exists."""
        source, target = (
            self._hadoop_path(self.path, f"./{entry}") for entry in (name, new_name)
        )
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Only use this for entries that the caller has just created."""
        self._fs.delete(self._hadoop_path(self.path, name), True)

    def _glob(self, pattern: str) -> Any:
        return self._fs.globStatus(self._hadoop_path(self.path, pattern)) or []


class ListingSummary(NamedTuple):
    """The number of data files, an example path, and a fingerprint that changes if any file does."""

    files: int
    example: str | None
    fingerprint: int | None


def summarize_files(
    spark: SparkSession, path: str, pattern: str = "*"
) -> ListingSummary:
    """Summarize the non-empty files at or under ``path`` whose names match a glob, without opening them."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    agg_exprs = (
        "count(*)",
        "min(path)",
        "bit_xor(xxhash64(path, length, modificationTime))",
    )
    return ListingSummary(
        *reader.load(require_path(path), "binaryFile").selectExpr(*agg_exprs).first()
    )


def require_files(spark: SparkSession, path: str, pattern: str) -> None:
    """Raise if no non-empty file matches, since a directory in another format would otherwise read as an empty table."""
    if not summarize_files(spark, path, pattern).files:
        raise FileNotFoundError(f"No file with content below {path} matches {pattern}")


def _pending_name(name: str) -> str:
    # Spark treats any name containing an equals sign as a partition directory, even with a leading underscore.
    return f"_ready-{quote(name, safe='')}"


def _promote_pending_version(parent: JsonFolder, name: str) -> None:
    """Move an entry's pending version into place, if there is one, keeping the current one as a timestamped backup."""
    if not parent.has(_pending_name(name)):
        return
    if parent.has(name):
        backup_suffix = (
            f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:6]}"
        )
        parent.rename(name, f"_superseded-{name.replace('=', '-')}-{backup_suffix}")
    parent.rename(_pending_name(name), name)


@contextmanager
def atomic_overwrite(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``path`` once the block succeeds.

    The existing output stays in place until then, so it can be an input to the new one and is unaffected by a
    failure. Afterwards it is kept as a backup next to the new output. Staging and backup directories have names that
    table readers ignore. Raises if ``path`` contains anything but a previous output. Only one writer at a time is
    supported.

    The staging directory is marked as ready before the old output is moved. If the process crashes between the two
    renames, :func:`resolve_committed_path` finds the new version, and the next writer completes the swap.
    """
    target = JsonFolder(spark, path)
    parent = target.parent
    name = target.name
    staging_name = f"_staging-{uuid.uuid4().hex}"
    if target.is_file() or target.count("[^_]*") > target.count(
        "{part-[0-9]*,*=*,.*.crc}"
    ):
        raise FileExistsError(
            f"{target.path} holds something other than an earlier output, and is left alone"
        )
    _promote_pending_version(parent, name)
    try:
        yield f"{parent.path}/{staging_name}"
    except BaseException:
        parent.remove(staging_name)
        raise
    if parent.has(name):
        parent.rename(staging_name, _pending_name(name))
        _promote_pending_version(parent, name)
    else:
        parent.rename(staging_name, name)


def resolve_committed_path(spark: SparkSession, path: str) -> str:
    """Return the path of the last committed output: ``path``, or the pending version if the writer crashed mid-swap."""
    target = JsonFolder(spark, path)
    if target.exists():
        return target.path
    parent = target.parent
    pending_name = _pending_name(target.name)
    return f"{parent.path}/{pending_name}" if parent.has(pending_name) else target.path


class CommitLog:
    """A single-writer log of numbered JSON document versions. Appending a version commits the files it references."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = JsonFolder(spark, path)
        # Versions are contiguous, so find the latest by exponential search instead of listing them all.
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        self._version = bisect_left(
            range(1, upper_bound), True, upper_bound // 2, key=self._lacks
        )
        self.latest: Any = (
            self._folder.read_json(self._name(self._version)) if self._version else None
        )

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"

    def _lacks(self, version: int) -> bool:
        return not self._folder.has(self._name(version))

    def append(self, value: Any) -> None:
        """Commit ``value`` as the latest version."""
        self._folder.add_json(self._name(self._version + 1), value)
        self._version, self.latest = self._version + 1, value
