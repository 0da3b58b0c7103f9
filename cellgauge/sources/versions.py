"""Atomic, versioned commits on any Hadoop file system.

A job writes its data to a new directory, then publishes a small numbered JSON manifest that points
to it. Readers use the highest-numbered manifest. An interrupted job publishes nothing, and files
are never deleted, so running readers keep their snapshot. Each location should have one writer at
a time; a commit based on a stale manifest fails rather than causing a lost update.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file system path resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def address(self) -> str:
        """Return the percent-encoded URI authority and absolute path."""
        uri = self._files.makeQualified(self._path).toUri()
        return (uri.getRawAuthority() or "") + uri.getRawPath()

    def uri(self) -> str:
        """Return the fully qualified, encoded URI, which resolves identically on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def count_matches(self) -> int:
        """Count the files and directories matching this path as a glob."""
        return len(self._files.globStatus(self._path) or ())

    def matching_files(self) -> list[str]:
        """List the URIs of the files matching this path as a glob."""
        matches = self._files.globStatus(self._path) or ()
        return [
            entry.getPath().toUri().toString() for entry in matches if entry.isFile()
        ]

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def last_match(self) -> str | None:
        """Return the name of the last glob match, if any. Relies on Hadoop sorting the matches."""
        matches = self._files.globStatus(self._path)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, target: Location) -> None:
        """Rename this file or directory, failing if the target already exists."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"Another job has written {target.address()}")


class Versions:
    """The published versions of one table, index or model."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, relative_path: str) -> str:
        """Resolve a relative path against the store root."""
        return f"{self.root}/{relative_path}"

    @staticmethod
    def new_folder() -> str:
        """Generate a unique data directory path for the next version, relative to the root."""
        return f"data/{uuid.uuid4().hex}"

    def current_file(self) -> str | None:
        """Return the path of the latest manifest, or ``None`` if none is published."""
        name = Location(self.spark, self.path("versions/*.json")).last_match()
        return self.path(f"versions/{name}") if name else None

    def current(self) -> dict[str, Any]:
        """Load the latest manifest."""
        manifest_path = self.current_file()
        if manifest_path is None:
            raise FileNotFoundError(f"Nothing is stored at {self.root}")
        return json.loads(Location(self.spark, manifest_path).read_text())

    def publish(self, manifest: dict[str, Any]) -> None:
        """Commit ``manifest`` as the next version. Fails if based on a stale ``current`` result."""
        if "number" in manifest:
            version = manifest["number"] + 1
        else:
            version = self.current()["number"] + 1 if self.current_file() else 1
        temp_file = Location(
            self.spark, self.path(f"versions/{uuid.uuid4().hex}.draft")
        )
        temp_file.write_text(
            json.dumps({**manifest, "number": version}, ensure_ascii=False)
        )
        temp_file.rename(
            Location(self.spark, self.path(f"versions/{version:010d}.json"))
        )
