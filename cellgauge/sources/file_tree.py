"""List all files under a folder, including those that Spark's readers skip.

Spark ignores files and folders whose names start with ``_`` or ``.``, and returns no rows for
empty files. A delivery must still account for them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, instr, lit, replace, substr, url_decode, when

from cellgauge.sources.versions import Location

_READ_BUFFER_BYTES = 8 << 20


class FileTree:
    """A directory tree on any Hadoop file system, searched with one glob call per level."""

    def __init__(self, spark: SparkSession, folder: str, extra_depth: int = 0):
        """``extra_depth`` extends the search for hidden paths to levels that do not exist yet."""
        self._spark = spark
        self._address = Location(spark, folder).address().rstrip("/") + "/"
        self._root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder.rstrip("/"))
        depth = 1
        while Location(spark, self._root + "/*" * (depth + 1)).count_matches():
            depth += 1
        self._hidden = [f"{'/*' * n}/[_.]*" for n in range(depth + extra_depth)]

    def pattern(self) -> str:
        """Return a glob pattern that makes a recursive reader include hidden folders."""
        return f"{self._root}{{,{','.join(self._hidden)}}}"

    def relative_path(self, uri: Column) -> Column:
        """Convert a file URI to a URL-decoded path relative to the root folder."""
        relative = substr(uri, instr(uri, self._address) + len(self._address))
        decoded = url_decode(replace(relative, lit("+"), lit("%2B")))
        return when(uri.contains("%"), decoded).otherwise(relative)

    def listing(self, scan: DataFrame) -> DataFrame:
        """Return ``uri`` and ``file_path`` for hidden files and the inputs of a ``pattern`` scan."""
        hidden_files = Location(self._spark, self.pattern()).matching_files()
        uris = pa.array(sorted({*scan.inputFiles(), *hidden_files}), pa.string())
        uris_df = self._spark.createDataFrame(pa.table({"uri": uris}))
        by_path = uris_df.groupBy(self.relative_path(col("uri")).alias("file_path"))
        return by_path.agg(F.min("uri").alias("uri"))


def inspect_files(listing: DataFrame) -> DataFrame:
    """Return each file's size, modification time and line count, reading raw bytes on executors."""

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_inspect_file(**file) for file in batch.to_pylist()]
            )

    schema = "file_path string, size_bytes bigint, landed_at timestamp_ntz, line_count bigint"
    return listing.select("file_path", "uri").mapInArrow(inspect_batches, schema)


def _inspect_file(file_path: str, uri: str) -> dict:
    filesystem, path = fs.FileSystem.from_uri(quote(uri, safe="%/:@"))
    info = filesystem.get_file_info(path)
    newline_count = 0
    last_byte = b"\n"
    with filesystem.open_input_stream(path, compression=None) as stream:
        for chunk in iter(partial(stream.read, _READ_BUFFER_BYTES), b""):
            newline_count, last_byte = newline_count + chunk.count(b"\n"), chunk[-1:]
    return {
        "file_path": file_path,
        "size_bytes": info.size,
        "landed_at": info.mtime.replace(tzinfo=None),
        "line_count": newline_count + (last_byte != b"\n"),
    }
