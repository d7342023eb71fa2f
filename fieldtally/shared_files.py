"""Reaching the cluster's shared storage from inside a task.

Locations have a scheme and are not URL-encoded, as ``filesystem.qualified`` spells them. Any store that Arrow can
open will do: a mounted folder, HDFS, S3, Google Cloud Storage or Azure.
"""

import posixpath
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

# Hadoop's names for stores that Arrow knows under another scheme.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def list_input_files(table: DataFrame) -> list[str]:
    """The locations of the files that ``table`` reads."""
    return sorted(unquote(uri) for uri in table.inputFiles())


def open_file(location: str) -> pa.NativeFile:
    system, path = resolve_filesystem(location)
    return system.open_input_file(path)


def create_file(location: str) -> pa.NativeFile:
    system, path = resolve_filesystem(location)
    system.create_dir(posixpath.dirname(path))
    return system.open_output_stream(path, compression=None)


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, safe='/:@')}"
    )
