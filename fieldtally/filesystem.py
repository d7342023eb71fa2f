"""Hadoop FileSystem helpers for metadata operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


def locate(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = locate(spark, location)
    return fs.exists(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, path = locate(spark, folder)
    fs.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, path = locate(spark, source)
    if not fs.rename(path, locate(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on a folder the caller has just named and created."""
    fs, path = locate(spark, folder)
    fs.delete(path, True)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, path = locate(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, path = locate(spark, location)
    return fs.makeQualified(path).toString()


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file. Fails if the file exists."""
    fs, path = locate(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, path = locate(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, path = locate(spark, location)
    return fs.getContentSummary(path).getLength()
