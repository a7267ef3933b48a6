"""File utilities built on the Hadoop FileSystem API. None of them delete files."""

import hashlib
import json

import numpy as np
from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a digest of the paths, sizes and modification times of the data files under ``path``.

    Spark lists the files and hashes each one's metadata to eight bytes; no content is read.
    """
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    hashes = files_df.selectExpr("xxhash64(path, length, modificationTime)").toArrow()
    return hashlib.sha256(np.sort(hashes[0].to_numpy()).tobytes()).hexdigest()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON document, overwriting any existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a new JSON document atomically by renaming a temporary file."""
    write_json(spark, f"{path}.pending", content)
    fs, pending_path = _get_filesystem_and_path(spark, f"{path}.pending")
    if not fs.rename(pending_path, _get_filesystem_and_path(spark, path)[1]):
        raise OSError(f"could not publish {path}")


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON document, or return None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
