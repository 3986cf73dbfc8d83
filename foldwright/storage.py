"""File I/O for Hadoop-compatible file systems, and scratch space shared by all executors.

These functions never overwrite or delete a caller-supplied path: writing to an existing path raises an error.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(directory: str, *parts: str) -> str:
    """Join path components with ``/``, which works for both local paths and object store URIs."""
    return "/".join([str(directory).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path or glob pattern matches any file or directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return bool(file_system.globStatus(hadoop_path))


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` unless the path exists."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Nothing found at {path}")


def encoded_path(spark: SparkSession, path: str) -> str:
    """Return the URL-encoded absolute path, without the scheme and host."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getRawPath()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark would resolve the path to, including the scheme and host."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basenames of the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Create a small file and its parent directories, writing to a temporary file that is renamed once complete."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    temp_path = spark._jvm.org.apache.hadoop.fs.Path(
        hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}"
    )
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(content)
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")
    return path


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    require_exists(spark, path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_json(
    spark: SparkSession, path: str, document: Any, indent: int | None = 2
) -> str:
    """Create a JSON file."""
    return write_bytes(
        spark, path, json.dumps(document, indent=indent, ensure_ascii=False).encode()
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file."""
    return json.loads(read_bytes(spark, path))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without the setting."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="foldwright-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return join(shared_folder(spark), "foldwright", f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
