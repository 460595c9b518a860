"""Small-file I/O on any Hadoop-compatible file system, using the session's Hadoop configuration."""

from __future__ import annotations

import json
import uuid
from contextlib import closing
from functools import lru_cache
from typing import Any
from urllib.parse import unquote

from pyspark import SparkContext
from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    return _get_filesystem_and_path(spark.sparkContext, str(path))


@lru_cache(maxsize=256)
def _get_filesystem_and_path(context: SparkContext, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """A path with its file system's scheme, so that it means the same on every machine."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def runs_locally(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def is_machine_local(spark: SparkSession, path: str) -> bool:
    """Return whether a path is relative and node-local on a cluster. Absolute paths may be shared mounts."""
    if runs_locally(spark):
        return False
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getScheme() == "file" and not hadoop_path.isAbsolute()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_size_and_mtime(spark: SparkSession, uri: str) -> tuple[int, int]:
    """Return a file's size and modification time, given its URI from ``DataFrame.inputFiles``."""
    fs, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
    status = fs.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()


def list_part_files(spark: SparkSession, folder: str) -> list[Any]:
    """Return the Hadoop ``Path`` objects of the Spark part files in a directory, sorted by name."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    paths = {
        status.getPath().getName(): status.getPath()
        for status in fs.listStatus(hadoop_path)
    }
    return [paths[name] for name in sorted(paths) if name.startswith("part-")]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    write_bytes(spark, path, text.encode("utf-8"))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, overwriting any existing file."""
    write_text(spark, path, json.dumps(content, indent=2, ensure_ascii=False) + "\n")


def write_json_with_map(
    spark: SparkSession, path: str, content: dict[str, Any], name: str, entries: str
) -> None:
    """Write a JSON object whose last field is a map of any size, streamed rather than loaded into memory.

    The ``entries`` directory contains the map as text, with one ``,"key":value`` per line.
    """
    prefix, _, suffix = json.dumps(
        content | {name: {}}, indent=2, ensure_ascii=False
    ).rpartition("{}")
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as target:
        target.write(f"{prefix}{{\n".encode())
        is_first = True
        for part_file in list_part_files(spark, entries):
            with closing(
                resolve_hadoop_path(spark, entries)[0].open(part_file)
            ) as source:
                # Consume one byte to skip the comma before the first entry.
                is_first = is_first and source.read() < 0
                source.transferTo(target)
        target.write(f"  }}{suffix}\n".encode())


def publish_json(spark: SparkSession, folder: str, name: str, content: Any) -> None:
    """Atomically create a JSON file. The target must not already exist."""
    temp_path = join_path(folder, f".{name}.{uuid.uuid4().hex}")
    write_json(spark, temp_path, content)
    fs, target = resolve_hadoop_path(spark, join_path(folder, name))
    if fs.exists(target) or not fs.rename(
        resolve_hadoop_path(spark, temp_path)[1], target
    ):
        raise FileExistsError(
            f"{join_path(folder, name)} was written by another job in the meantime"
        )
