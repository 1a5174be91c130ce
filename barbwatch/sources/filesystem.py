"""Helpers for small metadata files and directory listings on any Hadoop-compatible file system."""

import json
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession

from barbwatch.errors import OutputExists

# Names that Spark's table writers and MLlib's model writer create in an output directory.
_OUTPUT_ENTRY_PATTERN = re.compile(r"part-.*|_.*|\..*\.crc|metadata|stages")


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.isFile(hadoop_path)


def glob_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the URIs of the non-hidden directories that match a glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    dirs = (
        status.getPath()
        for status in fs.globStatus(hadoop_path) or []
        if status.isDirectory()
    )
    uris = (path.toUri() for path in dirs if not path.getName().startswith(("_", ".")))
    return [
        f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}" for uri in uris
    ]


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of the path, size and modification time, to detect redelivered input."""
    fs, hadoop_path = resolve(spark, path)
    size = fs.getContentSummary(hadoop_path).getLength()
    return f"{path}:{size}:{fs.getFileStatus(hadoop_path).getModificationTime()}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def uri_to_escaped_path(uri: str) -> str:
    """Convert a file URI reported by Spark to a glob-escaped path that matches only that file."""
    return escape_glob(unquote(uri))


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: dict) -> None:
    """Create a JSON file atomically. An existing file is never overwritten."""
    fs, hadoop_path = resolve(spark, path)
    _, temp_path = resolve(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise OutputExists(
            f"{path} already exists; is another run writing to the same folder?"
        )


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if the path contains anything but previous output, so a typo cannot cause data loss."""
    unknown = [
        name
        for name in list_names(spark, path)
        if not _OUTPUT_ENTRY_PATTERN.fullmatch(name)
    ]
    if unknown:
        raise OutputExists(
            f"{path} holds {unknown[0]!r}, which is not output of an earlier run"
        )


def require_input_outside_output(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise if the output path equals or contains the input, which an overwrite would delete."""
    if f"{qualify_path(spark, input_path)}/".startswith(
        f"{qualify_path(spark, output_path)}/"
    ):
        raise OutputExists(
            f"writing to {output_path} would replace the input {input_path}"
        )
