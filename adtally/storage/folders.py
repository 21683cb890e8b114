"""File system operations that the DataFrame reader and writer APIs do not provide."""

from __future__ import annotations

import re
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

MAX_SMALL_FILE_BYTES = 64 << 20

# Hidden names that are markers or metadata rather than data, so Spark can safely skip them.
_MARKER = re.compile(
    r"_(SUCCESS|temporary|(spark_|common_)?metadata|started_.*|committed_.*)"
    r"|\..*(?<!\.csv)(?<!\.txt)(?<!\.gz)"
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_mounted_path(spark: SparkSession, path: str) -> Path | None:
    """Return the local OS path, or ``None`` if the path is only accessible through Hadoop."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def to_glob_pattern(spark: SparkSession, path: str) -> str:
    """Escape glob characters if the literal path exists; otherwise return it unchanged."""
    return _escape_glob(path) if exists(spark, path) else path


def find_missing_inputs(spark: SparkSession, *paths: str) -> list[str]:
    """Return the paths and glob patterns that match nothing."""
    return [
        path for path in paths if not exists(spark, path) and not _glob(spark, path)
    ]


def find_hidden_inputs(spark: SparkSession, pattern: str) -> list[str]:
    """Find data paths at or under a glob that Spark would skip due to a ``_`` or ``.`` prefix."""
    matches = _glob(spark, pattern)
    candidates = [status for status in matches if status.isFile()]
    if len(candidates) < len(matches):
        while _glob(spark, f"{pattern}/*"):
            candidates += _glob(spark, f"{pattern}/[_.]*")
            pattern += "/*"
    paths = {status.getPath().toString() for status in candidates}
    names = {path: path.rpartition("/")[2] for path in paths}
    return sorted(
        p
        for p, name in names.items()
        if name[0] in "_." and not _MARKER.fullmatch(name)
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _glob(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def require_inputs(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileNotFoundError`` listing every path or glob pattern that matches nothing."""
    missing = find_missing_inputs(spark, *paths)
    if missing:
        raise FileNotFoundError(f"input not found: {', '.join(missing)}")


def require_outputs_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any output path already exists."""
    existing = [path for path in paths if exists(spark, path)]
    if existing:
        raise FileExistsError(f"output exists already: {', '.join(existing)}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted, non-hidden names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_small_text(
    spark: SparkSession, path: str, max_bytes: float = MAX_SMALL_FILE_BYTES
) -> str:
    """Read a UTF-8 metadata file. ``max_bytes`` guards against loading a data file by mistake."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise ValueError(f"{path} is too large to be a metadata file")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write bytes to a new file and return its fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toUri().toString()


def publish_small_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a new text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{folder}/.draft-{uuid4().hex}"
    write_bytes(spark, temp_path, text.encode())
    fs, source_path = _resolve_hadoop_path(spark, temp_path)
    _, target_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(f"{folder}/{name} was written by another job")


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
