"""Small file-system helpers over Hadoop's FileSystem (works for any Spark path)."""

from __future__ import annotations

import hashlib

from pyarrow import fs
from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    store, p = _fs_path(spark, path)
    return bool(store.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    store, p = _fs_path(spark, path)
    return bool(store.exists(p)) and bool(store.getFileStatus(p).isDirectory())


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, e.g. to flag a completed output."""
    store, p = _fs_path(spark, path)
    store.create(p, True).close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if it does not exist)."""
    store, p = _fs_path(spark, folder)
    if not store.exists(p):
        return []
    return [s.getPath().getName() for s in store.listStatus(p)]


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The store of a folder and the folder's path in it, for tasks that write or read files themselves."""
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def join_parts(spark: SparkSession, folder: str) -> None:
    """Join the part files that a job has just written to ``folder`` into one, in order."""
    parts = sorted((name for name in list_names(spark, folder) if name.startswith("part-")),
                   key=lambda name: int(name.split("-")[1]))
    if len(parts) > 1:
        join_files(spark, [f"{folder}/{name}" for name in parts], folder, parts[0])


def join_files(spark: SparkSession, files: list[str], folder: str, name: str) -> None:
    """Join files that this run has written, in order, into the only part file of ``folder``, which a job has just written.

    Plain, gzip and bzip2 text stays readable when concatenated. Bytes are copied
    as they are, through a small buffer. ``_SUCCESS`` is absent in the meantime.
    """
    store, root = _fs_path(spark, folder)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    store.delete(path(root, "_SUCCESS"), False)
    written = [f"{folder}/{part}" for part in list_names(spark, folder) if part.startswith("part-")]
    joined = path(root, "_joined")
    out = store.create(joined, True)
    try:
        for file in files:
            origin, piece = _fs_path(spark, file)
            source = origin.open(piece)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, 1 << 20, False)
            finally:
                source.close()
    finally:
        out.close()
    for file in dict.fromkeys([*files, *written]):
        origin, piece = _fs_path(spark, file)
        origin.delete(piece, False)
    store.rename(joined, path(root, name))
    write_marker(spark, f"{folder}/_SUCCESS")


def fingerprint(spark: SparkSession, path: str, *extra: object) -> str:
    """A short key naming a file or folder's current content (sizes and times)."""
    store, p = _fs_path(spark, path)
    summary = store.getContentSummary(p)
    status = store.getFileStatus(p)
    text = "|".join(map(str, [path, summary.getLength(), summary.getFileCount(),
                              status.getModificationTime(), *extra]))
    return hashlib.sha1(text.encode()).hexdigest()[:16]
