"""Trees of files as tables: what they hold, and the texts of the files that are asked for.

Spark's own file sources skip empty files and any name that starts with ``_`` or
``.``, which a book tree may well hold, and list files in the driver. Here tasks
list and open files themselves, on local disks, HDFS, S3 and whatever else
pyarrow can reach. Names are used as they are, so spaces, ``+``, ``%`` and
letters of any script need no escapes.

Paths are relative to the root, in the form ``./data/books/...``.
"""

from __future__ import annotations

import fnmatch
import os
from collections.abc import Iterator
from functools import reduce
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legible.operators.lineage import materialize

LISTING_SCHEMA = "path STRING, size_bytes BIGINT, modified_at TIMESTAMP"
# Folders that one task lists at most, bytes that it reads at most, and bytes of text that it hands on at once.
FOLDERS_PER_TASK = 1_000
BYTES_PER_TASK = 128 << 20
BATCH_BYTES = 16 << 20


def filesystem(root: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``root`` and the path of ``root`` in it."""
    scheme = urlparse(root).scheme
    if scheme == "file":
        fs, base = pafs.LocalFileSystem(), "/" + urlparse(root).path.lstrip("/")
    elif "://" in root:
        # Hadoop has other names for the S3 scheme.
        fs, base = pafs.FileSystem.from_uri("s3" + root[len(scheme) :] if scheme in ("s3a", "s3n") else root)
    else:
        fs, base = pafs.LocalFileSystem(), os.path.abspath(root)
    return fs, base.rstrip("/")


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``: ``path, size_bytes, modified_at``.

    Folders are listed level by level: those found in one level are dealt over the
    tasks of the next. A task holds the names of one folder at a time.
    """
    schema = pa.schema(
        [("path", pa.string()), ("size_bytes", pa.int64()), ("modified_at", pa.timestamp("us", "UTC")), ("is_folder", pa.bool_())]
    )

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        for folder in (folder for batch in batches for folder in batch.column("path").to_pylist()):
            found = [item for item in fs.get_file_info(pafs.FileSelector(base + folder[1:])) if item.type != pafs.FileType.Unknown]
            columns = (
                [f"{folder}/{item.base_name}" for item in found],
                [item.size for item in found],
                [item.mtime for item in found],
                [item.type == pafs.FileType.Directory for item in found],
            )
            yield from pa.table([pa.array(column, kind) for column, kind in zip(columns, schema.types)], schema).to_batches(10_000)

    levels, folders, count = [], spark.createDataFrame([(".",)], "path string"), 1
    while count:
        tasks = min(count, spark.sparkContext.defaultParallelism) + count // FOLDERS_PER_TASK
        level = materialize(folders.repartition(tasks).mapInArrow(listed, f"{LISTING_SCHEMA}, is_folder boolean"))
        levels.append(level.filter("not is_folder").drop("is_folder"))
        folders = level.filter("is_folder").select("path")
        count = folders.count()
    return reduce(DataFrame.unionByName, levels)


def find_files(named: DataFrame, root: str) -> DataFrame:
    """Those rows of ``named`` whose ``file`` (a path in the file system of ``root``) exists, with its ``size_bytes``."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = filesystem(root)
        for batch in batches:
            items = fs.get_file_info(batch.column("file").to_pylist())
            sizes = pa.array([item.size if item.type == pafs.FileType.File else None for item in items], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, sizes], names=[*batch.schema.names, "size_bytes"]).filter(sizes.is_valid())

    schema = ", ".join([*(f"`{name}` {kind}" for name, kind in named.dtypes), "size_bytes bigint"])
    cores = named.sparkSession.sparkContext.defaultParallelism
    return named.filter("file is not null").repartition(cores, "file").mapInArrow(found, schema)


def read_files(files: DataFrame, root: str) -> DataFrame:
    """``path`` and ``value``, the whole text (UTF-8) of each ``file``; no other file is opened.

    ``files`` has ``path``, ``file`` and ``size_bytes``. The files are dealt over as many tasks as their
    total size needs. A file that has gone meanwhile gives no row.
    """
    schema = pa.schema([("path", pa.string()), ("value", pa.string())])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = filesystem(root)
        rows, size = [], 0
        for path, file in (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in ("path", "file")))):
            try:
                with fs.open_input_stream(file) as stream:
                    data = stream.read()
            except FileNotFoundError:
                continue
            rows.append((path, data.decode("utf-8", errors="replace")))
            size += len(data)
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), schema=schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), schema=schema)

    total = files.agg(F.sum("size_bytes")).first()[0] or 0
    tasks = max(2 * files.sparkSession.sparkContext.defaultParallelism, total // BYTES_PER_TASK + 1)
    return files.select("path", "file").repartition(tasks, "path").mapInArrow(texts, "path string, value string")


def read_whole_texts(spark: SparkSession, root: str, name_glob: str = "*.txt*") -> DataFrame:
    """One row for each file under ``root`` whose name matches ``name_glob``: ``path, value`` (the whole file, UTF-8)."""
    # Java knows the end of a text by another sign.
    pattern = fnmatch.translate(name_glob).replace("\\Z", "\\z")
    wanted = list_tree(spark, root).filter(F.substring_index("path", "/", -1).rlike(pattern))
    _, base = filesystem(root)
    return read_files(wanted.withColumn("file", F.concat(F.lit(base), F.substring("path", 2, 1 << 30))), root)
