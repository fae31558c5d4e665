"""Executor-side file writes and copies for the landing zone.

Each task writes its own rows' files through pyarrow's file systems (local, HDFS, S3, ...),
first under a hidden '_COPYING_' name and then renamed, so a reader never sees half a file.
One status row comes back per file; nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirline.session import ship_package
from fhirline.sources.remote import open_store

RESULT_SCHEMA = "target string, ok boolean, error string"


CHUNK_BYTES = 1 << 24


def _put(target: str, pieces: Iterable[bytes]) -> None:
    filesystem, path = open_store(target)
    parent, _, name = path.rpartition("/")
    filesystem.create_dir(parent, recursive=True)
    partial = f"{parent}/_COPYING_{name}"
    with filesystem.open_output_stream(partial, compression=None) as out:
        for piece in pieces:
            out.write(piece)
    filesystem.move(partial, path)


def _write_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        oks, errors = [], []
        for target, content in zip(pdf["target"], pdf["content"]):
            try:
                _put(target, [(content or "").encode("utf-8")])
                oks.append(True)
                errors.append(None)
            except Exception as exc:  # the error text is the file's recorded outcome
                oks.append(False)
                errors.append(f"{type(exc).__name__}: {exc}")
        yield pd.DataFrame({"target": pdf["target"], "ok": oks, "error": errors})


def _copy_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        passed = pdf.drop(columns=["source", "target"])
        oks, errors = [], []
        for source, target in zip(pdf["source"], pdf["target"]):
            try:
                src_fs, src_path = open_store(source)
                with src_fs.open_input_stream(src_path, compression=None) as stream:
                    _put(target, iter(lambda: stream.read(CHUNK_BYTES), b""))
                oks.append(True)
                errors.append(None)
            except Exception as exc:  # a missing or unreadable source fails only its file
                oks.append(False)
                errors.append(f"{type(exc).__name__}: {exc}")
        result = pd.DataFrame({"target": pdf["target"].to_numpy(), "ok": oks, "error": errors})
        yield pd.concat([passed.reset_index(drop=True), result], axis=1)


def write_files(df: DataFrame, target: str, content: str) -> DataFrame:
    """Write each row's text to its target URI; returns (target, ok, error) per row."""
    ship_package(df.sparkSession)
    return df.select(F.col(target).alias("target"), F.col(content).alias("content")) \
        .mapInPandas(_write_batches, RESULT_SCHEMA)


def copy_files(df: DataFrame, source: str, target: str, keep: list[str] | None = None) -> DataFrame:
    """Copy each row's source URI to its target URI.

    Returns the `keep` columns (text) of each row with (target, ok, error).
    """
    ship_package(df.sparkSession)
    keep = keep or []
    schema = ", ".join([f"`{c}` string" for c in keep] + [RESULT_SCHEMA])
    return df.select(*keep, F.col(source).alias("source"), F.col(target).alias("target")) \
        .mapInPandas(_copy_batches, schema)


def list_zone(spark: SparkSession, root: str, folders: bool = False) -> DataFrame:
    """(target, name, bytes) of every file below `root`, or with `folders` of the folders directly in it.

    An executor walks the tree folder by folder; files without content are listed like any other.
    """
    ship_package(spark)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        for start in (target for batch in batches for target in batch.column(0).to_pylist()):
            store, top = open_store(start)
            waiting = [top.rstrip("/")]
            while waiting:
                infos = store.get_file_info(pafs.FileSelector(waiting.pop(), allow_not_found=True))
                inner = [i for i in infos if i.type == pafs.FileType.Directory]
                found = inner if folders else [i for i in infos if i.type == pafs.FileType.File]
                waiting += [] if folders else [i.path for i in inner]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([start + i.path[len(top):] for i in found], pa.string()), pa.array([i.base_name for i in found], pa.string()),
                     pa.array([i.size or 0 for i in found], pa.int64())], ["target", "name", "bytes"])

    return spark.createDataFrame([(root.rstrip("/"),)], "root string") \
        .mapInArrow(walk, "target string, name string, bytes long")


def _remove_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyarrow import fs as pafs

    for pdf in batches:
        oks, errors = [], []
        for target in pdf["target"]:
            try:
                filesystem, path = open_store(target)
                info = filesystem.get_file_info(path)
                if info.type == pafs.FileType.Directory:
                    filesystem.delete_dir(path)
                elif info.type == pafs.FileType.File:
                    filesystem.delete_file(path)
                else:
                    raise FileNotFoundError(path)
                oks.append(True)
                errors.append(None)
            except Exception as exc:  # a file that cannot be removed stays and is reported
                oks.append(False)
                errors.append(f"{type(exc).__name__}: {exc}")
        yield pd.DataFrame({"target": pdf["target"], "ok": oks, "error": errors})


def remove_paths(df: DataFrame, target: str) -> DataFrame:
    """Remove each row's file or directory; returns (target, ok, error) per row.

    Callers pass only paths inside zones their own run created.
    """
    ship_package(df.sparkSession)
    return df.select(F.col(target).alias("target")).mapInPandas(_remove_batches, RESULT_SCHEMA)
