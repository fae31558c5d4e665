"""Opening files on whatever store a path names: a local or shared disk, HDFS, S3 and others.

Paths are taken as Spark writes them: the text after the store's name is the path itself, so
spaces, '#', '?' and '%' in file names mean themselves.
"""

from __future__ import annotations

import mmap
import os
import tempfile

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of `uri` and the path inside it."""
    scheme, colon, rest = uri.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), uri
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    if scheme in ("s3", "s3a", "s3n"):
        return fs.FileSystem.from_uri(f"s3://{authority}")[0], f"{authority}/{path}"
    if scheme in ("gs", "gcs"):
        return fs.FileSystem.from_uri(f"gs://{authority}")[0], f"{authority}/{path}"
    return fs.FileSystem.from_uri(f"{scheme}://{authority}/")[0], f"/{path}"


def write_file(uri: str, *pieces: bytes) -> int:
    """Write the pieces one after another under a hidden name, then give the file its own; its size."""
    store, path = open_store(uri)
    folder, _, name = path.rpartition("/")
    store.create_dir(folder, recursive=True)
    partial, size = f"{folder}/_partial_{name}", 0
    with store.open_output_stream(partial, compression=None) as out:
        for piece in pieces:
            out.write(piece)
            size += len(piece)
    store.move(partial, path)
    return size


def map_file(uri: str) -> mmap.mmap:
    """The file's bytes as a read-only memory map.

    A file on a remote store is first copied to local disk; the copy has no name there and
    goes with the map.
    """
    store, path = open_store(uri)
    if isinstance(store, fs.LocalFileSystem):
        with open(path, "rb") as source:
            return mmap.mmap(source.fileno(), 0, access=mmap.ACCESS_READ)
    with tempfile.TemporaryFile() as local, store.open_input_stream(path, compression=None) as source:
        while piece := source.read(1 << 24):
            local.write(piece)
        local.flush()
        return mmap.mmap(local.fileno(), os.fstat(local.fileno()).st_size, access=mmap.ACCESS_READ)
