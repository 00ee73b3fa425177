"""Binary files on the storage that all executors share."""

from __future__ import annotations

import posixpath

from pyarrow import fs


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    """The filesystem and local path of a URI; a plain path is a mounted folder."""
    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if path.startswith(("s3a://", "s3n://")):  # Hadoop's names for S3
        path = "s3://" + path[6:]
    return fs.FileSystem.from_uri(path)


def write_file(path: str, chunks) -> int:
    """Write byte chunks to a new file and return its size."""
    filesystem, name = _resolve(path)
    filesystem.create_dir(posixpath.dirname(name), recursive=True)
    size = 0
    with filesystem.open_output_stream(name, compression=None) as out:
        for chunk in chunks:
            out.write(chunk)
            size += len(chunk)
    return size


def open_file(path: str):
    """Open a file for reading at any offset."""
    filesystem, name = _resolve(path)
    return filesystem.open_input_file(name)
