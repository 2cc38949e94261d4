"""File access for the steps that run Python code inside tasks.

Archive framing, WRC framing, the WRC export and archive fetching open
files themselves rather than through a Spark data source.  They go through
PyArrow's file systems, so the same code reads and writes local or mounted
paths, ``file:`` URIs, HDFS and object stores (``s3://``, ``s3a://``,
``gs://``).  Streams are opened without transparent decompression: gzip
archives are handled as the bytes they are.
"""

from __future__ import annotations

import posixpath

import pyarrow.fs as pafs

from newsmill.session import local_path


def resolve(uri: str):
    """(file system, path within it) for a path or URI."""
    if uri.startswith("file:") or "://" not in uri:
        return pafs.LocalFileSystem(), local_path(uri)
    scheme, rest = uri.split("://", 1)
    if scheme in ("s3a", "s3n"):
        uri = "s3://" + rest
    return pafs.FileSystem.from_uri(uri)


def join(uri: str, *parts: str) -> str:
    """A path or URI below ``uri``."""
    return "/".join([uri.rstrip("/")] + [p.strip("/") for p in parts if p])


def open_input(uri: str):
    """A readable binary stream of the file's bytes as stored."""
    fs, path = resolve(uri)
    return fs.open_input_stream(path, compression=None)


def open_output(uri: str):
    """A writable binary stream; parent folders are created."""
    fs, path = resolve(uri)
    fs.create_dir(posixpath.dirname(path), recursive=True)
    return fs.open_output_stream(path, compression=None)


def size(uri: str) -> int | None:
    """Size in bytes of a file, or None when there is no file."""
    fs, path = resolve(uri)
    info = fs.get_file_info(path)
    return info.size if info.type == pafs.FileType.File else None


def move(src: str, dst: str) -> None:
    """Rename a file (within one file system), replacing ``dst``."""
    fs, a = resolve(src)
    _, b = resolve(dst)
    fs.move(a, b)


def delete(uri: str) -> None:
    """Delete one file if it exists."""
    fs, path = resolve(uri)
    if fs.get_file_info(path).type == pafs.FileType.File:
        fs.delete_file(path)


def relative_to(root: str, uri: str) -> str:
    """The part of ``uri`` below ``root``, whatever the scheme spelling."""
    base = local_path(root).rstrip("/")
    tail = local_path(uri)
    at = tail.find(base + "/")
    return tail[at + len(base) + 1:] if at >= 0 else tail.rsplit("/", 1)[-1]


def open_random(uri: str):
    """A seekable binary file (for peeking at a header, then rewinding)."""
    fs, path = resolve(uri)
    return fs.open_input_file(path)


def copy_stream(src, dst, chunk: int = 1 << 20) -> int:
    """Copy everything from one binary stream to another; bytes copied."""
    total = 0
    while True:
        block = src.read(chunk)
        if not block:
            return total
        dst.write(block)
        total += len(block)


def is_dir(uri: str) -> bool:
    """True when ``uri`` names an existing folder."""
    fs, path = resolve(uri)
    return fs.get_file_info(path).type == pafs.FileType.Directory
