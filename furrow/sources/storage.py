"""File access from Python tasks for any storage pyarrow supports (local
or mounted paths, ``s3://`` and ``s3a://``, ``gs://``, ``hdfs://``).

Spark's readers and writers handle their own storage; this is only for the
few places where Python code in a task writes or lists files itself.
"""

from __future__ import annotations

import re

from pyarrow import fs as pafs


def resolve(path: str) -> tuple[pafs.FileSystem, str]:
    """(filesystem, path inside it) for a path or URI; ``file:`` URIs and
    plain paths are local."""
    if path.startswith("file://"):
        return pafs.LocalFileSystem(), path[len("file://"):]
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), path[len("file:"):]
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(arrow_uri(path))


def arrow_uri(uri: str) -> str:
    """Spark names S3 by its connector (``s3a``, ``s3n``), pyarrow by ``s3``."""
    return re.sub(r"^s3[an]://", "s3://", uri)


def join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def make_dirs(path: str) -> None:
    fs, p = resolve(path)
    fs.create_dir(p, recursive=True)


def open_output(path: str):
    fs, p = resolve(path)
    parent = p.rsplit("/", 1)[0]
    if parent:
        fs.create_dir(parent, recursive=True)
    return fs.open_output_stream(p)


def move(src: str, dst: str) -> None:
    """Move ``src`` over ``dst`` (an atomic rename on local and HDFS
    storage)."""
    fs, s = resolve(src)
    _, d = resolve(dst)
    fs.move(s, d)


def exists(path: str) -> bool:
    fs, p = resolve(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def list_names(path: str) -> list[str]:
    """Names directly inside a folder (empty if it does not exist)."""
    fs, p = resolve(path)
    if fs.get_file_info(p).type != pafs.FileType.Directory:
        return []
    infos = fs.get_file_info(pafs.FileSelector(p, recursive=False))
    return [i.base_name for i in infos]
