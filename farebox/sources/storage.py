"""Byte-level file access from executors, for files Spark has no reader or writer for.

Paths may be plain local paths or URIs that pyarrow's filesystems understand
(``file://``, ``hdfs://``, ``s3://``, ``gs://``, ...), so the same code runs
on a laptop and against shared cluster storage.
"""

from __future__ import annotations

import posixpath
import shutil
import uuid
from urllib.parse import urlparse

from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
MAX_FILE_TASKS = 10_000


def resolve(path: str) -> tuple[pafs.FileSystem, str]:
    """Filesystem and in-filesystem path for ``path``."""
    if urlparse(path).scheme in ("", "file"):
        local = path[len("file:"):] if path.startswith("file:") else path
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    return pafs.FileSystem.from_uri(path)


def write_bytes(path: str, data: bytes) -> int:
    """Write ``data`` to ``path`` (creating parent folders); returns its length.

    The bytes go to a hidden file that is then renamed, so a writer that stops
    midway leaves the old file as it was.
    """
    filesystem, inner = resolve(path)
    folder, name = posixpath.split(inner)
    filesystem.create_dir(folder, recursive=True)
    part = posixpath.join(folder, f".{name}.{uuid.uuid4().hex[:12]}")
    with filesystem.open_output_stream(part) as out:
        out.write(data)
    filesystem.move(part, inner)
    return len(data)


def join_files(parts: list[str], path: str) -> int:
    """Write the bytes of ``parts``, in their order, to ``path``; returns their length.

    They are copied a block at a time, so the files may have any size. As in
    ``write_bytes``, the old file stays until the new one is whole.
    """
    filesystem, inner = resolve(path)
    folder, name = posixpath.split(inner)
    filesystem.create_dir(folder, recursive=True)
    hidden = posixpath.join(folder, f".{name}.{uuid.uuid4().hex[:12]}")
    with filesystem.open_output_stream(hidden) as out:
        for part in parts:
            with open_input(part) as source:
                shutil.copyfileobj(source, out, BLOCK_BYTES)
        length = out.tell()
    filesystem.move(hidden, inner)
    return length


def open_input(path: str):
    """A seekable binary file object for ``path``."""
    filesystem, inner = resolve(path)
    return filesystem.open_input_file(inner)


def exists(path: str) -> bool:
    filesystem, inner = resolve(path)
    return filesystem.get_file_info(inner).type != pafs.FileType.NotFound


def size(path: str) -> int:
    """Bytes of a file."""
    filesystem, inner = resolve(path)
    return filesystem.get_file_info(inner).size


def names(folder: str) -> list[str]:
    """Names of the visible files and folders in ``folder``; none if it does not exist."""
    filesystem, inner = resolve(folder)
    found = filesystem.get_file_info(pafs.FileSelector(inner, allow_not_found=True))
    return sorted(f.base_name for f in found if not f.base_name.startswith((".", "_")))


def remove(path: str) -> None:
    """Remove a file or a folder with all it holds. Only for paths that the caller wrote itself."""
    filesystem, inner = resolve(path)
    if filesystem.get_file_info(inner).type == pafs.FileType.Directory:
        filesystem.delete_dir(inner)
    else:
        filesystem.delete_file(inner)


def join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def bare_path(path: Column) -> Column:
    """A path column without its 'file:' scheme, so paths from scans match given paths."""
    return F.regexp_replace(path, "^file:/*", "/")


def scanned_path() -> Column:
    """The bare path of the file that a scanned row came from; Spark escapes it like a URL."""
    escaped = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    return bare_path(F.url_decode(escaped))


def one_task_each(files: DataFrame) -> DataFrame:
    """``files``, a short list of large files, with a task for each, up to ``MAX_FILE_TASKS``.

    The number is explicit, since Spark would join such small rows into one task.
    They are dealt from one partition, since several would deal to the same tasks.
    """
    return files.coalesce(1).repartition(min(MAX_FILE_TASKS, max(1, files.count())))
