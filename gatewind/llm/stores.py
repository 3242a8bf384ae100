"""Access shared storage from tasks, via a mounted path or an Arrow-supported URI."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem


def resolve(location: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped, Spark-style location to an Arrow filesystem and path."""
    uri = re.sub("^s3[an]:", "s3:", quote(location, ":/@"))
    return FileSystem.from_uri(location if location.startswith("/") else uri)


def open_random_access(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve(location)
    return filesystem.open_input_file(path)


@contextmanager
def publishing(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that it becomes visible only once complete.

    Each task attempt writes to its own hidden temporary file. A failed attempt leaves nothing
    visible to readers, and duplicate attempts produce a single file.
    """
    filesystem, path = resolve(location)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid4().hex}.draft")
    filesystem.create_dir(posixpath.dirname(path))
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)
