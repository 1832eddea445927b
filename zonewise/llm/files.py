"""Binary files in the shared work folder, written and read by the tasks themselves.

The folder's URI decides the file system, so a task on any machine reaches the same files. A
file's name is new for each attempt of a task; only the names that a finished task returns count.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def write_new(folder: str, stem: str, content: bytes | list[bytes]) -> str:
    """Write a new file below ``folder`` and return its full name."""
    name = f"{folder}/{stem}-{uuid.uuid4().hex}"
    system, path = _located(name)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(path, compression=None) as out:
        for part in [content] if isinstance(content, bytes) else content:
            out.write(part)
    return name


def open_file(name: str):
    """A seekable file for reading."""
    system, path = _located(name)
    return system.open_input_file(path)
