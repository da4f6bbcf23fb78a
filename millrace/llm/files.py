"""Open files of the shared working folder from inside tasks.

Spark has no writer for binary formats of one's own, so tasks write and read such files
through Arrow's file systems, which take the same URIs as Spark (local, HDFS, S3, GCS).
"""

from __future__ import annotations

import re

from pyarrow import NativeFile, fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or plain path, and the path in it."""
    uri = re.sub(r"^file:/+", "file:///", uri)
    return fs.FileSystem.from_uri(uri) if re.match(r"\w+://", uri) else (fs.LocalFileSystem(), uri)


def create(uri: str) -> NativeFile:
    """An output stream to a new file; its folder is made if it is missing."""
    system, path = locate(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(path)


def open_stream(uri: str) -> NativeFile:
    """A stream over an existing file, from its start."""
    system, path = locate(uri)
    return system.open_input_stream(path)


def open_random(uri: str) -> NativeFile:
    """An existing file for reads at any offset."""
    system, path = locate(uri)
    return system.open_input_file(path)
