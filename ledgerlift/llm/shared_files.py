"""Files in the shared folder, read and written by tasks.

Spark's writers know tables, not archives or packed ids, so tasks write those
through Arrow's file systems, which reach local, HDFS and object-store paths.
"""

from __future__ import annotations

import re

from pyarrow import NativeFile, fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    # Hadoop writes local paths as file:/a, URIs have file:///a.
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def open_output(path: str) -> NativeFile:
    """Create a file, with its folder if need be."""
    system, name = _located(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    return system.open_output_stream(name, compression=None)


def open_input(path: str) -> NativeFile:
    """Open a file for reading from any place in it."""
    system, name = _located(path)
    return system.open_input_file(name)
