"""Files that tasks write and read themselves, in storage that all executors share."""

from __future__ import annotations

import re

from pyarrow import fs


def open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    if not re.match(r"[a-z][a-z0-9+.-]*:", path):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
