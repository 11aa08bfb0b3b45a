"""Plain files in the folder that all executors share, by any path Arrow can open."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs


def _open(path: str) -> tuple[fs.FileSystem, str]:
    # Spark also writes local paths as file:/folder.
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


@contextmanager
def written(path: str) -> Iterator[NativeFile]:
    """A new file that appears under its name once it is whole.

    A task that runs twice writes the same file twice; readers see either copy.
    """
    system, name = _open(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    part = f"{name}.{uuid.uuid4().hex}.part"
    with system.open_output_stream(part, compression=None) as out:
        yield out
    system.move(part, name)


def reading(path: str) -> NativeFile:
    """The file, open for random access."""
    system, name = _open(path)
    return system.open_input_file(name)
