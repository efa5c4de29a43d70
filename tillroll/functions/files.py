"""Single files in a folder that all tasks share, written and read from inside tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs


def write_file(folder: str, name: str, data: bytes) -> None:
    """Write ``data`` as ``folder/name``; readers see the whole file or none.

    ``folder`` is a path or the address of a store that Arrow can write to. ``name`` may hold folders of its own.
    """
    files, root = fs.FileSystem.from_uri(folder)
    path = f"{root}/{name}"
    files.create_dir(path.rpartition("/")[0])
    part = f"{path}.{uuid.uuid4().hex}"
    with files.open_output_stream(part) as out:
        out.write(data)
    files.move(part, path)


def read_file(folder: str, name: str) -> bytes | None:
    """The bytes of ``folder/name``, or None if there is no such file."""
    files, root = fs.FileSystem.from_uri(folder)
    path = f"{root}/{name}"
    if files.get_file_info(path).type == fs.FileType.NotFound:
        return None
    with files.open_input_stream(path) as source:
        return source.read()


def file_names(folder: str) -> list[str]:
    """The names of all files in ``folder`` and the folders in it, relative to it."""
    files, root = fs.FileSystem.from_uri(folder)
    found = files.get_file_info(fs.FileSelector(root, recursive=True))
    return sorted(f.path[len(root.rstrip("/")) + 1:] for f in found if f.is_file)
