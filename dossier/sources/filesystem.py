"""Path helpers over ``pyarrow.fs``, which speaks to local disks, HDFS and object stores."""

from __future__ import annotations

import hashlib

import pyarrow.fs as pafs


def open_fs(uri: str):
    """(filesystem, base path) for a URI or plain path; ``file:/x`` is accepted."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def exists(uri: str) -> bool:
    fs, path = open_fs(uri)
    return fs.get_file_info(path).type != pafs.FileType.NotFound


def signature(uri: str) -> str:
    """A digest of the names, sizes and modification times of the files at or under ``uri``."""
    fs, path = open_fs(uri)
    info = fs.get_file_info(path)
    found = [info] if info.type == pafs.FileType.File else fs.get_file_info(pafs.FileSelector(path, recursive=True))
    files = sorted((file.path, file.size, file.mtime_ns) for file in found if file.type == pafs.FileType.File)
    return hashlib.sha256(repr(files).encode()).hexdigest()


def write_text(uri: str, text: str) -> None:
    fs, path = open_fs(uri)
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(path) as stream:
        stream.write(text.encode())


def read_texts(uri: str) -> dict[str, str]:
    """The files in a folder by name; none if it is absent."""
    fs, path = open_fs(uri)
    found = {}
    for file in fs.get_file_info(pafs.FileSelector(path, allow_not_found=True)):
        with fs.open_input_stream(file.path) as stream:
            found[file.base_name] = stream.read().decode()
    return found
