"""Reading and writing files from inside tasks, on a shared mount, HDFS, S3, GCS or Azure."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow.fs import FileSelector, FileSystem

# A file whose name ends like this holds its content as one Zstandard frame.
COMPRESSED_SUFFIX = ".zst"

_BUFFER_BYTES = 1 << 20


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """``path`` is qualified and spelt as Hadoop does, so nothing in it is percent-encoded."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def open_random_access(path: str) -> NativeFile:
    """Open a file to read any part of it."""
    file_system, located = _resolve_filesystem(path)
    return file_system.open_input_file(located)


def _detect_codec(path: str) -> str | None:
    return "zstd" if path.endswith(COMPRESSED_SUFFIX) else None


def open_decompressed_stream(path: str) -> NativeFile:
    """Open a file to read from start to end what was written to it, compressed or not."""
    file_system, located = _resolve_filesystem(path)
    return file_system.open_input_stream(located, _detect_codec(path))


@contextmanager
def create_file(path: str) -> Iterator[NativeFile]:
    """Write a file that appears only once it is whole, however many attempts a task takes."""
    file_system, located = _resolve_filesystem(path)
    folder = located.rpartition("/")[0]
    file_system.create_dir(folder)
    unfinished = f"{folder}/.{uuid.uuid4().hex}.unfinished"
    file = file_system.open_output_stream(
        unfinished, _detect_codec(path), buffer_size=_BUFFER_BYTES
    )
    try:
        with file:
            yield file
        file_system.move(unfinished, located)
    except Exception:
        with suppress(OSError):
            file_system.delete_file(unfinished)
        raise


def write_text(path: str, text: str) -> None:
    """Replace a small file in one step."""
    with create_file(path) as file:
        file.write(text.encode())


def read_text(path: str) -> str | None:
    """The text of a small file, or None if there is no such file."""
    try:
        with open_random_access(path) as file:
            return file.read().decode()
    except FileNotFoundError:
        return None


def get_file_size(path: str) -> int:
    """The bytes that a file takes up."""
    file_system, located = _resolve_filesystem(path)
    return file_system.get_file_info(located).size


def list_file_sizes(folder: str) -> dict[str, int]:
    """The bytes of each file in a folder, by name. A folder that is not there has no files."""
    file_system, located = _resolve_filesystem(folder)
    entries = file_system.get_file_info(FileSelector(located, allow_not_found=True))
    return {entry.base_name: entry.size for entry in entries if entry.is_file}
