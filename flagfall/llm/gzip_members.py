"""Write multi-member gzip files and read individual members by byte range from Spark tasks.

`folder` can be a path or URI on any file system that PyArrow supports.
"""

import uuid
import zlib
from contextlib import AbstractContextManager
from urllib.parse import quote, urlsplit

from pyarrow import fs

_GZIP = 16 + zlib.MAX_WBITS


class MemberWriter(AbstractContextManager):
    """Appends gzip members to new files, rolling over when a file reaches `file_bytes`.

    Each task attempt writes to unique file names. An index lists only the files from attempts
    that Spark has committed, so orphaned files from a lost executor are never read.
    """

    def __init__(
        self, folder: str, suffix: str, file_bytes: int = 10**9, level: int = 3
    ):
        self._store, self._folder = _resolve_filesystem(folder)
        self._suffix = suffix
        self._file_bytes = file_bytes
        self._level = level
        self._name, self._file, self._size = None, None, 0

    def append(self, content: bytes, preface=None) -> tuple[str, int, int]:
        """Append a gzip member and return its file name, offset and compressed length.

        If `preface` is given, each new file starts with a header member, `preface(file_name)`.
        """
        if self._file is None or self._size >= self._file_bytes:
            self.__exit__()
            self._store.create_dir(self._folder)
            self._name, self._size = uuid.uuid4().hex + self._suffix, 0
            path = f"{self._folder}/{self._name}"
            self._file = self._store.open_output_stream(
                path, compression=None, buffer_size=2**20
            )
            if preface:
                self._write(preface(self._name))
        return self._name, self._size, self._write(content)

    def _write(self, content: bytes) -> int:
        length = self._file.write(zlib.compress(content, self._level, _GZIP))
        self._size += length
        return length

    def __exit__(self, *_):
        if self._file is not None:
            self._file.close()


class MemberReader(AbstractContextManager):
    """Reads individual gzip members, keeping the most recently used file open."""

    def __init__(self, folder: str):
        self._store, self._folder = _resolve_filesystem(folder)
        self._name, self._file = None, None

    def read(self, name: str, offset: int, length: int) -> bytes:
        """Read and decompress a member. Raises if it is truncated or fails its checksum."""
        if name != self._name:
            self.__exit__()
            self._name, self._file = name, self._store.open_input_file(
                f"{self._folder}/{name}"
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP)

    def __exit__(self, *_):
        if self._file is not None:
            self._file.close()


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for `folder`.

    URIs are percent-encoded first because Spark leaves characters such as spaces unescaped, which
    PyArrow rejects.
    """
    return fs.FileSystem.from_uri(
        quote(folder, safe=":/@") if urlsplit(folder).scheme else folder
    )
