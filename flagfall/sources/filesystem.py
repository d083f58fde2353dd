"""Hadoop file system operations that Spark's readers and writers do not provide."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """A file or directory."""

    path: str
    is_folder: bool

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


class FileSystem:
    """Hadoop FileSystem wrapper that uses the session's configuration. It never deletes files."""

    def __init__(self, spark: SparkSession):
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def _open(self, path: str):
        hadoop_path = self._make_path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def glob(self, pattern: str) -> list[FileEntry]:
        """List matching entries sorted by path, excluding hidden ones such as `_SUCCESS`."""
        fs, hadoop_path = self._open(pattern)
        matches = fs.globStatus(hadoop_path) or []
        entries = (
            FileEntry(match.getPath().toString(), match.isDirectory())
            for match in matches
        )
        visible = (entry for entry in entries if not entry.name.startswith(("_", ".")))
        return sorted(visible, key=lambda entry: entry.path)

    def last_match(self, pattern: str) -> str | None:
        """Return the last matching path in sorted order, or None if nothing matches."""
        fs, hadoop_path = self._open(pattern)
        matches = fs.globStatus(hadoop_path)
        return matches[-1].getPath().toString() if matches else None

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def name_in_url(self, path: str) -> str:
        """Return the URL-encoded base name, as it appears in Spark's file metadata."""
        return self._make_path(path).toUri().getRawPath().rsplit("/", 1)[-1]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        fs, hadoop_path = self._open(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def modified_ms(self, path: str) -> int:
        """Return the modification time of a file or directory in epoch milliseconds."""
        fs, hadoop_path = self._open(path)
        return fs.getFileStatus(hadoop_path).getModificationTime()

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to `target`, which must not exist yet."""
        fs, target_path = self._open(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        if not fs.exists(target_path.getParent()):
            fs.mkdirs(target_path.getParent())
        if not fs.rename(self._make_path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        fs, hadoop_path = self._open(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file, which must not exist yet."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file, which must not exist yet."""
        fs, hadoop_path = self._open(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
