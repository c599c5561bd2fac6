"""File operations that DataFrame writers do not provide, implemented with Hadoop's ``FileSystem`` API."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``. Never overwrites an existing file."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(location).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in the folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def numbered(self, folder: str, prefix: str = "", suffix: str = "") -> list[int]:
        """Return the numbers of the entries named ``<prefix><number><suffix>``, in ascending order."""
        pattern = re.compile(rf"{re.escape(prefix)}(-?\d+){re.escape(suffix)}")
        return sorted(
            int(match[1])
            for match in map(pattern.fullmatch, self.names(folder))
            if match
        )

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def rename(self, source: str, target: str) -> None:
        target_path = self._path(target)
        if self._fs.exists(target_path):
            raise FileExistsError(f"{target} already exists")
        if not self._fs.rename(self._path(source), target_path):
            raise OSError(f"could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small file as text."""
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def size(self, path: str) -> int:
        return self._fs.getFileStatus(self._path(path)).getLen()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file atomically by renaming a temporary file."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.rename(temp_path, path)

    def concatenate(self, parts: Sequence[str], target: str, header_bytes: int) -> None:
        """Stream part files from any file system into one file, keeping only the first part's header."""
        copy_bytes = getattr(self._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        with closing(self._fs.create(self._path(target), False)) as output:
            for index, part in enumerate(map(self._path, parts)):
                with closing(part.getFileSystem(self._conf).open(part)) as source:
                    source.seek(header_bytes if index else 0)
                    copy_bytes(source, output, _COPY_BUFFER_BYTES, False)

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a new staging folder under ``parent``. Readers ignore it, and it is deleted on exit."""
        staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
        self.make_folder(staging_dir)
        try:
            yield staging_dir
        finally:
            self._fs.delete(self._path(staging_dir), True)
