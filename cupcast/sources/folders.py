"""Directory operations and versioning on Hadoop-compatible file systems."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"
VERSION_GLOB = "v" + "[0-9]" * 8


class Folder:
    """A path on a Hadoop file system, such as HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rpartition("/")[0])

    def exists(self) -> bool:
        fs, path = self._resolve(self.path)
        return fs.exists(path)

    def glob(self, pattern: str) -> list[Folder]:
        """Return the entries under this folder that match `pattern`, sorted by path."""
        fs, path = self._resolve(f"{glob_escape(self.path)}/{pattern}")
        matched_paths = [
            status.getPath().toString() for status in fs.globStatus(path) or []
        ]
        return [Folder(self.spark, entry) for entry in sorted(matched_paths)]

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        fs, path = self._resolve(self.path)
        return fs.makeQualified(path).toUri().toASCIIString()

    def touch(self, name: str, content: bytes = b"") -> None:
        """Write a new file in this folder, creating the folder if needed."""
        fs, path = self._resolve(f"{self.path}/{name}")
        with closing(fs.create(path, False)) as stream:
            stream.write(content)

    def publish(self, name: str, content: bytes) -> None:
        """Write a temporary file and rename it, so readers never see a partial write."""
        self.touch(temp_name := f"_{name}-{uuid4().hex}", content)
        fs, source = self._resolve(f"{self.path}/{temp_name}")
        _, target = self._resolve(f"{self.path}/{name}")
        if fs.exists(target) or not fs.rename(source, target):
            raise FileExistsError(f"{self.path}/{name}")

    def content(self, name: str) -> bytes:
        """Read a small file in this folder fully into memory."""
        fs, path = self._resolve(f"{self.path}/{name}")
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes()

    def create_temporary(self) -> Callable[[], None]:
        """Create this folder, which must not exist, and mark it for deletion on application exit.

        Return a cleanup callback that deletes it immediately.
        """
        fs, path = self._resolve(self.path)
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

        def cleanup() -> None:
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)

        return cleanup

    @contextmanager
    def for_the_block(self) -> Iterator[Folder]:
        """Create this folder, which must not exist, and delete it when the context exits."""
        cleanup = self.create_temporary()
        try:
            yield self
        finally:
            cleanup()

    def _resolve(self, location: str):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def glob_escape(text: str) -> str:
    """Escape glob metacharacters so that `text` matches literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", text)


def list_complete_versions(folder: Folder) -> list[Folder]:
    """List the versions in `folder` that have a completion marker, oldest first."""
    return [
        marker.parent for marker in folder.glob(f"{VERSION_GLOB}/{COMPLETE_MARKER}")
    ]


def get_current_version(folder: Folder) -> Folder:
    """Return the latest complete version in `folder`."""
    versions = list_complete_versions(folder)
    if not versions:
        raise FileNotFoundError(f"Nothing complete has been stored in {folder.path}")
    return versions[-1]


@contextmanager
def next_version(folder: Folder) -> Iterator[Folder]:
    """Yield a new version folder to write to, and commit it if the context exits without error.

    Readers see the previous version until the commit, and the next writer skips any incomplete
    version left by a failed write. Concurrent writers to the same folder are not supported.
    """
    existing_numbers = [int(version.name[1:]) for version in folder.glob(VERSION_GLOB)]
    version = folder / f"v{max(existing_numbers, default=0) + 1:08d}"
    yield version
    version.touch(COMPLETE_MARKER)
