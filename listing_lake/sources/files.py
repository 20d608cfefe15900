"""Path, marker and metadata operations on Hadoop file systems. Table data is never read here."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple, TypeVar

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
STAGING_DIR = "_incoming"

CONCURRENT_CALLS = 16

T = TypeVar("T")


def join(root: str, *parts: str) -> str:
    return "/".join([str(root).rstrip("/"), *parts])


def literal(path: str) -> str:
    """Escape glob metacharacters so that the path matches only itself."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def run_concurrently(action: Callable[[T], object], items: Iterable[T]) -> None:
    """Apply ``action`` to each item in a thread pool, since file system calls are I/O-bound."""
    with ThreadPoolExecutor(CONCURRENT_CALLS) as pool:
        list(pool.map(action, items))


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or directory with this name."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


class FileEntry(NamedTuple):
    name: str
    is_folder: bool
    size: int
    modified_at: int


class FileSystemClient:
    """Wrapper around the Hadoop ``FileSystem`` for ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        sc = spark.sparkContext
        self._streams = sc._jvm.org.apache.commons.io.IOUtils
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(str(root)).getFileSystem(
            sc._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path. Bare paths resolve to Hadoop's default file system."""
        return self._system.makeQualified(self._path(path)).toString()

    def entries(self, directory: str) -> list[FileEntry]:
        """List a directory's direct children. A missing directory is treated as empty."""
        statuses = self._list(directory) if self.exists(directory) else []
        return [
            FileEntry(
                s.getPath().getName(),
                s.isDirectory(),
                s.getLen(),
                s.getModificationTime(),
            )
            for s in statuses
        ]

    def files_below(self, directory: str) -> Iterator[FileEntry]:
        """Yield files recursively, each named by its path relative to ``directory``."""
        for entry in self.entries(directory):
            if entry.is_folder:
                nested = self.files_below(join(directory, entry.name))
                yield from (
                    file._replace(name=join(entry.name, file.name)) for file in nested
                )
            else:
                yield entry

    def names(self, directory: str) -> list[str]:
        """List the names of direct children. A missing directory is treated as empty."""
        if not self.exists(directory):
            return []
        return [status.getPath().getName() for status in self._list(directory)]

    def holds_file(self, directory: str, suffix: str) -> bool:
        """Return whether the name of any direct child ends with ``suffix``."""
        return self.exists(directory) and any(
            status.getPath().getName().endswith(suffix)
            for status in self._list(directory)
        )

    def partition_column(self, directory: str) -> str | None:
        """Return the partition column of the immediate subdirectories, if any."""
        matches = self._system.globStatus(self._path(join(literal(directory), "*=*")))
        return matches[0].getPath().getName().partition("=")[0] if matches else None

    def completed_at(self, directory: str) -> int | None:
        """Return the ``_SUCCESS`` marker's timestamp in epoch milliseconds, or None if missing.

        A rewritten marker stores the original timestamp as its content.
        """
        marker = join(directory, SUCCESS_MARKER)
        if not self.exists(marker):
            return None
        status = self._system.getFileStatus(self._path(marker))
        content = self.read_note(marker) if status.getLen() else ""
        return int(content) if content.isdecimal() else status.getModificationTime()

    def last_change(self, directory: str) -> int | None:
        """Return the latest modification time among a directory's direct children."""
        statuses = self._list(directory) if self.exists(directory) else []
        return max((status.getModificationTime() for status in statuses), default=None)

    def touch(self, path: str) -> None:
        self._system.create(self._path(path), True).close()

    def write_note(self, path: str, text: str) -> None:
        """Write a small text file atomically."""
        stream = self._system.create(self._path(f"{path}.unfinished"), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(f"{path}.unfinished", path)

    def read_note(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        stream = self._system.open(self._path(path))
        try:
            return bytes(self._streams.toByteArray(stream)).decode()
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def move_into(self, source: str, target: str) -> None:
        """Merge directory ``source`` into ``target``, skipping existing files. Safe to resume."""

        def plan_moves(source: str, target: str) -> Iterator[tuple[str, str]]:
            existing_names = set(self.names(target))
            for name in self.names(source):
                if name not in existing_names:
                    yield join(source, name), join(target, name)
                elif self.is_folder(join(source, name)):
                    yield from plan_moves(join(source, name), join(target, name))

        moves = (
            list(plan_moves(source, target))
            if self.exists(target)
            else [(source, target)]
        )
        run_concurrently(lambda move: self.rename(*move), moves)

    @contextmanager
    def own_folder(self, parent: str, label: str = STAGING_DIR) -> Iterator[str]:
        """Yield a temporary directory, hidden from readers of ``parent`` by default."""
        temp_dir = join(parent, f"{label}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path(temp_dir))
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)

    def _list(self, directory: str):
        return self._system.listStatus(self._path(directory))
