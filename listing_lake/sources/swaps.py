"""Crash-safe directory replacement: an interruption at any point loses no data.

An object store renames a directory file by file, copying each one before deleting it. After a
crash, both directories may be incomplete and a file may exist in both. This module assumes only
that single-file writes are atomic. A journal lists the directories being swapped, and empty marker
files record the phase of each:

no phase, or ``restoring``  the old files are in the target, in ``_replacing/old`` or in both
``cleared``                 all old files are in ``_replacing/old``, and the target is ignored
``filled``                  all new files are in the target

The ``_SUCCESS`` marker is removed before the first file moves and written after the last, so
external readers can rely on it. The next writer rolls back every directory that did not reach
``filled``. ``_replacing`` is then moved under ``_superseded``, which is never read and can be
cleaned up by a lifecycle rule.
"""

import json
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from typing import NamedTuple

from listing_lake.sources.files import (
    SUCCESS_MARKER,
    FileSystemClient,
    run_concurrently,
    join,
)

SUPERSEDED_DIR = "_superseded"

_CLEARED, _RESTORING, _FILLED = _PHASES = ("cleared", "restoring", "filled")


class _DirectoryState(NamedTuple):
    number: int
    name: str
    completed_at: int | None
    gets_marker: bool
    phase: str | None = None


class DirectorySwapper:
    """Swaps directories, given as paths relative to ``root``. Supports one writer at a time."""

    def __init__(self, fs: FileSystemClient, root: str):
        self._files, self._root = fs, root
        self._work = join(root, "_replacing")
        self._journal, self._old, self._phases = (
            join(self._work, name) for name in ("_journal", "old", "phases")
        )

    def swap(self, staged_dirs: Mapping[str, str], mark: bool = False) -> None:
        """Replace directories using ``staged_dirs``, a mapping from target to staged directory.

        A missing staged directory empties its target. A target gets a ``_SUCCESS`` marker if it
        already had one or if ``mark`` is set.
        """
        self.settle()
        fs, directories = self._files, []
        for index, name in enumerate(staged_dirs):
            completed_at = fs.completed_at(join(self._root, name))
            directories.append(
                _DirectoryState(
                    index, name, completed_at, mark or completed_at is not None
                )
            )
        fs.write_note(self._journal, json.dumps(directories))

        def swap_directory(directory: _DirectoryState) -> None:
            target_dir = join(self._root, directory.name)
            if directory.completed_at is not None:
                fs.rename(join(target_dir, SUCCESS_MARKER), self._spare_name())
            if fs.exists(target_dir):
                fs.rename(target_dir, join(self._old, directory.name))
            self._reach(directory, _CLEARED)
            if fs.exists(staged_dirs[directory.name]):
                fs.rename(staged_dirs[directory.name], target_dir)
            self._reach(directory, _FILLED)

        try:
            run_concurrently(swap_directory, directories)
        finally:
            self.settle()

    def stopped(self) -> set[str]:
        """Return the directories whose swap started but did not reach ``filled``."""
        return {directory.name for directory in self._disturbed()}

    def unsettled(self) -> dict[str, list[tuple[str, str]]]:
        """Return the valid files as (base, path) per top-level directory with an incomplete swap."""
        incomplete, files_by_dir = self._disturbed(), {}
        partial_prefixes = tuple(
            f"{directory.name}/"
            for directory in incomplete
            if directory.phase == _CLEARED
        )
        for top_dir in {directory.name.split("/")[0] for directory in incomplete}:
            paths = self._paths(self._root, top_dir)
            files_by_dir[top_dir] = {
                path: self._root
                for path in paths
                if not path.startswith(partial_prefixes)
            }
        for directory in incomplete:
            backup_files = dict.fromkeys(
                self._paths(self._old, directory.name), self._old
            )
            files_by_dir[directory.name.split("/")[0]] |= backup_files
        return {
            top_dir: [(base, path) for path, base in bases.items()]
            for top_dir, bases in files_by_dir.items()
        }

    def settle(self) -> None:
        """Finalize a completed or interrupted swap by committing or rolling back each directory."""
        run_concurrently(self._end, self._journalled())
        self.retire(self._work, first="_journal")

    def retire(self, directory: str, first: str) -> None:
        """Move a directory to ``_superseded`` if it exists.

        ``first`` names the file needed to interpret the others, so it must be moved before them.
        """
        if self._files.exists(directory):
            if self._files.exists(join(directory, first)):
                self._files.rename(
                    join(directory, first), join(directory, f"ended-{uuid.uuid4().hex}")
                )
            archive_name = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
            self._files.rename(
                directory, join(self._root, SUPERSEDED_DIR, archive_name)
            )

    def _end(self, directory: _DirectoryState) -> None:
        fs = self._files
        target_dir = join(self._root, directory.name)
        marker = join(target_dir, SUCCESS_MARKER)
        backup_dir = join(self._old, directory.name)
        if directory.phase == _FILLED:
            if directory.gets_marker and not fs.exists(marker):
                fs.touch(marker)
            return
        if directory.phase == _CLEARED:
            if fs.exists(target_dir):
                fs.rename(target_dir, self._spare_name())
            self._reach(directory, _RESTORING)
        if fs.exists(backup_dir):
            fs.move_into(backup_dir, target_dir)
        if directory.completed_at is not None and not fs.exists(marker):
            fs.write_note(marker, str(directory.completed_at))

    def _journalled(self) -> list[_DirectoryState]:
        entries = json.loads(self._files.read_note(self._journal) or "[]")
        phase_markers = set(self._files.names(self._phases)) if entries else set()

        def get_phase(index: int) -> str | None:
            return next(
                (
                    phase
                    for phase in _PHASES[::-1]
                    if f"{index}.{phase}" in phase_markers
                ),
                None,
            )

        return [
            _DirectoryState(*entry)._replace(phase=get_phase(entry[0]))
            for entry in entries
        ]

    def _disturbed(self) -> list[_DirectoryState]:
        return [
            directory
            for directory in self._journalled()
            if directory.phase == _CLEARED
            or (
                directory.phase != _FILLED
                and self._files.exists(join(self._old, directory.name))
            )
        ]

    def _paths(self, base: str, name: str) -> list[str]:
        return [
            join(name, file.name) for file in self._files.files_below(join(base, name))
        ]

    def _reach(self, directory: _DirectoryState, phase: str) -> None:
        self._files.touch(join(self._phases, f"{directory.number}.{phase}"))

    def _spare_name(self) -> str:
        return join(self._work, f"unused-{uuid.uuid4().hex}")
