"""Plan the full or incremental loads that bring a layer up to date with its source layer.

Each write stores a manifest of its source files and config in its snapshots. The manifest is
committed with the data, so it stays accurate after an interruption, whichever job wrote last.
"""

import hashlib
import json
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator, Sequence
from datetime import date
from typing import NamedTuple

from listing_lake.sources.files import FileEntry, join, literal
from listing_lake.sources.lake import SnapshotChange, Layer


class WriteConfig(NamedTuple):
    """Write config: ``same`` must match to allow appends; ``settings`` is saved for later runs."""

    same: str = ""
    settings: str = ""

    @property
    def digest(self) -> str:
        return hashlib.sha256(self.same.encode()).hexdigest()

    def note(self, files: Iterable[FileEntry] = ()) -> str:
        return json.dumps(_WriteManifest(self.digest, sorted(files), self.settings))


class _WriteManifest(NamedTuple):
    digest: str
    files: Sequence[FileEntry]
    settings: str = ""


class SourceFiles:
    """The data files of completed snapshots, listed once so that every pass reads the same files.

    Only file names, sizes and modification times are loaded on the driver.
    """

    def __init__(self, source: Layer, dates: Iterable[date] | None = None):
        self.dates = sorted(set(source.finished(dates)))
        self._source = source
        self._files = {day: set(source.data_files(day)) for day in self.dates}

    def due_work(
        self,
        target: Layer,
        config: WriteConfig,
        incremental: bool,
        stale_dates: Container[date] = (),
    ) -> Iterator[tuple[list[str], SnapshotChange]]:
        """Yield the source paths to read and the target change for each pending write.

        Snapshots are fully rebuilt unless ``incremental`` is set. In that mode only new files are
        appended, provided the snapshot was built with the same ``config``, its processed source
        files all still exist unchanged, and it is not in ``stale_dates``.
        """
        if incremental:
            target.finish_deliveries()
        target_dates = set(target.dates())
        to_rebuild = {}
        to_append = {}
        for day, files in self._files.items():
            processed = (
                _get_processed_files(target, day, config)
                if incremental and day in target_dates
                else set()
            )
            if (
                not incremental
                or day in stale_dates
                or processed is None
                or not processed <= files
            ):
                to_rebuild[day] = files
            elif files - processed:
                to_append[day] = files - processed
            elif not target.is_finished(day):
                target.mark_finished([day])
        for pending, is_append in ((to_rebuild, False), (to_append, True)):
            if pending:
                paths = [
                    path
                    for day, files in pending.items()
                    for path in self._patterns(day, files)
                ]
                manifests = {day: config.note(files) for day, files in pending.items()}
                yield paths, SnapshotChange(list(pending), is_append, manifests)

    def _patterns(self, day: date, files: Iterable[FileEntry]) -> list[str]:
        """Return exact file paths, so that late-arriving files are neither read nor recorded."""
        return [
            literal(join(self._source.folder(day), file.name)) for file in sorted(files)
        ]


def read_snapshot_settings(layer: Layer, day: date) -> set[str]:
    """Return the distinct non-empty settings recorded in a snapshot's manifests."""
    return {manifest.settings for manifest in _notes(layer, day)} - {""}


def group_dates_by_settings(
    layer: Layer, dates: Iterable[date]
) -> dict[str | None, list[date]]:
    """Group dates by the settings their snapshots were written with.

    A date without settings uses those of the nearest earlier snapshot that has any, falling back
    to the nearest later one. The key is None if the layer has no settings at all. Only writers
    should call this, since it first recovers interrupted writes.
    """
    layer.finish_deliveries()
    settings_by_date = {
        day: min(settings)
        for day in layer.dates()
        if (settings := read_snapshot_settings(layer, day))
    }
    groups = defaultdict(list)
    for day in dates:
        nearest = min(
            settings_by_date,
            key=lambda other: (other > day, abs(other - day)),
            default=None,
        )
        groups[settings_by_date.get(nearest)].append(day)
    return groups


def _notes(layer: Layer, day: date) -> list[_WriteManifest]:
    return [
        _WriteManifest(*json.loads(manifest_json)) for manifest_json in layer.notes(day)
    ]


def _get_processed_files(
    target: Layer, day: date, config: WriteConfig
) -> set[FileEntry] | None:
    """Return a snapshot's source files, or None if it wasn't built entirely with ``config``."""
    manifests = _notes(target, day)
    if {manifest.digest for manifest in manifests} != {config.digest}:
        return None
    return {FileEntry(*file) for manifest in manifests for file in manifest.files}
