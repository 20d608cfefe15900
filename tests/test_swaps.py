"""Crash recovery tests for directory swaps and appends on a store with non-atomic renames."""

import itertools
import shutil
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

import pytest

from listing_lake import schemas
from listing_lake.sources import files as file_module
from listing_lake.sources.files import FileEntry, FileSystemClient
from listing_lake.sources.lake import Layer, RawLayer, SnapshotNotReady
from listing_lake.sources.swaps import DirectorySwapper
from tests.support import FEB, JAN, listings, create_df, values

OLD_FILES = {
    "a": ["a/1", "a/x=1/2", "a/x=1/3"],
    "b/x=1": ["b/x=1/4", "b/x=1/5"],
    "c": [],
    "d": ["d/6"],
}
NEW = {"a": ["a/7", "a/x=1/8"], "b/x=1": ["b/x=1/9"], "c": ["c/10", "c/11"], "d": []}


class FakeObjectStore(FileSystemClient):
    """Flat in-memory store of key -> (content, mtime). Mutations after the first ``steps`` fail."""

    def __init__(self, keys: dict[str, tuple[str, int]], steps: float = float("inf")):
        self.keys, self.steps = dict(keys), steps

    def below(self, path: str) -> list[str]:
        return sorted(
            key for key in self.keys if key == path or key.startswith(f"{path}/")
        )

    def exists(self, path: str) -> bool:
        return bool(self.below(path))

    def is_folder(self, path: str) -> bool:
        return path not in self.keys

    def names(self, directory: str) -> list[str]:
        return sorted(
            {key[len(directory) + 1 :].split("/")[0] for key in self.below(directory)}
        )

    def entries(self, directory: str) -> list[FileEntry]:
        return [
            FileEntry(n, self.is_folder(f"{directory}/{n}"), 0, 0)
            for n in self.names(directory)
        ]

    def completed_at(self, directory: str) -> int | None:
        text, mtime = self.keys.get(f"{directory}/_SUCCESS", ("", None))
        return int(text) if text else mtime

    def read_note(self, path: str) -> str | None:
        return self.keys.get(path, [None])[0]

    def write_note(self, path: str, text: str) -> None:
        self.step()
        self.keys[path] = text, 2

    def touch(self, path: str) -> None:
        self.write_note(path, "")

    def rename(self, source: str, target: str) -> None:
        assert self.exists(source) and not self.exists(target)
        for key in self.below(source):
            self.write_note(target + key.removeprefix(source), self.keys[key][0])
            self.step()
            del self.keys[key]

    def step(self) -> None:
        self.steps -= 1
        if self.steps < 0:
            raise InterruptedError


def check_swap_visibility(bucket: FakeObjectStore) -> dict[str, bool]:
    """Assert that each directory reads as all old or all new files; return whether each is new."""
    pending_swaps = DirectorySwapper(bucket, "root").unsettled()
    stored_paths = [key.removeprefix("root/") for key in bucket.below("root")]
    visible_paths = [
        path for path in stored_paths if path.split("/")[0] not in pending_swaps
    ]
    for base, path in itertools.chain(*pending_swaps.values()):
        assert f"{base}/{path}" in bucket.keys
        visible_paths.append(path)
    assert visible_paths.count("b/x=2/12") == 1

    def filter_data_files(paths: list[str], name: str) -> list[str]:
        return sorted(
            path for path in paths if path.startswith(f"{name}/") and "_" not in path
        )

    for name in OLD_FILES:
        assert filter_data_files(visible_paths, name) in (
            sorted(OLD_FILES[name]),
            sorted(NEW[name]),
        )
        if f"{name}/_SUCCESS" in stored_paths:
            assert filter_data_files(stored_paths, name) == filter_data_files(
                visible_paths, name
            )
    return {
        name: filter_data_files(visible_paths, name) == sorted(NEW[name])
        for name in OLD_FILES
    }


def interrupt_at_each_step(keys: dict, action) -> Iterator[FakeObjectStore]:
    for steps in itertools.count():
        bucket = FakeObjectStore(keys, steps)
        with suppress(InterruptedError):
            action(DirectorySwapper(bucket, "root"))
        yield bucket
        if bucket.steps >= 0:
            return


def test_interrupted_swap_or_recovery_never_loses_or_duplicates_files(monkeypatch):
    monkeypatch.setattr(file_module, "CONCURRENT_CALLS", 1)
    stored_paths = [
        *itertools.chain(*OLD_FILES.values()),
        "a/_SUCCESS",
        "d/_SUCCESS",
        "b/x=2/12",
    ]
    keys = [f"root/{path}" for path in stored_paths] + [
        f"new/{p}" for paths in NEW.values() for p in paths
    ]
    staged_dirs = {name: f"new/{name}" for name in NEW}
    swapped_counts = set()
    for bucket in interrupt_at_each_step(
        dict.fromkeys(keys, ("", 1)), lambda s: s.swap(staged_dirs)
    ):
        swapped_by_dir = check_swap_visibility(bucket)
        swapped_counts.add(sum(swapped_by_dir.values()))
        for recovering_bucket in interrupt_at_each_step(
            bucket.keys, DirectorySwapper.settle
        ):
            assert check_swap_visibility(recovering_bucket) == swapped_by_dir
            DirectorySwapper(
                final_bucket := FakeObjectStore(recovering_bucket.keys), "root"
            ).settle()
            assert check_swap_visibility(
                final_bucket
            ) == swapped_by_dir and not final_bucket.exists("root/_replacing")
            assert final_bucket.completed_at("root/a") == (
                2 if swapped_by_dir["a"] else 1
            )
    assert swapped_counts == {0, 1, 2, 3, 4}


@contextmanager
def stopping_halfway(monkeypatch, is_the_one) -> Iterator[None]:
    """Fail the first matching rename after two copies and one delete. All later renames fail too."""
    original_rename = FileSystemClient.rename
    interrupted = []

    def failing_rename(fs, source, target):
        if not interrupted and not is_the_one(source, target):
            return original_rename(fs, source, target)
        if is_the_one(source, target) and not interrupted:
            interrupted.append(source)
            for source_file, transfer in zip(
                sorted(Path(source).rglob("part-*")), (shutil.move, shutil.copy)
            ):
                target_file = Path(target, source_file.relative_to(source))
                target_file.parent.mkdir(parents=True, exist_ok=True)
                transfer(source_file, target_file)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystemClient, "rename", failing_rename)
        yield


@pytest.mark.parametrize("moving", ["out", "in"])
def test_partially_moved_snapshot_reads_old_data_and_is_not_marked_complete(
    spark, tmp_path, monkeypatch, moving
):
    layer = Layer(
        spark, str(tmp_path / "a [layer]"), schemas.PROCESSED_SCHEMA, ["neighborhood"]
    )
    neighborhoods = [None, "007", "Beira/Cais", "Orla"]
    old_df, new_df = (
        listings(
            spark, *({"href": href, "neighborhood": name} for name in neighborhoods)
        )
        for href in ("old", "new")
    )
    layer.replace(old_df, [JAN])
    completed_at = layer.completed_at(JAN)
    with stopping_halfway(
        monkeypatch, lambda *paths: paths[moving == "in"] == layer.folder(JAN)
    ):
        layer.replace(new_df, [JAN])
    assert 0 < len(list(Path(layer.folder(JAN)).rglob("part-*"))) < len(neighborhoods)
    assert values(layer.read(), "href", "neighborhood") == [
        ("old", name) for name in neighborhoods
    ]
    with pytest.raises(SnapshotNotReady):
        layer.read_finished()

    layer.replace(listings(spark), [FEB])
    assert values(layer.read_finished(), "href") == ["old"] * len(neighborhoods)
    assert layer.completed_at(JAN) == completed_at


def test_retrying_interrupted_append_writes_each_row_exactly_once(
    spark, tmp_path, monkeypatch
):
    raw_layer = RawLayer(spark, str(tmp_path))
    lines_df = create_df(
        spark, schemas.RAW_SCHEMA, [(str(n), JAN) for n in range(8)]
    ).repartition(4)
    with stopping_halfway(
        monkeypatch, lambda _, target: target == raw_layer.folder(JAN)
    ):
        raw_layer.append(lines_df, "first")
    raw_layer.append(lines_df, "first")
    assert values(raw_layer.read(), "line") == [str(n) for n in range(8)]
