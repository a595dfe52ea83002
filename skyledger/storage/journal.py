"""Crash-safe commits to a folder of data files.

New files are fully written to a staging folder before being moved into place. Replaced files are moved to
``_superseded`` rather than deleted. If a commit is interrupted during the moves, the next writer completes it.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from skyledger.storage.files import Location, ManagedFolder

ALL_PATHS = ("",)

_READY = "_READY"
_PUBLISHED = "_PUBLISHED"


class Version(NamedTuple):
    """The folder's current version ID and its version ID before the last commit."""

    current: str = ""
    previous: str = ""


class Journal:
    def __init__(self, spark: SparkSession, path: str):
        path = path.rstrip("/")
        parent, _, self._name = (path if "/" in path else f"./{path}").rpartition("/")
        self._spark = spark
        self._folder = Location(spark, path)
        self._entries = Location(spark, f"{parent}/_journal/{self._name}")
        self._superseded = f"{parent}/_superseded"

    def commit(
        self, write_fn: Callable[[str], None], replaced_paths: Sequence[str] = ()
    ) -> None:
        """Call ``write_fn`` with a staging path and publish its output in place of the relative ``replaced_paths``."""
        entry = ManagedFolder(self._spark, self._entries.path, "change")
        try:
            write_fn((entry / "files").path)
        except Exception:
            entry.remove()
            raise
        (self._entries / "version").write_text(
            f"{uuid.uuid4().hex} {self.version().current}"
        )
        (entry / "replaced").write_text(json.dumps(list(replaced_paths)))
        (entry / "replaced").move_to(entry / _READY)
        self._publish(entry)
        entry.remove()

    def replace(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a staging path and overwrite the entire folder with its output."""
        self.recover()
        self.commit(write_fn, ALL_PATHS)

    def replace_partitions(self, write_fn: Callable[[str], None], depth: int) -> None:
        """Overwrite only the partitions that ``write_fn`` writes, matching folders ``depth`` levels deep."""
        replaced_paths: list[str] = []

        def write_and_collect_replaced(path: str) -> None:
            write_fn(path)
            replaced_paths.extend(
                _list_common_paths(Location(self._spark, path), self._folder, depth)
            )

        self.recover()
        self.commit(write_and_collect_replaced, replaced_paths)

    def recover(self) -> None:
        """Complete any commit that a previous writer staged but did not publish. Call this before a new commit."""
        for name in self._entries.names():
            if name.startswith("change") and (self._entries / name / _READY).exists():
                self._publish(self._entries / name)

    def version(self) -> Version:
        version_file = self._entries / "version"
        return (
            Version(*version_file.read_text().split())
            if version_file.exists()
            else Version()
        )

    def _publish(self, entry: Location) -> None:
        backup_folder = Location(
            self._spark,
            f"{self._superseded}/{entry.path.rpartition('/')[2]}/{self._name}",
        )
        # If the whole staging folder was already moved into place, a retry must not treat its files as superseded.
        if (entry / "files").exists():
            for relative_path in json.loads((entry / _READY).read_text()):
                source = self._folder / relative_path
                target = backup_folder / relative_path
                if source.exists() and not target.exists():
                    source.move_to(target)
            _move_into(entry / "files", self._folder)
        (entry / _READY).move_to(entry / _PUBLISHED)


def _list_data_entries(folder: Location) -> list[str]:
    return [name for name in folder.names() if not name.startswith(("_", "."))]


def _list_common_paths(
    new_folder: Location, old_folder: Location, depth: int
) -> list[str]:
    """Return the relative paths, ``depth`` levels deep, that exist in both folders."""
    names = [
        name for name in _list_data_entries(new_folder) if (old_folder / name).exists()
    ]
    if depth == 1:
        return names
    return [
        f"{name}/{subpath}"
        for name in names
        for subpath in _list_common_paths(
            new_folder / name, old_folder / name, depth - 1
        )
    ]


def _move_into(source: Location, target: Location) -> None:
    """Merge ``source`` into ``target``. Data file names are unique, so only folders and Spark markers can collide."""
    if not target.exists():
        source.move_to(target)
        return
    for name in _list_data_entries(source):
        _move_into(source / name, target / name)
