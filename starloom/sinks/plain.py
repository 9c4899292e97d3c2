"""Tables published at a stable path that external tools can read directly."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from starloom.errors import ConfigurationError
from starloom.runtime.storage import Folder
from starloom.sinks.table import Part, Table, Transaction

VERSIONS_DIR = "_versions"
# Marker file recording a directory's version. Readers skip files that start with an underscore.
_VERSION_MARKER = "_version"
_MANAGED_FILE_PREFIXES = ("part-", "_SUCCESS", _VERSION_MARKER)


class PlainTable(Table):
    """A table whose `public_path` contains only the files of the current version.

    Commits, rejections and other versions are stored alongside it, under `_versions/<name>`. A new
    version is written and committed there, then swapped with the public directory in two renames.
    A failed write changes nothing and readers never see mixed versions, but in-flight reads of the
    old version fail and must be retried. `unused_folders` lists the versions to clean up.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.public_path = Folder(spark, path).uri
        parent, _, self._name = self.public_path.rpartition("/")
        self._parent, self._versions = (
            Folder(spark, f"{parent}/"),
            f"{VERSIONS_DIR}/{self._name}",
        )
        super().__init__(spark, f"{parent}/{self._versions}")

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the table as a single part, then publish it at the public path."""
        self._refuse_foreign_files()
        with super().transaction() as transaction:
            yield transaction
            if len(transaction.commit.parts) != 1:
                transaction.fold()
        self.show_last_commit()

    def compact(self) -> None:
        """Complete any interrupted swap. A plain table is always compacted already."""
        self.show_last_commit()

    def show_last_commit(self) -> None:
        """Publish the latest committed version at the public path, unless already published."""
        published_dir = self._shown_folder()
        parts = self._existing_commit().parts
        if not parts or published_dir == parts[0].folder:
            return
        self._refuse_foreign_files()
        new_version_dir = f"{self._versions}/{parts[0].folder}"
        self._parent.publish_text(
            f"{new_version_dir}/{_VERSION_MARKER}", parts[0].folder
        )
        if published_dir:
            self._move(self._name, f"{self._versions}/{published_dir}")
        self._move(new_version_dir, self._name)

    def _move(self, folder: str, target: str) -> None:
        """Rename a directory, or move its contents if the caller pre-created an empty target."""
        if not self._parent.contains(target):
            self._parent.rename(folder, target)
        for name in reversed(self._parent.names_in(folder)):
            self._parent.rename(f"{folder}/{name}", f"{target}/{name}")

    def _location(self, part: Part) -> str:
        return (
            self.public_path
            if part.folder == self._shown_folder()
            else super()._location(part)
        )

    def _shown_folder(self) -> str | None:
        marker = f"{self._name}/{_VERSION_MARKER}"
        return self._parent.read_text(marker) if self._parent.contains(marker) else None

    def _refuse_foreign_files(self) -> None:
        managed_prefixes = _MANAGED_FILE_PREFIXES if self._shown_folder() else ()
        if unmanaged := [
            n
            for n in self._parent.names_in(self._name)
            if not n.startswith(managed_prefixes)
        ]:
            raise ConfigurationError(
                f"{self.public_path} holds {unmanaged[0]} from another writer"
            )


def open_table(spark: SparkSession, path: str) -> Table:
    """Open `path` as a `PlainTable` if one exists there, otherwise as a `Table`."""
    plain_table = PlainTable(spark, path)
    return plain_table if plain_table.exists() else Table(spark, path)
