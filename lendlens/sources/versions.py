"""Versioned outputs with atomic commits.

Each write goes to a new numbered subfolder and is committed by writing a small manifest last.
Readers use the highest version with a manifest, so a failed job leaves the previous output
readable and partial writes are never treated as committed. Nothing is deleted; expiring old
versions is left to the storage retention policy. Each folder supports one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendlens.sources import files

MANIFEST = "_manifest.json"
_VERSION_NAME = re.compile(r"v([0-9]{6,})")


@dataclass(frozen=True)
class Version:
    """A numbered output version and its manifest metadata."""

    number: int
    path: str
    manifest: dict[str, Any] = field(default_factory=dict)

    @property
    def data_path(self) -> str:
        """The data folder referenced by the manifest, or this version's own path by default."""
        referenced_path = self.manifest.get("rows_at")
        return (
            files.join(self._output_folder, referenced_path)
            if referenced_path
            else self.path
        )

    @property
    def _output_folder(self) -> str:
        return self.path.rsplit("/", 2)[0]

    def refer_to(self, folder: str, schema: StructType) -> None:
        """Point this version at data written by another table in the same output folder."""
        relative_path = folder.removeprefix(f"{self._output_folder}/")
        self.manifest.update(rows_at=relative_path, schemas={"": schema.jsonValue()})

    def write(
        self, df: DataFrame, name: str = "", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet to this version, or a named dataset in it, and read it back."""
        df.write.partitionBy(*partition_by).parquet(files.join(self.path, name))
        self.manifest.setdefault("schemas", {})[
            name
        ] = df.schema.toNullable().jsonValue()
        return self.read(df.sparkSession, name)

    def write_json(self, df: DataFrame, name: str) -> None:
        """Write ``df`` as JSON Lines to a named dataset in this version."""
        df.write.json(files.join(self.path, name), ignoreNullFields=False)
        self.manifest.setdefault("schemas", {})[
            name
        ] = df.schema.toNullable().jsonValue()

    def read(self, spark: SparkSession, name: str = "") -> DataFrame:
        """Read the data using the schema it was written with."""
        schema = self.schema(name)
        return (
            spark.read.schema(schema)
            .parquet(files.join(self.data_path, name))
            .to(schema)
        )

    def schema(self, name: str = "") -> StructType:
        """Return the schema of the stored table or a named dataset."""
        return StructType.fromJson(self.manifest["schemas"][name])


class VersionedFolder:
    """A folder of numbered output versions in any format."""

    def __init__(self, spark: SparkSession, folder: str, *names: str):
        self.spark = spark
        self.path = files.join(folder, *names)
        self._highest_seen: int | None = None

    def versions(self) -> Iterator[Version]:
        """Iterate over committed versions, newest first, ignoring hidden and unrelated entries."""
        committed = map(self._finished, sorted(self._numbers(), reverse=True))
        return filter(None, committed)

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return self._finished(self._highest()) or next(self.versions(), None)

    def version(self, version_number: int | None = None) -> Version:
        """Return a version (latest by default); raise ``FileNotFoundError`` if not committed."""
        version = (
            self.latest() if version_number is None else self._finished(version_number)
        )
        if version is None:
            description = (
                "version" if version_number is None else f"version {version_number}"
            )
            raise FileNotFoundError(
                f"There is no finished {description} in {self.path}"
            )
        return version

    def made_from(self, source: str) -> Version | None:
        """Return the latest version if built from ``source``, or ``None`` if stale or missing."""
        latest = self.latest()
        return latest if latest and latest.manifest.get("source") == source else None

    @contextmanager
    def new_version(self, **metadata: Any) -> Iterator[Version]:
        """Yield the next version for writing and commit it only if the block succeeds."""
        version_number = self._highest() + 1
        version = Version(version_number, self._path_of(version_number), metadata)
        yield version
        files.write_text(
            self.spark, version.path, MANIFEST, json.dumps(version.manifest)
        )

    def _highest(self) -> int:
        """Return the highest version number in use. Long-running streams list the folder once."""
        version_number = self._highest_seen
        if version_number is None:
            version_number = max(self._numbers(), default=0)
        while files.exists(self.spark, self._path_of(version_number + 1)):
            version_number += 1
        self._highest_seen = version_number
        return version_number

    def _numbers(self) -> list[int]:
        matches = map(_VERSION_NAME.fullmatch, files.list_names(self.spark, self.path))
        return [int(match[1]) for match in matches if match]

    def _path_of(self, version_number: int) -> str:
        return files.join(self.path, f"v{version_number:06d}")

    def _finished(self, version_number: int) -> Version | None:
        path = self._path_of(version_number)
        manifest_path = files.join(path, MANIFEST)
        if not files.exists(self.spark, manifest_path):
            return None
        return Version(
            version_number, path, json.loads(files.read_text(self.spark, manifest_path))
        )


class VersionedTable(VersionedFolder):
    """A folder whose versions are Parquet tables."""

    def write(self, df: DataFrame, **metadata: Any) -> Version:
        """Write ``df`` as a new version, recording ``metadata`` in its manifest."""
        with self.new_version(**metadata) as version:
            version.write(df)
        return version

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read a version of the table (latest by default)."""
        return self.version(version_number).read(self.spark)

    def publish(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as a new version and read it back."""
        with self.new_version() as version:
            return version.write(df, partition_by=partition_by)

    def refresh(self, source: str, build: Callable[[], DataFrame]) -> Version:
        """Write the result of ``build`` unless the latest version was built from ``source``."""
        return self.made_from(source) or self.write(build(), source=source)


class Journal(VersionedTable):
    """An append-only table whose versions hold incremental rows and are read as a union.

    Each manifest lists the committed version ranges so far, so only the latest one is opened.
    """

    @contextmanager
    def new_version(
        self, starts_afresh: bool = False, **metadata: Any
    ) -> Iterator[Version]:
        """Yield the next version to append. With ``starts_afresh``, it supersedes earlier ones."""
        previous = None if starts_afresh else self.latest()
        spans = previous.manifest["spans"] if previous else []
        with super().new_version(**metadata) as version:
            is_contiguous = bool(spans) and spans[-1][1] == version.number
            start = spans.pop()[0] if is_contiguous else version.number
            version.manifest["spans"] = [*spans, [start, version.number + 1]]
            yield version

    def numbers(self) -> list[int]:
        """Return the active version numbers, oldest first."""
        latest = self.latest()
        spans = latest.manifest["spans"] if latest else []
        return [version_number for span in spans for version_number in range(*span)]

    def read_all(
        self, name: str = "", start_version: int = 0, file_format: str = "parquet"
    ) -> DataFrame:
        """Read the active versions from ``start_version`` onward, or a named dataset from each."""
        schema = self.version().schema(name)
        paths = [
            files.join(self._path_of(n), name)
            for n in self.numbers()
            if n >= start_version
        ]
        return self.spark.read.load(paths, file_format, schema)
