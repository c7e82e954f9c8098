"""Versioned folders of plain files that tolerate retries and interrupted writes.

Each write goes to a new subfolder and is committed by a success marker. Nothing is modified in
place or deleted, so readers never see a partial write and a failed write loses no data.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from formcast.sources import files
from formcast.sources.tables import create_local_dataframe

Writer = Callable[[str], None]


def validate_name(name: str) -> str:
    """Return ``name`` if it is safe to use in a path; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", name):
        raise ValueError(
            f"{name!r} must consist of letters, digits, underscores and hyphens"
        )
    return name


def write_attempt(spark: SparkSession, path_prefix: str, writer: Writer) -> str:
    """Write to a folder unique to this attempt, add a success marker and return the folder."""
    folder = f"{path_prefix}.{uuid.uuid4().hex[:12]}"
    writer(folder)
    files.touch(spark, f"{folder}/{files.SUCCESS_MARKER}")
    return folder


def _get_version_range(folder: str) -> range:
    """Return the range of versions that a folder covers, ending with its own version."""
    last, first = re.search(r"version=(\d+)-from-(\d+)[^/]*$", folder).groups()
    return range(int(first), int(last) + 1)


@dataclass(frozen=True)
class VersionStore:
    """A single-writer store of numbered versions.

    Each version supersedes all earlier versions, only the most recent ones, or none.
    """

    spark: SparkSession
    path: str

    def live(self, after: int = 0) -> list[str]:
        """Return the committed folders that have not been superseded, oldest first.

        Only versions greater than ``after`` are included. Superseded folders are never opened.
        """
        live_folders = []
        for folder in files.iter_paths_descending(self.spark, f"{self.path}/version=*"):
            if _get_version_range(folder)[-1] <= after:
                break
            if (
                live_folders
                and _get_version_range(folder)[-1]
                >= _get_version_range(live_folders[0])[0]
            ):
                continue
            if files.exists(self.spark, f"{folder}/{files.SUCCESS_MARKER}"):
                live_folders.insert(0, folder)
                if 1 in _get_version_range(folder):
                    break
        return live_folders

    def current(self) -> str:
        """Return the folder of the latest version."""
        if live_folders := self.live():
            return live_folders[-1]
        raise FileNotFoundError(f"Nothing has been published at {self.path}")

    def number(self) -> int:
        """Return the latest version number, or 0 if there are no versions."""
        return max(
            (_get_version_range(folder)[-1] for folder in self.live()), default=0
        )

    def add(self, writer: Writer, n_retained: int = 0, note: str = "") -> str:
        """Write the next version with ``writer`` and return its folder.

        It supersedes all live versions except the first ``n_retained``. ``note`` is included in the
        folder name.
        """
        versions = [0, *(_get_version_range(folder)[-1] for folder in self.live())]
        label = f"version={versions[-1] + 1:010d}-from-{versions[n_retained] + 1}"
        return write_attempt(self.spark, f"{self.path}/{label}{note}", writer)


@dataclass(frozen=True, kw_only=True)
class ParquetFolders:
    """A table stored as multiple Parquet folders under ``path``."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def _scan(
        self,
        folders: Sequence[str],
        *columns: Column,
        base: str | None = None,
        extra: str = "",
    ) -> DataFrame:
        """Read ``folders`` and append ``columns``, which may use the DDL fields in ``extra``."""
        schema = StructType(
            [*self.schema, *(StructType.fromDDL(extra) if extra else ())]
        )
        reader = self.spark.read.schema(schema).option("basePath", base or self.path)
        df = (
            reader.parquet(*folders)
            if folders
            else create_local_dataframe(self.spark, [], schema)
        )
        return df.select(*self.schema.names, *columns)
