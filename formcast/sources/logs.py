"""An append-only table with small-file compaction."""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.sources import files
from formcast.sources.folders import (
    ParquetFolders,
    VersionStore,
    write_attempt,
    validate_name,
)
from formcast.sources.scratch import workspace

# About 150 MB per file for player documents.
ROWS_PER_FILE = 50_000

_LOAD_PREFIX = "load="
_MANIFEST = "_manifest.json"


class _CompactionManifest(NamedTuple):
    """The IDs of the compacted ``loads``, and the compaction folder that holds each partition."""

    loads: Sequence[str]
    partitions: Mapping[str, str]


class AppendLog(ParquetFolders):
    """An append-only log that retains every row, with idempotent writes per load ID.

    Each load stays in its own folder until it is compacted. Appends can run concurrently with each
    other and with :meth:`compact`. If two compactions run concurrently, only one takes effect.
    """

    @property
    def _compactions(self) -> VersionStore:
        return VersionStore(self.spark, f"{self.path}/compacted")

    def _compacted(self) -> _CompactionManifest:
        for folder in self._compactions.live():
            return _CompactionManifest(
                **json.loads(files.read_bytes(self.spark, f"{folder}/{_MANIFEST}"))
            )
        return _CompactionManifest([], {})

    def _loose(self, manifest: _CompactionManifest) -> dict[str, str]:
        """Map each completed, uncompacted load to its folder, without opening compacted loads."""
        load_folders = [
            name
            for name in files.names(self.spark, self.path)
            if name.startswith(_LOAD_PREFIX)
        ]
        return {
            load_id: folder
            for load_id in sorted(
                {name.removeprefix(_LOAD_PREFIX) for name in load_folders}
                - set(manifest.loads)
            )
            for folder in files.list_completed_folders(
                self.spark, f"{self.path}/{_LOAD_PREFIX}{load_id}"
            )
        }

    def _scan_compacted(
        self, manifest: _CompactionManifest, *columns: Column
    ) -> DataFrame:
        base_path = self._compactions.path
        folders = [
            f"{base_path}/{folder}{partition}"
            for partition, folder in manifest.partitions.items()
        ]
        return self._scan(folders, *columns, base=base_path)

    def _read(self, *columns: Column) -> DataFrame:
        manifest = self._compacted()
        uncompacted_df = self._scan(list(self._loose(manifest).values()), *columns)
        return uncompacted_df.union(self._scan_compacted(manifest, *columns))

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append ``df`` unless ``load_id`` is already in the log, whether compacted or not."""
        folder = f"{self.path}/{_LOAD_PREFIX}{validate_name(load_id)}"
        if (
            not files.list_completed_folders(self.spark, folder)
            and load_id not in self._compacted().loads
        ):
            # Rebalance to write few files per partition while splitting skewed ones across tasks.
            rebalanced_df = df.select(self.schema.names).hint(
                "rebalance", *self.partition_by
            )
            writer = rebalanced_df.write.partitionBy(*self.partition_by)
            write_attempt(self.spark, f"{folder}/attempt=write", writer.parquet)

    def read(self) -> DataFrame:
        """Read all rows from all loads."""
        return self._read()

    def loads(self) -> list[str]:
        """Return all load IDs in sorted order."""
        manifest = self._compacted()
        return sorted([*manifest.loads, *self._loose(manifest)])

    def file_counts(self) -> DataFrame:
        """Count the data ``files`` read for each partition."""
        df = self._read(F.input_file_name().alias("_file"))
        return df.groupBy(*self.partition_by).agg(
            F.count_distinct("_file").alias("files")
        )

    def compact(self, rows_per_file: int = ROWS_PER_FILE, least_loads: int = 1) -> None:
        """Compact pending loads into a few files per partition, given at least ``least_loads``.

        Only partitions with new rows are rewritten, each into at most
        ``ceil(row_count / rows_per_file)`` files. The new files replace the old ones atomically
        once all are written, so an interrupted compaction leaves the log unchanged.
        """
        old_manifest = self._compacted()
        uncompacted_loads = self._loose(old_manifest)
        if not uncompacted_loads or len(uncompacted_loads) < least_loads:
            return
        partition_key = F.to_json(F.struct(F.lit(0), *self.partition_by)).alias(
            "_partition"
        )
        new_df = self._scan(list(uncompacted_loads.values()), partition_key)
        affected_keys = [
            key for (key,) in new_df.select("_partition").distinct().collect()
        ]
        existing_df = self._scan_compacted(old_manifest, partition_key).filter(
            F.col("_partition").isin(affected_keys)
        )

        def write_compaction(folder: str) -> None:
            merged_path = f"{folder}/attempt=merge"
            self._write_merged(new_df.union(existing_df), merged_path, rows_per_file)
            written_partitions = (
                self._partitions_in(merged_path) if affected_keys else []
            )
            new_locations = dict.fromkeys(
                written_partitions, "/".join(merged_path.split("/")[-2:])
            )
            new_manifest = _CompactionManifest(
                [*old_manifest.loads, *uncompacted_loads],
                {**old_manifest.partitions, **new_locations},
            )
            manifest_bytes = json.dumps(new_manifest._asdict(), indent=0).encode()
            files.write_bytes(self.spark, f"{folder}/{_MANIFEST}", manifest_bytes)

        self._compactions.add(write_compaction)

    def _partitions_in(self, folder: str) -> list[str]:
        paths = [""]
        for _ in self.partition_by:
            paths = [
                f"{parent}/{child}"
                for parent in paths
                for child in files.names(self.spark, folder + parent)
            ]
        return paths

    def _write_merged(self, df: DataFrame, folder: str, rows_per_file: int) -> None:
        """Write each ``_partition`` evenly across its files, salting to split skewed partitions."""
        with workspace(self.spark) as materializer:
            n_files = F.ceil(F.count("*") / rows_per_file).alias("_files")
            with_ids_df = df.withColumn("_serial", F.monotonically_increasing_id())
            with_file_counts_df = with_ids_df.join(
                materializer(df.groupBy("_partition").agg(n_files)), "_partition"
            )
            salted_df = with_file_counts_df.repartition(
                "_partition", F.pmod(F.xxhash64("_serial"), "_files")
            )
            writer = salted_df.select(self.schema.names).write.option(
                "maxRecordsPerFile", 0
            )
            writer.partitionBy(*self.partition_by).parquet(folder)

    def superseded(self) -> list[str]:
        """List the folders made obsolete by compaction, for a retention policy to delete."""
        base_path = self._compactions.path
        latest_version = max(
            (folder.rpartition("/")[2] for folder in self._compactions.live()),
            default="",
        )
        manifest = self._compacted()
        existing_names = set(files.names(self.spark, self.path))
        compacted_loads = existing_names & {
            f"{_LOAD_PREFIX}{load_id}" for load_id in manifest.loads
        }
        referenced_versions = {
            folder.partition("/")[0] for folder in manifest.partitions.values()
        }
        stale_versions = {
            name for name in files.names(self.spark, base_path) if name < latest_version
        } - referenced_versions
        return sorted(
            [
                *(f"{self.path}/{n}" for n in compacted_loads),
                *(f"{base_path}/{n}" for n in stale_versions),
            ]
        )
