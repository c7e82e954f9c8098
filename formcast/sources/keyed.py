"""A merge-on-read table maintained by upserts, stored as a bucketed base plus change sets."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formcast.operators.latest import (
    get_latest_records,
    get_latest_records_salted,
    filter_newer_records,
)
from formcast.session import compute_num_partitions
from formcast.sources import files
from formcast.sources.buckets import BucketSpec
from formcast.sources.folders import ParquetFolders, VersionStore

# A version is compacted only once later changes reach this fraction of its size.
_MERGE_SHARE = 0.25

_LEAST_BUCKET_BYTES = 1 << 20

_LOOKUP_BUCKET = "key_bucket"

# A struct of all key columns. Unlike a null key it equals itself, so joins on it are null-safe.
_ROW_KEY = "row_key"


@dataclass(frozen=True, kw_only=True)
class KeyedTable(ParquetFolders):
    """A single-writer table that keeps the latest row per key, ordered by the ``recency`` columns.

    The data decides which row is latest, so upserts are idempotent and late data never overwrites
    newer rows. An upsert writes only its own rows, as a change set. Beyond ``max_change_sets``, it
    also compacts the most recent versions of similar size, so each row is rewritten a logarithmic
    number of times.

    The first version, the *base*, has one Spark bucket per shuffle partition of the session that
    wrote it, or fewer if it is small. Set ``buckets`` instead for a table that mostly serves point
    lookups: every version is then hash-partitioned on the first key into that many folders, and a
    lookup reads only the partitions for its keys.

    Set ``task_rows`` for a table with large rows. Bigger upserts are then split across enough
    tasks, and the base across enough buckets, to keep each below that row count.
    """

    keys: Sequence[str]
    recency: Sequence[str]
    buckets: int | None = None
    max_change_sets: int = 8
    task_rows: int | None = None

    @property
    def _versions(self) -> VersionStore:
        return VersionStore(self.spark, self.path)

    def _typed_keys(self) -> list[Column]:
        return [
            F.col(key).cast(self.schema[key].dataType).alias(key) for key in self.keys
        ]

    def _lookup_bucket(self) -> Column:
        return F.pmod(F.xxhash64(self._typed_keys()[0]), F.lit(self.buckets))

    def _with_row_key(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_ROW_KEY, F.struct(*self._typed_keys()))

    def _merged(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self.keys, self.recency).select(self.schema.names)

    def _large_versions(self, live_folders: Sequence[str]) -> int:
        """Count the leading versions that are each much larger than all later ones combined."""
        sizes = [files.size(self.spark, folder) for folder in live_folders]
        compactable_indices = (
            i
            for i, size in enumerate(sizes)
            if sum(sizes[i + 1 :]) >= _MERGE_SHARE * size
        )
        return next(compactable_indices, len(live_folders) - 1)

    def _part_count(self, df: DataFrame) -> int | None:
        """Return the partition count for ``df``, or None if it need not be split across tasks."""
        if self.task_rows and (n_rows := df.count()) > self.task_rows:
            return compute_num_partitions(self.spark, n_rows, self.task_rows)
        return None

    def _winners(
        self, df: DataFrame, keys: Sequence[str], n_partitions: int | None
    ) -> DataFrame:
        if n_partitions:
            return get_latest_records_salted(df, keys, self.recency, n_partitions)
        return get_latest_records(df, keys, self.recency)

    def _write_base(self, df: DataFrame, n_partitions: int | None) -> None:
        estimated_bytes = int(
            str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        )
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = n_partitions or min(
            estimated_bytes // _LEAST_BUCKET_BYTES + 1, shuffle_partitions
        )
        latest_df = self._winners(self._with_row_key(df), [_ROW_KEY], n_partitions)
        writer = partial(
            BucketSpec(_ROW_KEY, n_buckets, self.partition_by).write, latest_df
        )
        self._versions.add(writer, note=f"-in-{n_buckets}-buckets")

    def version(self) -> int:
        """Return the number of upserts committed so far."""
        return self._versions.number()

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of ``df``, fully replacing any older row with the same key."""
        live_folders = self._versions.live()
        n_retained = (
            self._large_versions(live_folders)
            if len(live_folders) > self.max_change_sets
            else len(live_folders)
        )
        df = df.select(self.schema.names).unionByName(
            self._scan(live_folders[n_retained:])
        )
        n_partitions = self._part_count(df)
        if n_retained == 0 and not self.buckets:
            self._write_base(df, n_partitions)
            return
        latest_df = self._winners(df, self.keys, n_partitions).select(self.schema.names)
        partition_columns = list(self.partition_by)
        if self.buckets:
            partition_columns.append(_LOOKUP_BUCKET)
            latest_df = latest_df.withColumn(_LOOKUP_BUCKET, self._lookup_bucket())
            latest_df = latest_df.hint("rebalance", *partition_columns)
        self._versions.add(
            latest_df.write.partitionBy(*partition_columns).parquet, n_retained
        )

    def written_since(self, version: int) -> DataFrame:
        """Return the latest row per key upserted after ``version``, without reading older versions.

        A returned row may be stale if an earlier upsert wrote a newer one. If versions have been
        compacted since, some rows from earlier upserts are also included.
        """
        folders = self._versions.live(after=version)
        return (
            self._merged(self._scan(folders))
            if len(folders) > 1
            else self._scan(folders)
        )

    def _look_up(self, live_folders: Sequence[str], keys_df: DataFrame) -> DataFrame:
        df = self._scan(live_folders)
        if live_folders and self.buckets and self.keys[0] in keys_df.columns:
            bucket_ids = [
                n for (n,) in keys_df.select(self._lookup_bucket()).distinct().collect()
            ]
            bucketed_df = self._scan(
                live_folders, F.col(_LOOKUP_BUCKET), extra=f"{_LOOKUP_BUCKET} long"
            )
            df = bucketed_df.filter(F.col(_LOOKUP_BUCKET).isin(bucket_ids)).drop(
                _LOOKUP_BUCKET
            )
        df = df.join(keys_df, keys_df.columns, "left_semi")
        return self._merged(df) if len(live_folders) > 1 else df

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those that match ``keys_df``.

        ``keys_df`` holds some or all of the key columns.

        Change sets are repartitioned to match the buckets of the base, which is neither shuffled
        nor sorted. Each side is joined, bucket by bucket, to only the key and ``recency`` columns
        of the other.
        """
        live_folders = self._versions.live()
        if keys_df is not None:
            return self._look_up(live_folders, keys_df)
        if len(live_folders) <= 1:
            return self._scan(live_folders)
        if not (bucket_match := re.search(r"-in-(\d+)-buckets[^/]*$", live_folders[0])):
            return self._merged(self._scan(live_folders))
        bucket_spec = BucketSpec(_ROW_KEY, int(bucket_match[1]), self.partition_by)
        changes_df = bucket_spec.align(self._with_row_key(self._scan(live_folders[1:])))
        base_schema = StructType(list(self.schema)).add(
            _ROW_KEY, changes_df.schema[_ROW_KEY].dataType
        )
        base_df = bucket_spec.read(self.spark, live_folders[0], base_schema)
        join_keys, recency = [_ROW_KEY], self.recency
        unchanged_df = filter_newer_records(
            base_df, changes_df, join_keys, recency, keep_ties=True
        )
        upserted_df = filter_newer_records(
            get_latest_records(changes_df, join_keys, recency),
            base_df,
            join_keys,
            recency,
            keep_ties=False,
        )
        return unchanged_df.unionByName(upserted_df).select(self.schema.names)
