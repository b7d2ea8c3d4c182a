"""Versioned merge-on-read Parquet tables with incremental, fault-tolerant batch updates."""

import json
import logging
import operator
from collections.abc import Sequence
from functools import cached_property, reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crewload.functions.text import quoted
from crewload.operators.skew import last_per_key, semi_join, anti_join
from crewload.sources.files import Folder, get_overwrite_writer

_log = logging.getLogger(__name__)

MIN_BUCKETS = 16
ROWS_PER_BUCKET = 2_000_000

_SNAPSHOT, _PATCH = "snapshot", "patch"
_COMMITS = "_commits"
_BUCKETS = "_buckets"
_LAYOUTS = "_layouts"
_PARTITION_SCHEMA = "_version bigint, _bucket int"


class VersionedTable:
    """Two Parquet tables, ``snapshot`` and ``patch``, partitioned by ``_version`` and ``_bucket``.

    Patch rows are upserted by ``key``, or appended if there is no key, so a batch writes only its
    changes. With ``bucket_by``, rows are bucketed by a hash of those expressions, and partition
    pruning limits a batch's reads to the affected buckets.

    A version becomes visible once its marker exists in ``_commits``. Rewriting a committed version
    is a no-op, so batches are idempotent. The table is compacted after ``max_patches`` patches,
    unless it is an append-only log with no key or buckets. Old partitions are retained for active
    readers. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        max_patches: int = 24,
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.bucket_by = list(bucket_by)
        self.max_patches = max_patches

    @property
    def version(self) -> int | None:
        """The highest committed version, or None if there are no commits."""
        return max(self._committed(_SNAPSHOT) + self._committed(_PATCH), default=None)

    def has(self, version: int) -> bool:
        """Return whether ``version`` is committed."""
        return any(
            self.folder.holds(_commit_marker_path(kind, version))
            for kind in (_SNAPSHOT, _PATCH)
        )

    def size_for(self, df_or_count: DataFrame | int) -> None:
        """Set the number of buckets from the expected row count, unless it is already set."""
        if not self.folder.read_text(_BUCKETS):
            row_count = (
                df_or_count.count()
                if isinstance(df_or_count, DataFrame)
                else df_or_count
            )
            self.folder.write_text(
                _BUCKETS, str(max(MIN_BUCKETS, ceil(row_count / ROWS_PER_BUCKET)))
            )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at version ``as_of``, which defaults to the latest."""
        return self._merged(*self._load(as_of))

    def read_some(self, keys_df: DataFrame, as_of: int | None = None) -> DataFrame:
        """Read the rows matching the full or partial keys in ``keys_df``.

        Only the buckets for those keys are scanned, and versions are resolved after filtering.
        """
        bucket_counts = dict(keys_df.groupBy(self._bucket).count().collect())
        snapshot_df, patches_df = self._load(as_of, list(bucket_counts))
        return self._resolved(
            semi_join(
                snapshot_df.union(patches_df), keys_df, sum(bucket_counts.values())
            )
        )

    def patch(self, version: int) -> DataFrame:
        """Read the rows that :meth:`update` wrote for ``version``."""
        return self._scan(_PATCH, [version]).drop("_version", "_bucket")

    def replace(self, version: int, df: DataFrame) -> None:
        """Commit ``df`` as a full snapshot, replacing the table's contents as of ``version``."""
        self._commit(_SNAPSHOT, version, df)

    def update(self, version: int, df: DataFrame) -> None:
        """Upsert ``df`` as ``version``. It must contain at most one row per key."""
        self._commit(_PATCH, version, df)
        if (self.key or self.bucket_by) and len(
            self._versions(None)[1]
        ) >= self.max_patches:
            self.compact()

    def compact(self) -> None:
        """Merge patches into a snapshot of the affected buckets without rewriting the others."""
        snapshots, patch_versions = self._versions(None)
        if not patch_versions:
            return
        bucket_rows = (
            self._scan(_PATCH, patch_versions).select("_bucket").distinct().collect()
        )
        changed_buckets = [bucket for (bucket,) in bucket_rows]
        all_buckets = range(self._buckets)
        unchanged_layout = [
            (v, list({*(buckets or all_buckets)} - {*changed_buckets}))
            for v, buckets in snapshots.items()
        ]
        layout = [
            entry
            for entry in (*unchanged_layout, (patch_versions[-1], changed_buckets))
            if entry[1]
        ]
        self.folder.write_text(f"{_LAYOUTS}/{patch_versions[-1]}", json.dumps(layout))
        self._commit(
            _SNAPSHOT,
            patch_versions[-1],
            self._merged(*self._load(None, changed_buckets)),
        )

    @cached_property
    def _buckets(self) -> int:
        if not self.bucket_by:
            return 1
        self.size_for(0)
        return int(self.folder.read_text(_BUCKETS))

    @property
    def _bucket(self) -> Column:
        bucket_hash = (
            F.xxhash64(*map(F.expr, self.bucket_by)) if self.bucket_by else F.lit(0)
        )
        return F.pmod(bucket_hash, self._buckets).cast("int").alias("_bucket")

    def _resolved(self, df: DataFrame) -> DataFrame:
        """Deduplicate to the latest version per key, or keep all rows if there is no key."""
        return (last_per_key(df, self.key, ["_version"]) if self.key else df).drop(
            "_version"
        )

    def _merged(self, snapshot_df: DataFrame, patches_df: DataFrame) -> DataFrame:
        if self.key:
            snapshot_df = anti_join(snapshot_df, patches_df.select(*self.key))
        return self._resolved(patches_df).unionByName(snapshot_df.drop("_version"))

    def _committed(self, kind: str, as_of: int | None = None) -> list[int]:
        markers = (name.partition("-") for name in self.folder.names(_COMMITS))
        versions = (
            int(version) for marker_kind, _, version in markers if marker_kind == kind
        )
        return sorted(
            version for version in versions if as_of is None or version <= as_of
        )

    def _versions(
        self, as_of: int | None
    ) -> tuple[dict[int, list[int] | None], list[int]]:
        """Return the buckets by active snapshot version (None for all) and later patch versions."""
        snapshot_versions, patch_versions = (
            self._committed(kind, as_of) for kind in (_SNAPSHOT, _PATCH)
        )
        if not snapshot_versions:
            return {}, patch_versions
        layout_json = self.folder.read_text(f"{_LAYOUTS}/{snapshot_versions[-1]}")
        active_patches = [
            version for version in patch_versions if version > snapshot_versions[-1]
        ]
        return (
            dict(json.loads(layout_json))
            if layout_json
            else {snapshot_versions[-1]: None}
        ), active_patches

    def _load(
        self, as_of: int | None, buckets: Sequence[int] | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Load the active snapshot rows and patch rows, including their ``_version``."""
        snapshots, patch_versions = self._versions(as_of)
        predicates = (
            (F.col("_version") == v) & _bucket_filter(active_buckets)
            for v, active_buckets in snapshots.items()
        )
        is_active = reduce(operator.or_, predicates, F.lit(False))
        dfs = self._scan(_SNAPSHOT, list(snapshots)).filter(is_active), self._scan(
            _PATCH, patch_versions
        )
        return tuple(df.filter(_bucket_filter(buckets)).drop("_bucket") for df in dfs)

    def _scan(self, kind: str, versions: Sequence[int]) -> DataFrame:
        read_schema = StructType([*self.schema, *StructType.fromDDL(_PARTITION_SCHEMA)])
        reader = self.spark.read.schema(read_schema)
        if not versions:
            return reader.parquet().limit(0)
        partition_paths = (
            self.folder / f"{kind}/_version={version}" for version in versions
        )
        return reader.option("basePath", self.folder / kind).parquet(*partition_paths)

    def _commit(self, kind: str, version: int, df: DataFrame) -> None:
        if self.folder.holds(_commit_marker_path(kind, version)):
            return
        location = self.folder / f"{kind}/_version={version}"
        bucketed_df = df.select(*map(quoted, self.schema.names), self._bucket)
        output_df = (
            bucketed_df.hint("rebalance", "_bucket") if self.bucket_by else bucketed_df
        )
        get_overwrite_writer(output_df, location).partitionBy("_bucket").parquet(
            location
        )
        self.folder.write_text(_commit_marker_path(kind, version))
        _log.info("committed %s", location)


class AdditiveTable(VersionedTable):
    """A table whose patches are deltas summed per key, so updates need not read existing rows."""

    def _resolved(self, df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.key
        )
        return df.groupBy(*self.key).agg(*sums)

    def _merged(self, snapshot_df: DataFrame, patches_df: DataFrame) -> DataFrame:
        return self._resolved(snapshot_df.union(patches_df))


def _commit_marker_path(kind: str, version: int) -> str:
    return f"{_COMMITS}/{kind}-{version}"


def _bucket_filter(buckets: Sequence[int] | None) -> Column:
    return F.lit(True) if buckets is None else F.col("_bucket").isin(buckets)
