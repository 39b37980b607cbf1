"""Upsert support for plain Parquet directories."""

import json
import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiolake.operators.layout import broadcast_if_small
from cardiolake.operators.reshape import create_local_dataframe
from cardiolake.schema import column_names
from cardiolake.sources import files

MAX_BROADCAST_DIGESTS = 2_000_000

_TOMBSTONE_COLUMN = "_removed"


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key, updated through tagged commits.

    Rows are hashed into ``buckets`` on ``bucket_by`` (default: the key). The bucket count is fixed at the first commit
    and defaults to the session's number of shuffle partitions. A commit appends a part to each bucket it changes and
    compacts only the buckets that have reached ``max_parts``. Reads return the latest row for each key.

    A commit takes effect once its log entry, which lists the current parts, is written. Each tag is committed only
    once, so retries after a crash are idempotent. Readers see a snapshot of the table as of when it was opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str,
        bucket_by: Sequence[str] | None = None,
        buckets: int | None = None,
        max_parts: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._columns = column_names(schema)
        self._stored_schema = f"{schema}, {_TOMBSTONE_COLUMN} boolean, _version bigint"
        self._bucket_by = list(bucket_by or key)
        self._max_parts = max_parts
        self._version = files.count_numbered_files(spark, f"{path}/log")
        latest_entry = self._log_entry(self._version) if self._version else {}
        self._buckets = (
            latest_entry.get("buckets")
            or buckets
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._parts: dict[str, list[str]] = latest_entry.get("parts", {})

    def has(self, tag: str) -> bool:
        """Return whether a commit with this tag has completed."""
        if not re.fullmatch(r"[\w-][\w.-]*", tag):
            raise ValueError(
                f"a tag consists of letters, digits, '_', '.' and '-', unlike {tag!r}"
            )
        attempts = map(int, files.list_names(self.spark, f"{self.path}/tags/{tag}"))
        return any(
            version <= self._version and self._log_entry(version)["tag"] == tag
            for version in attempts
        )

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those that may match a row of ``among``.

        ``among`` must be a materialized DataFrame holding a subset of the key columns. If it includes all bucketing
        columns, only the matching buckets are read. Rows are matched by hash to keep the join narrow, so occasional
        false positives are possible.
        """
        buckets = self._parts
        if among is not None and buckets and set(self._bucket_by) <= set(among.columns):
            buckets = [
                bucket
                for (bucket,) in among.select(self._bucket()).distinct().collect()
                if bucket in buckets
            ]
        df = self._versions(buckets)
        if among is not None and buckets:
            digest = F.xxhash64(*among.columns).alias("_digest")
            lookup_digests = broadcast_if_small(
                among.select(digest).distinct(), MAX_BROADCAST_DIGESTS
            )
            df = df.select("*", digest).join(lookup_digests, "_digest", "left_semi")
        if any(len(self._parts[bucket]) > 1 for bucket in buckets):
            df = self._newest(df)
        return df.filter(~F.col(_TOMBSTONE_COLUMN)).select(*self._columns)

    def upsert(self, df: DataFrame, tag: str, removed: str | None = None) -> None:
        """Insert or update one row per key, deleting the keys for which the boolean column ``removed`` is true."""
        changes = self._stamped(df, F.col(removed) if removed else F.lit(False))
        buckets_to_compact = [
            bucket
            for bucket, parts in self._parts.items()
            if len(parts) >= self._max_parts
        ]
        if buckets_to_compact:
            merged = self._newest(self._versions(buckets_to_compact).union(changes))
            changes = merged.filter(
                ~(F.col(_TOMBSTONE_COLUMN) & self._bucket().isin(buckets_to_compact))
            )
        self._commit(changes, tag, rewritten=buckets_to_compact)

    def replace(self, df: DataFrame, tag: str) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(self._stamped(df, F.lit(False)), tag, rewritten=self._parts)

    def superseded(self) -> list[str]:
        """List unreferenced data directories. They can be deleted once no writer or older reader is active."""
        current_parts = {part for parts in self._parts.values() for part in parts}
        all_parts = files.list_names(self.spark, f"{self.path}/rows")
        return [
            f"{self.path}/rows/{part}"
            for part in all_parts
            if part not in current_parts
        ]

    def _commit(self, df: DataFrame, tag: str, rewritten: Iterable[str]) -> None:
        if self.has(tag):
            return
        version = self._version + 1
        part = f"{version}-{uuid.uuid4().hex[:8]}"
        bucketed = df.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
        bucketed.write.partitionBy("bucket").parquet(f"{self.path}/rows/{part}")
        parts = {
            bucket: self._parts[bucket]
            for bucket in self._parts.keys() - set(rewritten)
        }
        for bucket_dir in files.list_names(
            self.spark, f"{self.path}/rows/{part}", "bucket=*"
        ):
            bucket = bucket_dir.removeprefix("bucket=")
            parts[bucket] = [*parts.get(bucket, []), part]
        files.make_folder(self.spark, f"{self.path}/tags/{tag}/{version}")
        entry = {"tag": tag, "buckets": self._buckets, "parts": parts}
        files.write_text(self.spark, f"{self.path}/log/{version}", json.dumps(entry))
        self._version, self._parts = version, parts

    def _log_entry(self, version: int) -> dict:
        return json.loads(files.read_text(self.spark, f"{self.path}/log/{version}"))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self._bucket_by), F.lit(self._buckets)).cast("string")

    def _stamped(self, df: DataFrame, removed: Column) -> DataFrame:
        version = F.lit(self._version + 1).cast("bigint")
        return df.select(
            *self._columns, removed.alias(_TOMBSTONE_COLUMN), version.alias("_version")
        )

    def _versions(self, buckets: Iterable[str]) -> DataFrame:
        paths = [
            f"{self.path}/rows/{part}/bucket={bucket}"
            for bucket in buckets
            for part in self._parts[bucket]
        ]
        if not paths:
            return create_local_dataframe(self.spark, self._stored_schema, [])
        return self.spark.read.schema(self._stored_schema).parquet(*paths)

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        )
        return (
            df.withColumn("_age", version_rank).filter(F.col("_age") == 1).drop("_age")
        )
