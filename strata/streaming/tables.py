"""Keyed tables maintained by streaming jobs: a log of changed rows with periodic snapshots.

A micro-batch writes only the rows it changed, into one folder per batch id
(``<root>/changes/v=<batch_id>``), each row flagged as deleted or not. The current table is,
per key, the row of the highest version -- the initial table counting as the oldest -- without
the deleted keys. Every ``snapshot_every`` batches the resolved table is also written whole
(``<root>/snapshots/v=<batch_id>``), and reads start from the newest snapshot, so a stream that
runs for months never resolves more than that many change folders.

The write of a micro-batch is proportional to the rows it changed, not to the table. Writing a
version again replaces it, so a micro-batch that Spark replays after a failure (same batch id)
writes the same folders again: each batch is applied exactly once.

Resolving a version is one aggregation per key (``max_by`` over the version), which Spark
combines map-side, so a key changed in many batches costs no more than one row per map task.

A table has one writer (the stream that maintains it). The folders are listed once, when the
table is first used, and the table then keeps track of the versions it writes; a read opens
only the newest snapshot and the change folders after it, so the cost of a micro-batch does
not grow with the age of the stream.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.io import cast_to_schema, overwrite_table

_VERSION = re.compile(r"/v=(\d+)/")
_V, _DELETED, _BUCKET = "v", "_deleted", "bucket"


class ChangeLogTable:
    """A keyed table kept as a base (initial table or snapshot) plus per-batch changed rows."""

    def __init__(
        self,
        root: str,
        keys: Sequence[str],
        initial: Callable[[], DataFrame],
        snapshot_every: int = 16,
        bucket_key: str | None = None,
        buckets: int = 64,
    ):
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.initial = initial
        self.snapshot_every = snapshot_every
        self.bucket_key = bucket_key
        self.buckets = buckets
        self._known: dict[str, set[int]] = {}

    # ------------------------------------------------------------ layout

    def _folder(self, kind: str) -> str:
        return f"{self.root}/{kind}"

    def location(self, kind: str, version: int) -> str:
        return f"{self._folder(kind)}/{_V}={version}"

    def versions(self, spark: SparkSession, kind: str = "changes") -> list[int]:
        """Written versions of ``changes`` or ``snapshots`` (listed from the files once)."""
        if kind not in self._known:
            try:
                files = spark.read.parquet(self._folder(kind)).inputFiles()
            except AnalysisException:
                files = []
            self._known[kind] = {int(m.group(1)) for f in files for m in [_VERSION.search(f)] if m}
        return sorted(self._known[kind])

    def has_versions_before(self, spark: SparkSession, version: int) -> bool:
        """True when a batch older than ``version`` has written changes or a snapshot."""
        return any(v < version for kind in ("changes", "snapshots") for v in self.versions(spark, kind))

    # ------------------------------------------------------------ reading

    def _schema(self, spark: SparkSession) -> T.StructType:
        return self.initial().schema

    def _log_schema(self, schema: T.StructType) -> T.StructType:
        fields = [*schema.fields, T.StructField(_DELETED, T.BooleanType()), T.StructField(_V, T.IntegerType())]
        if self.bucket_key:
            fields.append(T.StructField(_BUCKET, T.IntegerType()))
        return T.StructType(fields)

    def _bucket(self, c: str) -> Column:
        return F.pmod(F.xxhash64(F.col(c)), F.lit(self.buckets)).cast("int")

    def _write(self, out: DataFrame, kind: str, version: int) -> None:
        """Write one version folder, split into hash buckets of ``bucket_key`` if set."""
        if self.bucket_key:
            out = out.withColumn(_BUCKET, self._bucket(self.bucket_key)).repartition(_BUCKET)
            overwrite_table(out, self.location(kind, version), partition_by=[_BUCKET])
        else:
            overwrite_table(out, self.location(kind, version))

    def _read_versions(
        self, spark: SparkSession, kind: str, versions: Sequence[int], schema: T.StructType
    ) -> DataFrame | None:
        """The rows of the given version folders only, with their version column."""
        if not versions:
            return None
        return (
            spark.read.schema(self._log_schema(schema))
            .option("basePath", self._folder(kind))
            .parquet(*[self.location(kind, v) for v in versions])
        )

    def read(
        self,
        spark: SparkSession,
        before: int | None = None,
        only: DataFrame | None = None,
        snapshots_before: int | None = None,
    ) -> DataFrame:
        """The table as the batches older than ``before`` left it (all batches if None).

        ``only`` (a frame of some key columns) restricts the result to matching keys; the
        restriction is applied to the log before the per-key resolution, so a micro-batch that
        needs a few keys reads and shuffles only their rows. ``snapshots_before`` limits the
        snapshots a read may start from (a snapshot is never built from itself).
        """
        schema = self._schema(spark)
        limit = before if snapshots_before is None else snapshots_before
        snaps = [v for v in self.versions(spark, "snapshots") if limit is None or v < limit]
        if snaps:
            base_v = snaps[-1]
            base = self._read_versions(spark, "snapshots", [base_v], schema)
        else:
            base_v = -1
            base = cast_to_schema(self.initial(), schema).withColumns(
                {_DELETED: F.lit(False), _V: F.lit(-1)}
            )
            if self.bucket_key:
                base = base.withColumn(_BUCKET, self._bucket(self.bucket_key))
        parts = [base]
        newer = [v for v in self.versions(spark, "changes") if v > base_v and (before is None or v < before)]
        changes = self._read_versions(spark, "changes", newer, schema)
        if changes is not None:
            parts.append(changes)
        log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        if only is not None and self.bucket_key and self.bucket_key in only.columns:
            # The touched buckets (at most ``buckets`` small integers) prune the folders read,
            # so a few keys cost a few buckets of each version, not the whole table.
            touched = [
                r[0] for r in only.select(self._bucket(self.bucket_key)).distinct().collect()
            ]
            log = log.where(F.col(_BUCKET).isin(touched))
        if only is not None:
            cols = list(only.columns)
            wanted = only.select(*[F.col(c).alias(f"_k_{c}") for c in cols]).distinct()
            cond = None
            for c in cols:
                eq = log[c].eqNullSafe(wanted[f"_k_{c}"])
                cond = eq if cond is None else cond & eq
            log = log.join(wanted, cond, "left_semi")
        values = [f.name for f in schema.fields if f.name not in self.keys]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values, _DELETED), F.col(_V)).alias("_row")
        )
        return latest.where(~F.col(f"_row.{_DELETED}")).select(
            *[F.col(c) if c in self.keys else F.col(f"_row.{c}").alias(c) for c in schema.fieldNames()]
        )

    # ------------------------------------------------------------ writing

    def append_changes(
        self, rows: DataFrame, version: int, deleted: Column | None = None
    ) -> None:
        """Write one batch's changed rows (one row per key); ``deleted`` marks keys to remove.

        Every ``snapshot_every`` batches the resolved table is written as a snapshot too.
        """
        schema = self._schema(rows.sparkSession)
        flag = F.coalesce(deleted, F.lit(False)) if deleted is not None else F.lit(False)
        out = cast_to_schema(rows.withColumn(_DELETED, flag), self._log_schema(schema)).drop(_V)
        spark = rows.sparkSession
        self.versions(spark, "changes")
        self._write(out, "changes", version)
        self._known["changes"].add(version)
        last_snap = max([-1, *[v for v in self.versions(spark, "snapshots") if v < version]])
        pending = [v for v in self.versions(spark, "changes") if last_snap < v <= version]
        if len(pending) >= self.snapshot_every:
            self.write_snapshot(
                self.read(spark, before=version + 1, snapshots_before=version), version
            )

    def write_snapshot(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as the whole table as of ``version``."""
        schema = self._schema(df.sparkSession)
        out = cast_to_schema(df.withColumn(_DELETED, F.lit(False)), self._log_schema(schema)).drop(_V)
        self.versions(df.sparkSession, "snapshots")
        self._write(out, "snapshots", version)
        self._known["snapshots"].add(version)
