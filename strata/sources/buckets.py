"""Tables kept in folders by company, so that a run writes only the folders it changes.

A company's rows all lie in one bucket, a hash of its id. Each bucket of a table is a folder of its
own and is replaced as a whole, by a folder of the run that changed it; the others stay where earlier
runs wrote them. Which folder holds which bucket is itself a small table, written last, so a run that
fails leaves the previous state as it was.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.io import empty_table, overwrite_table

_FOLDER = re.compile(r"^(.*/bucket=(\d+))/[^/]*$")
_LAYOUT = "table_name string, bucket int, folder string, buckets int"


def bucket_of(company: str, buckets: int) -> Column:
    """The bucket of a company id; NULL has one too."""
    return F.pmod(F.xxhash64(F.col(company)), F.lit(buckets)).cast("int")


@dataclass(frozen=True)
class BucketedTables:
    """The state of several tables: for each one the folder of every bucket that has rows."""

    buckets: int
    folders: Mapping[str, Mapping[int, str]]

    def read(self, spark: SparkSession, name: str, schema: T.StructType, only: Collection[int] | None = None) -> DataFrame:
        """A table, or just the given buckets of it; no other folder is opened."""
        wanted = [folder for b, folder in self.folders.get(name, {}).items() if only is None or b in only]
        return spark.read.schema(schema).parquet(*wanted) if wanted else empty_table(spark, schema)

    def replace(self, df: DataFrame, name: str, path: str, only: Collection[int] | None = None) -> BucketedTables:
        """Write ``df`` (with ``company_id``) as the new content of the given buckets, or of all.

        A given bucket without rows in ``df`` becomes empty. A large bucket is split over files.
        """
        spark = df.sparkSession
        dealt = df.withColumn("bucket", bucket_of("company_id", self.buckets)).hint("rebalance", F.col("bucket"))
        overwrite_table(dealt, path, partition_by=["bucket"])
        files = spark.read.schema(dealt.schema).parquet(path).inputFiles()
        written = {int(m[2]): m[1] for m in map(_FOLDER.match, files) if m}
        kept = {} if only is None else {b: f for b, f in self.folders.get(name, {}).items() if b not in only}
        return BucketedTables(self.buckets, {**self.folders, name: {**kept, **written}})

    def save(self, spark: SparkSession, path: str) -> None:
        """Write which folder holds which bucket: one row per table and bucket."""
        rows = [(name, b, folder, self.buckets) for name, of in self.folders.items() for b, folder in of.items()]
        overwrite_table(spark.createDataFrame(rows or [(None, None, None, self.buckets)], _LAYOUT).coalesce(1), path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> BucketedTables:
        """The state that :meth:`save` wrote."""
        rows = spark.read.parquet(path).collect()  # one row per table and bucket
        folders: dict[str, dict[int, str]] = {}
        for row in rows:
            if row.table_name is not None:
                folders.setdefault(row.table_name, {})[row.bucket] = row.folder
        return BucketedTables(rows[0].buckets, folders)
