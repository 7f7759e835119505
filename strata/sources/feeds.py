"""Landing delivered feed files in the raw layer.

Suppliers deliver delimited text, with or without a header, or JSON Lines; :class:`FeedFile` says
which. Each file is read under its raw table's declared schema -- nothing is inferred, so
codes stay text and probabilities stay exact decimals -- and replaces the raw table, so landing
the same file twice leaves the same table. Every line becomes a row: repeats stay, fields that
are empty or do not parse become NULL, and a line that is not valid JSON becomes a row of NULLs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strata.plans.refresh import table_location
from strata.sources import schemas as S
from strata.sources.io import scan_csv, scan_jsonl, write_and_read, write_tables


@dataclass(frozen=True)
class FeedFile:
    """A delivered file (or folder of files) and how it is written.

    ``format`` is ``csv`` (delimited text, columns in the order of the raw table) or ``jsonl``;
    ``header`` and ``sep`` apply to delimited text only.
    """

    path: str
    format: str = "csv"
    header: bool = True
    sep: str = ","


def read_feed_file(spark: SparkSession, file: FeedFile, raw_table: str) -> DataFrame:
    """Read a delivered feed file under its raw table's schema."""
    schema = S.RAW_TABLES[raw_table]
    if file.format == "csv":
        return scan_csv(spark, file.path, schema, header=file.header, sep=file.sep)
    if file.format == "jsonl":
        return scan_jsonl(spark, file.path, schema)
    raise ValueError(f"unknown feed format: {file.format}")


def land_feed_file(spark: SparkSession, file: FeedFile, raw_table: str, out_dir: str) -> DataFrame:
    """Replace the raw table under ``out_dir`` with the feed file's rows; return the table."""
    return write_and_read(read_feed_file(spark, file, raw_table), table_location(out_dir, raw_table))


def ingest_raw(spark: SparkSession, files: Mapping[str, FeedFile], out_dir: str) -> dict[str, DataFrame]:
    """Land several delivered files as concurrent jobs: ``{raw_table: file}`` to the raw tables."""
    return write_tables(
        {name: (read_feed_file(spark, file, name), table_location(out_dir, name)) for name, file in files.items()}
    )
