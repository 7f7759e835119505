"""Readers and writers at the edges of the jobs.

Feeds arrive as CSV with a header or as JSON Lines; tables are Parquet folders. Readers always
take a declared schema, so nothing is inferred and codes such as ``011`` stay text. Writers
replace a folder as a whole; a run writes to a new location and never overwrites what it reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header: bool = True,
    sep: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Read delimited text under a declared schema, binding columns by position.

    A quoted field may hold separators, and a quote written twice; a backslash is an ordinary
    character. Malformed fields and empty fields read as NULL (permissive mode); outer white space
    is kept.
    Files stay splittable unless ``multi_line`` is set for quoted fields holding line breaks.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .csv(path)
    )


def scan_jsonl(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one JSON object per line.

    With a schema nothing is inferred; a line that is not valid JSON gives a row of NULLs and a
    missing field gives NULL. Without one the schema is inferred, which costs an extra pass.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in its order, cast to its types.

    A column the frame lacks becomes a typed NULL. Casts follow Spark's rules (ANSI mode
    raises on text that does not parse, so clean text before casting it to numbers).
    """
    from pyspark.sql import functions as F

    have = set(df.columns)
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in have else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(cols)


def inline_rows(spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType) -> DataFrame:
    """A typed table from a handful of literal rows (seed data, never bulk data)."""
    return spark.createDataFrame(list(rows), schema)


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table with a declared schema."""
    return spark.createDataFrame([], schema)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def name_table(spark: SparkSession, name: str, path: str) -> None:
    """Let SQL query the Parquet table at ``path`` as ``name`` (optionally ``database.name``).

    The name is a view in the session's catalog. One that exists already shows the new table from
    then on; its old files stay where they are.
    """
    quoted = ".".join(f"`{part}`" for part in name.split("."))
    spark.sql(f"CREATE OR REPLACE VIEW {quoted} AS SELECT * FROM parquet.`{path}`")


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, name: str | None = None) -> DataFrame:
    """Create an empty typed table at ``path`` unless one exists; return the table.

    With ``name``, SQL can query it under that name.
    """
    if not table_exists(spark, path):
        overwrite_table(empty_table(spark, schema), path)
    if name:
        name_table(spark, name, path)
    return spark.read.parquet(path)


def ensure_tables(
    spark: SparkSession, tables: Mapping[str, tuple[str, T.StructType]], max_parallel: int = 8
) -> dict[str, DataFrame]:
    """:func:`ensure_table` for several ``name -> (path, schema)`` tables, as concurrent jobs."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(tables)))) as pool:
        futures = {
            name: pool.submit(ensure_table, spark, path, schema)
            for name, (path, schema) in tables.items()
        }
        return {name: f.result() for name, f in futures.items()}


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), name: str | None = None) -> None:
    """Replace the contents of the Parquet folder at ``path`` with ``df``.

    Tables are compressed with zstd: a run writes every table whole, and most columns are ids and codes.
    With ``name``, SQL can query it under that name.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if name:
        name_table(df.sparkSession, name, path)


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a table and return the table read back.

    Reading back cuts the lineage, so later steps start from files rather than recomputing,
    and a lost executor only costs the tasks of the current step.
    """
    overwrite_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def write_tables(
    frames: Mapping[str, tuple[DataFrame, str]], max_parallel: int = 8
) -> dict[str, DataFrame]:
    """Write several independent tables as concurrent Spark jobs; return them read back.

    ``frames`` maps a name to ``(frame, path)``. Small tables leave most task slots idle when
    written one after another; submitting the writes together lets the scheduler fill the
    cluster. Any failed write raises after the others finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(frames) <= 1 or max_parallel <= 1:
        return {name: write_and_read(df, path) for name, (df, path) in frames.items()}
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(frames))) as pool:
        futures = {name: pool.submit(write_and_read, df, path) for name, (df, path) in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def seed_if_empty(target: DataFrame, seed: DataFrame) -> DataFrame:
    """The seed rows when the target has no rows, else the target unchanged.

    A partly filled target is never topped up. The check reads at most one row.
    """
    return seed if target.isEmpty() else target


def work_dir(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). On a local master
    with none set, a private temporary folder is created and registered; on a cluster an unset
    folder is an error, because a machine-local folder would not be visible to executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        import tempfile

        local = tempfile.mkdtemp(prefix="strata-work-")
        spark.sparkContext.setCheckpointDir(local)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the work folder for one run's tables."""
    return f"{work_dir(spark)}/strata/{label}-{uuid.uuid4().hex}"
