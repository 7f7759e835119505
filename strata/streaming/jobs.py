"""Structured Streaming versions of the incremental jobs.

Every job reads delivered files from a landing folder as a stream, keeps its progress in a
checkpoint under ``work_dir`` (so a restart neither loses nor repeats rows), and runs with an
``availableNow`` trigger: it processes whatever has arrived, in as many micro-batches as
``max_files_per_trigger`` makes, then stops -- the shape of a scheduled incremental run. Each
returns its final table.

Per-key state lives in Spark's state store: a streaming aggregation keeps each key's best row
(a ``min`` over an ordering struct), and each micro-batch hands the keys it changed to a
``foreachBatch`` step that appends them to a keyed change log (``ChangeLogTable``). A batch
therefore writes only what it changed, never the whole table. Because "best row" is a min, the
result does not depend on the order rows arrive in or on how they are split into micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import epoch_millis_to_date, midnight_utc, split_slots, utc_date, year_week_to_date
from strata.plans import ods, quality, registry
from strata.plans.stage import PREDICTION_THRESHOLD
from strata.sources import schemas as S
from strata.sources.io import cast_to_schema, empty_table, overwrite_table, write_and_read
from strata.streaming.tables import ChangeLogTable

# Days after its delivery within which a registry mutation confirms a classifier result.
CONFIRMATION_DAYS = 28
RESULT_KEYS = ["delivered_on", "dossier_id", "sector_code", "predictor_id"]


def read_stream(
    spark: SparkSession,
    path: str,
    schema,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream under a declared schema: ``parquet``, ``csv`` (with header) or ``jsonl``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return reader.option("header", True).option("escape", '"').option("mode", "PERMISSIVE").csv(path)
    if fmt == "jsonl":
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.parquet(path)


def _run(stream_writer, checkpoint: str) -> None:
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _min_struct(*cols: Column) -> Column:
    return F.min(F.struct(*cols))


# ---------------------------------------------------------------- annotations


def annotation_best(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: each company's preferred annotation so far.

    The preference is the stage job's: latest UTC day, then a non-empty primary code, then the
    greatest milliseconds, then the least code list. Kept even when its primary is empty, so a
    newer empty day keeps blocking older days.
    """
    primary = F.get(F.split("code_list", ";", -1), 0)
    empty = F.coalesce(F.length(primary) < 1, F.lit(True))
    rows = stream.withColumn("_day", epoch_millis_to_date("last_modified_date")).where(
        F.col("_day").isNotNull()
    )
    best = _min_struct(
        (-F.unix_date("_day")).alias("neg_day"),
        empty.alias("empty"),
        (-F.col("last_modified_date")).alias("neg_ms"),
        F.col("code_list").isNull().alias("list_null"),
        F.col("code_list").alias("code_list"),
        F.col("_day").alias("day"),
    )
    return rows.groupBy("company_id").agg(best.alias("best"))


def _stage_rows(best: DataFrame) -> DataFrame:
    """Stage annotation rows (possibly empty-primary) from the preferred annotations."""
    p, s, t = split_slots(F.col("best.code_list"))
    return best.select(
        "company_id",
        F.col("best.day").alias("last_modified_date"),
        p.alias("code_primary"),
        s.alias("code_secondary"),
        t.alias("code_tertiary"),
    )


def _stage_annotations_table(spark: SparkSession, work_dir: str) -> ChangeLogTable:
    return ChangeLogTable(
        f"{work_dir}/stage_annotations", ["company_id"], lambda: empty_table(spark, S.STAGE_ANNOTATIONS)
    )


def _upsert_stage_annotations(table: ChangeLogTable, changed: DataFrame, batch_id: int) -> DataFrame:
    """Replace the changed companies' stage rows; a company whose preferred annotation has an
    empty primary code loses its row. Returns the changed companies' new stage rows."""
    rows = _stage_rows(changed)
    table.append_changes(rows, batch_id, deleted=~F.coalesce(F.length("code_primary") >= 1, F.lit(False)))
    return rows.where(F.length("code_primary") >= 1)


def stream_annotations_to_stage(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the stage annotations current as JSON Lines files arrive."""
    table = _stage_annotations_table(spark, work_dir)
    stream = read_stream(spark, source, S.RAW_ANNOTATIONS, "jsonl", max_files_per_trigger)
    writer = (
        annotation_best(stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: _upsert_stage_annotations(table, df, bid))
    )
    _run(writer, f"{work_dir}/checkpoint")
    return table.read(spark)


def stream_manual_assignments(
    spark: SparkSession,
    source: str,
    work_dir: str,
    assignments: DataFrame,
    max_files_per_trigger: int | None = None,
    clock: Callable[[], datetime] = lambda: datetime.now(timezone.utc),
) -> DataFrame:
    """Keep manual assignments current: after each micro-batch update the stage annotations,
    then merge manual assignments into the assignment table at the micro-batch's run time.

    The stream never changes rows of other sources, so its change log holds manual rows only and
    the others join them when the table is read. The first merge covers every manual row. Later
    ones merge only the companies the micro-batch changed: their manual rows, read from the log
    (split into hash buckets of the company), are the merge target, and only the merged rows are
    appended.
    """
    is_manual = F.coalesce(F.col("source") == "manual", F.lit(False))
    stage_t = _stage_annotations_table(spark, work_dir)
    assign_t = ChangeLogTable(
        f"{work_dir}/assignments",
        ["code", "company_id", "source"],
        lambda: assignments.where(is_manual),
        bucket_key="company_id",
    )

    # Each micro-batch is written first: several steps use it, and its state is then computed once.
    def apply(changed: DataFrame, batch_id: int) -> None:
        run_ts = clock()
        new_rows = _upsert_stage_annotations(stage_t, changed, batch_id)
        if not assign_t.has_versions_before(spark, batch_id):
            # The first merge takes the whole stage table as the manual source, so manual
            # rows of companies the feed no longer carries are deactivated once.
            staged = stage_t.read(spark, before=batch_id + 1)
            prev = assign_t.read(spark, before=batch_id)
            assign_t.write_snapshot(ods.assign_manual(staged, prev, run_ts), batch_id)
            return
        touched = changed.select("company_id")
        target = assign_t.read(spark, before=batch_id, only=touched)
        assign_t.append_changes(ods.assign_manual(new_rows, target, run_ts), batch_id)

    stream = read_stream(spark, source, S.RAW_ANNOTATIONS, "jsonl", max_files_per_trigger)
    writer = annotation_best(stream).writeStream.outputMode("update").foreachBatch(
        lambda df, bid: apply(write_and_read(df, f"{work_dir}/batches/{bid}"), bid)
    )
    _run(writer, f"{work_dir}/checkpoint")
    return assign_t.read(spark).unionByName(cast_to_schema(assignments.where(~is_manual), S.ASSIGNMENTS))


# ---------------------------------------------------------------- registry


def registry_best(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: each branch's latest dated mutation, least code triple on ties."""
    dated = stream.withColumn(
        "_date", year_week_to_date("mutation_year", "mutation_week")
    ).where(F.col("_date").isNotNull())
    best = _min_struct(
        (-F.unix_date("_date")).alias("neg_date"),
        F.col("main_code").isNull().alias("m_null"),
        F.col("main_code").alias("main_code"),
        F.col("side_code_1").isNull().alias("s1_null"),
        F.col("side_code_1").alias("side_code_1"),
        F.col("side_code_2").isNull().alias("s2_null"),
        F.col("side_code_2").alias("side_code_2"),
        F.col("_date").alias("mutation_date"),
    )
    return dated.groupBy("company_id", "branch_id").agg(best.alias("best"))


def stream_registry_upsert(
    spark: SparkSession,
    source: str,
    work_dir: str,
    stage_registry: DataFrame,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply registry mutations continuously to the stage registry table.

    The state store keeps each branch's best feed row, so a late delivery of an older week
    never replaces newer state; each micro-batch upserts the branches whose best row changed,
    starting from the previous stage table.
    """
    table = ChangeLogTable(f"{work_dir}/stage_registry", ["company_id", "branch_id"], lambda: stage_registry)

    def apply(changed: DataFrame, batch_id: int) -> None:
        rows = changed.select(
            "company_id",
            "branch_id",
            F.col("best.main_code").alias("code_primary"),
            F.col("best.side_code_1").alias("code_secondary"),
            F.col("best.side_code_2").alias("code_tertiary"),
            F.col("best.mutation_date").alias("modify_date"),
        )
        table.append_changes(rows, batch_id)

    stream = read_stream(spark, source, S.RAW_REGISTRY, "parquet", max_files_per_trigger)
    writer = registry_best(stream).writeStream.outputMode("update").foreachBatch(
        lambda df, bid: apply(df, bid)
    )
    _run(writer, f"{work_dir}/checkpoint")
    return table.read(spark)


def stream_company_first_seen(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per company: first delivery, earliest mutation date and rows seen, across restarts."""
    schema = "company_id string, first_delivery timestamp, first_mutation date, deliveries bigint"
    table = ChangeLogTable(f"{work_dir}/first_seen", ["company_id"], lambda: spark.createDataFrame([], schema))

    def apply(changed: DataFrame, batch_id: int) -> None:
        table.append_changes(changed, batch_id)

    stream = read_stream(spark, source, S.RAW_REGISTRY, "parquet", max_files_per_trigger)
    agg = (
        stream.where(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(
            F.min("delivered_at").alias("first_delivery"),
            F.min(year_week_to_date("mutation_year", "mutation_week")).alias("first_mutation"),
            F.count(F.lit(1)).alias("deliveries"),
        )
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(lambda df, bid: apply(df, bid))
    _run(writer, f"{work_dir}/checkpoint")
    return table.read(spark)


def stream_delivery_week_counts(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Rows and distinct branches per seven-day delivery window, updated as rows arrive.

    No watermark: late rows still count. The state store keeps counts per (window, branch);
    each micro-batch appends the changed pairs to a change log, adds up the windows it touched
    (reading only the buckets that hold them) and writes their current counts to ``<work_dir>/window_counts``, where a monitor finds them
    while the stream runs. Distinct branch counts are exact.
    """
    schema = "window_start timestamp, window_end timestamp, branch_id string, rows bigint"
    pairs = ChangeLogTable(
        f"{work_dir}/window_branches",
        ["window_start", "branch_id"],
        lambda: spark.createDataFrame([], schema),
        bucket_key="window_start",
        buckets=16,
    )

    counts = ChangeLogTable(
        f"{work_dir}/window_counts",
        ["window_start"],
        lambda: spark.createDataFrame(
            [], "window_start timestamp, window_end timestamp, rows bigint, branches bigint"
        ),
    )

    def apply(changed: DataFrame, batch_id: int) -> None:
        pairs.append_changes(changed, batch_id)
        touched = pairs.read(spark, before=batch_id + 1, only=changed.select("window_start"))
        totals = touched.groupBy("window_start", "window_end").agg(
            F.sum("rows").alias("rows"), F.count("branch_id").alias("branches")
        )
        counts.append_changes(totals, batch_id)

    stream = read_stream(spark, source, S.RAW_REGISTRY, "parquet", max_files_per_trigger)
    agg = (
        stream.groupBy(F.window("delivered_at", "7 days").alias("w"), "branch_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "branch_id",
            "rows",
        )
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: apply(write_and_read(df, f"{work_dir}/batches/{bid}"), bid)
    )
    _run(writer, f"{work_dir}/checkpoint")
    return counts.read(spark)


# ---------------------------------------------------------------- results confirmed by the registry


def confirmations(results: DataFrame, mutations: DataFrame, days: int = CONFIRMATION_DAYS) -> DataFrame:
    """Pairs of a classifier result and a registry mutation that confirms it.

    Time is cut into periods of ``days`` days. A result can only be confirmed in its own period or the
    next, so each mutation is offered to two periods and the join compares rows of one company, code
    and period, never a company's whole history.
    """
    begin = midnight_utc("delivered_on")
    period = F.floor(F.unix_date("delivered_on") / F.lit(days))
    results = results.withColumns({"period": period, "begin": begin, "end": midnight_utc(F.date_add("delivered_on", days))})
    own = F.floor(F.unix_date(utc_date("confirmed_at")) / F.lit(days))
    mutations = mutations.withColumn("confirmed_in", F.explode(F.array(own, own - 1)))
    return results.join(
        mutations,
        (F.col("dossier_id") == F.col("company_id"))
        & (F.col("sector_code") == F.col("main_code"))
        & (F.col("period") == F.col("confirmed_in"))
        & (F.col("confirmed_at") >= F.col("begin"))
        & (F.col("confirmed_at") < F.col("end")),
    ).select(*RESULT_KEYS, "confirmed_at")


def _new_confirmations(results: DataFrame, mutations: DataFrame, batch_id: int, lateness: str | None) -> DataFrame:
    """Confirmations among stored rows that involve a row of this micro-batch.

    Only stored rows near enough in time to match a new one are read: files of other times are
    skipped by their statistics.
    """
    day = {"results": F.col("delivered_on"), "mutations": utc_date("confirmed_at")}
    stored = {"results": results, "mutations": mutations}
    earlier = {name: df.where(F.col("batch_id") < batch_id) for name, df in stored.items()}
    new = {name: df.where(F.col("batch_id") == batch_id) for name, df in stored.items()}
    if lateness:
        moment = {"results": midnight_utc("delivered_on"), "mutations": F.col("confirmed_at")}
        newest = earlier["results"].agg(F.max(moment["results"]).alias("r")).crossJoin(
            earlier["mutations"].agg(F.max(moment["mutations"]).alias("m"))
        )
        # The stream that is further behind decides; nothing is late until both have begun.
        behind = F.when(F.col("m").isNotNull() & (F.col("r") <= F.col("m")), F.col("r")).when(F.col("r").isNotNull(), F.col("m"))
        limit = newest.select(F.unix_micros(behind - F.expr(f"INTERVAL {lateness}"))).first()[0]
        if limit is not None:
            new = {name: df.where(moment[name] >= F.timestamp_micros(F.lit(limit))) for name, df in new.items()}
    span = {name: df.agg(F.min(day[name]), F.max(day[name])).first() for name, df in new.items()}
    first, last = map(F.lit, span["results"])
    near = (F.col("confirmed_at") >= midnight_utc(first)) & (F.col("confirmed_at") < midnight_utc(F.date_add(last, CONFIRMATION_DAYS)))
    found = confirmations(new["results"], earlier["mutations"].where(near).unionByName(new["mutations"]))
    first, last = map(F.lit, span["mutations"])
    near = F.col("delivered_on").between(F.date_sub(first, CONFIRMATION_DAYS), last)
    return found.unionByName(confirmations(earlier["results"].where(near), new["mutations"]))


def stream_confirmed_predictions(
    spark: SparkSession,
    results_source: str,
    mutations_source: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Which confident classifier results a registry mutation confirmed within 28 days of delivery.

    Confirmations are appended to ``<work_dir>/confirmations`` while the streams run, confident
    results to ``<work_dir>/results`` and dated mutations to ``<work_dir>/mutations``. Each micro-batch
    writes its own folder in all three, so a replayed one rewrites rather than duplicates, and is
    matched with the stored rows of its time: nothing waits in memory, however late its counterpart
    comes. The returned table has each result once, with its earliest confirmation or NULL, so neither
    repeated rows nor the order of arrival matter.

    With ``lateness`` (such as ``"90 days"``), rows that arrive further out of order than that confirm
    nothing and are not confirmed.
    """
    stream = read_stream(spark, results_source, S.PREDICTION_DELIVERIES, "parquet", max_files_per_trigger)
    results = stream.where(F.col("probability") >= F.lit(PREDICTION_THRESHOLD)).dropna(subset=RESULT_KEYS).select(*RESULT_KEYS)
    stream = read_stream(spark, mutations_source, S.RAW_REGISTRY, "parquet", max_files_per_trigger)
    mutations = stream.select("company_id", "main_code", F.col("delivered_at").alias("confirmed_at")).dropna()
    keys = "delivered_on date, dossier_id string, sector_code string, predictor_id int"
    schemas = {
        "results": keys,
        "mutations": "company_id string, main_code string, confirmed_at timestamp",
        "confirmations": f"{keys}, confirmed_at timestamp",
    }

    def stored(name: str) -> DataFrame:
        return spark.read.schema(f"{schemas[name]}, batch_id long").parquet(f"{work_dir}/{name}")

    def apply(batch: DataFrame, batch_id: int) -> None:
        arrived = {"results": batch.where("delivered_on IS NOT NULL").select(*results.columns),
                   "mutations": batch.where("confirmed_at IS NOT NULL").select(*mutations.columns)}
        for name, rows in arrived.items():
            overwrite_table(rows, f"{work_dir}/{name}/batch_id={batch_id}")
        found = _new_confirmations(stored("results"), stored("mutations"), batch_id, lateness)
        overwrite_table(found, f"{work_dir}/confirmations/batch_id={batch_id}")

    both = results.unionByName(mutations, allowMissingColumns=True)
    _run(both.writeStream.foreachBatch(apply), f"{work_dir}/checkpoint")
    # One aggregation over both: a result itself counts as a row without a confirmation.
    return stored("results").unionByName(stored("confirmations"), allowMissingColumns=True).groupBy(*RESULT_KEYS).agg(
        F.min("confirmed_at").alias("confirmed_at")
    )


# ---------------------------------------------------------------- stateless routing


def stream_confident_predictions(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append every confident prediction to a Parquet folder, exactly once (file sink)."""
    stream = read_stream(spark, source, S.RAW_PREDICTIONS, "parquet", max_files_per_trigger)
    out = f"{work_dir}/confident"
    writer = (
        stream.where(F.col("probability") >= F.lit(PREDICTION_THRESHOLD))
        .writeStream.format("parquet")
        .option("path", out)
    )
    _run(writer, f"{work_dir}/checkpoint")
    return spark.read.schema(S.RAW_PREDICTIONS).parquet(out)


def stream_late_mutation_alerts(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append an alert per mutation delivered more than four weeks after its week."""
    stream = read_stream(spark, source, S.RAW_REGISTRY, "parquet", max_files_per_trigger)
    out = f"{work_dir}/alerts"
    writer = registry.late_mutations(stream).writeStream.format("parquet").option("path", out)
    _run(writer, f"{work_dir}/checkpoint")
    schema = (
        "company_id string, branch_id string, mutation_date date, delivered_at timestamp,"
        " lag_days int, main_code string"
    )
    return spark.read.schema(schema).parquet(out)


def stream_quarantine_registry(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Validate arriving mutations: clean rows to the raw table, failing rows with their
    first failed rule to a quarantine table. Each micro-batch writes its own folder in both,
    so a replayed batch rewrites rather than duplicates. Returns both tables together."""
    raw_dir, held_dir = f"{work_dir}/raw_registry", f"{work_dir}/quarantine"
    columns = [f.name for f in S.RAW_REGISTRY.fields]

    def apply(batch: DataFrame, batch_id: int) -> None:
        tagged = quality.tag_rows(batch, quality.registry_rules())
        tagged.where(F.col("reason").isNull()).select(columns).write.mode("overwrite").parquet(
            f"{raw_dir}/batch_id={batch_id}"
        )
        tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            f"{held_dir}/batch_id={batch_id}"
        )

    stream = read_stream(spark, source, S.RAW_REGISTRY, "parquet", max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(lambda df, bid: apply(df, bid)), f"{work_dir}/checkpoint")
    clean = spark.read.parquet(raw_dir).select(columns).withColumn("reason", F.lit(None).cast("string"))
    held = spark.read.parquet(held_dir).select(*columns, "reason")
    return clean.unionByName(held)
