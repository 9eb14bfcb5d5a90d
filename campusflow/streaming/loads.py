"""Weekly loads as a stream: raw files in, deduplicated silver and running reports out.

The landing folder is read with ``readStream``. A micro-batch may hold several loads or a
part of one: within it the arrival order of the rows decides, not the files' times. Each micro-batch is handled in ``foreachBatch``:

1. rows with a blank key are set aside in the quarantine layer;
2. the first row per key in arrival order (batch_id, src_file, src_line) is kept;
3. keys silver already holds are dropped (an anti join), so a key enters silver once
   and a late re-send never updates it; the rest is appended, tagged with its load
   (``_load_batch``) and the micro-batch that brought it (``_epoch``);
4. report updaters fold the rows tagged with this micro-batch into their contribution
   tables and refresh their result tables.

Every write is insert-if-absent on a key, so when the job is stopped and restarted
Structured Streaming replays the unfinished micro-batch from its checkpoint and the
replay completes it without writing anything twice. Reports are derived from the
``_epoch`` tags rather than from what one attempt happened to insert, so they stay exact
across replays, and a load that arrives in several parts counts in full.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from campusflow.entities import Entity
from campusflow.functions.missing import null_missing_tokens
from campusflow.operators.clean import null_key_rows
from campusflow.operators.conform import conform_to_schema
from campusflow.operators.dedup import keep_first
from campusflow.operators.fill import fill_defaults
from campusflow.operators.incremental import append_new
from campusflow.sources.warehouse import Warehouse

SILVER = "silver"
QUARANTINE = "quarantine"
STREAM = "gold_stream"
LOAD_BATCH = "_load_batch"
EPOCH = "_epoch"

# Called with the table store, the micro-batch's number and the loads it holds.
Updater = Callable[[Warehouse, int, Sequence[int]], None]


def tagged_schema(e: Entity) -> T.StructType:
    return T.StructType([*e.schema.fields, T.StructField(LOAD_BATCH, T.IntegerType()), T.StructField(EPOCH, T.LongType())])


def read_landing_stream(
    spark: SparkSession, folder: str, e: Entity, files_per_trigger: int | None = None
) -> DataFrame:
    """The raw files of ``e`` under ``folder`` as a stream, oldest file first.

    ``files_per_trigger`` caps how many landed files one micro-batch takes (all new
    files when None). Several loads in one micro-batch give the same silver rows,
    since the first arrival is chosen within the micro-batch by arrival order.
    """
    reader = spark.readStream.schema(e.raw_schema).option("latestFirst", "false")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def silver_rows(raw: DataFrame, e: Entity, epoch: int) -> DataFrame:
    """First arrival per non-null key, typed, tokens nulled and filled, tagged with load and micro-batch."""
    firsts = keep_first(raw.filter(F.col(e.key).isNotNull()), [e.key])
    tagged = firsts.withColumn(LOAD_BATCH, F.col("batch_id")).withColumn(EPOCH, F.lit(epoch).cast("bigint"))
    typed = conform_to_schema(tagged, tagged_schema(e), strict=False)
    return fill_defaults(null_missing_tokens(typed, e.text_columns), e.defaults)


def apply_load(
    wh: Warehouse, raw: DataFrame, e: Entity, epoch: int, updaters: Sequence[Updater] = ()
) -> list[int]:
    """Apply micro-batch ``epoch`` of raw rows to silver and the reports; returns its loads."""
    raw = raw.persist()
    try:
        batches = sorted(r[0] for r in raw.select("batch_id").distinct().collect())
        if not batches:
            return []
        nulls = null_key_rows(raw, e)
        append_new(wh, nulls, QUARANTINE, f"{e.name}_null_keys", ["src_file", "src_line"], nulls.schema)
        append_new(wh, silver_rows(raw, e, epoch), SILVER, e.name, [e.key], tagged_schema(e))
    finally:
        raw.unpersist()
    for update in updaters:
        update(wh, epoch, batches)
    return batches


def start_silver_stream(
    wh: Warehouse,
    stream: DataFrame,
    e: Entity,
    checkpoint: str,
    updaters: Sequence[Updater] = (),
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that appends ``e``'s loads to silver and runs ``updaters`` per load.

    ``available_now`` processes what has landed and stops (a scheduled run); otherwise
    the query keeps polling the landing folder.
    """

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        apply_load(wh, batch, e, epoch_id, updaters)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_silver(wh: Warehouse, e: Entity) -> DataFrame:
    """The stream-fed silver table of ``e`` with its declared silver columns."""
    return wh.read(SILVER, e.name).select(*e.columns)


# ---------------------------------------------------------------------------------------------
# report updaters
# ---------------------------------------------------------------------------------------------


def _tagged(wh: Warehouse, e: Entity, epoch: int) -> DataFrame:
    return wh.read(SILVER, e.name).filter(F.col(EPOCH) == epoch)


def revenue_by_country_updater(students: DataFrame, payments: Entity) -> Updater:
    """Running completed-payment revenue per student country.

    Each micro-batch's contribution is stored once, keyed on (epoch, batch_id, country);
    the result table is the sum of all contributions, a table of one row per country.
    """
    people = students.select("student_id", "country")

    def update(wh: Warehouse, epoch: int, batches: Sequence[int]) -> None:
        contrib = (
            _tagged(wh, payments, epoch)
            .filter(F.col("status") == "completed")
            .groupBy(LOAD_BATCH, "student_id")
            .agg(F.sum("amount").alias("amount"))
            .join(people, "student_id")
            .groupBy(F.lit(epoch).cast("bigint").alias("epoch"), F.col(LOAD_BATCH).alias("batch_id"), "country")
            .agg(F.sum("amount").cast("decimal(28,2)").alias("total_revenue"))
        )
        append_new(wh, contrib, STREAM, "revenue_by_country_by_load", ["epoch", "batch_id", "country"], contrib.schema)
        totals = (
            wh.read(STREAM, "revenue_by_country_by_load")
            .groupBy("country")
            .agg(F.sum("total_revenue").cast("decimal(28,2)").alias("total_revenue"))
        )
        wh.replace(totals, STREAM, "revenue_by_country")

    return update


def weekly_counts_updater(e: Entity) -> Updater:
    """New keys per weekly load, stored once per micro-batch; loads without new keys count 0."""
    schema = T.StructType(
        [
            T.StructField("epoch", T.LongType()),
            T.StructField("batch_id", T.IntegerType()),
            T.StructField("new_enrollments", T.LongType()),
        ]
    )

    def update(wh: Warehouse, epoch: int, batches: Sequence[int]) -> None:
        counts = (
            _tagged(wh, e, epoch)
            .groupBy(F.col(LOAD_BATCH).alias("batch_id"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        loads = wh.spark.createDataFrame([(b,) for b in batches], "batch_id int")
        rows = loads.join(counts, "batch_id", "left").select(
            F.lit(epoch).cast("bigint").alias("epoch"),
            "batch_id",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("new_enrollments"),
        )
        append_new(wh, rows, STREAM, f"{e.name}_weekly_counts", ["epoch", "batch_id"], schema)

    return update


def weekly_counts(wh: Warehouse, e: Entity) -> DataFrame:
    """New and cumulative keys per load; the window spans the load calendar (one row per week)."""
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    loads = wh.read(STREAM, f"{e.name}_weekly_counts").groupBy("batch_id")
    return loads.agg(F.sum("new_enrollments").cast("bigint").alias("new_enrollments")).select(
        "batch_id",
        "new_enrollments",
        F.sum("new_enrollments").over(w).cast("bigint").alias("cumulative_enrollments"),
    )


LATENESS_DAYS = 10
_DAY_MICROS = 86_400_000_000


def hourly_minutes_updater(activity: Entity, lateness_days: int = LATENESS_DAYS) -> Updater:
    """Hourly watched minutes per course by event time, with late rows set aside.

    A row counts for its hour window [h, h+1) only if it landed (ingested_at) no later
    than the window end plus ``lateness_days``; later rows go to a side table. Each
    load's per-window contribution is stored once. A window is final once the newest
    landing time seen (the horizon) is past its end plus the lateness: no counted row
    can still arrive. Each load records its horizon, and only the windows that became
    final since the previous horizon are aggregated and written, once, to the final
    table, so a load's work does not grow with the history of windows.
    """
    lateness = lateness_days * _DAY_MICROS
    horizon_schema = T.StructType(
        [T.StructField("batch_id", T.IntegerType()), T.StructField("horizon", T.LongType())]
    )

    def update(wh: Warehouse, epoch: int, batches: Sequence[int]) -> None:
        landed = _tagged(wh, activity, epoch)
        rows = landed.filter(F.col("course_id").isNotNull() & F.col("activity_ts").isNotNull()).withColumn(
            "w", F.window("activity_ts", "1 hour")
        )
        deadline = F.unix_micros(F.col("w.end")) + F.lit(lateness)
        on_time = F.unix_micros(F.col("ingested_at")) <= deadline
        late = rows.filter(~on_time).select(
            "activity_id", "course_id", "activity_ts", "ingested_at", F.col("w.end").alias("window_end"), LOAD_BATCH
        )
        append_new(wh, late, STREAM, "late_activity", ["activity_id"], late.schema)
        contrib = (
            rows.filter(on_time)
            .groupBy(F.lit(epoch).cast("bigint").alias("epoch"), F.col(LOAD_BATCH).alias("batch_id"), "course_id",
                     F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))
            .agg(
                F.count(F.lit(1)).alias("events"),
                F.sum("video_watched_min").cast("decimal(28,2)").alias("total_minutes"),
            )
        )
        append_new(
            wh, contrib, STREAM, "hourly_minutes_by_load", ["epoch", "batch_id", "course_id", "window_start"], contrib.schema
        )
        # Loads arrive in order, so the newest landing time of this load bounds all earlier ones.
        horizon = landed.agg(F.max(F.unix_micros("ingested_at"))).first()[0]
        if horizon is None:
            return
        previous = None
        if wh.exists(STREAM, "hourly_horizon"):
            previous = (
                wh.read(STREAM, "hourly_horizon")
                .filter(F.col("batch_id") < min(batches))
                .agg(F.max("horizon"))
                .first()[0]
            )
        marks = wh.spark.createDataFrame([(max(batches), int(horizon))], horizon_schema)
        append_new(wh, marks, STREAM, "hourly_horizon", ["batch_id"], horizon_schema)
        # Plain comparisons on window_end with folded literals reach the Parquet scan.
        newly = F.col("window_end") < F.timestamp_micros(F.lit(int(horizon) - lateness))
        if previous is not None:
            newly = newly & (F.col("window_end") >= F.timestamp_micros(F.lit(int(previous) - lateness)))
        complete = (
            wh.read(STREAM, "hourly_minutes_by_load")
            .filter(newly)
            .groupBy("course_id", "window_start", "window_end")
            .agg(
                F.sum("events").cast("bigint").alias("events"),
                F.sum("total_minutes").cast("decimal(28,2)").alias("total_minutes"),
            )
        )
        append_new(wh, complete, STREAM, "hourly_minutes_final", ["course_id", "window_start"], complete.schema)

    return update


def hourly_minutes(wh: Warehouse) -> DataFrame:
    """Counted rows and minutes per course and hour window, over every load so far."""
    return (
        wh.read(STREAM, "hourly_minutes_by_load")
        .groupBy("course_id", "window_start", "window_end")
        .agg(
            F.sum("events").cast("bigint").alias("events"),
            F.sum("total_minutes").cast("decimal(28,2)").alias("total_minutes"),
        )
    )
