"""The layered jobs: bronze load, silver load and replay, gold builds and CSV export.

Each job reports one status row per table it touched. The status frames are tiny
(one row per table or weekly batch) and are the only values that reach the driver;
the data itself moves only between executors and storage.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.entities import ENTITIES, LANDING_COLUMNS, Entity
from campusflow.functions.missing import null_missing_tokens
from campusflow.operators.clean import clean, null_key_rows
from campusflow.operators.conform import conform_to_schema
from campusflow.operators.dedup import keep_first
from campusflow.operators.fill import fill_defaults
from campusflow.operators.incremental import append_new, insert_if_absent, new_rows
from campusflow.plans.marts import FAMILIES, Mart
from campusflow.plans.silver import Silver
from campusflow.sources.csv import MissingInputError, write_csv_file
from campusflow.sources.delivered import delivered_records
from campusflow.sources.raw import raw_path
from campusflow.sources.warehouse import TableMissingError, Warehouse

_log = logging.getLogger(__name__)

BRONZE = "bronze"
SILVER = "silver"
QUARANTINE = "quarantine"
REJECTS = "rejects"
GOLD_LAYERS = {"core": "gold_core", "perf": "gold_perf", "report": "gold_report"}
# core and report tables are stored once and then left as they are; perf is refreshed.
STORE_MODES = {"core": "if_absent", "perf": "replace", "report": "if_absent"}
LOAD_LOG = "_loads"
RUN = "run"
REPORT_SCHEMA = "layer string, table_name string, status string, rows bigint, cause string"

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)
SILVER_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("total", T.LongType()),
    ]
)
LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("inserted", T.LongType()),
    ]
)

Reader = Callable[[SparkSession, str], DataFrame]


class StageFailedError(RuntimeError):
    """A step of a multi-step run reported a failure; the other steps were completed."""


def _status(spark: SparkSession, rows: list[tuple], schema: T.StructType = STATUS_SCHEMA) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def entity_inputs(raw_dir: str) -> dict[str, str]:
    """Where each entity's delivered input lies in a landing folder of Parquet tables."""
    return {e.name: raw_path(raw_dir, e.raw_table) for e in ENTITIES}


def _parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------------------------
# bronze
# ---------------------------------------------------------------------------------------------


def bronze_load(
    spark: SparkSession,
    wh: Warehouse,
    inputs: Mapping[str, str],
    strict: bool = False,
    reader: Reader = _parquet,
    errors: dict[str, Exception] | None = None,
) -> DataFrame:
    """Copy each entity's input unchanged into ``bronze.<entity>_raw``, replacing it.

    A missing input is skipped (status 'skipped'); with ``strict`` every input is checked
    first and the run fails before writing anything. An input that cannot be read fails the
    run, unless ``errors`` is given: it then collects the error by table, whose status is
    'failed', and the other inputs are loaded.
    """
    present = {e.name: inputs.get(e.name) for e in ENTITIES}
    missing = [n for n, p in present.items() if p is None or not wh.path_exists(p)]
    if strict and missing:
        raise MissingInputError(f"inputs missing for {missing}; nothing was written")
    wh.ensure_namespace(BRONZE)
    rows = []
    for e in ENTITIES:
        if e.name in missing:
            rows.append((e.raw_table, "skipped", None))
            continue
        try:
            wh.replace(reader(spark, present[e.name]), BRONZE, e.raw_table)
            rows.append((e.raw_table, "loaded", wh.read(BRONZE, e.raw_table).count()))
        except Exception as error:
            if errors is None:
                raise
            errors[f"{BRONZE}.{e.raw_table}"] = error
            rows.append((e.raw_table, "failed", None))
    return _status(spark, rows)


def bronze_load_csv(
    spark: SparkSession,
    wh: Warehouse,
    manifest: DataFrame,
    root: str,
    strict: bool = False,
) -> DataFrame:
    """Load each entity's announced CSV files under ``root`` into bronze, with a status per file.

    Every file of an entity is read in one scan, with its landing columns (see
    :func:`campusflow.sources.landing.read_announced_csv`). Files that never arrived are
    'skipped'; with ``strict`` the run fails before any write when one is missing.
    """
    from campusflow.sources.landing import read_announced_csv

    loaded = {}
    reports = []
    for e in ENTITIES:
        rows, report = read_announced_csv(
            spark, manifest, root, e.name, e.raw_schema, on_missing="error" if strict else "skip"
        )
        loaded[e.name] = rows
        reports.append(report.withColumn("entity", F.lit(e.name)))
    wh.ensure_namespace(BRONZE)
    for e in ENTITIES:
        wh.replace(loaded[e.name], BRONZE, e.raw_table)
    status = reports[0]
    for r in reports[1:]:
        status = status.unionByName(r)
    return status.select("file_path", "entity", "status", "rows")


def bronze_load_delivered(
    spark: SparkSession, wh: Warehouse, landing: str, strict: bool = False, errors: dict[str, Exception] | None = None
) -> DataFrame:
    """Load a landing folder of delivered CSV files into ``bronze.<entity>_raw``, replacing it.

    Bad records go to ``rejects.<entity>`` with their file, position and reason, and every
    other record is loaded. Entities without any file are 'skipped'; with ``strict`` the run
    then fails before it writes. ``errors`` works as in :func:`bronze_load`.
    """
    records = {}
    rows = []
    for e in ENTITIES:
        try:
            records[e.name] = delivered_records(spark, landing, e)
        except Exception as error:
            if errors is None:
                raise
            errors[f"{BRONZE}.{e.raw_table}"] = error
    missing = [name for name, found in records.items() if found is None]
    if strict and missing:
        raise MissingInputError(f"no files delivered for {missing}; nothing was written")
    for e in ENTITIES:
        if records.get(e.name) is None:
            rows.append((e.raw_table, "skipped" if e.name in missing else "failed", None))
            continue
        try:
            staged = f"_delivered_{e.name}"
            wh.replace(records[e.name], BRONZE, staged)
            read = wh.read(BRONZE, staged)
            wh.replace(read.where("reason IS NOT NULL").select("batch_id", "src_file", "src_line", "src_record", "reason", "record_text"), REJECTS, e.name)
            wh.replace(read.where("reason IS NULL").drop("reason", "record_text"), BRONZE, e.raw_table)
            rows.append((e.raw_table, "loaded", wh.read(BRONZE, e.raw_table).count()))
        except Exception as error:
            if errors is None:
                raise
            errors[f"{BRONZE}.{e.raw_table}"] = error
            rows.append((e.raw_table, "failed", None))
    return _status(spark, rows)


# ---------------------------------------------------------------------------------------------
# silver
# ---------------------------------------------------------------------------------------------


def bronze_raws(wh: Warehouse) -> dict[str, DataFrame]:
    return {e.name: wh.read(BRONZE, e.raw_table) for e in ENTITIES if wh.exists(BRONZE, e.raw_table)}


def quarantine_null_keys(wh: Warehouse, raw: DataFrame, e: Entity) -> None:
    """Set aside raw lines whose key is blank, once per line."""
    rows = null_key_rows(raw, e)
    append_new(wh, rows, QUARANTINE, f"{e.name}_null_keys", ["src_file", "src_line"], rows.schema)


def silver_load(
    spark: SparkSession,
    wh: Warehouse,
    raws: Mapping[str, DataFrame] | None = None,
    errors: dict[str, Exception] | None = None,
) -> DataFrame:
    """Clean every entity and insert keys silver does not hold yet, parents first.

    Existing silver rows are never updated or deleted, so a rerun on the same input
    inserts nothing. Rows with a null key go to the quarantine layer. With ``errors`` an
    entity that fails is recorded there and the others are loaded.
    """
    raws = bronze_raws(wh) if raws is None else raws
    wh.ensure_namespace(SILVER)
    rows = []
    for e in ENTITIES:
        if e.name not in raws:
            continue
        try:
            quarantine_null_keys(wh, raws[e.name], e)
            # Cleaning keeps one row per delivered key; only a key of another type can repeat once it is typed.
            typed_key = raws[e.name].schema[e.key].dataType == e.schema[e.key].dataType
            inserted, total = insert_if_absent(
                wh, clean(raws[e.name], e), SILVER, e.name, [e.key], e.schema, distinct_keys=typed_key
            )
            rows.append((e.name, inserted, total))
        except Exception as error:
            if errors is None:
                raise
            errors[f"{SILVER}.{e.name}"] = error
    return _status(spark, rows, SILVER_STATUS_SCHEMA)


def silver_origins(wh: Warehouse) -> DataFrame:
    """The delivered file and record that each silver row was made from, for bronze loaded from CSV files."""
    parts = []
    for e in ENTITIES:
        if wh.exists(SILVER, e.name) and wh.exists(BRONZE, e.raw_table):
            keyed = wh.read(BRONZE, e.raw_table).where(F.col(e.key).isNotNull())
            first = keep_first(keyed.select(e.key, *LANDING_COLUMNS, "src_record"), [e.key])
            held = first.join(wh.read(SILVER, e.name).select(e.key), e.key, "left_semi")
            parts.append(held.select(F.lit(e.name).alias("entity"), F.col(e.key).alias("key_id"), "batch_id", "src_file", F.col("src_record").alias("record")))
    return reduce(DataFrame.unionByName, parts)


def silver_tables(wh: Warehouse) -> Silver:
    """The stored silver tables as a :class:`Silver` bundle."""
    return Silver(lambda e: wh.read(SILVER, e.name))


_LOAD_BATCH = T.StructField("_load_batch", T.IntegerType())


def _finish_typing(df: DataFrame, e: Entity) -> DataFrame:
    """Silver typing, tokens and defaults, keeping the ``_load_batch`` tag."""
    typed = conform_to_schema(df, T.StructType([*e.schema.fields, _LOAD_BATCH]), strict=False)
    return fill_defaults(null_missing_tokens(typed, e.text_columns), e.defaults)


def _staged(e: Entity) -> str:
    return f"_staged_{e.name}"


def _staged_log(e: Entity) -> str:
    return f"_staged_log_{e.name}"


def pending_batches(wh: Warehouse, raw: DataFrame, e: Entity) -> list[int]:
    """Weekly batches of ``raw`` not yet applied to silver for ``e``, ascending.

    One anti join against the load log; the list is bounded by the load calendar.
    """
    loads = raw.select("batch_id").distinct()
    if wh.exists(SILVER, LOAD_LOG):
        done = wh.read(SILVER, LOAD_LOG).filter(F.col("entity") == e.name).select("batch_id")
        loads = loads.join(done, "batch_id", "left_anti")
    return sorted(r[0] for r in loads.collect())


def stage_loads(wh: Warehouse, raw: DataFrame, e: Entity, max_batches: int | None = None) -> list[int]:
    """Stage the silver rows of the next pending weekly batches of ``e``; returns the batches.

    The first row of each key among the pending batches is kept, keys silver already
    holds are dropped, and the rest is written as a staging table together with the
    per-batch insert counts. Rows of those batches with a blank key are set aside.
    Writing the stage cuts the plan's lineage and lets a stopped run be finished
    without recomputing which rows belong to it.
    """
    pending = pending_batches(wh, raw, e)
    if max_batches is not None:
        pending = pending[:max_batches]
    if not pending:
        return []
    batch = raw.filter(F.col("batch_id").isin(pending))
    quarantine_null_keys(wh, batch, e)
    firsts = keep_first(batch.filter(F.col(e.key).isNotNull()), [e.key])
    if wh.exists(SILVER, e.name):
        firsts = firsts.join(wh.read(SILVER, e.name).select(e.key), e.key, "left_anti")
    staged = _finish_typing(firsts.withColumn("_load_batch", F.col("batch_id")), e)
    wh.replace(staged, SILVER, _staged(e))
    counts = (
        wh.read(SILVER, _staged(e))
        .groupBy(F.col("_load_batch").alias("batch_id"))
        .agg(F.count(F.lit(1)).alias("inserted"))
    )
    zeros = raw.sparkSession.createDataFrame([(b,) for b in pending], "batch_id int")
    log = zeros.join(counts, "batch_id", "left").select(
        F.lit(e.name).alias("entity"),
        "batch_id",
        F.coalesce(F.col("inserted"), F.lit(0)).cast("bigint").alias("inserted"),
    )
    wh.replace(log, SILVER, _staged_log(e))
    return pending


def apply_staged(wh: Warehouse, e: Entity) -> bool:
    """Append staged rows not yet in silver, then record their batches; False if none were open.

    Safe to repeat: rows already appended by a stopped run are not written again, and a
    batch is logged once.
    """
    if not wh.exists(SILVER, _staged_log(e)):
        return False
    log = wh.read(SILVER, _staged_log(e))
    if wh.exists(SILVER, LOAD_LOG):
        log = new_rows(log, wh.read(SILVER, LOAD_LOG), ["entity", "batch_id"])
    if log.isEmpty():
        return False
    staged = wh.read(SILVER, _staged(e)).select(*e.columns)
    append_new(wh, staged, SILVER, e.name, [e.key], e.schema)
    append_new(wh, log, SILVER, LOAD_LOG, ["entity", "batch_id"], LOAD_LOG_SCHEMA)
    return True


def replay_loads(
    spark: SparkSession,
    wh: Warehouse,
    raws: Mapping[str, DataFrame],
    max_batches: int | None = None,
) -> DataFrame:
    """Apply pending weekly loads to silver in ascending batch order, parents first.

    Per entity, a staged run left by a stop is finished first; then the next
    ``max_batches`` pending batches (all when None) are staged and applied. Returns the
    load log: one row per entity and applied batch with the keys it inserted.
    """
    wh.ensure_namespace(SILVER)
    for e in ENTITIES:
        if e.name not in raws:
            continue
        apply_staged(wh, e)
        if stage_loads(wh, raws[e.name], e, max_batches):
            apply_staged(wh, e)
    wh.ensure_table(SILVER, LOAD_LOG, LOAD_LOG_SCHEMA)
    return wh.read(SILVER, LOAD_LOG)


# ---------------------------------------------------------------------------------------------
# gold
# ---------------------------------------------------------------------------------------------


def stored_frame(mart: Mart, silver: Silver, gold: Mapping[str, DataFrame]) -> DataFrame:
    """What a mart stores: its rows (only the top rows when it has a limit; order is not kept)."""
    df = mart.build(silver, gold)
    return mart.sort(df) if mart.limit is not None else df


def build_family(
    spark: SparkSession, wh: Warehouse, family: str, silver: Silver | None = None, errors: dict[str, Exception] | None = None
) -> DataFrame:
    """Build one gold family in order and report each table.

    'created' or 'replaced' with the stored row count; 'exists' for a table stored only
    once that is already present (left untouched); 'failed' when its build raised. A
    failure does not stop the remaining marts; ``errors`` collects its cause by table.
    """
    layer = GOLD_LAYERS[family]
    mode = STORE_MODES[family]
    silver = silver_tables(wh) if silver is None else silver
    wh.ensure_namespace(layer)
    rows = []
    for mart in FAMILIES[family]:
        try:
            if mode == "if_absent" and wh.exists(layer, mart.table):
                status = "exists"
            else:
                gold = {d: wh.read(layer, d) for d in mart.depends}
                wh.replace(stored_frame(mart, silver, gold), layer, mart.table)
                status = "created" if mode == "if_absent" else "replaced"
            rows.append((mart.table, status, wh.read(layer, mart.table).count()))
        except Exception as error:
            if errors is None:
                _log.exception("building %s.%s failed", layer, mart.table)
            else:
                errors[f"{layer}.{mart.table}"] = error
            rows.append((mart.table, "failed", None))
    return _status(spark, rows)


def gold_tables(wh: Warehouse) -> DataFrame:
    """Every stored gold table with its family and row count."""
    spark = wh.spark
    rows = []
    for family, marts in FAMILIES.items():
        for m in marts:
            if wh.exists(GOLD_LAYERS[family], m.table):
                rows.append((family, m.table, wh.read(GOLD_LAYERS[family], m.table).count()))
    return spark.createDataFrame(rows, "family string, table_name string, rows bigint")


# ---------------------------------------------------------------------------------------------
# export
# ---------------------------------------------------------------------------------------------

# The seven perf marts, exported under their table names.
PERF_EXPORT: tuple[tuple[str, str], ...] = tuple((m.table, "perf") for m in FAMILIES["perf"])

# The dashboard export list, in its order; names without a family are defined by no build.
DASHBOARD_EXPORT: tuple[tuple[str, str | None], ...] = (
    ("dashboard_table", "report"),
    ("payments_per_course", "perf"),
    ("enrollments_per_course", "perf"),
    ("student_activity_summary", "perf"),
    ("instructor_performance", "perf"),
    ("students_per_country", None),
    ("yearly_student_enrollments", None),
    ("top5_courses_by_revenue", "perf"),
    ("top_course_per_year", None),
    ("age_distribution", "perf"),
)


def _mart_of(family: str | None, table: str) -> Mart | None:
    if family is None:
        return None
    return next((m for m in FAMILIES[family] if m.table == table), None)


def _order_of(mart: Mart | None) -> list[Column]:
    return [o() for o in mart.order] if mart is not None else []


def export_table(wh: Warehouse, layer: str, table: str, out_dir: str, order: Sequence[Column] = ()) -> tuple[str, int]:
    """Export one stored table to ``out_dir/<table>.csv``; returns (status, data lines)."""
    df = wh.read(layer, table)
    if df.isEmpty():
        return "empty", 0
    write_csv_file(df, out_dir, f"{table}.csv", order)
    return "exported", df.count()


def export_tables(
    spark: SparkSession,
    wh: Warehouse,
    entries: Sequence[tuple[str, str | None]],
    out_dir: str,
    layers: Mapping[str, str] = GOLD_LAYERS,
) -> DataFrame:
    """Export each (table, family) to CSV in the mart's sort order.

    Empty tables write no file ('empty', 0) and leave an earlier file in place; names
    that are not stored report 'failed' with no row count; an error on one table does
    not stop the others.
    """
    rows = []
    for table, family in entries:
        try:
            layer = layers[family] if family is not None else None
            if layer is None or not wh.exists(layer, table):
                rows.append((table, "failed", None))
                continue
            status, n = export_table(wh, layer, table, out_dir, _order_of(_mart_of(family, table)))
            rows.append((table, status, n))
        except Exception:
            _log.exception("exporting %s failed", table)
            rows.append((table, "failed", None))
    return _status(spark, rows)


# ---------------------------------------------------------------------------------------------
# full run
# ---------------------------------------------------------------------------------------------


Load = Callable[[dict[str, Exception]], DataFrame]
"""Loads bronze, collects errors by table and returns a status row for each."""


def parquet_load(spark: SparkSession, wh: Warehouse, inputs: Mapping[str, str], reader: Reader = _parquet) -> Load:
    return lambda errors: bronze_load(spark, wh, inputs, reader=reader, errors=errors)


def csv_load(spark: SparkSession, wh: Warehouse, landing: str) -> Load:
    return lambda errors: bronze_load_delivered(spark, wh, landing, errors=errors)


def _cause(error: Exception) -> str:
    """The error in one line; for an error inside the JVM, the one that was raised there."""
    lines = [line.lstrip(": ") for line in str(error).splitlines() if line.strip()]
    inner = [line for line in lines[1:2] if lines[0].startswith("An error occurred while calling")]
    return (inner or [f"{type(error).__name__}: {lines[0] if lines else 'no message'}"])[0]


def run_layers(spark: SparkSession, wh: Warehouse, load: Load, families: Sequence[str] = tuple(GOLD_LAYERS)) -> DataFrame:
    """Bronze, silver and the gold ``families``; returns and stores ``run.report``, one row per table.

    A table that fails stops only the tables that need it, and its cause is reported and
    logged. They never fall back on rows of an earlier run. After the last table the run
    ends with :class:`StageFailedError` if any has failed; the report is stored before.
    """
    errors: dict[str, Exception] = {}
    report = [(BRONZE, *r) for r in load(errors).collect()]
    missing = {e.name: f"{BRONZE}.{e.raw_table}" for e in ENTITIES if (BRONZE, e.raw_table) not in {(r[0], r[1]) for r in report if r[2] == "loaded"}}
    raws = {name: raw for name, raw in bronze_raws(wh).items() if name not in missing}
    totals = {r.entity: r.total for r in silver_load(spark, wh, raws, errors).collect()}
    for e in ENTITIES:
        if e.name in missing:
            errors[f"{SILVER}.{e.name}"] = TableMissingError(f"{missing[e.name]} was not loaded")
        report.append((SILVER, e.name, "built" if e.name in totals else "failed", totals.get(e.name)))

    def built(e: Entity) -> DataFrame:
        if e.name not in totals:
            raise TableMissingError(f"{SILVER}.{e.name} was not built")
        return wh.read(SILVER, e.name)

    silver = Silver(built)
    for family in families:
        report += [(family, *r) for r in build_family(spark, wh, family, silver, errors).collect()]
    rows = []
    for layer, table, status, n in report:
        name = f"{GOLD_LAYERS.get(layer, layer)}.{table}"
        failed = name in errors or status in ("failed", "skipped")
        cause = (_cause(errors[name]) if name in errors else "no input was delivered") if failed else None
        rows.append((layer, table, "failed" if failed else "built", None if failed else n, cause))
        if failed:
            _log.error("%s failed: %s", name, cause)
    wh.replace(spark.createDataFrame(rows, REPORT_SCHEMA), RUN, "report")
    failures = [f"{layer}.{table}: {cause}" for layer, table, status, _, cause in rows if status == "failed"]
    if failures:
        raise StageFailedError("tables that failed: " + "; ".join(failures)) from next(iter(errors.values()), None)
    return wh.read(RUN, "report")


def etl_all(spark: SparkSession, wh: Warehouse, inputs: Mapping[str, str], reader: Reader = _parquet) -> DataFrame:
    """Bronze load, silver load and the core gold build; returns the stored core dashboard.

    Every table that can be built is, also after others failed; the run then fails at the end.
    """
    run_layers(spark, wh, parquet_load(spark, wh, inputs, reader), ["core"])
    return wh.read(GOLD_LAYERS["core"], "student_dashboard")
