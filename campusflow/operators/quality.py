"""Data-quality views of the landing and silver tables.

All of them are two-level aggregations: rows are first folded per whole row or per
key (partial aggregation on the map side), then per entity. One-row results of the
entities are stacked with ``unionByName``; nothing is gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.entities import ARRIVAL_ORDER, ENTITIES, LANDING_COLUMNS, Entity
from campusflow.functions.time import hour_end
from campusflow.operators.clean import null_key_rows
from campusflow.operators.dedup import keep_first


def _stack(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_raw(raw: DataFrame, entity: Entity) -> DataFrame:
    """Rows, null keys, distinct keys, repeated keys and exact repeats of one raw table."""
    key = entity.key
    whole_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = whole_rows.groupBy(key).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    known = F.col(key).isNotNull()
    return per_key.agg(
        F.lit(entity.name).alias("entity"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~known, F.col("rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(F.when(known, 1)).alias("distinct_keys"),
        F.count(F.when(known & (F.col("rows") >= 2), 1)).alias("repeated_keys"),
        F.coalesce(F.sum("rows") - F.sum("distinct_rows"), F.lit(0)).cast("bigint").alias("exact_repeats"),
    )


def raw_input_profile(raws: Mapping[str, DataFrame]) -> DataFrame:
    return _stack([profile_raw(raws[e.name], e) for e in ENTITIES])


def key_conflicts(raw: DataFrame, entity: Entity) -> DataFrame:
    """Keys sent with two or more distinct contents, and the arrival of the row silver keeps."""
    content = [c for c in raw.columns if c not in LANDING_COLUMNS]
    arrival = F.struct(*ARRIVAL_ORDER)
    versions = (
        raw.filter(F.col(entity.key).isNotNull())
        .groupBy(*content)
        .agg(F.min(arrival).alias("first"))
        .groupBy(entity.key)
        .agg(F.count(F.lit(1)).alias("versions"), F.min("first").alias("kept"))
        .filter(F.col("versions") >= 2)
    )
    return versions.select(
        F.lit(entity.name).alias("entity"),
        F.col(entity.key).alias("key_id"),
        "versions",
        F.col("kept.batch_id").alias("kept_batch_id"),
        F.col("kept.src_file").alias("kept_src_file"),
        F.col("kept.src_line").alias("kept_src_line"),
    )


def duplicate_key_conflicts(raws: Mapping[str, DataFrame]) -> DataFrame:
    return _stack([key_conflicts(raws[e.name], e) for e in ENTITIES])


REFERENCES: tuple[tuple[str, str, str], ...] = tuple(
    (e.name, col, parent) for e in ENTITIES for col, parent in e.references.items()
)


def orphan_counts(child: DataFrame, name: str, ref: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Orphans and null references of one column; the parent holds each key once."""
    per_value = child.groupBy(ref).agg(F.count(F.lit(1)).alias("n"))
    held = parent.select(F.col(parent_key).alias("held"))
    orphan = F.col(ref).isNotNull() & F.col("held").isNull()
    return per_value.join(held, F.col(ref) == F.col("held"), "left").agg(
        F.lit(name).alias("child"),
        F.lit(ref).alias("ref_column"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.when(orphan, 1)).alias("orphan_keys"),
        F.coalesce(F.sum(F.when(F.col(ref).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_refs"),
    )


def orphan_references(silver) -> DataFrame:
    """Per reference column, child rows whose value no parent holds, and null references."""
    by_name = {e.name: e for e in ENTITIES}
    return _stack(
        [
            orphan_counts(silver.table(by_name[c]), c, ref, silver.table(by_name[p]), by_name[p].key)
            for c, ref, p in REFERENCES
        ]
    )


def null_key_quarantine(raws: Mapping[str, DataFrame]) -> DataFrame:
    return _stack([null_key_rows(raws[e.name], e) for e in ENTITIES])


def payment_status_variants(payments: DataFrame) -> DataFrame:
    """Each stored status text with its normalised form, counts, amounts and whether it counts."""
    per_status = payments.groupBy("status").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
    )
    return per_status.select(
        "status",
        F.lower(F.trim(F.col("status"))).alias("normalized"),
        "payments",
        "total_amount",
        F.coalesce(F.col("status") == "completed", F.lit(False)).alias("counted"),
    )


def delivered_files(raws: Mapping[str, DataFrame]) -> DataFrame:
    """One row per delivered landing file: its path, entity, batch and row count."""
    return _stack(
        [
            raws[e.name]
            .groupBy("src_file")
            .agg(F.min("batch_id").alias("batch_id"), F.count(F.lit(1)).alias("rows"))
            .select(F.col("src_file").alias("file_path"), F.lit(e.name).alias("entity"), "batch_id", "rows")
            for e in ENTITIES
        ]
    )


def missing_input_files(manifest: DataFrame, raws: Mapping[str, DataFrame]) -> DataFrame:
    """Announced files that never arrived, and delivered files that were never announced."""
    columns = ["file_path", "entity", "batch_id", "problem"]
    announced = manifest.withColumn("problem", F.lit("missing")).select(*columns)
    delivered = delivered_files(raws).withColumn("problem", F.lit("unannounced"))
    arrived = delivered.select(*[F.col(c).alias(f"arrived_{c}") for c in columns])
    unmatched = announced.join(arrived, F.col("file_path") == F.col("arrived_file_path"), "full").filter(
        F.col("problem").isNull() | F.col("arrived_problem").isNull()
    )
    return unmatched.select(*[F.coalesce(c, f"arrived_{c}").alias(c) for c in columns])


def ingest_status(manifest: DataFrame, delivered: DataFrame, on_missing: str = "skip") -> DataFrame:
    """Per announced file: 'loaded' with its row count, or 'skipped' with 0 when it never arrived.

    With ``on_missing='error'`` a file that never arrived fails the run here, before
    anything downstream writes.
    """
    counts = delivered.groupBy("file_path").agg(F.sum("rows").alias("rows"))
    joined = manifest.select("file_path", "entity", "batch_id").join(counts, "file_path", "left")
    if on_missing == "error":
        absent = joined.filter(F.col("rows").isNull()).select("file_path").limit(5).collect()
        if absent:
            from campusflow.sources.csv import MissingInputError

            raise MissingInputError(f"announced files never arrived, e.g. {[r[0] for r in absent]}")
    return joined.select(
        "file_path",
        "entity",
        "batch_id",
        F.when(F.col("rows") > 0, "loaded").otherwise("skipped").alias("status"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def late_activity_by_load(raw_activity: DataFrame, lateness_days: int = 10) -> DataFrame:
    """Per weekly load: first-arrival activity rows and those landing after the lateness bound.

    A row is late when it landed (ingested_at) more than ``lateness_days`` after the end
    of its UTC hour window on activity_ts, the rule the hourly stream report applies.
    The load of a row is that of its key's first arrival.
    """
    firsts = keep_first(raw_activity.filter(F.col("activity_id").isNotNull()), ["activity_id"])
    window_end = hour_end(F.col("activity_ts"))
    late = F.col("ingested_at") > window_end + F.expr(f"INTERVAL {int(lateness_days)} DAYS")
    return firsts.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("activity_ts").isNotNull() & late, 1)).alias("late_rows"),
        F.round(F.count(F.when(F.col("activity_ts").isNotNull() & late, 1)) / F.count(F.lit(1)), 6).alias("late_share"),
    )
