"""Announced landing files: read what arrived, in one distributed scan.

The manifest (``ingest_files``) lists every file announced for a weekly load, as a
path relative to the landing root. Which of them exist is found with one glob listing;
the existing ones are read together by Spark, and each row records its file through
the file-source ``_metadata`` column, so rows are counted per file in the same scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.functions.missing import null_missing_tokens
from campusflow.operators.conform import conform_to_schema
from campusflow.sources.csv import MissingInputError, read_text_cells


def _uri_path(p) -> str:
    return p.toUri().getPath()


def arrived_files(spark: SparkSession, root: str, relative: list[str]) -> set[str]:
    """The announced relative paths that exist under ``root`` (one glob per path depth)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(root)
    base_path = _uri_path(base.getFileSystem(conf).makeQualified(base)).rstrip("/")
    found: set[str] = set()
    for depth in sorted({p.count("/") + 1 for p in relative}):
        pattern = jvm.org.apache.hadoop.fs.Path(root.rstrip("/") + "/*" * depth)
        for st in pattern.getFileSystem(conf).globStatus(pattern) or []:
            full = _uri_path(st.getPath())
            if full.startswith(base_path + "/"):
                found.add(full[len(base_path) + 1 :])
    return found & set(relative)


def with_line_numbers(rows: DataFrame, cells: list[str]) -> DataFrame:
    """``rows`` with ``src_line``, the line of their ``_file`` on which each begins; line 1 is the header.

    A file with quoted line breaks is read by one task in order, so counting the lines of
    the rows before gives the number.
    """
    breaks = sum((F.coalesce(F.length(c) - F.length(F.replace(F.col(c), F.lit("\n"))), F.lit(0)) for c in cells), F.lit(0))
    before = Window.partitionBy("_file").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_at", F.monotonically_increasing_id())
        .withColumn("src_line", (F.coalesce(F.sum(breaks + 1).over(before), F.lit(0)) + 2).cast("bigint"))
        .drop("_at")
    )


def read_announced_csv(
    spark: SparkSession,
    manifest: DataFrame,
    root: str,
    entity: str,
    schema: T.StructType,
    on_missing: str = "skip",
) -> tuple[DataFrame, DataFrame]:
    """Typed rows of ``entity``'s announced CSV files, and one status row per announced file.

    A file that never arrived is 'skipped' with 0 rows; with ``on_missing='error'`` it
    fails the run before anything is read or written. When the files do not carry the
    landing columns, ``src_file`` is the announced path, ``batch_id`` comes from the
    manifest and ``src_line`` is the line on which the row begins. A line with too many or
    too few fields fails the read.
    """
    announced = sorted(r[0] for r in manifest.filter(F.col("entity") == entity).select("file_path").collect())
    arrived = arrived_files(spark, root, announced)
    missing = [p for p in announced if p not in arrived]
    if missing and on_missing == "error":
        raise MissingInputError(f"announced files never arrived: {missing[:5]}")
    statuses = spark.createDataFrame(
        [(p, "loaded" if p in arrived else "skipped") for p in announced], "file_path string, status string"
    )
    if not arrived:
        return spark.createDataFrame([], schema), statuses.withColumn("rows", F.lit(0).cast("bigint"))
    base = root.rstrip("/")
    raw = read_text_cells(spark, [f"{base}/{p}" for p in sorted(arrived)])
    relative = F.regexp_replace(F.col("_file"), r"^.*?" + re.escape(base.split(":", 1)[-1]) + "/", "")
    cells = [c for c in raw.columns if c != "_file"]
    raw = raw.withColumn("_file", relative)
    if "src_line" not in cells:
        raw = with_line_numbers(raw, cells)
    text = null_missing_tokens(raw, cells)
    if "src_file" not in cells:
        text = text.withColumn("src_file", F.col("_file"))
    if "batch_id" not in cells and "batch_id" in manifest.columns:
        batches = manifest.select(F.col("file_path").alias("_file"), "batch_id")
        text = text.join(batches, "_file", "left")
    rows = conform_to_schema(text.drop("_file"), schema, strict=False)
    per_file = text.groupBy(F.col("_file").alias("file_path")).agg(F.count(F.lit(1)).alias("rows"))
    report = statuses.join(per_file, "file_path", "left").select(
        "file_path", "status", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )
    return rows, report
