"""A landing folder of delivered CSV files: records bound by each file's own header, bad ones set aside.

Files are named ``.../<entity>/<load day>/<entity>_raw_<number>.csv``. Their columns may
stand in any order. A quoted field may hold line breaks, so each file is read by one task.
A record with too many or too few fields, or with a cell that its column's type cannot
hold, is rejected with its file and position, and all others are loaded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.entities import Entity
from campusflow.functions.missing import null_if_missing
from campusflow.sources.csv import DIALECT


def _files(e: Entity) -> dict[str, str]:
    return {"recursiveFileLookup": "true", "pathGlobFilter": f"{e.raw_table}*.csv"}


def file_headers(spark: SparkSession, folder: str, e: Entity) -> DataFrame:
    """``(file, names)``: the column names in the first line of each of the entity's files."""
    lines = spark.read.options(**_files(e)).text(folder)
    first = lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value",
        F.monotonically_increasing_id().alias("at"),
    ).where("block = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    names = F.split(F.regexp_replace("header", "[\r\ufeff\"]", ""), ",")
    return first.select("file", names.alias("names"))


def try_cast(cell: Column, target: T.DataType) -> Column:
    """The text cell as ``target``, or null where it cannot be read; whole numbers may be written as 25.0."""
    if isinstance(target, (T.IntegerType, T.LongType)):
        return F.coalesce(cell.try_cast(target), F.round(cell.try_cast(T.DecimalType(38, 6))).try_cast(target))
    return cell.try_cast(target)


def delivered_records(spark: SparkSession, folder: str, e: Entity) -> DataFrame | None:
    """Every record of the entity's files as typed cells, or None if no file was delivered.

    Beside the silver columns: ``batch_id`` from the load day, ``src_file`` from the folder
    on, ``src_line`` on which the record begins (line 1 is the header), ``src_record`` from 1,
    and for a bad record its text and the reason.

    What holds for a whole file (its name, load day and column positions) is worked out once
    per file. Records are typed where they are read, so only typed cells are brought into order.
    """
    headers = file_headers(spark, folder, e).collect()
    if not headers:
        return None
    path = F.url_decode(F.replace(F.regexp_extract("file", f"(?:^|/)((?:[^/]+/)?{e.name}/[^/]+/[^/]+)$", 1), F.lit("+"), F.lit("%2B")))
    day = F.replace(F.regexp_extract("file", r"/(\d{4}-?\d{2}-?\d{2})/[^/]+$", 1), F.lit("-"))
    fields = e.schema.fields
    files = spark.createDataFrame([(i, r.file, r.names) for i, r in enumerate(headers)], "file_id int, file string, names array<string>").select(
        "file_id", "file", F.size("names").alias("width"), day.try_cast("int").alias("batch_id"), path.alias("src_file"),
        F.array(*[F.array_position("names", f.name).cast("int") - 1 for f in fields]).alias("places"),
    )
    parts = []
    for width in sorted({len(r.names) for r in headers}):
        cells = [f"c{i}" for i in range(width)]
        schema = T.StructType([T.StructField(c, T.StringType()) for c in [*cells, "broken"]])
        read = spark.read.schema(schema).options(**DIALECT, **_files(e), multiLine="true", mode="PERMISSIVE", columnNameOfCorruptRecord="broken")
        rows = read.csv(folder).select(
            F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"), F.array(*cells).alias("cells"), "broken"
        )
        parts.append(rows.join(F.broadcast(files.where(F.col("width") == width).select("file", "file_id", "places")), "file"))
    rows = reduce(DataFrame.unionByName, parts)

    text = F.coalesce(F.regexp_replace("broken", r"\r?\n$", ""), F.array_join("cells", ""))
    rows = rows.select(
        "file_id", "at", "cells", "broken", (F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1).alias("lines"),
        *[null_if_missing(F.get("cells", F.get("places", F.lit(i)))).alias(f"text_{f.name}") for i, f in enumerate(fields)],
    )
    rows = rows.select("*", *[try_cast(F.col(f"text_{f.name}"), f.dataType).alias(f.name) for f in fields])
    unreadable = F.concat_ws(", ", *[F.when(F.col(f"text_{f.name}").isNotNull() & F.col(f.name).isNull(), f.name) for f in fields])
    reason = F.when(F.col("broken").isNotNull(), "wrong number of fields").when(unreadable != "", F.concat(F.lit("unreadable: "), unreadable))
    rows = rows.select("file_id", "at", "lines", *e.columns, "cells", "broken", reason.alias("reason")).select(
        "file_id", "at", "lines", *e.columns, "reason",
        F.when(F.col("reason").isNotNull(), F.coalesce("broken", F.array_join("cells", ","))).alias("record_text"),
    )

    so_far = Window.partitionBy("file_id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.select(
        "*", F.row_number().over(so_far).cast("long").alias("src_record"), (F.sum("lines").over(so_far) - F.col("lines") + 2).alias("src_line")
    )
    return placed.join(F.broadcast(files.select("file_id", "batch_id", "src_file")), "file_id").select(
        *e.columns, "batch_id", "src_file", "src_line", "src_record", "reason", "record_text"
    )
