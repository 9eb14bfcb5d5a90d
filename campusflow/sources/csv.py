"""Headered CSV files: reading delivered files and writing gold exports.

Dialect on both sides: comma separated, fields holding a comma, double quote or line
break are quoted with inner quotes doubled, NULL is an empty field, and surrounding
spaces are data (never trimmed).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.functions.missing import MISSING_TOKENS, null_missing_tokens
from campusflow.operators.conform import conform_to_schema

DIALECT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
COPY_BYTES = 1 << 20


class MissingInputError(FileNotFoundError):
    """An input file or table that the job requires does not exist."""


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | None = None,
    multi_line: bool = True,
    tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read headered CSV files, binding each file's columns by its own header.

    Every cell is read as text; cells equal to a missing token become NULL, and with a
    ``schema`` the columns are then cast to its types by name (columns the files lack
    become NULL). ``multi_line`` allows quoted line breaks; it reads each file in one
    task, so spread large inputs over many files.
    """
    df = read_text_cells(spark, paths, multi_line).drop("_file")
    df = null_missing_tokens(df, df.columns, tokens)
    return conform_to_schema(df, schema, strict=False) if schema is not None else df


def files_by_header(spark: SparkSession, paths: str | Sequence[str]) -> list[list[str]]:
    """The files under ``paths``, grouped by their header line.

    Only each file's first line is kept, as the least line number per file, before file
    names reach the driver, which needs them to open the files.
    """
    lines = spark.read.text(paths if isinstance(paths, str) else list(paths))
    first = lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value",
        F.monotonically_increasing_id().alias("at"),
    ).where("block = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    groups = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
    return [r["files"] for r in groups.orderBy("header").collect()]


def _read_text_cells(spark: SparkSession, paths: Sequence[str], multi_line: bool) -> DataFrame:
    """Cells as text, with the file's path in ``_file``. A line with too many or few fields fails the read."""
    return (
        spark.read.options(**DIALECT)
        .option("multiLine", "true" if multi_line else "false")
        .option("inferSchema", "false")
        .option("mode", "FAILFAST")
        .csv(list(paths))
        .withColumn("_file", F.col("_metadata.file_path"))
    )


def read_text_cells(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = True) -> DataFrame:
    """Headered CSV files as text columns and ``_file``, each file bound by its own header."""
    groups = files_by_header(spark, paths)
    if not groups:
        return _read_text_cells(spark, [paths] if isinstance(paths, str) else paths, multi_line)
    frames = [_read_text_cells(spark, files, multi_line) for files in groups]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def write_csv_folder(df: DataFrame, folder: str, mode: str = "errorifexists", header: bool = True) -> None:
    """Write ``df`` as CSV part files in the export dialect, each with a header line if asked for.

    By default the folder must not exist yet, so nothing already there is replaced.
    """
    (
        df.write.mode(mode)
        .options(**DIALECT | {"header": str(header).lower()})
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quoteAll", "false")
        .option("escapeQuotes", "true")
        .csv(folder)
    )


def _jvm_path(spark: SparkSession, p: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p)


def header_line(columns: Sequence[str]) -> str:
    """The header of a CSV file in the export dialect, with its line end."""
    quoted = ['"' + c.replace('"', '""') + '"' if any(mark in c for mark in ',"\r\n') else c for c in columns]
    return ",".join(quoted) + "\n"


def write_csv_file(
    df: DataFrame, out_dir: str, file_name: str, order: Sequence[Column] = ()
) -> None:
    """Write ``df`` as one headered CSV file ``out_dir/file_name``, replacing an older one.

    Rows are dealt out by ranges of ``order``, so that every task sorts and writes one
    stretch of the file. The stretches are then copied behind each other as bytes, through
    a small buffer, and the finished file is moved over its destination in one rename.
    """
    spark = df.sparkSession
    staging = f"{out_dir.rstrip('/')}/_staging-{file_name}-{uuid.uuid4().hex[:8]}"
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order) if order else df
    write_csv_folder(ordered, f"{staging}/parts", header=False)
    sc = spark.sparkContext
    jvm = sc._jvm
    conf = sc._jsc.hadoopConfiguration()
    fs = _jvm_path(spark, staging).getFileSystem(conf)
    parts = [st.getPath() for st in fs.listStatus(_jvm_path(spark, f"{staging}/parts")) if st.getPath().getName().startswith("part-")]
    joined = _jvm_path(spark, f"{staging}/joined")
    out = fs.create(joined)
    try:
        out.write(bytearray(header_line(df.columns).encode()))
        for part in sorted(parts, key=lambda path: (int(path.getName().split("-")[1]), path.getName())):
            stretch = fs.open(part)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stretch, out, COPY_BYTES, False)
            finally:
                stretch.close()
    finally:
        out.close()
    target = _jvm_path(spark, f"{out_dir.rstrip('/')}/{file_name}")
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    options = sc._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(joined, target, options)
    fs.delete(_jvm_path(spark, staging), True)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text file as a ``line`` column, in file order."""
    return spark.read.text(path).withColumnRenamed("value", "line")
