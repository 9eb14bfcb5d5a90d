"""Raw landing tables stored as Parquet, one ``<entity>_raw.parquet`` per entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campusflow.entities import Entity, entity


def raw_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Any table of the landing folder by name, e.g. ``ingest_files``."""
    return spark.read.parquet(raw_path(raw_dir, name))


def read_raw(spark: SparkSession, raw_dir: str, ent: Entity | str) -> DataFrame:
    """The raw rows of one entity, as delivered."""
    e = entity(ent) if isinstance(ent, str) else ent
    return read_table(spark, raw_dir, e.raw_table)
