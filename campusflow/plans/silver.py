"""The six silver tables as one bundle of lazy DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from campusflow.entities import ENTITIES, Entity
from campusflow.operators.clean import clean
from campusflow.sources.raw import read_raw


@dataclass
class Silver:
    """Lazily resolved silver tables; each is computed only if a query uses it."""

    loader: Callable[[Entity], DataFrame]

    def __post_init__(self) -> None:
        self._frames: dict[str, DataFrame] = {}

    def table(self, e: Entity) -> DataFrame:
        if e.name not in self._frames:
            self._frames[e.name] = self.loader(e)
        return self._frames[e.name]

    def __getattr__(self, name: str) -> DataFrame:
        for e in ENTITIES:
            if e.name == name:
                return self.table(e)
        raise AttributeError(name)

    @classmethod
    def from_raw(
        cls, spark: SparkSession, raw_dir: str, where: str | None = None
    ) -> Silver:
        """Silver computed straight from the raw tables, optionally from a subset of loads."""

        def load(e: Entity) -> DataFrame:
            raw = read_raw(spark, raw_dir, e)
            return clean(raw.filter(where) if where else raw, e)

        return cls(load)

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> Silver:
        return cls(lambda e: frames[e.name])
