"""Insert-if-absent loads: new keys are appended, existing rows are never updated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from campusflow.operators.conform import conform_to_schema
from campusflow.operators.dedup import keep_first
from campusflow.session import ensure_checkpoint_dir
from campusflow.sources.warehouse import Warehouse


def one_per_key(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with non-null keys, one for each key: the first in the order of its other columns."""
    keyed = source.dropna(subset=list(keys))
    others = [f.name for f in source.schema.fields if f.name not in keys and not isinstance(f.dataType, T.MapType)]
    return keep_first(keyed, keys, others or keys)


def _without(rows: DataFrame, source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` of ``source`` whose key the target does not hold.

    The target is first reduced to the keys it shares with the source. With a small source
    that is a scan of the target's key columns without a shuffle.
    """
    held = target.select(*keys).join(source.select(*keys), list(keys), "left_semi")
    return rows.join(held, list(keys), "left_anti")


def new_rows(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows, one per non-null key, whose key the target does not hold."""
    return _without(one_per_key(source, keys), source, target, keys)


def append_new(
    wh: Warehouse,
    source: DataFrame,
    layer: str,
    table: str,
    keys: Sequence[str],
    schema: T.StructType,
) -> None:
    """Append source rows whose non-null key the target lacks; creates the target when absent."""
    typed = conform_to_schema(source, schema, strict=False)
    if not wh.exists(layer, table):
        wh.replace(one_per_key(typed, keys), layer, table)
        return
    wh.append(new_rows(typed, wh.read(layer, table), keys), layer, table)


def insert_if_absent(
    wh: Warehouse,
    source: DataFrame,
    layer: str,
    table: str,
    keys: Sequence[str],
    schema: T.StructType,
    distinct_keys: bool = False,
) -> tuple[int, int]:
    """Append the source rows whose key is new; returns (inserted, total afterwards).

    Null keys are rejected, and a key repeated in the source enters once. The target is created with ``schema`` when absent and the
    source is conformed to it by name. Rerunning with the same source inserts nothing,
    and a run that stopped half-way is completed by the next one, since only the keys
    still absent are written. One writer per table is assumed.

    ``distinct_keys`` states that no key of the typed source repeats, which saves sorting
    its rows by key once more.
    """
    typed = conform_to_schema(source, schema, strict=False)
    rows = typed.dropna(subset=list(keys)) if distinct_keys else one_per_key(typed, keys)
    if not wh.exists(layer, table):
        wh.replace(rows, layer, table)
        total = wh.read(layer, table).count()
        return total, total
    target = wh.read(layer, table)
    before = target.count()
    wh.append(_without(rows, typed, target, keys), layer, table)
    total = wh.read(layer, table).count()
    return total - before, total


def insert_new_rows(
    wh: Warehouse,
    source: DataFrame,
    layer: str,
    table: str,
    keys: Sequence[str],
    schema: T.StructType,
) -> DataFrame:
    """As :func:`insert_if_absent`, returning the inserted rows themselves.

    The new rows are fixed by a reliable checkpoint before the append, so the returned
    frame still holds them after the target has grown.
    """
    ensure_checkpoint_dir(source.sparkSession)
    wh.ensure_table(layer, table, schema)
    fresh = new_rows(conform_to_schema(source, schema, strict=False), wh.read(layer, table), keys)
    fresh = fresh.checkpoint()
    wh.append(fresh, layer, table)
    return fresh
