"""Merge-on-read tables for streaming upserts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from wayline.model.spec import BIGINT, Field, TableSpec
from wayline.operators.ranking import latest_per_key
from wayline.storage.table import Day
from wayline.storage.warehouse import Warehouse

_BATCH_ID = Field(
    "batch_id", BIGINT, "Batch that wrote this version of the key's row.", required=True
)


class Changelog:
    """A stored table to which each batch appends its changed rows. Reads return the latest row per key.

    Write cost is proportional to the rows changed, and a replayed batch only appends exact duplicates.
    A partition with more than `compact_after` writes is compacted to drop superseded rows.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec, compact_after: int = 64):
        self._warehouse = warehouse
        self._spec = replace(spec, fields=(*spec.fields, _BATCH_ID))
        self._key = list(spec.key)
        self._compact_after = compact_after

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        table = self._warehouse.table(self._spec)
        table.append(changes_df.withColumn(_BATCH_ID.name, lit(batch_id)))
        if days_to_compact := [
            day
            for day, write_ids in table.writes_by_day.items()
            if len(write_ids) > self._compact_after
        ]:
            table.replace_days(
                self._latest(table.read(days_to_compact)), days_to_compact
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        table = self._warehouse.table(self._spec)
        is_single_write = (
            len(
                {
                    write_id
                    for write_ids in table.writes_by_day.values()
                    for write_id in write_ids
                }
            )
            <= 1
        )
        return (table.read() if is_single_write else self._latest(table.read())).drop(
            _BATCH_ID.name
        )

    def newer(
        self, candidates_df: DataFrame, order_by: Sequence[str], days: Iterable[Day]
    ) -> DataFrame:
        """Return the candidates that have a new key or sort after their key's current row by `order_by`.

        Expects one candidate per key. The current row is attached as the `replaced` struct.
        Only the `days` partitions are read, so they must cover the current rows for these keys.
        """
        existing_df = (
            self._warehouse.table(self._spec)
            .read(days)
            .join(candidates_df.select(self._key), self._key, "left_semi")
        )
        current_df = self._latest(existing_df).drop(_BATCH_ID.name)
        replaced_df = current_df.select(
            *self._key, struct(*current_df.columns).alias("replaced")
        )
        previous_sort_key = struct(
            *(col("replaced")[name].alias(name) for name in order_by)
        )
        is_newer = col("replaced").isNull() | (struct(*order_by) > previous_sort_key)
        return candidates_df.join(replaced_df, self._key, "left").filter(is_newer)

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._key, [_BATCH_ID.name])
