"""Multi-stage shuffle that packs many small records into a few large rows.

A *cell* is a row that packs a task's records for one destination partition. Cells
cost a few bytes per record instead of the dozens a row would, but only if they hold
many records, so each task's fan-out is capped. When there are more partitions than
that, records are shuffled in stages (hops): first to any task in their destination's
partition group, which coalesces its input and forwards it to a smaller group.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wayline.llm.arrays import pack, group_indices_by_value, unpack
from wayline.llm.tasks import Batches, map_batches, iter_rows

FAN_OUT = 256
CELL_SCHEMA = "part int, kind int, packed binary"

_CELL_ARROW_SCHEMA = pa.schema(
    {"part": pa.int32(), "kind": pa.int32(), "packed": pa.binary()}
)
_COALESCE_TARGET_RECORDS = 2**18


class RoutedBatch(NamedTuple):
    """Records of one kind, stored as numeric columns, with the destination partition of each record."""

    kind: int
    parts: np.ndarray
    columns: Sequence[np.ndarray]


@dataclass(frozen=True)
class ShuffleStage:
    """A shuffle stage that routes records to their destination's group of `stride` consecutive partitions."""

    parts: int
    stride: int

    def cell(self, group: int, kind: int, packed: bytes) -> pa.RecordBatch:
        """Build a cell for one partition in `group`. The choice is deterministic across task retries."""
        group_start = group * self.stride
        offset = (TaskContext.get().partitionId() + group) % min(
            self.stride, self.parts - group_start
        )
        return cell(group_start + offset, kind, packed)


Sender = Callable[[ShuffleStage, Batches], Batches]


@dataclass(frozen=True)
class Exchange:
    """A shuffle into `parts` destination partitions, each processed by one task."""

    parts: int
    fan_out: int = FAN_OUT

    def hops(self) -> list[ShuffleStage]:
        num_hops = next(n for n in count(1) if self.fan_out**n >= self.parts)
        balanced_fan_out = next(n for n in count(1) if n**num_hops >= self.parts)
        return [
            ShuffleStage(self.parts, balanced_fan_out**level)
            for level in reversed(range(num_hops))
        ]

    def send(
        self, df: DataFrame, pack_rows: Sender, forward_cells: Sender
    ) -> DataFrame:
        """Return cells addressed to their final partition. `pack_rows` builds cells; `forward_cells` reroutes them."""
        first_hop, *later_hops = self.hops()
        cells = map_batches(df, partial(pack_rows, first_hop), CELL_SCHEMA)
        for hop in later_hops:
            cells = map_batches(
                self.gather(cells), partial(forward_cells, hop), CELL_SCHEMA
            )
        return cells

    def send_parcels(
        self, df: DataFrame, route_batches: Callable[[Batches], Iterable[RoutedBatch]]
    ) -> DataFrame:
        """Like `send`, for records stored as numeric columns."""
        return self.send(
            df,
            lambda hop, batches: _partition_batches(hop, route_batches(batches)),
            _forward_batches,
        )

    def gather(self, cells: DataFrame) -> DataFrame:
        """Repartition cells by destination and sort each partition by kind."""
        return cells.repartitionById(self.parts, "part").sortWithinPartitions(
            "part", "kind"
        )


def cell(partition_id: int, kind: int, packed: bytes) -> pa.RecordBatch:
    return pa.record_batch([[partition_id], [kind], [packed]], _CELL_ARROW_SCHEMA)


def iter_received_groups(
    batches: Batches,
) -> Iterator[tuple[int, int, Iterator[bytes]]]:
    """Yield each partition id and kind in the sorted input, with an iterator over its packed cells."""
    for (partition_id, kind), cells in groupby(
        iter_rows(batches, "part", "kind", "packed"), key=itemgetter(0, 1)
    ):
        yield partition_id, kind, map(itemgetter(2), cells)


def _partition_batches(
    hop: ShuffleStage, routed_batches: Iterable[RoutedBatch]
) -> Batches:
    for kind, partition_ids, columns in _coalesce_batches(routed_batches):
        # Include the destination partition ids in the payload on every hop but the last.
        payload = (
            columns if hop.stride == 1 else [partition_ids.astype(np.int32), *columns]
        )
        for group, indices in group_indices_by_value(partition_ids // hop.stride):
            yield hop.cell(group, kind, pack(*(column[indices] for column in payload)))


def _forward_batches(hop: ShuffleStage, batches: Batches) -> Batches:
    received = (
        (kind, unpack(packed)) for kind, packed in iter_rows(batches, "kind", "packed")
    )
    return _partition_batches(
        hop,
        (
            RoutedBatch(kind, partition_ids, columns)
            for kind, (partition_ids, *columns) in received
        ),
    )


def _coalesce_batches(routed_batches: Iterable[RoutedBatch]) -> Iterator[RoutedBatch]:
    """Coalesce small batches of the same kind into larger ones."""
    buffers = defaultdict(list)
    record_counts = defaultdict(int)

    def flush(kind: int) -> RoutedBatch:
        _, partition_ids, columns = zip(*buffers.pop(kind))
        del record_counts[kind]
        return RoutedBatch(
            kind,
            np.concatenate(partition_ids),
            [np.concatenate(chunks) for chunks in zip(*columns)],
        )

    for batch in routed_batches:
        buffers[batch.kind].append(batch)
        record_counts[batch.kind] += len(batch.parts)
        if record_counts[batch.kind] >= _COALESCE_TARGET_RECORDS:
            yield flush(batch.kind)
    yield from map(flush, list(buffers))
