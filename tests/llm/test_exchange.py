"""Tests for routing packed records to their target partitions over one or more hops."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.support import collect_sorted
from wayline.llm.arrays import unpack
from wayline.llm.exchange import Exchange, RoutedBatch, iter_received_groups
from wayline.llm.tasks import map_batches


@pytest.mark.parametrize(
    ("parts", "strides"),
    [(1, [1]), (256, [1]), (257, [17, 1]), (10**6, [10_000, 100, 1])],
)
def test_hops_respect_fan_out_limit(parts, strides):
    assert [hop.stride for hop in Exchange(parts).hops()] == strides


@pytest.mark.parametrize("fan_out", [3, 256])
def test_delivers_each_record_exactly_once(spark, fan_out):
    def route_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield from (
                RoutedBatch(kind, ids * kind % 11, [ids, ids / 2]) for kind in (1, 2)
            )

    def unpack_batches(batches):
        for partition_id, kind, payloads in iter_received_groups(batches):
            for ids, halves in map(unpack, payloads):
                yield pa.record_batch(
                    [
                        np.full_like(ids, kind),
                        ids,
                        np.full_like(ids, partition_id),
                        halves,
                    ],
                    [*"abcd"],
                )

    exchange = Exchange(11, fan_out)
    shuffled = exchange.gather(exchange.send_parcels(spark.range(500), route_batches))
    actual = collect_sorted(
        map_batches(shuffled, unpack_batches, "a long, b long, c long, d double")
    )
    assert actual == [
        (kind, i, i * kind % 11, i / 2) for kind in (1, 2) for i in range(500)
    ]
