"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wayline.model.spec import TableSpec
from wayline.retries import Retries
from wayline.session import get_default_parallelism, is_local, session_settings
from wayline.sources.tables import MAX_BATCH_BYTES, stream_table
from wayline.storage.scratch import create_scratch_folder
from wayline.storage.warehouse import Warehouse

# State never expires and would outgrow the executor heap, so keep it on disk unless the session overrides this.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that incrementally maintains a result in a warehouse."""

    name: ClassVar[str]
    inputs: ClassVar[tuple[TableSpec, ...]]

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's transformations and sink, given one stream per table in `inputs`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for the data processed so far."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every `interval`, such as '1 minute'. If omitted, process the available data and stop."""
        writer = self.writer(*streams).option(
            "checkpointLocation", self.warehouse.checkpoint(self.name)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        spark = self.warehouse.spark
        # Stateful shuffles are never resized. Match the core count only in local mode, since a cluster may scale up.
        default_conf = _ROCKSDB_STATE_STORE_CONF | (
            {"spark.sql.shuffle.partitions": str(get_default_parallelism(spark))}
            if is_local(spark)
            else {}
        )
        with session_settings(
            spark,
            {name: spark.conf.get(name, value) for name, value in default_conf.items()},
        ):
            return writer.start()

    def catch_up(self, *streams: DataFrame, retries: Retries = Retries()) -> DataFrame:
        """Process the data that has arrived since the last checkpoint and return the result.

        A failed query is restarted from its checkpoint.
        """

        def run_stream() -> None:
            self.start(*streams).awaitTermination()

        retries.attempt(run_stream)
        return self.result()

    def follow(
        self, data_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
    ) -> DataFrame:
        """Process the input tables' new files in `data_dir`, reading them in place, and return the result."""
        return self.catch_up(
            *(
                stream_table(self.warehouse.spark, data_dir, spec, max_batch_bytes)
                for spec in self.inputs
            )
        )

    def each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Build a sink that calls `process_batch` with each micro-batch's new or updated rows and its batch ID.

        Spark replays the last batch after a failure, so `process_batch` must be idempotent.
        """
        return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)

    def append_once(self, spec: TableSpec, df: DataFrame, batch_id: int) -> None:
        """Append `df` idempotently. The batch ID is committed with the rows, so a replayed batch is skipped."""
        table = self.warehouse.table(spec)
        if table.progress.get(self.name, -1) < batch_id:
            table.append(df, progress={self.name: batch_id})

    @contextmanager
    def stored(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Materialize a micro-batch once so that batch queries can reuse it with adaptive query execution."""
        folder = create_scratch_folder(self.warehouse.spark, "batch")
        try:
            batch_df.write.parquet(f"{folder.path}/rows")
            yield self.warehouse.spark.read.schema(batch_df.schema).parquet(
                f"{folder.path}/rows"
            )
        finally:
            folder.remove()


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream by `keys`.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would
    be shuffled to one task. Deduplicating per input partition first leaves at most
    one row per key from each partition.
    """
    partially_deduplicated_df = stream_df.withColumn(
        "_origin", spark_partition_id()
    ).dropDuplicates([*keys, "_origin"])
    return partially_deduplicated_df.drop("_origin").dropDuplicates(keys)
