"""Run streaming queries to completion and write their results to tables exactly once.

Spark's file sink is append-only, and Python's ``foreachBatch`` needs a listening port. Mutable rows are therefore
merged into a table after their micro-batch commits, either from the state store of a streaming aggregation or by a
batch step over the file sink's output. No stream has a watermark, so late-arriving rows are never dropped.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from tillwright.functions.sql import exprs
from tillwright.session import settings
from tillwright.sources.files import Folder
from tillwright.sources.table import Table

# Reading the change feed of a RocksDB state store requires changelog checkpointing.
_STREAMING_CONFIG = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}
_PARTITIONS = "spark.sql.shuffle.partitions"
_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
# Target Parquet input size per task. Sorting those rows takes ten to twenty times as much memory.
_BYTES_PER_TASK = 8 * 2**20
_ROWS_PER_LANDED_FILE = 500_000


class ChangeSet(NamedTuple):
    """Table changes from one or more micro-batches, in the form expected by ``Table.merge``."""

    rows: DataFrame
    covering: DataFrame | None = None


class Stream(ABC):
    """A streaming DataFrame written to ``<output>/<name>`` and checkpointed at ``<output>/checkpoints/<name>``."""

    def __init__(self, df: DataFrame, output: str, name: str):
        self.rows = df
        self.spark = df.sparkSession
        self.path = f"{output}/{name}"
        self.checkpoint = f"{output}/checkpoints/{name}"

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return a writer configured with the sink and output mode."""

    def publish(self) -> None:
        """Apply committed micro-batches to the output. A no-op if the sink writes the output directly."""

    def last_batch(self) -> int:
        """Return the ID of the last committed micro-batch, or -1 if there is none."""
        commit_files = Folder(self.spark, f"{self.checkpoint}/commits").names()
        return max((int(name) for name in commit_files if name.isdigit()), default=-1)


class AppendStream(Stream):
    """A stream of immutable rows, written as Parquet by Spark's exactly-once file sink."""

    def writer(self) -> DataStreamWriter:
        return self.rows.writeStream.format("parquet").option("path", self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.rows.schema).parquet(self.path)


class IncrementalMergeStream(Stream):
    """A stream that lands rows in ``landed/<name>`` and incrementally merges them into a table.

    ``build_changes`` converts newly landed rows into a ``ChangeSet``. The table's bookmark lists the processed
    micro-batches, so each is applied exactly once, even across restarts. Without a ``key`` the table is append-only.
    ``land_by`` partitions the landed rows for transformations that read earlier batches.
    """

    def __init__(
        self,
        df: DataFrame,
        output: str,
        name: str,
        key: Sequence[str],
        build_changes: Callable[[DataFrame], ChangeSet],
        day: str = "dt",
        land_by: Sequence[str] = (),
    ):
        # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across retries.
        super().__init__(
            df.selectExpr("*", "unix_millis(current_timestamp()) AS batch"),
            output,
            name,
        )
        self.table = Table(self.spark, self.path, key, day)
        self._fold = build_changes
        self._land_by = land_by
        self._landing = f"{output}/landed/{name}"

    def writer(self) -> DataStreamWriter:
        file_writer = self.rows.writeStream.format("parquet").option(
            "path", self._landing
        )
        return file_writer.option(
            "maxRecordsPerFile", _ROWS_PER_LANDED_FILE
        ).partitionBy("batch", *self._land_by)

    def landed(self) -> DataFrame:
        """Read all ingested rows from the landing directory."""
        return self.spark.read.schema(self.rows.schema).parquet(self._landing)

    def publish(self) -> None:
        landed_df = self.landed()
        published_batches = self.table.bookmark() or []
        dir_names = Folder(self.spark, self._landing).names()
        pending_batches = {
            int(name.removeprefix("batch="))
            for name in dir_names
            if name.startswith("batch=")
        } - set(published_batches)
        # An in-progress batch already has a partition directory, but its rows are not visible until it commits.
        new_df = landed_df.where(landed_df.batch.isin(list(pending_batches)))
        committed_batches = [
            batch for (batch,) in new_df.select("batch").distinct().collect()
        ]
        if self.table.exists() and not committed_batches:
            return
        if self.table.key:
            self.table.merge(
                *self._fold(new_df), bookmark=published_batches + committed_batches
            )
        else:
            self.table.append(
                self._fold(new_df).rows, bookmark=published_batches + committed_batches
            )


class UpsertStream(Stream):
    """A streaming aggregation whose updated groups are upserted into a table as micro-batches commit.

    ``build_changes`` converts the updated groups into a ``ChangeSet``. The table's bookmark is the last merged batch
    ID, so a job that stops between a batch commit and its merge catches up on restart.
    """

    def __init__(
        self,
        aggregated_df: DataFrame,
        output: str,
        name: str,
        key: Sequence[str],
        build_changes: Callable[[DataFrame], ChangeSet],
        day: str = "dt",
    ):
        super().__init__(aggregated_df, output, name)
        self.table = Table(self.spark, self.path, key, day)
        self._finish = build_changes

    def writer(self) -> DataStreamWriter:
        return self.rows.writeStream.outputMode("update").format("noop")

    def publish(self) -> None:
        published_batch_id = self.table.bookmark()
        last_batch_id = self.last_batch()
        if published_batch_id is not None and published_batch_id >= last_batch_id:
            return
        if last_batch_id < 0:
            updates_df = self.spark.createDataFrame([], self.rows.schema)
        else:
            updates_df = _decode_aggregation_state(
                self._changes(
                    0 if published_batch_id is None else published_batch_id + 1,
                    last_batch_id,
                ),
                self.rows.columns,
            )
        self.table.merge(*self._finish(updates_df), bookmark=last_batch_id)

    def _changes(self, start_batch_id: int, end_batch_id: int) -> DataFrame:
        change_feed_reader = self.spark.read.format("statestore").options(
            readChangeFeed=True,
            changeStartBatchId=start_batch_id,
            changeEndBatchId=end_batch_id,
        )
        updates_df = change_feed_reader.load(self.checkpoint)
        if start_batch_id == end_batch_id:
            return updates_df
        return (
            _with_unique_field_names(updates_df)
            .groupBy("key")
            .agg(*exprs(value="max_by(value, batch_id)"))
        )


def run_streams(*streams: Stream, poll_seconds: int = 1, input_bytes: int = 0) -> None:
    """Run the streams concurrently until each has processed all data available when it started.

    If ``input_bytes`` is given, the partition count scales with it to keep task sizes bounded. A stateful aggregation
    keeps the number of state store partitions from its first run.
    """
    spark = streams[0].spark
    startup_config = _STREAMING_CONFIG | _get_state_partition_config(spark, input_bytes)
    with settings(
        spark, _get_initial_partition_config(spark, input_bytes)
    ), ExitStack() as stack:
        queries = []
        for stream in streams:
            # A streaming query copies the session config at startup, so the overrides are only needed for start().
            with settings(spark, startup_config):
                writer = stream.writer().option("checkpointLocation", stream.checkpoint)
                queries.append(writer.trigger(availableNow=True).start())
            stack.callback(queries[-1].stop)
        for stream, query in zip(streams, queries):
            finished = False
            while not finished:
                finished = query.awaitTermination(poll_seconds)
                if finished or stream.last_batch() >= 0:
                    stream.publish()


def _decode_aggregation_state(state_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reconstruct the output rows of a streaming aggregation from its state. Supports count, sum, min and max.

    The state has one value per aggregate, in order, except that a decimal sum adds an ``isEmpty`` flag.
    """
    state_df = _with_unique_field_names(state_df)
    value_columns = [
        f"value.{name}"
        for name in state_df.schema["value"].dataType.names
        if not name.startswith("isEmpty")
    ]
    return state_df.select("key.*", *value_columns).toDF(*columns)


def _get_state_partition_config(
    spark: SparkSession, input_bytes: int
) -> dict[str, str]:
    """Return config that scales the state store partition count with the input size, since AQE does not tune it.

    The minimum is the session's shuffle partition count if it was set explicitly or dynamic allocation is enabled,
    and the cluster's default parallelism otherwise.
    """
    is_explicitly_set = spark.conf.get(_PARTITIONS, None) is not None
    uses_dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    min_partitions = (
        int(spark.conf.get(_PARTITIONS))
        if is_explicitly_set or uses_dynamic_allocation
        else spark.sparkContext.defaultParallelism
    )
    return {
        _PARTITIONS: str(max(min_partitions, math.ceil(input_bytes / _BYTES_PER_TASK)))
    }


def _get_initial_partition_config(
    spark: SparkSession, input_bytes: int
) -> dict[str, str]:
    """Return the shuffle partition and file split config for the input size.

    AQE coalesces an aggregation's small partitions but does not split large ones, so start with enough partitions.
    """
    num_tasks = math.ceil(input_bytes / _BYTES_PER_TASK)
    if num_tasks <= 1:
        return {}
    return {
        _PARTITIONS: str(max(int(spark.conf.get(_PARTITIONS)), num_tasks)),
        _SPLIT_BYTES: spark.conf.get(_SPLIT_BYTES, None) or str(2 * _BYTES_PER_TASK),
    }


def _with_unique_field_names(state_df: DataFrame) -> DataFrame:
    fields = enumerate(state_df.schema["value"].dataType)
    value_schema = StructType(
        [
            StructField(f"{field.name}_{index}", field.dataType)
            for index, field in fields
        ]
    )
    return state_df.withColumn("value", state_df["value"].cast(value_schema))
