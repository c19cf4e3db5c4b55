"""Shared components for streaming jobs: micro-batch execution, incremental aggregation and deduplication."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from mastline.functions import ColumnOrName, column
from mastline.primitives import union_all
from mastline.runtime import cached, temporary_stages
from mastline.sources.loads import LoadLog
from mastline.sources.store import (
    VersionedTable,
    Store,
    Table,
    collect_partition_values,
    extend_schema,
)


class StreamJob(ABC):
    """Base class for streaming jobs. The checkpoint is stored with the output tables so they stay in sync on restart."""

    def __init__(self, store: Store, name: str, stream: DataFrame):
        self.stream = stream
        self.checkpoint = f"{store.location}/_checkpoints/{name}"

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the tables. The last batch may be replayed after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval`` (e.g. ``"10 minutes"``). If omitted, process available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.stream.writeStream.foreachBatch(
            temporary_stages()(self.process)
        ).trigger(**trigger)
        return writer.option("checkpointLocation", self.checkpoint).start()

    def catch_up(self) -> Self:
        """Process all data that has arrived since the last run, then stop."""
        self.start().awaitTermination()
        return self


class IncrementalAggregate:
    """A large, incrementally updated aggregate table, where ``combine`` merges rows with the same grouping key.

    At full load every batch affects every slice, so upserting each batch would rewrite the whole table.
    Only the first batch and every twelfth one after it are upserted. The others write pre-aggregated rows
    to a staging table, which is merged with the main table on read.
    """

    UPSERT_EVERY = 12

    def __init__(
        self,
        store: Store,
        name: str,
        table: VersionedTable,
        combine: Callable[..., DataFrame],
    ):
        self.table = table
        self.combine = combine
        self.waiting = Table(
            store,
            f"{name}_waiting",
            extend_schema(table.read().schema, "batch_id bigint"),
            ["batch_id"],
        )

    def add(self, updates_df: DataFrame, batch_id: int) -> None:
        last_upsert_id = (batch_id - 1) // self.UPSERT_EVERY * self.UPSERT_EVERY
        self.waiting.drop(
            partition
            for partition in self.waiting.partitions()
            if int(partition[0]) < last_upsert_id
        )
        if batch_id % self.UPSERT_EVERY:
            self.waiting.replace(self.combine(updates_df), batch_id=batch_id)
        else:
            self.table.merge(
                union_all([updates_df, *self._waiting_since(last_upsert_id)]),
                self.combine,
                batch_id,
            )

    def read(self) -> DataFrame:
        pending_dfs = self._waiting_since(self.table.last_revision())
        return (
            self.combine(self.table.read(), *pending_dfs)
            if pending_dfs
            else self.table.read()
        )

    def _waiting_since(self, batch_id: int) -> list[DataFrame]:
        pending_partitions = [
            partition
            for partition in self.waiting.partitions()
            if int(partition[0]) > batch_id
        ]
        return (
            [self.waiting.read(pending_partitions).drop("batch_id")]
            if pending_partitions
            else []
        )


class ArrivalLog:
    """A deduplicated log of stream rows, partitioned by event date and the batch in which they first arrived.

    Duplicates share an event date, so each batch is deduplicated only against the dates it contains.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType | str,
        time_col: ColumnOrName,
        keys: Sequence[str],
    ):
        self.day = column(time_col).cast("date")
        self.identity = list(keys)
        self.log = LoadLog(store, name, schema)

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate the batch against earlier batches, then log and return the new rows."""
        distinct_df = batch_df.distinct().withColumn("day", self.day)
        if not batch_id:
            written = self.log.add(distinct_df, batch_id)
        else:
            with cached(distinct_df):
                existing_df = self.read(
                    collect_partition_values(distinct_df, "day"), batch_id
                )
                written = self.log.add(
                    distinct_df.join(existing_df, self.identity, "left_anti"), batch_id
                )
        return self.log.table.read(written).drop("day", "load_id")

    def read(self, days: Collection[str], before_batch: int) -> DataFrame:
        """Read the rows for ``days`` that arrived before the given batch."""
        return self.log.read(days, before_batch).drop("day")
