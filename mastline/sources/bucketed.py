"""A fact table partitioned into time buckets, with a hot tier and a compressed cold tier."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, collect_set, count, lit, xxhash64
from pyspark.sql.types import StructType

from mastline.functions.buckets import BucketLayout
from mastline.runtime import cached, create_small_df
from mastline.sources import loads
from mastline.sources.store import Partition, Store, Table, extend_schema

PARTITION = ["bucket_label", "load_id"]
# Placeholder load id used to register a bucket before it has any rows.
RESERVED = "reserved"


class BucketedTable:
    """A tiered table partitioned by time bucket and load id.

    Archiving copies partitions to the cold tier, verifies them and only then drops them from the hot
    tier. Rows that arrive in the meantime belong to another load and are unaffected. A partition
    present in both tiers indicates an incomplete move, and readers use its hot copy.

    The cold tier uses a separate database, named by the layout; create it beforehand to choose its storage.
    """

    def __init__(
        self, store: Store, name: str, schema: StructType | str, layout: BucketLayout
    ):
        schema = extend_schema(schema, "bucket_label string, load_id string")
        self.spark = store.spark
        self.layout = layout
        self.columns = schema.names[: -len(PARTITION)]
        sort_by = layout.lookup_column
        self.hot = Table(
            store,
            name,
            schema,
            PARTITION,
            sort_by=sort_by,
            comment=json.dumps(asdict(layout)),
        )
        if layout != (stored_layout := _read_layout(store, name)):
            raise ValueError(
                f"{self.hot.name} is laid out as {stored_layout}, not as {layout}"
            )
        cold_store = store.sibling(layout.cold_location)
        self.cold = Table(
            cold_store, name, schema, PARTITION, gather=False, compression="zstd"
        )

    @classmethod
    def existing(cls, store: Store, name: str) -> BucketedTable:
        """Open a table using its stored schema and layout. Raises if the table does not exist."""
        schema = store.spark.table(f"{store.database}.{name}").drop(*PARTITION).schema
        return cls(store, name, schema, _read_layout(store, name))

    def buckets(self) -> set[str]:
        """Return the labels of all registered buckets, including empty ones."""
        return {
            label for label, load_id in self.hot.partitions() | self.cold.partitions()
        }

    def read(self, buckets: Iterable[str] | None = None) -> DataFrame:
        """Read the given buckets (all by default) from both tiers, with ``bucket_label`` and ``tier`` columns."""
        hot = loads.get_active_partitions(self.hot.partitions())
        cold = self.cold.partitions()
        if buckets is not None:
            hot = _filter_by_buckets(hot, buckets)
            cold = _filter_by_buckets(cold, buckets)
        return self._tiers(hot, cold - hot).drop("load_id")

    def write(self, rows: DataFrame, load_id: str) -> DataFrame:
        """Write the rows to their buckets and return them. Reusing a ``load_id`` overwrites that load."""
        written = self.hot.replace(
            rows.withColumn("bucket_label", self.layout.label()), load_id=load_id
        )
        for tier in (self.cold, self.hot):
            tier.drop(
                partition
                for partition in tier.partitions() - written
                if partition[1] == load_id
            )
        return self.hot.read(written)

    def add_new_records(self, rows: DataFrame) -> None:
        """Insert the rows whose ``record_id`` is not yet in the table. ``rows`` must already be deduplicated.

        Duplicate records share a timestamp, so only the buckets of the incoming rows are scanned. These
        loads are numbered and periodically compacted so that frequent loads do not accumulate partitions.
        """
        load_number = loads.next_load_number(
            self.hot.partitions() | self.cold.partitions()
        )
        load_id = loads.format_load_name(load_number)
        if loads.is_compaction_due(load_number):
            self.finish_moves()
        loads.compact_loads(self.hot, load_number)
        if not self.buckets():
            self.write(rows, load_id)
            return
        with cached(rows):
            load_stats = rows.agg(
                collect_set(self.layout.label()), F.min("record_id"), F.max("record_id")
            )
            buckets, min_id, max_id = load_stats.first()
            existing_ids = (
                self.read(buckets)
                .select("record_id")
                .where(col("record_id").between(min_id, max_id))
            )
            self.write(rows.join(existing_ids, "record_id", "left_anti"), load_id)

    def reserve(self, as_of: datetime, days_ahead: int) -> list[str]:
        """Register empty buckets after the latest one, up to ``days_ahead`` past ``as_of``, and return their labels."""
        latest_start = create_small_df(
            self.spark,
            [(max(self._starts().values(), default=None),)],
            "newest timestamp_ntz",
        )
        upcoming_starts = latest_start.select(
            self.layout.upcoming(col("newest"), as_of, days_ahead)
        ).first()[0]
        labels = [self.layout.label_of(start) for start in upcoming_starts or []]
        self.hot.register((label, RESERVED) for label in labels)
        return labels

    def overlapping(self, start: datetime, end: datetime) -> list[str]:
        """Return the buckets that overlap the range from ``start`` to ``end``, inclusive."""
        starts = self._starts().items()
        return sorted(
            label
            for label, bucket_start in starts
            if bucket_start <= end and self.layout.end_of(bucket_start) > start
        )

    def older_than(
        self, as_of: datetime, days: int | None, by_end: bool = False
    ) -> list[str]:
        """Return the dated buckets that start more than ``days`` days before ``as_of``, or none if ``days`` is None.

        The last bucket may extend past the cutoff and contain newer rows; ``by_end`` excludes it in that case.
        """
        if days is None:
            return []
        cutoff = as_of - timedelta(days=days)
        expired = {
            label: start for label, start in self._starts().items() if start < cutoff
        }
        return sorted(
            label
            for label, start in expired.items()
            if not by_end or self.layout.end_of(start) <= cutoff
        )

    def drop(self, buckets: Iterable[str]) -> None:
        """Drop entire buckets from both tiers."""
        buckets = set(buckets)
        for tier in (self.cold, self.hot):
            tier.drop(_filter_by_buckets(tier.partitions(), buckets))

    def archive(self, buckets: Iterable[str]) -> None:
        """Move the buckets from the hot tier to the cold tier, after completing any pending moves."""
        self.finish_moves()
        self.copy_to_cold(buckets)
        self.finish_moves()

    def copy_to_cold(self, buckets: Iterable[str]) -> None:
        """Start a move by copying the buckets' hot rows to the compressed cold tier, without a shuffle."""
        loads.drop_compacted(self.hot)
        self._copy(_filter_by_buckets(self.hot.partitions(), buckets))

    def finish_moves(self) -> None:
        """Drop the hot partitions whose cold copy passes verification. A mismatched copy is retried once."""
        pending = self.hot.partitions() & self.cold.partitions()
        mismatched = self._mismatched(pending)
        self._copy(mismatched)
        mismatched = self._mismatched(mismatched)
        self.hot.drop(pending - mismatched)
        if mismatched:
            raise RuntimeError(
                f"cold copies of {self.hot.name} differ from their hot rows: {sorted(mismatched)}"
            )

    def _starts(self) -> dict[str, datetime]:
        return {
            label: start
            for label in self.buckets()
            if (start := self.layout.start_of(label))
        }

    def _copy(self, partitions: set[Partition]) -> None:
        if partitions:
            self.cold.replace(self.hot.read(partitions), partitions)

    def _mismatched(self, partitions: set[Partition]) -> set[Partition]:
        """Return the partitions whose row count or checksums over all columns differ between the tiers."""
        if not partitions:
            return set()
        row_hash = xxhash64(*self.columns)
        checks = {
            "rows": count("*"),
            "xor": bit_xor(row_hash),
            "sum": F.sum(row_hash.bitwiseAND(0xFFFFF)),
        }
        per_tier = self._tiers(partitions, partitions).groupBy(*PARTITION, "tier")
        checksums = per_tier.agg(*(check.alias(name) for name, check in checks.items()))
        unmatched = (
            checksums.groupBy(*PARTITION, *checks).count().where(col("count") == 1)
        )
        return {tuple(row) for row in unmatched.select(*PARTITION).collect()}

    def _tiers(self, hot: set[Partition], cold: set[Partition]) -> DataFrame:
        hot_rows = self.hot.read(hot).withColumn("tier", lit("hot"))
        return hot_rows.unionByName(
            self.cold.read(cold).withColumn("tier", lit("cold"))
        )


def _read_layout(store: Store, name: str) -> BucketLayout:
    return BucketLayout(
        **json.loads(
            store.spark.catalog.getTable(f"{store.database}.{name}").description
        )
    )


def _filter_by_buckets(
    partitions: set[Partition], buckets: Iterable[str]
) -> set[Partition]:
    labels = set(buckets)
    return {partition for partition in partitions if partition[0] in labels}
