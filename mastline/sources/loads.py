"""Incrementally loaded tables that use compaction to limit their partition count.

The last partition column identifies a load, such as ``no13``, or a range of compacted loads, such as ``no0-7``.
Every eighth load compacts the previous eight, every 64th the previous 64, and so on. A day therefore has a few
partitions while it still receives rows and eventually just one, and each row is rewritten only a few times.
Readers ignore partitions superseded by a wider range. These are retained until the next load for in-flight reads.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from mastline.sources.store import Partition, Store, Table, extend_schema

FAN_IN = 8


class LoadLog:
    """A table partitioned by ``day`` and load id. Input rows must have a ``day`` column."""

    def __init__(
        self, store: Store, name: str, schema: StructType | str, *, gather: bool = True
    ):
        self.table = Table(
            store,
            name,
            extend_schema(schema, "day date, load_id string"),
            ["day", "load_id"],
            gather=gather,
        )

    def add(self, rows: DataFrame, load_number: int | None = None) -> set[Partition]:
        """Write the rows as the given load (the next by default). The latest load may be rerun, which overwrites it."""
        load_number = (
            next_load_number(self.table.partitions())
            if load_number is None
            else load_number
        )
        # Write first, because the rows may be derived from partitions that compaction replaces.
        written = self.table.replace(rows, load_id=format_load_name(load_number))
        compact_loads(self.table, load_number)
        return written

    def days(self) -> list[str]:
        return sorted({day for day, load_id in self.table.partitions()})

    def read(
        self, days: Collection[str] | None = None, before_load: int | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to the given days and to loads earlier than ``before_load``."""
        return self.table.read(
            partition
            for partition in get_active_partitions(self.table.partitions())
            if (days is None or partition[0] in days)
            and (before_load is None or _load_range(partition).start < before_load)
        ).drop("load_id")


def get_active_partitions(partitions: Iterable[Partition]) -> set[Partition]:
    """Return the partitions that have not been superseded by compaction."""
    by_key = defaultdict(list)
    for partition in partitions:
        by_key[partition[:-1]].append(partition)

    def supersedes(outer: range, inner: range) -> bool:
        return 0 < len(inner) < len(outer) and inner.start in outer

    return {
        partition
        for siblings in by_key.values()
        for partition in siblings
        if not any(
            supersedes(_load_range(other), _load_range(partition)) for other in siblings
        )
    }


def format_load_name(load_number: int) -> str:
    return f"no{load_number}"


def next_load_number(partitions: Iterable[Partition]) -> int:
    return max((_load_range(partition).stop for partition in partitions), default=0)


def is_compaction_due(load_number: int) -> bool:
    return load_number > 0 and load_number % FAN_IN == 0


def compact_loads(table: Table, before_load: int) -> None:
    """Drop superseded partitions, then compact the loads that are due for each key with more than one of them."""
    drop_compacted(table)
    if not is_compaction_due(before_load):
        return
    num_loads = FAN_IN
    while before_load % (num_loads * FAN_IN) == 0:
        num_loads *= FAN_IN
    due_loads = range(before_load - num_loads, before_load)
    candidates = [
        partition
        for partition in get_active_partitions(table.partitions())
        if any(n in due_loads for n in _load_range(partition)[:1])
    ]
    counts_by_key = Counter(partition[:-1] for partition in candidates)
    if to_compact := [
        partition for partition in candidates if counts_by_key[partition[:-1]] > 1
    ]:
        table.replace(
            table.read(to_compact),
            load_id=f"{format_load_name(due_loads[0])}-{due_loads[-1]}",
        )


def drop_compacted(table: Table) -> None:
    partitions = table.partitions()
    table.drop(partitions - get_active_partitions(partitions))


def _load_range(partition: Partition) -> range:
    """Return the range of load numbers in a partition, or an empty range for a named load."""
    if match := re.fullmatch(r"no(\d+)(?:-(\d+))?", partition[-1]):
        return range(int(match[1]), int(match[2] or match[1]) + 1)
    return range(0)
