"""Batch and streaming readers for a directory of input tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from mastline.functions.text import blank_to_null
from mastline.sources.bucketed import PARTITION, BucketedTable
from mastline.sources.schemas import FEED_TIMES, SCHEMAS
from mastline.sources.store import Store

CATALOG_PREFIX = "catalog:"
DAY_COLUMN_SETTING = "spark.mastline.dayColumn"

# Columns that are only compared with string literals. Leaving them unmodified allows predicate pushdown.
KEYWORD_COLUMNS = {"entry_kind"}


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Convert empty strings to null. The source systems treat the two alike, but the operators expect null."""
    string_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in KEYWORD_COLUMNS
    ]
    return df.withColumns({name: blank_to_null(name) for name in string_cols})


@dataclass(frozen=True)
class Tables:
    """Reader for the input tables under ``root``, each a Parquet file or directory named ``<name>.parquet``.

    A root of ``catalog:<database>`` reads from the session catalog instead. Spark does not skip Parquet
    row groups on ``timestamp_ntz`` filters, so long histories should be partitioned, either by ``event_day``
    (each row's event date) or by this library's buckets. Partitions outside ``period`` are then pruned.
    """

    spark: SparkSession
    root: str
    period: tuple[datetime, datetime] | None = None

    def raw(self, name: str) -> DataFrame:
        """Read the table as stored. The result may still include rows outside the period."""
        if not self.root.startswith(CATALOG_PREFIX):
            df = self.spark.read.schema(SCHEMAS[name]).parquet(
                f"{self.root}/{name}.parquet"
            )
            return self._days_of_period(df).select(
                StructType.fromDDL(SCHEMAS[name]).names
            )
        database = self.root.removeprefix(CATALOG_PREFIX)
        df = self.spark.table(f"{database}.{name}")
        if set(PARTITION) <= set(df.columns):
            table = BucketedTable.existing(Store(self.spark, database), name)
            df = table.read(self.period and table.overlapping(*self.period))
        return self._days_of_period(df).to(StructType.fromDDL(SCHEMAS[name]))

    def _days_of_period(self, df: DataFrame) -> DataFrame:
        day_col = self.spark.conf.get(DAY_COLUMN_SETTING, "event_day")
        if not self.period or day_col not in df.columns:
            return df
        return df.where(
            col(day_col).cast("date").between(*(bound.date() for bound in self.period))
        )

    def read(self, name: str, predicate: Column | None = None) -> DataFrame:
        """Read the table with empty strings as null. ``predicate`` applies to raw values so it can be pushed down."""
        df = self.raw(name)
        return blanks_to_null(df if predicate is None else df.where(predicate))

    def each(self, *names: str) -> list[DataFrame]:
        """Read each of the named tables with :meth:`read`."""
        return [self.read(name) for name in names]

    def feeds(self) -> dict[str, DataFrame]:
        """Read the three traffic feeds, keyed by table name."""
        return {name: self.read(name) for name in FEED_TIMES}

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream the table's existing and new files, with empty strings as null."""
        if self.root.startswith(CATALOG_PREFIX):
            raise ValueError(
                "a stream is read from a folder of files, not from the catalog"
            )
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # The file source requires a directory unless given a glob pattern, which also matches a single file.
        return blanks_to_null(reader.parquet(f"{self.root}/{{{name}.parquet}}"))
