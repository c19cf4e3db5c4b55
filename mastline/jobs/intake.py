"""Ingestion jobs that store valid rows and quarantine invalid rows with a rejection reason."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    count,
    lit,
    struct,
    when,
)

from mastline.functions.buckets import VOICE_DAILY_LAYOUT
from mastline.operators import hygiene
from mastline.operators.hygiene import OK
from mastline.primitives import union_all
from mastline.runtime import (
    BROADCAST_ROWS,
    broadcast_if_small,
    materialize,
    temporary_stages,
)
from mastline.sources.bucketed import BucketedTable
from mastline.sources.schemas import SCHEMAS
from mastline.sources.store import Store, Table
from mastline.sources.switch_files import MALFORMED_LINE, SOURCE_FILE


class SwitchFileIngest:
    """Idempotently loads switch files into the day-bucketed voice table.

    Each load counts the occurrences of every record in its new files. It commits those files to the ledger as its
    last step, and only counts from committed loads are included in the totals.
    """

    def __init__(self, store: Store):
        self.voice = BucketedTable(store, "cdrs", SCHEMAS["cdrs"], VOICE_DAILY_LAYOUT)
        quarantine_schema = (
            f"{SCHEMAS['cdrs']}, verdict string, {MALFORMED_LINE} string"
        )
        self.quarantine = Table(store, "voice_quarantine", quarantine_schema)
        counts_schema = (
            f"record_id bigint, {MALFORMED_LINE} string, copies bigint, load_id string"
        )
        self.copies = Table(store, "voice_copies", counts_schema, ["load_id"])
        self.files = Table(
            store, "voice_files", f"{SOURCE_FILE} string, load_id string", ["load_id"]
        )

    @temporary_stages()
    def load(self, lines: DataFrame) -> None:
        """Validate, deduplicate and store the parsed ``lines`` of a batch of switch files.

        Records are wide, so duplicates are counted by id alone and most records are shuffled only once, by day.
        """
        is_malformed = col(MALFORMED_LINE).isNotNull() | col("record_id").isNull()
        loaded_files_df = self.files.read().select(SOURCE_FILE)
        new_df = lines.join(
            broadcast_if_small(loaded_files_df, loaded_files_df.count()),
            SOURCE_FILE,
            "left_anti",
        )
        verdict = when(is_malformed, "malformed").otherwise(col("verdict"))
        validated_df = materialize(
            hygiene.validate_switch_records(new_df).withColumn("verdict", verdict)
        )
        load_id = uuid.uuid4().hex
        counts_df = validated_df.groupBy("record_id", MALFORMED_LINE).agg(
            count("*").alias("copies")
        )
        self.copies.replace(counts_df, load_id=load_id)
        duplicate_ids_df = (
            self.copies.read([load_id]).where(col("copies") > 1).select("record_id")
        )
        records_df = validated_df.drop(SOURCE_FILE)
        self.voice.add_new_records(
            _deduplicate_records(
                records_df.where(col("verdict") == OK), duplicate_ids_df
            )
        )
        existing_keys_df = self.quarantine.read().select(_dedup_key().alias("known"))
        rejected_df = records_df.where(col("verdict") != OK).distinct()
        self.quarantine.append(
            rejected_df.join(
                existing_keys_df, _dedup_key() == col("known"), "left_anti"
            )
        )
        self.files.replace(validated_df.select(SOURCE_FILE).distinct(), load_id=load_id)

    def read(self) -> DataFrame:
        """Return all accepted and quarantined records with their ``verdict``, ``bucket_label`` and ``copies``."""
        records_df = union_all(
            [self.voice.read().withColumn("verdict", lit(OK)), self.quarantine.read()]
        )
        grouped_counts = self.copies.read(self.files.partitions()).groupBy(
            _dedup_key().alias("counted")
        )
        totals_df = grouped_counts.agg(F.sum("copies").alias("copies"))
        return records_df.join(totals_df, _dedup_key() == col("counted")).drop(
            "counted"
        )


def ingest_complaints(store: Store, complaints: DataFrame) -> list[DataFrame]:
    """Store complaints with valid coordinates as numbers, and quarantine the rest with their raw text and verdict.

    Returns the accepted and quarantine tables.
    """
    raw_names = {"latitude": "raw_latitude", "longitude": "raw_longitude"}
    validated_df = hygiene.validate_coordinates(complaints).withColumnsRenamed(
        raw_names
    )
    validated_df = validated_df.withColumnsRenamed(
        {"lat": "latitude", "lon": "longitude"}
    )
    columns_by_table = {
        "complaints_typed": complaints.columns,
        "complaints_rejected": [
            *(raw_names.get(column, column) for column in complaints.columns),
            "verdict",
        ],
    }
    target_table = when(col("verdict") == OK, "complaints_typed").otherwise(
        "complaints_rejected"
    )
    return store.split(validated_df, target_table, columns_by_table)


def quarantine_non_numeric(
    store: Store, name: str, df: DataFrame, columns: Sequence[str]
) -> list[DataFrame]:
    """Store rows whose ``columns`` are all numeric, and quarantine the rest with their validation flags.

    Returns the clean and quarantine tables.
    """
    flag_cols = [hygiene.numeric_flag_name(column) for column in columns]
    clean_table = f"{name}_clean"
    quarantine_table = f"{name}_quarantine"
    target_table = when(
        array_contains(array(*flag_cols), "N"), quarantine_table
    ).otherwise(clean_table)
    columns_by_table = {
        clean_table: df.columns,
        quarantine_table: [*df.columns, *flag_cols],
    }
    return store.split(
        hygiene.flag_numeric(df, columns), target_table, columns_by_table
    )


def _deduplicate_records(df: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Drop duplicate records. If ``duplicate_ids`` is small enough to broadcast, only matching records are shuffled."""
    if duplicate_ids.count() > BROADCAST_ROWS.of(df.sparkSession):
        return df.distinct()
    unique_df, duplicates_df = (
        df.join(broadcast(duplicate_ids), "record_id", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(duplicates_df.distinct())


def _dedup_key() -> Column:
    return struct("record_id", MALFORMED_LINE)
