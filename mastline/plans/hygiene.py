"""Masked exports and validation of numeric string columns.

Exports are written to ``export_dir``, which must not already exist. It defaults to a new path in the shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mastline.jobs.intake import quarantine_non_numeric, ingest_complaints
from mastline.operators import hygiene
from mastline.operators.history import normalize
from mastline.primitives import union_all
from mastline.runtime import new_scratch_path, run_concurrently
from mastline.sources.store import Store
from mastline.sources.tables import Tables

PHONE_NUMBERS = [
    "calling_number",
    "called_number",
    "orig_calling_number",
    "forwarding_number",
    "forwarded_to_number",
]
NUMERIC_COLUMNS = {
    "cdrs": ["msisdn", "calling_number", "called_number"],
    "locations": ["msisdn", "imei"],
    "complaints": ["latitude", "longitude"],
}


def mask_numbers(
    spark: SparkSession, data_dir: str, *, export_dir: str | None = None
) -> DataFrame:
    """Export voice CDRs with all phone numbers masked except the subscriber's own."""
    cdrs = (
        Tables(spark, data_dir)
        .read("cdrs")
        .select("record_id", "msisdn", *PHONE_NUMBERS)
    )
    return _export(hygiene.mask_columns(cdrs, PHONE_NUMBERS, "msisdn"), export_dir)


def masked_call_statement(
    spark: SparkSession, data_dir: str, *, export_dir: str | None = None
) -> DataFrame:
    """Export itemised call statements, partitioned by month, with counterparty numbers masked."""
    statements = hygiene.call_statements(
        normalize(Tables(spark, data_dir).read("cdrs"))
    )
    return _export(statements, export_dir, "mmonth")


def numeric_validation(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Validate numeric string columns, quarantine invalid rows, and count the failures per column."""
    store = Store.open(spark, database)
    tables = Tables(spark, data_dir)

    def validate_table(table_name: str) -> DataFrame:
        columns = NUMERIC_COLUMNS[table_name]
        stored = union_all(
            quarantine_non_numeric(store, table_name, tables.read(table_name), columns)
        )
        flagged = stored.fillna(
            "Y", [hygiene.numeric_flag_name(column) for column in columns]
        )
        return hygiene.count_numeric(flagged, columns).select(
            lit(table_name).alias("table_name"), "*"
        )

    return union_all(run_concurrently(spark, validate_table, NUMERIC_COLUMNS))


def complaint_intake(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Validate manually entered coordinates, store valid complaints with typed columns, and quarantine the rest."""
    accepted, rejected = ingest_complaints(
        Store.open(spark, database), Tables(spark, data_dir).read("complaints")
    )
    combined = union_all(
        [
            accepted.withColumn("verdict", lit(hygiene.OK)),
            rejected.drop("latitude", "longitude"),
        ]
    )
    return combined.select(
        "inquiry_id", "verdict", "latitude", "longitude", "registration_date"
    )


def _export(df: DataFrame, export_dir: str | None, *partition_by: str) -> DataFrame:
    spark = df.sparkSession
    export_dir = export_dir or new_scratch_path(spark, "export")
    df.write.partitionBy(*partition_by).parquet(export_dir, mode="errorifexists")
    return spark.read.schema(df.schema).parquet(export_dir).select(*df.columns)
