"""Monthly call quality, the monthly close that publishes it to history, and derived rankings.

When ``jdbc_url`` is set, plans that publish a month also overwrite it in that database's ``jdbc_table``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mastline.functions.clock import start_of_month
from mastline.functions.text import isin_as_string
from mastline.jobs.monthly_close import LoadLedger, MonthlyClose, Restatement
from mastline.operators import load_ledger, quality
from mastline.sources.remote import RemoteTable
from mastline.sources.store import Store
from mastline.sources.tables import Tables

REMOTE_TABLE = "call_quality_history"


def monthly_call_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, dropped and zero-duration calls per month, subscriber and cell."""
    tables = Tables(spark, data_dir)
    return quality.call_quality(tables.read("cdrs"), tables.read("clear_codes"))


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days not marked Ok, per month and load ledger column."""
    return load_ledger.count_incomplete_days(Tables(spark, data_dir).raw("load_days"))


def month_mark_done(
    spark: SparkSession,
    data_dir: str,
    *,
    month: datetime,
    field: str = load_ledger.MERGED,
    database: str | None = None,
) -> DataFrame:
    """Set one column of the stored load ledger to Ok for every day of a month."""
    ledger = LoadLedger(Store.open(spark, database))
    ledger.take_over(Tables(spark, data_dir).raw("load_days"))
    ledger.mark(month, field)
    return ledger.table.read()


def monthly_close(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime,
    database: str | None = None,
    jdbc_url: str | None = None,
    jdbc_table: str = REMOTE_TABLE,
) -> DataFrame:
    """Compute last month's call quality and publish it to history, if the load ledger marks the month complete."""
    tables = Tables(spark, data_dir, (start_of_month(as_of, -1), start_of_month(as_of)))
    job = MonthlyClose(
        Store.open(spark, database), _get_remote_table(jdbc_url, jdbc_table)
    )
    job.ledger.take_over(tables.raw("load_days"))
    job.close(tables.read("cdrs"), tables.read("clear_codes"), as_of)
    return job.history.read()


def restart_monthly_close(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime,
    database: str,
    jdbc_url: str | None = None,
    jdbc_table: str = REMOTE_TABLE,
) -> DataFrame:
    """Resume an interrupted close without writing duplicates, and close any other months that are due."""
    job = MonthlyClose(
        Store.open(spark, database), _get_remote_table(jdbc_url, jdbc_table)
    )
    job.ledger.take_over(Tables(spark, data_dir).raw("load_days"))
    tables = Tables(
        spark,
        data_dir,
        (min(job.due_months(as_of), default=as_of), start_of_month(as_of)),
    )
    resumed_months = job.restart(tables.read("cdrs"), tables.read("clear_codes"), as_of)
    return job.history.read().withColumn(
        "resumed", isin_as_string("mmonth", resumed_months)
    )


def publish_month(
    spark: SparkSession,
    data_dir: str,
    *,
    month: datetime,
    database: str,
    jdbc_url: str | None = None,
    jdbc_table: str = REMOTE_TABLE,
) -> DataFrame:
    """Compute one month's call quality and overwrite it in history, regardless of its load ledger status."""
    tables = Tables(spark, data_dir, (start_of_month(month), start_of_month(month, 1)))
    job = MonthlyClose(
        Store.open(spark, database), _get_remote_table(jdbc_url, jdbc_table)
    )
    job.fill_buffer(tables.read("cdrs"), tables.read("clear_codes"), month)
    job.publish(month)
    return job.history.read()


def restate_history(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str,
    before: datetime | None = None,
    jdbc_url: str | None = None,
    jdbc_table: str = REMOTE_TABLE,
) -> DataFrame:
    """Republish historical months changed by late-arriving records, and report every change."""
    job = Restatement(
        Store.open(spark, database), _get_remote_table(jdbc_url, jdbc_table)
    )
    return job.run(*Tables(spark, data_dir).each("cdrs", "clear_codes"), before)


def worst_cells_by_drop_rate(
    spark: SparkSession, data_dir: str, *, top: int = 20, min_calls: int = 10
) -> DataFrame:
    """Rank the cells with the highest drop rate per month and radio technology."""
    cells = Tables(spark, data_dir).read("cells")
    return quality.rank_worst_cells(
        monthly_call_quality(spark, data_dir), cells, top, min_calls
    )


def subscriber_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subscriber's month-over-month drop rate trend, and identify the cell with the most drops."""
    return quality.compute_subscriber_trend(monthly_call_quality(spark, data_dir))


def handset_drop_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the handset models that drop more calls than expected for the cells they are used in."""
    return quality.compare_handset_drops(
        *Tables(spark, data_dir).each("cdrs", "clear_codes", "devices")
    )


def _get_remote_table(jdbc_url: str | None, jdbc_table: str) -> RemoteTable | None:
    return (
        RemoteTable(
            jdbc_url, jdbc_table, {"createTableColumnTypes": "msisdn VARCHAR(255)"}
        )
        if jdbc_url
        else None
    )
