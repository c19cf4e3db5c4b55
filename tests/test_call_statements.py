"""Tests for the itemised call statement export. All phone numbers are synthetic."""

from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from mastline.plans.hygiene import masked_call_statement
from mastline.plans.statements import load_statements
from mastline.primitives import timeline
from mastline.runtime import session_settings
from tests.support import assert_matches_sql, at, rows, write_tables


def test_large_export_is_split_across_tasks(spark, tmp_path):
    call = {"rec_type": 1, "called_number": "72001", "mcz_duration": 9}
    cdrs = [
        {"msisdn": str(n % 2000), "event_date": at(seconds=n), **call}
        for n in range(6000)
    ]
    data_dir = write_tables(tmp_path, cdrs=cdrs)
    export_dir = tmp_path / "export"
    with session_settings(
        spark, {"spark.mastline.hotKeyRows": "200", "spark.mastline.taskRows": "200"}
    ):
        exported_df = masked_call_statement(spark, data_dir, export_dir=str(export_dir))
    assert (
        assert_matches_sql(
            exported_df, data_dir, load_statements()["masked_call_statement"]
        )
        == 6000
    )
    # All calls fall in the same month partition, so each task writes one file.
    assert (
        max(pq.read_metadata(file).num_rows for file in export_dir.glob("*/*.parquet"))
        < 400
    )


def test_skewed_subscriber_cleaning_is_split_across_tasks(spark, tmp_path):
    call = {"msisdn": "1", "rec_type": 1, "called_number": "72001", "mcz_duration": 9}
    data_dir = write_tables(
        tmp_path, cdrs=[{"event_date": at(seconds=n), **call} for n in range(6000)]
    )
    config = {"spark.mastline.hotKeyRows": "200", "spark.mastline.taskRows": "100"}
    with session_settings(spark, config), patch.object(
        timeline, "materialize", wraps=timeline.materialize
    ) as spy:
        exported_df = masked_call_statement(spark, data_dir)
    assert (
        assert_matches_sql(
            exported_df, data_dir, load_statements()["masked_call_statement"]
        )
        == 6000
    )
    partition_size_dfs = [
        spy_call.args[0].groupBy(spark_partition_id()).count()
        for spy_call in spy.call_args_list
    ]
    assert (
        max(size for df in partition_size_dfs for partition_id, size in rows(df)) < 500
    )
