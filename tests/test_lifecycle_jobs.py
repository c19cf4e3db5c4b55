"""Test bucketed tables, table maintenance, and the ingestion and export jobs."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from mastline.functions.buckets import VOICE_DAILY_LAYOUT, BucketLayout
from mastline.jobs.intake import SwitchFileIngest, ingest_complaints
from mastline.jobs.maintenance import POLICY_SCHEMA, MaintenanceJob
from mastline.plans import hygiene, lifecycle
from mastline.runtime import create_small_df
from mastline.sources import loads
from mastline.sources.bucketed import BucketedTable
from mastline.sources.schemas import SCHEMAS
from mastline.sources.switch_files import FILE_FORMAT, read_switch_files
from mastline.sources.tables import Tables
from tests.support import Stopped, at, create_dataframe, rows, stop_at

DAILY_LAYOUT = BucketLayout("open_time", "CD", "DAY")
FIRST, SECOND = "CD_20240201", "CD_20240202"


@pytest.fixture
def table(spark, store):
    table = BucketedTable(store, "sessions", SCHEMAS["sessions"], DAILY_LAYOUT)
    table.write(sessions(spark, (1, 1), (1, 1), (2, 2), (3, None)), "first")
    return table


def sessions(spark, *ids_and_days):
    return create_dataframe(
        spark,
        "sessions",
        *(
            {"record_id": record_id, "open_time": day and at(day=day)}
            for record_id, day in ids_and_days
        ),
    )


def get_record_tiers(table):
    return rows(table.read(), "record_id", "tier")


def list_data_files(store):
    return set(
        Path(store.location.removeprefix("file:"), "sessions").rglob("*.parquet")
    )


def test_rewriting_load_overwrites_its_rows(spark, table):
    table.write(sessions(spark, (9, 1)), "second")
    table.write(sessions(spark, (1, 1)), "first")
    assert get_record_tiers(table) == [(1, "hot"), (9, "hot")]


def test_read_prunes_buckets_outside_period(spark, store, table):
    table.archive([FIRST])
    root = f"catalog:{store.database}"
    assert rows(Tables(spark, root).read("sessions")) == rows(
        sessions(spark, (1, 1), (1, 1), (2, 2), (3, None))
    )
    pruned_df = Tables(spark, root, (at("06:00"), at("09:00"))).read("sessions")
    assert rows(pruned_df, "record_id") == [(1,), (1,)]


def test_files_are_sorted_by_msisdn_in_both_tiers(spark, store, rough_dir):
    voice_table = BucketedTable(store, "cdrs", SCHEMAS["cdrs"], VOICE_DAILY_LAYOUT)
    voice_table.write(
        Tables(spark, rough_dir).raw("cdrs").dropna(subset="msisdn"), "first"
    )
    voice_table.archive(voice_table.older_than(at(day=9), 0))
    msisdns_per_file = [
        pq.ParquetFile(file.removeprefix("file://")).read()["msisdn"]
        for file in voice_table.read().inputFiles()
    ]
    assert msisdns_per_file and all(
        msisdns.to_pylist() == sorted(msisdns.to_pylist())
        for msisdns in msisdns_per_file
    )


def test_existing_table_rejects_different_layout(store, table):
    with pytest.raises(ValueError, match="laid out as"):
        BucketedTable(
            store,
            "sessions",
            SCHEMAS["sessions"],
            BucketLayout("open_time", "CD", "HOUR"),
        )


def test_archive_compresses_files_and_is_idempotent(store, table):
    table.archive(table.older_than(at(day=9), 7))
    cold_files = list_data_files(store.sibling("cold"))
    assert get_record_tiers(table) == [(1, "cold"), (1, "cold"), (2, "hot"), (3, "hot")]
    assert [path.name.endswith(".zstd.parquet") for path in cold_files] == [True]
    assert not any(FIRST in str(path) for path in list_data_files(store))
    table.archive([FIRST])
    assert list_data_files(store.sibling("cold")) == cold_files


def test_interrupted_archive_resumes_without_moving_late_rows(spark, store, table):
    table.copy_to_cold([FIRST])
    table.write(sessions(spark, (1, 1), (4, 1)), "late")
    assert {tier for record_id, tier in get_record_tiers(table)} == {"hot"} and len(
        get_record_tiers(table)
    ) == 6
    for attempt in range(2):
        BucketedTable.existing(store, "sessions").finish_moves()
        assert get_record_tiers(table) == [
            (1, "cold"),
            (1, "cold"),
            (1, "hot"),
            (2, "hot"),
            (3, "hot"),
            (4, "hot"),
        ]


def test_corrupt_cold_copy_is_rewritten_before_deleting_hot_rows(table):
    table.cold.replace(table.hot.read([(FIRST, "first")]).replace(1, 7, "record_id"))
    table.finish_moves()
    assert get_record_tiers(table) == [(1, "cold"), (1, "cold"), (2, "hot"), (3, "hot")]


def test_hot_rows_are_retained_when_copy_verification_fails(table, monkeypatch):
    table.cold.replace(table.hot.read([(FIRST, "first")]).distinct())
    monkeypatch.setattr(table.cold, "replace", lambda *args: None)
    with pytest.raises(RuntimeError, match="differ"):
        table.finish_moves()
    assert get_record_tiers(table) == [(1, "hot"), (1, "hot"), (2, "hot"), (3, "hot")]


def test_drop_deletes_only_files_of_selected_buckets(store, table):
    expected_files = {path for path in list_data_files(store) if FIRST not in str(path)}
    table.drop(table.older_than(at(day=22), 20))
    assert list_data_files(store) == expected_files and len(expected_files) == 2


def test_expire_buckets_defaults_to_dry_run(spark, store, table):
    options = {
        "database": store.database,
        "table": "sessions",
        "as_of": at("10:00", 22),
        "keep_days": 20,
    }
    assert rows(lifecycle.expire_buckets(spark, **options)) == [(FIRST, 2), (SECOND, 1)]
    assert rows(
        lifecycle.expire_buckets(spark, **options, by_end=True, apply=True)
    ) == [(FIRST, 2)]
    assert table.buckets() == {SECOND, "CD_MAX"}


def test_maintenance_logs_failed_steps_and_continues(spark, store, table):
    policy_rows = [
        (name, "open_time", "CD", "DAY", None, 0, 2, 1, "cold")
        for name in ("absent", "sessions")
    ]
    policies = create_small_df(spark, policy_rows, POLICY_SCHEMA)
    maintenance = MaintenanceJob(store)
    with stop_at(BucketedTable, "drop"):
        first_run_df = maintenance.run(policies, at("10:00", 3))
    assert rows(first_run_df, "bucket_label", "bucket_state") == [
        (FIRST, "cold"),
        (SECOND, "cold"),
        ("CD_20240203", "added"),
        ("CD_MAX", "hot"),
    ]
    assert rows(maintenance.failures.read(), "table_name", "step") == [
        ("absent", "inspect"),
        ("sessions", "drop"),
    ]

    policies = policies.where("table_name = 'sessions'")
    assert (FIRST, "dropped", 2, 0) in rows(
        maintenance.run(policies, at("10:00", 3)).drop("table_name")
    )
    expected_state = (
        table.buckets(),
        list_data_files(store),
        list_data_files(store.sibling("cold")),
    )
    maintenance.run(policies, at("10:00", 3))
    assert (
        table.buckets(),
        list_data_files(store),
        list_data_files(store.sibling("cold")),
    ) == expected_state
    assert rows(maintenance.runs.read(), "tables", "failed_steps") == [
        (1, 0),
        (1, 0),
        (2, 2),
    ]


def test_switch_files_round_trip_and_load_idempotently(
    spark, store, rough_dir, tmp_path
):
    cdrs = Tables(spark, rough_dir).read("cdrs")
    input_dir = str(tmp_path / "files")
    cdrs.write.options(**FILE_FORMAT).csv(input_dir)
    ingest = SwitchFileIngest(store)
    for attempt in range(2):
        ingest.load(read_switch_files(spark, input_dir, quoted_line_breaks=True))
        assert rows(ingest.read(), *cdrs.columns, "copies") == rows(
            cdrs.groupBy(*cdrs.columns).count()
        )


def test_invalid_lines_are_quarantined_with_reason(spark, store, tmp_path):
    # Synthetic lines, some intentionally malformed.
    prefixes = ["1;0500;01.02.2024 10:00:00", "2;+7500;01.02.2024 10:00:00", "3;500;"]
    prefixes += ["4;500;31.02.2024 10:00:00", ";500;"]
    lines = [prefix + ";" * 23 + "01.02.2024 10:05:00" for prefix in prefixes] + [
        "5;cut short",
        "noise",
        "noise",
    ]
    (tmp_path / "switch.txt").write_text("\n".join(lines))
    ingest = SwitchFileIngest(store)
    for attempt in range(2):
        ingest.load(read_switch_files(spark, str(tmp_path)))
    assert rows(ingest.read(), "record_id", "verdict", "copies") == [
        (None, "malformed", 1),
        (None, "malformed", 2),
        (1, "ok", 1),
        (2, "bad_subscriber", 1),
        (3, "no_time", 1),
        (4, "malformed", 1),
        (5, "malformed", 1),
    ]
    assert ("noise",) in rows(ingest.quarantine.read(), "malformed_line")


def test_duplicates_are_counted_across_batches_after_interruption(
    spark, store, tmp_path
):
    # Two synthetic lines; the second has no event timestamp.
    lines = [
        prefix + ";" * 23 + "01.02.2024 10:05:00"
        for prefix in ("1;500;01.02.2024 10:00:00", "2;500;")
    ]
    ingest = SwitchFileIngest(store)
    for batch in ("monday", "tuesday"):
        (tmp_path / f"{batch}.txt").write_text("\n".join(lines))
        with stop_at(ingest.files, "replace"), pytest.raises(Stopped):
            ingest.load(read_switch_files(spark, str(tmp_path)))
        ingest.load(read_switch_files(spark, str(tmp_path)))
    assert rows(ingest.read(), "record_id", "verdict", "copies") == [
        (1, "ok", 2),
        (2, "no_time", 2),
    ]


def generate_switch_lines(record_ids):
    """Generate wide synthetic switch file lines, padded with random data to limit compression."""
    prefixes = (
        f"{n};500;01.02.2024 10:00:00;1;{random.Random(n).randbytes(500).hex()}"
        for n in record_ids
    )
    return "\n".join(prefix + ";" * 21 + "01.02.2024 10:05:00" for prefix in prefixes)


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def test_load_shuffles_records_only_once(spark, store, tmp_path):
    input_bytes = (tmp_path / "switch.txt").write_text(
        generate_switch_lines([*range(2000), 7, 8])
    )
    ingest = SwitchFileIngest(store)
    baseline_bytes = get_shuffle_write_bytes(spark)
    ingest.load(read_switch_files(spark, str(tmp_path)))
    assert 0 < get_shuffle_write_bytes(spark) - baseline_bytes < 1.5 * input_bytes
    assert ingest.read().count() == 2000


def test_load_deduplicates_records_across_files(either_way, store, tmp_path):
    (tmp_path / "north.txt").write_text(generate_switch_lines([1, 2, 2]))
    (tmp_path / "south.txt").write_text(generate_switch_lines([2, 3, 1]))
    ingest = SwitchFileIngest(store)
    ingest.load(read_switch_files(either_way, str(tmp_path)))
    assert rows(ingest.read(), "record_id", "copies") == [(1, 2), (2, 3), (3, 1)]


def test_loads_are_compacted_and_superseded_loads_are_not_read_or_archived(
    spark, table, monkeypatch
):
    monkeypatch.setattr(loads, "FAN_IN", 2)
    for record_id in (10, 11, 12, 13, 10):
        table.add_new_records(sessions(spark, (record_id, 2)))
    assert {(SECOND, "no0-3"), (SECOND, "no3")} < table.hot.partitions()
    assert rows(table.read([SECOND]), "record_id") == [(2,), (10,), (11,), (12,), (13,)]
    table.archive([SECOND])
    assert table.cold.partitions() == {(SECOND, "first"), (SECOND, "no0-3")}
    assert rows(table.read([SECOND]), "record_id") == [(2,), (10,), (11,), (12,), (13,)]


def test_union_of_clean_and_quarantined_rows_equals_input(spark, store, rough_dir):
    hygiene.numeric_validation(spark, rough_dir, database=store.database)
    input_df = Tables(spark, rough_dir).read("locations")
    clean_df, rejected_df = (
        spark.table(f"{store.database}.locations_{suffix}")
        for suffix in ("clean", "quarantine")
    )
    assert rows(clean_df.union(rejected_df.select(*input_df.columns))) == rows(input_df)
    assert set(rows(rejected_df, "msisdn_numeric", "imei_numeric")) == {
        ("N", "N"),
        ("N", "Y"),
        ("Y", "N"),
    }


def test_rejected_complaints_preserve_raw_text(spark, store):
    raw_records = [
        {"latitude": " 48.5 ", "longitude": "6e1"},
        {"latitude": "48,5", "longitude": "999"},
    ]
    accepted_df, rejected_df = ingest_complaints(
        store, create_dataframe(spark, "complaints", *raw_records)
    )
    assert rows(accepted_df) == [(1, None, 48.5, 60.0, None)]
    assert rows(rejected_df) == [(2, None, "48,5", "999", None, "not_numeric")]


def test_export_partitions_by_month_and_rejects_existing_path(
    spark, rough_dir, tmp_path
):
    export_dir = tmp_path / "statements"
    hygiene.masked_call_statement(spark, rough_dir, export_dir=str(export_dir))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        hygiene.mask_numbers(spark, rough_dir, export_dir=str(export_dir))
    months = sorted(
        path.name.removeprefix("mmonth=")[:7] for path in export_dir.glob("mmonth=*")
    )
    assert months == ["2024-01", "2024-02", "2024-03"]
