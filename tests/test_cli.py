from datetime import timedelta

import pytest

from mastline import cli
from tests.support import at


def test_option_types_are_inferred_from_plan_signature():
    parse = cli.build_parser().parse_args
    period = ["--start=01.02.2024", "--end=2024-02-02T06:00", "--step=90m"]
    options = parse(["backfill_report", "data", "--database=cells", *period])
    assert (options.start, options.end, options.step) == (
        at(),
        at("06:00", 2),
        timedelta(minutes=90),
    )
    assert parse(
        ["call_history", "data", *period[:2], "--subscribers", "1", "2"]
    ).subscribers == ["1", "2"]
    assert parse(["sector_match_wide", "data", *period[:2], "--wrap"]).wrap is True
    assert parse(
        ["hotspots_by_period", "data", "--periods", "01.02.2024/2024-02-03"]
    ).periods == [(at(), at(day=3))]


def test_plan_requires_explicit_period():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["call_history", "data"])


def test_purge_requires_database():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["purge_report", "--report-times", "2024-02-01"])


def test_plan_writes_result_to_parquet(spark, rough_dir, tmp_path):
    output_dir = str(tmp_path / "gaps")
    cli.main(
        [
            "report_gaps",
            rough_dir,
            "--start=2024-02-01",
            "--end=2024-02-02",
            "--out",
            output_dir,
        ]
    )
    assert (
        spark.read.parquet(output_dir).where("report_name = 'cell_report'").count() == 9
    )
