from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from mastline.functions import calls, clock, text
from mastline.functions.buckets import BucketLayout
from mastline.functions.sphere import Position, distance_km, initial_bearing
from mastline.functions.windows import TumblingWindows
from mastline.runtime import create_small_df
from tests.support import at, create_dataframe, rows


def evaluate_expression(spark, data_type, values, expression):
    result = create_small_df(
        spark, [(value,) for value in values], f"value {data_type}"
    ).select("value", expression("value"))
    return dict(result.collect())


def test_mask_number_masks_only_digits_in_last_three_characters(spark):
    # The phone numbers are synthetic.
    expected = {
        "5001234567": "5001234***",
        "12": "**",
        "12a4": "1*a*",
        "42": "42",
        None: None,
    }
    expected |= {"１２3": "１２*", "9📶1": "*📶*"}
    assert (
        evaluate_expression(
            spark, "string", expected, lambda value: text.mask_number(value, lit("42"))
        )
        == expected
    )


def test_parse_decimal_accepts_only_ascii_decimals(spark):
    valid_inputs = {
        "12": 12.0,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E3": 1000.0,
        "1e999": float("inf"),
    }
    invalid_inputs = [
        "NaN",
        "Infinity",
        "1d",
        "1,5",
        " ",
        ".",
        "1e",
        "1 2",
        "12\n",
        "\t1",
        "４",
        "0x1F",
    ]
    expected = valid_inputs | dict.fromkeys(invalid_inputs)
    assert (
        evaluate_expression(spark, "string", expected, text.parse_decimal) == expected
    )


def test_is_decimal_rejects_long_digit_string_with_invalid_suffix(spark):
    assert list(
        evaluate_expression(
            spark, "string", ["1" * 300_000 + "x"], text.is_decimal
        ).values()
    ) == [False]


def test_isin_as_string_handles_quotes_and_backslashes(spark):
    expected = {"it's": True, "back\\slash": True, "other": False}
    assert (
        evaluate_expression(
            spark,
            "string",
            expected,
            lambda value: text.isin_as_string(value, ["it's", "back\\slash"]),
        )
        == expected
    )


def test_national_strips_country_prefix_once(spark):
    expected = {"7500": "500", "77": "7", "7": None, "+7500": "+7500", None: None}
    assert evaluate_expression(spark, "string", expected, calls.national) == expected


def test_age_in_days_rounds_half_away_from_zero(spark):
    expected = {
        at("12:00:01", 9): 0,
        at("12:00:00", 9): 1,
        at("12:00:00", 7): 3,
        at("12:00:00", 10): -1,
        None: None,
    }
    as_of = clock.timestamp_literal(at(day=10))
    assert (
        evaluate_expression(
            spark,
            "timestamp_ntz",
            expected,
            lambda value: clock.age_in_days(value, as_of),
        )
        == expected
    )


def test_timestamps_in_dst_gap_are_not_shifted(strained):
    gap_time = datetime(2024, 3, 10, 2, 30)
    assert evaluate_expression(
        strained, "timestamp_ntz", [gap_time], clock.to_seconds
    ) == {gap_time: 1710037800}
    layout = BucketLayout("value", "T", "MINUTE", 20)
    labels = evaluate_expression(
        strained, "timestamp_ntz", [gap_time, None], lambda value: layout.label()
    )
    assert labels == {gap_time: "T_20240310_02_20", None: "T_MAX"}


def test_distance_and_bearing_along_equator(spark):
    origin = Position.of(lit(0.0), lit(0.0))
    east = Position.of(lit(0.0), lit(0.01))
    null_position = Position.of(lit(None).cast("double"), lit(0.0))
    result_df = spark.range(1).select(
        distance_km(origin, east),
        initial_bearing(origin, east),
        distance_km(origin, null_position),
    )
    assert tuple(result_df.first()) == (pytest.approx(1.11195, abs=1e-5), 90.0, None)


def test_parse_input_time_uses_day_first_format():
    assert clock.parse_input_time("01.02.2024 23:59:59") == at("23:59:59")
    assert clock.parse_input_time("1.2.2024") == at()


@pytest.mark.parametrize(
    "typed", ["30.02.2024", "2024-02-01", "01.02.2024 25:00", "01.02.24", ""]
)
def test_parse_input_time_rejects_malformed_input(typed):
    with pytest.raises(ValueError, match="DD.MM.YYYY"):
        clock.parse_input_time(typed)


def test_window_ranges():
    assert TumblingWindows.covering(at("01:00"), at("07:00")).ends == (
        at("04:00"),
        at("07:00"),
    )
    assert TumblingWindows.ending_between(at("05:00"), at("09:00")).ends == (
        at(),
        at("03:00"),
        at("06:00"),
        at("09:00"),
    )
    assert TumblingWindows.trailing(at("18:20"), hours=3, lag=1).ends == (at("17:00"),)
    assert TumblingWindows.covering(at("08:00"), at("01:00")).ends == ()


@pytest.mark.parametrize(
    "build",
    [
        lambda: TumblingWindows(timedelta()),
        lambda: TumblingWindows().only([at("03:00"), at("04:00")]),
        lambda: TumblingWindows.covering(at(), None),
        lambda: TumblingWindows.covering(at("01:00"), at("08:00")),
        lambda: BucketLayout("time", "T", "WEEK"),
        lambda: BucketLayout("time", "T", "MINUTE", 7),
    ],
)
def test_invalid_windows_and_layouts_are_rejected(build):
    with pytest.raises(ValueError):
        build()


def test_rows_are_assigned_only_to_selected_windows(spark):
    times = ["00:59:59", "01:00:00", "03:59:59", "04:00:00", "07:00:00", "10:00:00"]
    sessions = create_dataframe(
        spark, "sessions", {}, *({"open_time": at(time)} for time in times)
    )
    assigned_df = (
        TumblingWindows().only([at("04:00"), at("10:00")]).assign(sessions, "open_time")
    )
    expected = [
        (at("01:00"), at("04:00")),
        (at("03:59:59"), at("04:00")),
        (at("07:00"), at("10:00")),
    ]
    assert rows(assigned_df, "open_time", "report_time") == expected
