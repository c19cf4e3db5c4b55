"""Build each subscriber's deduplicated, enriched call history from raw call detail records (CDRs).

One call produces several records: duplicates from other switches, interconnect legs and repeated
failed attempts. Deduplication needs a subscriber's records in time order, so it runs first, on narrow
rows. The wide dimension columns are then joined to the remaining rows only, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    min_by,
    struct,
    substring,
    when,
)

from mastline.functions import all_not_null, calls
from mastline.functions.calls import has_record_type
from mastline.functions.clock import add_seconds, to_seconds
from mastline.operators.lookups import with_category
from mastline.operators.outages import ALARM_SPAN, get_alarm_intervals
from mastline.primitives.intervals import flag_covered, overlap_join
from mastline.primitives.timeline import (
    Timeline,
    apply_over_timelines,
    following,
    previous,
    sum_before,
)

# Labels shown in the support desk UI for missing values and for a call's outage status.
UNKNOWN = "Не определен"
ABSENT = "Отсутствует"
DASH = "-"
OUTAGE = "Авария"
NO_OUTAGE = "Нет"

ROUTING_PREFIX = "B"
FIRST_CALL_WEIGHT = 10000

# A leg or failed attempt within this many seconds of an adjacent record belongs to the same call.
SAME_CALL_SECONDS = 5
# A leg shorter than SHORT_LEG_SECONDS belongs to a record that starts within this many seconds of its end.
HANDOVER_SECONDS = 2
SHORT_LEG_SECONDS = 5

CALL_COLUMNS = [
    "record_id",
    "subscriber",
    "start_time",
    "msc",
    "rec_type",
    "called_number",
    "duration",
]
PARTY_COLUMNS = ["msisdn", "number_c"]
HISTORY_COLUMNS = """
    subscriber id msc msisdn prev_b_num rec_type start_time end_time imei imsi model duration
    called_number number_c cause_for_termination thelac cellid first_lac first_cellid category
    longitude latitude site_id bs_type bs_band description_full band alarms problem_desc_short
    problem_desc unix_time weight""".split()

# A record's position within its second is the tiebreaker that orders exact duplicates consistently across sorts.
_START_ORDER = ["unix_time", "_type_order", "record_id", "_ahead"]
_END_ORDER = ["_ends_at", "id"]


def normalize(cdrs: DataFrame) -> DataFrame:
    """Normalize CDRs to a common call schema.

    ``subscriber`` is the record's owner and ``msisdn`` is the caller. Records with a null type use
    the same party columns as forwarded records.
    """
    is_direct = col("rec_type") != calls.FORWARDED
    caller = when(is_direct, calls.national("calling_number")).otherwise(
        coalesce("orig_calling_number", "msisdn")
    )
    callee = when(is_direct, calls.national("called_number")).otherwise(
        col("forwarding_number")
    )
    return cdrs.select(
        "record_id",
        col("msisdn").alias("subscriber"),
        col("exchange_id").alias("msc"),
        caller.alias("msisdn"),
        "rec_type",
        col("event_date").alias("start_time"),
        calls.served_party("imei").alias("imei"),
        calls.served_party("imsi").alias("imsi"),
        calls.duration().alias("duration"),
        callee.alias("called_number"),
        when(has_record_type(calls.FORWARDED), col("forwarded_to_number"))
        .otherwise(DASH)
        .alias("number_c"),
        "cause_for_termination",
        calls.with_fallback("lac", "forwarding_first_lac").alias("thelac"),
        calls.with_fallback("cellid", "forwarding_first_ci").alias("cellid"),
        col("calling_subs_first_lac").alias("first_lac"),
        col("calling_subs_first_ci").alias("first_cellid"),
    )


def with_end_time(normalized: DataFrame) -> DataFrame:
    return normalized.withColumn("end_time", add_seconds("start_time", "duration"))


def with_cell(normalized: DataFrame, cells: DataFrame) -> DataFrame:
    """Add the site, coordinates, technology and band of each call's cell."""
    inventory = cells.withColumnsRenamed(
        {"lac": "thelac", "cell_id": "cellid", "band": "bs_band"}
    )
    cell_lookup = inventory.select(
        "thelac", "cellid", "site_id", "latitude", "longitude", "bs_type", "bs_band"
    )
    return normalized.join(cell_lookup, ["thelac", "cellid"], "left")


def enrich(
    normalized: DataFrame, clear_codes: DataFrame, cells: DataFrame, devices: DataFrame
) -> DataFrame:
    """Add each call's end time, termination cause, cell and handset, then fill nulls with placeholders."""
    return _with_cause_and_handset(
        with_cell(with_end_time(normalized), cells), clear_codes, devices
    )


def _with_cause_and_handset(
    site_calls: DataFrame, clear_codes: DataFrame, devices: DataFrame
) -> DataFrame:
    brand, model = (
        coalesce(substring(name, 1, length), lit(""))
        for name, length in (("marketing_name", 48), ("model_name", 30))
    )
    handsets = devices.select(
        "tac", concat_ws(" ", brand, model).alias("model"), "band"
    )
    categorized = with_category(site_calls, clear_codes, "description_full")
    placeholders = {
        **dict.fromkeys(["msc", "msisdn", "imei", "imsi", "band"], UNKNOWN),
        **dict.fromkeys(["bs_type", "bs_band"], DASH),
        **dict.fromkeys(["thelac", "cellid"], 0),
        "description_full": ABSENT,
        "model": " ",
    }
    return (
        categorized.withColumn("tac", calls.tac("imei"))
        .join(handsets, "tac", "left")
        .fillna(placeholders)
        .drop("tac")
    )


def flag_alarms(
    site_calls: DataFrame, alarms: DataFrame, any_overlap: bool = False
) -> DataFrame:
    """Add an ``alarms`` column indicating whether the call started or ended during an outage of its site.

    With ``any_overlap``, outages fully contained in the call also count.
    """
    outages = get_alarm_intervals(alarms)
    time_cols = ("start_time", "end_time")
    flagged = flag_covered(
        site_calls, time_cols, outages, ALARM_SPAN, "site_id", "alarms"
    )
    if any_overlap:
        intervals = site_calls.select(
            "record_id",
            "site_id",
            least(*time_cols).alias("first"),
            greatest(*time_cols).alias("last"),
        )
        overlaps = overlap_join(
            intervals, ("first", "last"), outages.distinct(), ALARM_SPAN, "site_id"
        )
        affected_calls = overlaps.select(
            "record_id", lit(True).alias("touched")
        ).distinct()
        flagged = flagged.join(affected_calls, "record_id", "left").withColumn(
            "alarms", coalesce("touched", "alarms")
        )
    return flagged.withColumn(
        "alarms", when(col("alarms"), OUTAGE).otherwise(NO_OUTAGE)
    ).drop("touched")


def filter_relevant_alarms(
    normalized: DataFrame, alarms: DataFrame, cells: DataFrame | None = None
) -> DataFrame:
    """Filter alarms to the calls' time range and, if ``cells`` is given, to the calls' sites."""
    time_cols = ("start_time", "end_time")
    time_bounds = F.min(least(*time_cols)).cast("string"), F.max(
        greatest(*time_cols)
    ).cast("string")
    min_time, max_time = with_end_time(normalized).agg(*time_bounds).first()
    min_time, max_time = (
        lit(time).cast("timestamp_ntz") for time in (min_time, max_time)
    )
    is_still_active = (col("alarm_time_stop") >= min_time) | (
        col("prdv_time_stop_webmap") >= min_time
    )
    alarms_in_range = alarms.where(
        (col("alarm_time_start") <= max_time) & is_still_active
    )
    if cells is None:
        return alarms_in_range
    return alarms_in_range.join(
        with_cell(normalized, cells).select("site_id").distinct(),
        "site_id",
        "left_semi",
    )


def with_site_problem(site_calls: DataFrame, site_problems: DataFrame) -> DataFrame:
    """Add the site's known problem with the lowest index, defaulting to the "no known problem" descriptions."""
    fields = ["problem_index", "problem_desc_short", "problem_desc"]
    nulls_last = struct(
        *(expr for name in fields for expr in (col(name).isNull(), col(name)))
    )
    first_problem = min_by(struct(*fields), nulls_last).alias("problem")
    problem_by_site = site_problems.groupBy(col("site").alias("site_id")).agg(
        first_problem
    )
    default_problem = site_problems.where(
        col("site").isNull() & (col("problem_index") == 0)
    ).agg(first_problem)
    return (
        site_calls.join(problem_by_site, "site_id", "left")
        .withColumn("problem", coalesce("problem", default_problem.scalar()))
        .select(*site_calls.columns, "problem.*")
        .fillna({"problem_desc_short": DASH})
    )


def drop_switch_duplicates(normalized: DataFrame) -> DataFrame:
    """Remove the second switch's record of each call, then filter out calls to routing numbers."""

    def deduplicate(records: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.untally(_drop_second_switch_record(records, timeline)).select(
            *CALL_COLUMNS
        )

    return apply_over_timelines(
        _select_dated_calls(normalized, []), ["subscriber"], deduplicate
    )


def deduplicate_calls(
    normalized: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one record per call, numbered by ``id`` per subscriber, passing ``extra_cols`` through."""
    records = _select_dated_calls(normalized, extra_cols)
    return apply_over_timelines(records, ["subscriber"], _clean).select(
        *records.columns, "id", "end_time"
    )


def sequence_calls(normalized: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate as in :func:`deduplicate_calls`, adding the previous counterparty and idle seconds before each call."""

    def deduplicate_and_sequence(records: DataFrame, timeline: Timeline) -> DataFrame:
        return _with_sequence_features(_clean(records, timeline), timeline)

    records = _select_dated_calls(normalized, [*PARTY_COLUMNS, *extra_cols])
    sequenced = apply_over_timelines(records, ["subscriber"], deduplicate_and_sequence)
    return sequenced.select(
        *records.columns, "id", "end_time", "prev_b_num", "weight", "unix_time"
    )


def call_history(
    cdrs: DataFrame,
    clear_codes: DataFrame,
    cells: DataFrame,
    devices: DataFrame,
    alarms: DataFrame,
    site_problems: DataFrame,
    few_subscribers: bool = False,
) -> DataFrame:
    """Build the full call history of every subscriber in ``cdrs``.

    With ``few_subscribers``, only the alarms at those subscribers' sites are read. Alarms are flagged
    before the wide description columns are joined, because a large alarm index requires a shuffle.
    """
    normalized = normalize(cdrs)
    alarms = filter_relevant_alarms(
        normalized, alarms, cells if few_subscribers else None
    )
    flagged = flag_alarms(
        with_cell(sequence_calls(normalized, normalized.columns), cells), alarms
    )
    return with_site_problem(
        _with_cause_and_handset(flagged, clear_codes, devices), site_problems
    ).select(*HISTORY_COLUMNS)


def _select_dated_calls(normalized: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    valid_calls = normalized.where(all_not_null("subscriber", "start_time"))
    return valid_calls.select(*dict.fromkeys([*CALL_COLUMNS, *extra_cols]))


def _drop_second_switch_record(records: DataFrame, timeline: Timeline) -> DataFrame:
    """Count exact duplicates and drop the second record, ordered by switch, per subscriber and start second.

    Calls to routing numbers are also filtered out.
    """
    sort_keys = {
        "unix_time": to_seconds("start_time"),
        "_no_switch": col("msc").isNull(),
    }
    unaggregated = records.withColumns({**sort_keys, "copies": lit(1)})
    switch_order = ["unix_time", "_no_switch", "msc", "record_id"]
    records = timeline.per("unix_time").scan(
        timeline.tally(records).withColumns(sort_keys),
        switch_order,
        unaggregated,
        _ahead=sum_before("copies"),
    )
    has_second_record = (col("_ahead") < 2) & (col("_ahead") + col("copies") >= 2)
    records = records.withColumn(
        "copies", col("copies") - has_second_record.cast("long")
    ).drop("_no_switch")
    return records.where(
        (col("copies") > 0) & ~col("called_number").startswith(ROUTING_PREFIX)
    )


def _clean(records: DataFrame, timeline: Timeline) -> DataFrame:
    """Assign sequential ids and keep one record per call.

    Exact duplicates may be collapsed into one row with a count. They get consecutive ids, and ``id`` is the first.
    """
    type_order = coalesce(col("rec_type").cast("long"), lit(2**31))
    sort_keys = {
        "_type_order": type_order,
        "_ends_at": col("unix_time") + col("duration"),
    }
    records = timeline.settle(
        _drop_second_switch_record(records, timeline).withColumns(sort_keys)
    )
    with_adjacent_times = timeline.scan(
        timeline.scan(
            records,
            ["_ends_at", *_START_ORDER],
            records,
            _end_before=previous("_ends_at"),
        ),
        _START_ORDER,
        records,
        _ids_taken=sum_before("copies"),
        _start_before=previous("unix_time"),
        _start_after=following("unix_time"),
    )
    candidates = (
        with_adjacent_times.withColumns(
            {"id": col("_ids_taken") + 1, "_is_call": _is_primary_record()}
        )
        .withColumn("id", when(col("_is_call"), col("id")).otherwise(_first_call_id()))
        .where(all_not_null("id"))
        .select(*records.columns, "id", "_is_call")
    )
    candidates = timeline.with_least(timeline.settle(candidates), "id", "_first_id")
    return with_end_time(
        candidates.where(col("_is_call") | (col("id") == col("_first_id")))
    )


def _is_leg() -> Column:
    return coalesce(has_record_type(calls.INBOUND_LEG, calls.OUTBOUND_LEG), lit(True))


def _is_primary_record() -> Column:
    """Check that a record is the first in its start second and is not a leg or retry of an adjacent record.

    A record with no previous or next record is compared with itself on that side.
    """
    start = col("unix_time")
    end = col("_ends_at")
    duration = col("duration")
    next_start = when(col("copies") > 1, start).otherwise(
        coalesce("_start_after", start)
    )
    is_near_previous = start - coalesce("_end_before", end) <= SAME_CALL_SECONDS
    is_handover = (duration < SHORT_LEG_SECONDS) & (
        next_start - end <= HANDOVER_SECONDS
    )
    is_concurrent = (duration > SHORT_LEG_SECONDS) & (
        next_start - start <= SAME_CALL_SECONDS
    )
    is_redundant = (
        when(_is_leg(), is_near_previous | is_handover | is_concurrent)
        .when(has_record_type(calls.FAILED_ATTEMPT), is_near_previous)
        .otherwise(False)
    )
    return ~col("_start_before").eqNullSafe(start) & ~is_redundant


def _first_call_id() -> Column:
    """Return the id under which an apparently redundant record may be kept as its subscriber's first call.

    An initial failed attempt is compared with itself and would be misclassified as a retry. It is kept if it
    ends by the time the next record starts; for every duplicate but the last, that is the next duplicate.
    """
    ends_before_next = coalesce("_start_after", "unix_time") >= col("_ends_at")
    first_copy_id = col("id")
    last_copy_id = col("id") + col("copies") - 1
    return when(
        ~_is_leg(),
        when(col("duration") <= 0, first_copy_id).when(ends_before_next, last_copy_id),
    )


def _with_sequence_features(deduplicated: DataFrame, timeline: Timeline) -> DataFrame:
    counterparty = (
        when(
            has_record_type(calls.INCOMING, calls.INBOUND_LEG),
            coalesce("msisdn", lit(UNKNOWN)),
        )
        .when(has_record_type(calls.FORWARDED), col("number_c"))
        .otherwise(col("called_number"))
    )
    with_prev_party = timeline.scan(
        deduplicated, _START_ORDER, deduplicated, prev_b_num=previous(counterparty)
    )
    with_prev_end = timeline.scan(
        with_prev_party, _END_ORDER, deduplicated, _end_before=previous("_ends_at")
    )
    is_first = col("id") == col("_first_id")
    idle_seconds = col("unix_time") - coalesce("_end_before", "_ends_at")
    return with_prev_end.withColumns(
        {
            "prev_b_num": when(is_first, counterparty).otherwise(col("prev_b_num")),
            "weight": when(is_first, FIRST_CALL_WEIGHT).otherwise(idle_seconds),
        }
    )
