"""Generate a small, dirty network dataset with frequent key and timestamp collisions.

A few subscribers produce events seconds apart, clustered around window, day and month boundaries.
Columns include null, empty, duplicate and malformed values wherever those can occur. All numbers,
handset IDs and malformed strings are synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

SUBSCRIBERS = (
    ["5000000000"] * 4
    + [f"500000000{n}" for n in range(1, 10)]
    + ["", " 5000000001 ", "unknown"]
)
NUMBERS = [f"7{number}" for number in SUBSCRIBERS] + [
    "5000000002",
    "B12",
    "7B12",
    "b12",
    "12",
    "12a4",
    'a;"b\r\n📶1',
]
IMEIS = [f"0000000{model}000000{unit}" for model in range(1, 7) for unit in range(1, 4)]
MALFORMED_IMEIS = ["", "0041", "0" * 15, "000000010000001\n"]
CATEGORIES = [
    "Ok",
    "error_Sub",
    "error_Other",
    "error_Bss",
    "error_Nss",
    "error_Ext",
    "error_bss",
    "",
    None,
]
MALFORMED_COORDINATES = [
    "",
    " ",
    "NaN",
    "48,1",
    "1d",
    "999",
    "1e999",
    "0",
    "-.5",
    "48.\n",
    "４８.２",
    "no idea\nwhere",
]
CELL_KEYS = [(lac, cell) for lac in (1, 2) for cell in range(1, 10)]
SITES = [11, 12, 13, 14, 15, 100001]
# An isolated site whose few complaints score highly, making it the only hotspot.
ISOLATED_CELL = {
    "site_id": 16,
    "lac": 9,
    "cell_id": 1,
    "latitude": 47.0,
    "longitude": 60.0,
}
ISOLATED_CELL |= {"azimuth": 180.0, "width": 65.0, "avg_ms_bs_distance": 2.5}
BOUNDARY_TIMESTAMPS = [
    *(datetime(2024, 2, day, 12) for day in range(2, 8)),
    *map(
        datetime.fromisoformat,
        ["2024-01-22", "2024-02-01", "2024-02-19", "2024-03-01", "2024-03-11"],
    ),
    *map(
        datetime.fromisoformat,
        [
            "2024-03-08 14:00",
            "2024-03-08 17:00",
            "2024-03-10 02:30",
            "2024-03-10 03:00",
        ],
    ),
]


class RandomDataGenerator(random.Random):
    def maybe(self, *values: object) -> object:
        """Return one of ``values`` at random, or None with 6% probability."""
        return None if self.random() < 0.06 else self.choice(values)

    def moment(self) -> datetime:
        max_jitter = self.choice([3, 15, 15, 700])
        return self.choice(BOUNDARY_TIMESTAMPS) + timedelta(
            seconds=self.randint(-max_jitter, max_jitter)
        )

    def with_copies(self, records: list[dict]) -> list[dict]:
        sampled = self.sample(records, len(records) // 10)
        with_duplicates = records + [
            record for record in sampled for _ in range(self.randint(1, 4))
        ]
        self.shuffle(with_duplicates)
        return with_duplicates


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    cells = _make_cells(rng)
    return {
        "cdrs": rng.with_copies(
            [
                _make_feed_row(rng, n, "event_date") | _make_call_fields(rng)
                for n in range(1500)
            ]
        ),
        "locations": rng.with_copies(
            [_make_location_update(rng, n) for n in range(700)]
        ),
        "sessions": rng.with_copies(
            [_make_feed_row(rng, n, "open_time") for n in range(700)]
        ),
        "complaints": [_make_complaint(rng, n, cells) for n in range(300)]
        + [_make_hotspot_complaint(n) for n in range(12)],
        "task_log": [_make_log_entry(rng, n) for n in range(300)],
        "cells": [*cells, ISOLATED_CELL],
        "devices": [_make_device(rng, model) for model in range(1, 6)],
        "clear_codes": [
            {
                "clearcode": str(code),
                "category": category,
                "description_full": rng.maybe("", "Причина"),
            }
            for code, category in enumerate(CATEGORIES)
        ],
        "alarms": rng.with_copies([_make_alarm(rng) for _ in range(120)]),
        "site_problems": rng.with_copies([_make_problem(rng) for _ in range(14)]),
        "grid": rng.with_copies([_make_bounding_box(rng) for _ in range(20)]),
        "load_days": rng.with_copies(
            [
                _make_daily_load_status(rng, month)
                for month in (1, 2, 3)
                for _ in range(4)
            ]
        )
        + [{}],
    }


def _make_feed_row(rng: RandomDataGenerator, record_id: int, time_column: str) -> dict:
    event_time = rng.moment()
    delay = rng.choice([-9000, 60, 60, 60, 3600, 4 * 3600, 20 * 86400])
    return {
        "record_id": record_id,
        "msisdn": rng.maybe(*SUBSCRIBERS),
        "lac": rng.maybe(1, 1, 2, 2, 3),
        "cellid": rng.maybe(*range(1, 11)),
        time_column: rng.maybe(event_time),
        "loaded_at": event_time + timedelta(seconds=delay),
    }


def _make_location_update(rng: RandomDataGenerator, record_id: int) -> dict:
    update = _make_feed_row(rng, record_id, "date_occurrence")
    offset = (
        2 * int(update["msisdn"][-1]) % len(IMEIS)
        if (update["msisdn"] or "").isdigit()
        else 0
    )
    candidate_imeis = IMEIS[offset : offset + (3 if offset % 8 else 2)]
    return update | {"imei": rng.maybe(*candidate_imeis * 5, *MALFORMED_IMEIS)}


def _make_call_fields(rng: RandomDataGenerator) -> dict:
    phone_columns = [
        "calling_number",
        "called_number",
        "orig_calling_number",
        "forwarding_number",
        "forwarded_to_number",
    ]
    durations = [None, None, None, -7, -1, 0, 0, 1, 2, 4, 5, 6, 9, 400, 20000]
    return {
        "rec_type": rng.maybe(1, 1, 1, 2, 2, 2, 3, 8, 11, 12, 17, 17),
        "exchange_id": rng.maybe("MSC1", "MSC2", "MSC10", "msc1", ""),
        **{name: rng.maybe(*NUMBERS, "") for name in phone_columns},
        **{
            f"{party}_imei": rng.maybe(*IMEIS, *MALFORMED_IMEIS)
            for party in ("calling", "called", "forwarding")
        },
        **{
            f"{party}_imsi": rng.maybe(party, "")
            for party in ("calling", "called", "forwarding")
        },
        **{name: rng.choice(durations) for name in ("mcz_duration", "az_duration")},
        **{
            f"forwarding_first_{suffix}": rng.maybe(1, 2, 65535)
            for suffix in ("lac", "ci")
        },
        **{f"calling_subs_first_{suffix}": rng.maybe(1, 2) for suffix in ("lac", "ci")},
        "cause_for_termination": rng.maybe(*map(str, range(len(CATEGORIES) + 1)), ""),
    }


def _make_cells(rng: RandomDataGenerator) -> list[dict]:
    site_coords = {
        site: (round(48 + rng.random() / 40, 3), round(61 + rng.random() / 30, 3))
        for site in SITES
    }
    return [
        {
            "site_id": site,
            "lac": lac,
            "cell_id": cell,
            "bs_type": rng.maybe("2G", "3G", ""),
            "band": rng.maybe("900", ""),
            "latitude": rng.maybe(site_coords[site][0]),
            "longitude": rng.maybe(site_coords[site][1]),
            "azimuth": rng.maybe(0.0, 10.0, 120.0, 180.0, 240.0, 350.0),
            "width": rng.maybe(0.0, 65.0, 120.0, 120.0, 360.0, 360.0, float("nan")),
            "avg_ms_bs_distance": rng.maybe(
                0.0, 0.21, 0.33, 0.47, 0.52, 0.69, 1.1, 2.5, float("nan")
            ),
        }
        for (lac, cell), site in zip(CELL_KEYS, SITES * 3)
    ]


def _make_complaint(rng: RandomDataGenerator, index: int, cells: list[dict]) -> dict:
    cell = rng.choice(cells)
    max_jitter = rng.choice([0, 0.01, 0.01, 0.05, 0.3])
    coords = [
        (cell[axis] or 50) + rng.uniform(-max_jitter, max_jitter)
        for axis in ("latitude", "longitude")
    ]
    formatted = [
        rng.choice(["{:.6f}", "{:.6f}", " {:+.6f} ", "{:.7e}"]).format(degrees)
        for degrees in coords
    ]
    latitude, longitude = (
        rng.maybe(*MALFORMED_COORDINATES) if rng.random() < 0.08 else text
        for text in formatted
    )
    return {
        "inquiry_id": 1000 - 3 * index,
        "site_id": rng.maybe(*SITES),
        "latitude": latitude,
        "longitude": longitude,
        "registration_date": rng.maybe(rng.moment(), rng.choice(BOUNDARY_TIMESTAMPS)),
    }


def _make_hotspot_complaint(index: int) -> dict:
    registered_at = datetime(2024, 1, 22, index)
    return {
        "inquiry_id": 2000 + index,
        "latitude": "47",
        "longitude": "60.",
        "registration_date": registered_at,
    }


def _make_log_entry(rng: RandomDataGenerator, entry_id: int) -> dict:
    kind = rng.choice(["FEED"] * 12 + ["TASK"] * 8 + ["OUTCOME"] * 8 + ["RUNNING"])
    prefixes = ["A", "A_", "AB", "Z", ""]
    entry = {"entry_id": entry_id, "entry_kind": kind, "logged_at": rng.moment()}
    if kind == "FEED":
        entry["report_name"] = rng.maybe(*["cell_report"] * 5, "other", "")
        entry["flag"] = rng.maybe(1, 10, 100, 1, 10, 100, 0, 11)
    elif kind == "TASK":
        entry |= {
            "report_name": rng.maybe(*"abcdefgh", ""),
            "job_prefix": rng.maybe(*prefixes),
        }
        entry["status"] = rng.maybe(
            "READY", "READY", "ACTIVE", "ACTIVE", "DONE", "done", "FAILED", ""
        )
    elif kind == "OUTCOME":
        entry["job_name"] = rng.maybe(f"{rng.choice(prefixes)}{rng.randrange(20)}")
        entry["status"] = rng.maybe("SUCCEEDED", "SUCCEDED", "FAILED", "STOPPED", "")
    else:
        entry["job_name"] = rng.maybe("AB7", "AX7", "")
    return entry | (
        {"report_time": rng.maybe(*BOUNDARY_TIMESTAMPS)}
        if kind in ("FEED", "TASK")
        else {}
    )


def _make_device(rng: RandomDataGenerator, model: int) -> dict:
    return {
        "tac": f"0000000{model}",
        "device_type": rng.maybe(
            "Phone", "SmartPhone", "USB modem", "Router", "Tablet", "Tablet ", ""
        ),
        "marketing_name": rng.maybe("", "Maker", "📶Ж" * 40),
        "model_name": rng.maybe("", "M1", "x" * 40),
        "band": rng.maybe("", "LTE"),
    }


def _make_alarm(rng: RandomDataGenerator) -> dict:
    start = rng.moment()
    durations = [-5, 0, 1, 4, 4, 9, 9, 30, 30, 300, 300, 3 * 3600, 30 * 3600]
    stop_times = (
        rng.choice([None, *[start + timedelta(seconds=rng.choice(durations))] * 3])
        for _ in range(2)
    )
    columns = [
        "site_id",
        "alarm_time_start",
        "alarm_time_stop",
        "prdv_time_stop_webmap",
    ]
    return dict(
        zip(
            columns,
            [rng.maybe(*SITES[:3], SITES[0], 99), rng.maybe(start), *stop_times],
        )
    )


def _make_problem(rng: RandomDataGenerator) -> dict:
    return {
        "site": rng.choice([None, None, *SITES[:3]]),
        "problem_index": rng.maybe(0, 0, 1, 2),
        "problem_desc_short": rng.maybe("", "a", "B", "Я"),
        "problem_desc": rng.maybe("", "long", "longer"),
    }


def _make_bounding_box(rng: RandomDataGenerator) -> dict:
    south = round(48 + rng.randint(-10, 25) / 1000, 3)
    west = round(61 + rng.randint(-10, 35) / 1000, 3)
    size = rng.choice([-0.01, 0.005, 0.01, 0.01, 0.02, 3.0])
    bounds = {
        "lat1": south,
        "lat2": round(south + size, 3),
        "lon1": west,
        "lon2": round(west + size, 3),
    }
    attributes = {
        "box_label": rng.maybe(*"ABCDEFGH", ""),
        "color_priority": rng.maybe(1, 2, 3, 4, 5),
    }
    return attributes | {name: rng.maybe(bound) for name, bound in bounds.items()}


def _make_daily_load_status(rng: RandomDataGenerator, month: int) -> dict:
    statuses = ["Ok"] if month < 3 else ["Ok", "ok", "Ok ", "", None]
    return {
        "dday": datetime(2024, month, rng.randint(1, 9), rng.choice([0, 13])),
        "status_calls": rng.choice(statuses),
        "status_zerocalls": rng.choice(statuses),
        "is_stats_merged": "Ok" if month == 1 else rng.choice(["", None]),
    }
