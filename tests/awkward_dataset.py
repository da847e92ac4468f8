"""A small dataset of edge cases. All of it is synthetic, including the corrupted text.

The data is skewed: link 1 has over a third of the readings, one of which is duplicated hundreds of times.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from roadflow.schemas import EXPORT_FIELDS, LINK_FIELDS, READING_FIELDS, RECORD_FIELDS
from tests.brute_force import encode
from tests.support import at

BIG_ID = 2**62 + 1
UNKNOWN_LINK = 999

# Link ID -> (borough, vertices). Links 1, 2, 3 and -7 form a corridor, as do 5 and 6; 4 only crosses link 1.
NETWORK = {
    1: ("North", [(40.0, -70.0), (40.001, -70.001), (40.002, -70.001)]),
    2: ("North", [(40.003, -70.002), (40.002, -70.001)]),
    3: ("north ", [(40.002001, -70.001001), (40.004, -70.0)]),
    -7: ("Éa-O'Neil", [(40.004, -70.0)]),
    4: ("Éa-O'Neil", [(40.001, -70.001), (40.001, -70.001), (40.001, -70.009)]),
    5: ("South", [(-0.001, 0.001), (0.0, 0.0), (-0.001, 0.001)]),
    6: ("South", [(-0.001, 0.001), (-0.002, -0.003)]),
    BIG_ID: ("South", []),
    8: ("Silent", []),
}
REPORTING_LINKS = [link_id for link_id in NETWORK if link_id != 8]

# Every query cutoff, times skipped or repeated by DST transitions, and a time before the Unix epoch.
BOUNDARY_TIMESTAMPS = [
    at(timestamp) + timedelta(microseconds=offset)
    for timestamp in (
        "1969-12-31 23:00",
        "2021-01-01 00:00",
        "2021-03-14 02:30",
        "2021-11-07 01:30",
        "2021-12-19 00:00",
        "2022-01-31 23:00",
        "2022-02-01 00:00",
        "2022-02-03 00:00",
        "2022-02-03 08:00",
        "2022-02-10 00:00",
        "2022-02-10 09:00",
        "2022-02-14 00:00",
        "2022-02-17 00:00",
        "2022-02-17 06:00",
        "2022-02-17 08:00",
        "2022-02-17 08:30",
    )
    for offset in (-1, 0, 1)
]

EDGE_CASE_IDS = [
    None,
    "",
    " 2 ",
    "+2",
    "0002",
    "2.0",
    "2\t",
    "٢",
    "L-2",
    str(2**63),
    str(UNKNOWN_LINK),
    "8",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " 12.7 ",
    "0.62",
    "1e1",
    ".5",
    "5.",
    "+7",
    "0",
    "-1",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x10",
    "21,74",
    "2147483647.9",
    "2147483648",
]
EDGE_CASE_STATUSES = [None, "", "-101", "-101 ", " 0", "1"]
EDGE_CASE_EXPORT_TIMES = [
    None,
    "",
    "02/16/2022 12:05:00 AM",
    "02/16/2022 00:05:00 PM",
    "02/16/2022 13:05:00 PM",
    "02/30/2022 01:05:00 PM",
    "03/14/2021 02:30:00 AM",
    "2/16/2022 01:05:00 PM",
    "02/16/2022 01:05:60 PM",
    "02/16/2022 01:05:00 pm",
    " 02/16/2022 01:05:00 PM",
    "2022-02-16T13:05:00",
]
EDGE_CASE_ISO_TIMES = [
    None,
    "",
    "pending",
    "2022",
    "2022-02-30T08:00:00",
    "2022-02-17T08:05",
    "2021-03-14T02:30:00.5",
]


def write_edge_case_dataset(output_dir: Path) -> None:
    rng = random.Random(7)
    reading_fields_with_id = ("id_measurement", *READING_FIELDS)
    tables = {
        "speed_history": (
            reading_fields_with_id,
            _add_ids_and_travel_times(rng, _generate_history_rows(rng)),
        ),
        "live_readings": (
            reading_fields_with_id,
            _add_ids_and_travel_times(rng, _generate_live_rows(rng)),
        ),
        "road_links": (LINK_FIELDS, _build_link_rows()),
        "speed_export": (EXPORT_FIELDS, _generate_export_rows(rng)),
        "feed_records": ((*RECORD_FIELDS, "published_at"), _generate_feed_rows(rng)),
        "snapshot_lines": (
            ("polled_at", "file_name", "line_text"),
            _generate_snapshot_rows(rng),
        ),
        "link_shapes": (("id", "borough", "encoded_poly_line"), _build_shape_rows()),
        "game_schedules": (("fetched_at", "body_text"), _build_schedule_rows()),
        "link_models": (_MODEL_FIELDS, _build_model_rows()),
        "forecast_archive": (
            ("link_id", "issued_at", "ds", "yhat", "yhat_lower", "yhat_upper"),
            _generate_archive_rows(rng),
        ),
    }
    for name, (fields, rows) in tables.items():
        rng.shuffle(rows)
        columns = {
            field: pa.array(values)
            for field, *values in zip(fields, *rows, strict=True)
        }
        if fields == reading_fields_with_id:
            columns["travel_time"] = columns["travel_time"].cast(pa.int32())
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")


def _generate_timestamp(rng: random.Random, start: str, hours: float) -> datetime:
    """Return a random timestamp on a five-minute grid, so that ties and readings on the hour are common."""
    return at(start) + timedelta(minutes=5 * rng.randrange(int(hours * 12)))


def _generate_speed(rng: random.Random, link_id: int, timestamp: datetime) -> float:
    speed = (
        30
        + 8 * math.cos((timestamp.hour - 6 * (link_id % 4)) / 24 * math.tau)
        + rng.gauss(0, 3)
    )
    speed *= 4 if rng.random() < 0.02 else 1
    return speed if link_id == 1 else float(round(speed))


def _generate_history_rows(rng: random.Random) -> list[tuple]:
    link_times = [
        (link_id, _generate_timestamp(rng, "2022-01-10", 24 * 36))
        for link_id in [1] * 1500 + [2, 3, BIG_ID] * 600
    ]
    link_times += [
        (link_id, timestamp) for link_id in (1, -7) for timestamp in BOUNDARY_TIMESTAMPS
    ]
    link_times += [
        (1, at("2022-02-10 08:00") + timedelta(seconds=second)) for second in range(120)
    ]
    rows = [
        (link_id, _generate_speed(rng, link_id, timestamp), timestamp)
        for link_id, timestamp in link_times
    ]
    rows += [(1, 31.0, at("2022-02-03 08:10"))] * 300
    rows += [
        (4, 25.0, at("2022-01-20") + timedelta(hours=hour)) for hour in range(0, 600, 2)
    ]
    rows += [
        (1, 9.0, at("2021-06-01") + timedelta(minutes=minute)) for minute in range(600)
    ]
    # Runs at and just below the count and duration thresholds for a stuck sensor.
    for day, count, seconds in (1, 12, 7200), (2, 11, 7200), (3, 12, 7199):
        offsets = [*range(count - 1), seconds]
        rows += [
            (2, float(day), datetime(2021, 7, day) + timedelta(seconds=offset))
            for offset in offsets
        ]
    return [
        *rows,
        (5, 10.0, at("2020-12-05")),
        (5, 20.0, at("2020-12-06")),
        (5, 20.0, at("2020-12-07 00:00:00.5")),
    ]


def _generate_live_rows(rng: random.Random) -> list[tuple]:
    link_times = [
        (link_id, _generate_timestamp(rng, "2022-02-17 06:30", 2))
        for link_id in [1] * 40 + REPORTING_LINKS * 4
    ]
    link_times.append((2, at("2021-03-14 02:30:00.000001")))
    congested_rows = [(4, 5.0, at("2022-02-17 08:00"))] * 5
    return congested_rows + [
        (link_id, _generate_speed(rng, link_id, timestamp), timestamp)
        for link_id, timestamp in link_times
    ]


def _add_ids_and_travel_times(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    ids = rng.sample(range(-50, 3 * len(rows)), len(rows))
    return [
        (ids.pop(), link_id, speed, rng.choice([60, 61]), timestamp)
        for link_id, speed, timestamp in rows
    ]


def _build_link_rows() -> list[tuple]:
    return [
        (
            link_id,
            borough,
            [{"latitude": lat, "longitude": lon} for lat, lon in points],
            max(len(points) - 1, 0) / 4,
            encode(points),
        )
        for link_id, (borough, points) in NETWORK.items()
    ]


def _generate_raw_fields(rng: random.Random, count: int) -> list[list]:
    """Generate [id, speed, travel time, status] rows: `count` valid ones, plus one per edge case of each field."""

    def generate_valid_row() -> list:
        return [
            str(rng.choice([1] * 4 + REPORTING_LINKS)),
            str(rng.randrange(5, 70)),
            "60",
            "0",
        ]

    rows = [generate_valid_row() for _ in range(count)]
    for field_index, values in enumerate(
        [EDGE_CASE_IDS, EDGE_CASE_NUMBERS, EDGE_CASE_NUMBERS, EDGE_CASE_STATUSES]
    ):
        for value in values:
            rows.append(generate_valid_row())
            rows[-1][field_index] = value
    return rows


def _generate_export_rows(rng: random.Random) -> list[tuple]:
    shapes = {
        link_id: (polyline, borough)
        for link_id, borough, polyline in reversed(_build_shape_rows())
    }
    raw_rows = _generate_raw_fields(rng, 200)
    timestamps = EDGE_CASE_EXPORT_TIMES + [
        f"{_generate_timestamp(rng, '2022-02-10', 72):%m/%d/%Y %I:%M:%S %p}"
        for _ in raw_rows
    ]
    link_names = [None, "", ' "Quoted", \\"twice\\" ', "ends in \\", "#é," * 500]
    rows = [tuple(field.upper() for field in EXPORT_FIELDS)]
    for fields, timestamp in zip(raw_rows, timestamps, strict=False):
        polyline, borough = shapes.get(fields[0], (None, None))
        rows.append(
            (
                *fields,
                timestamp,
                "7000",
                "1,2 3,4",
                polyline,
                "B",
                "Owner",
                None,
                borough,
                rng.choice(link_names),
            )
        )
    return rows + rows[:30]


def _generate_feed_rows(rng: random.Random) -> list[tuple]:
    def generate_publish_time(event_time: datetime) -> datetime:
        return event_time + timedelta(minutes=rng.choice([0, 5, 10, 11, 30 * 60, -90]))

    timestamps = (_generate_timestamp(rng, "2022-02-14", 82) for _ in range(1000))
    rows = [
        (*fields, timestamp, generate_publish_time(timestamp))
        for fields, timestamp in zip(
            _generate_raw_fields(rng, 500), timestamps, strict=False
        )
    ]
    rows += [
        ("1", "44", "60", "0", timestamp, at("2022-02-17 08:00"))
        for timestamp in [None, *BOUNDARY_TIMESTAMPS]
    ]
    rows += [
        ("1", speed, "61", "0", at("2022-02-03 08:10"), at("2022-02-15 06:00"))
        for speed in ("31", "30.5")
    ]
    rows += [
        ("2", "12", "60", "0", at("2022-02-16 12:00"), at("2022-02-16 12:00"))
    ] * 1100
    for link_id in ["1", "1", "02", "999"] * 30:
        timestamp = _generate_timestamp(rng, "2022-02-15", 30)
        rows.append(
            (link_id, None, "0", "-101", timestamp, generate_publish_time(timestamp))
        )
    return rows


def _generate_snapshot_rows(rng: random.Random) -> list[tuple]:
    def to_json_line(fields: list, timestamp: str | None) -> str:
        return json.dumps(dict(zip(RECORD_FIELDS, [*fields, timestamp], strict=True)))

    valid_line = to_json_line(["2", "33", "60", "0"], "2022-02-17T08:00:00")
    malformed_lines = ["", " ", "null", "{}", "<p>busy</p>"]
    malformed_lines += [
        valid_line[:-1],
        valid_line + "x",
        valid_line + valid_line,
        f"[{valid_line}]",
        valid_line.replace('"', "'"),
    ]
    line_pool = [
        to_json_line(
            fields, _generate_timestamp(rng, "2022-02-17 07:00", 2).isoformat()
        )
        for fields in _generate_raw_fields(rng, 120)
    ]
    line_pool += [
        to_json_line(["3", "20", "60", "0"], timestamp)
        for timestamp in EDGE_CASE_ISO_TIMES
    ]
    line_pool += [
        f' {{"note": {{"id": ["5"]}}, {valid_line[1:]} ',
        valid_line,
        valid_line,
    ]
    snapshots = {
        "08:35": rng.sample(line_pool, 100) + malformed_lines,
        "08:35:00.5": rng.sample(line_pool, 20),
        "08:40": [""],
        "08:59:59": rng.sample(line_pool, 20),
        "09:00": rng.sample(line_pool, 20),
        "09:30": line_pool + malformed_lines,
    }
    return [
        (at(f"2022-02-17 {poll_time}"), f"{poll_time}-{index % 2}.json", line)
        for poll_time, lines in snapshots.items()
        for index, line in enumerate(lines)
    ]


def _build_shape_rows() -> list[tuple]:
    def build_polyline(lat: float, vertices: int = 3) -> str:
        return encode(
            [
                (lat + 0.001 * index, -70 + 0.002 * (index % 2))
                for index in range(vertices)
            ]
        )

    backslash_polyline = encode([(41.0, -70.0), (40.99985, -70.0)])
    stored_polylines = {
        link_id: encode(points) for link_id, (_, points) in NETWORK.items()
    }
    return [
        ("1", "NORTH", stored_polylines[1]),
        ("2", "éa-o'neil 2nd", backslash_polyline),
        *[("02", "North", backslash_polyline.replace("\\", "\\\\"))] * 5,
        ("3", "North", stored_polylines[4]),
        ("4", "Far Outer Ring", build_polyline(42)),
        ("5", "south ", build_polyline(43)[:-1]),
        ("5", "South", build_polyline(43.5) + "\\?"),
        ("6", "south ", build_polyline(44, vertices=80)),
        ("184", "b", build_polyline(45) + "_"),
        ("184", "a", build_polyline(45) + "_"),
        ("212", "South", build_polyline(46) + "\\\\?@"),
        ("-7", "", build_polyline(47)),
        ("-7", "South", None),
        ("x", "South", build_polyline(48)),
        (None, None, ""),
        ("9", "South", encode([(90.001, 0.0)])),
        *[(str(link_id), "Shared", build_polyline(49)) for link_id in range(300, 360)],
        *[("10", "Many", build_polyline(50 + variant / 100)) for variant in range(60)],
    ]


def _build_schedule_rows() -> list[tuple]:
    def build_schedule_json(*start_times: str | None, team: str = "NYK") -> str:
        games = [
            {"homeTeam": {"profile": {"abbr": team}}, "profile": {"dateTimeEt": start}}
            for start in start_times
        ]
        return json.dumps(
            {
                "payload": {
                    "monthGroups": [
                        {"games": [*games, None, {}]},
                        {"games": None},
                        None,
                    ]
                }
            }
        )

    valid_schedule = build_schedule_json(
        *(
            f"2022-{day}T19:30"
            for day in ("01-12", "01-20", "01-25", "02-08", "02-11", "02-17")
        )
    )
    documents = [
        valid_schedule,
        valid_schedule,
        build_schedule_json(
            "2022-02-17T20:00:00",
            "2022-02-17T08:00",
            "2022-02-01T00:30",
            "2021-03-14T03:00",
        ),
        build_schedule_json(
            "2022-02-02T19:15",
            "2022-02-04T19:30:15",
            "2022-02-30T19:00",
            "TBD",
            "",
            None,
        ),
        build_schedule_json("2022-02-05T19:00", team="nyk"),
        build_schedule_json("2022-02-06T19:00")[:-1],
        build_schedule_json("2022-02-07T19:00") + "}",
        '{"payload": null}',
        None,
    ]
    return [(at("2022-01-01"), text) for text in documents]


_MODEL_FIELDS = (
    "link_id",
    "train_start",
    "train_end",
    "intercept",
    "slope",
    "changepoints",
    "waves",
    "weekend_effect",
    "event_effect",
    "sigma",
)


def _build_model_rows() -> list[tuple]:
    changepoints = [
        {"start_hour": 10.0, "slope_change": 0.002},
        {"start_hour": 900.5, "slope_change": -0.004},
    ]
    seasonalities = [{"period_hours": 24.0, "amplitude": 8.0, "peak_hour": 5.5}]
    training_periods = {
        1: ("2022-01-01", "2022-02-16 23:00"),
        2: ("2021-03-01", "2021-03-13 22:00"),
        3: ("2022-01-01", "2022-02-02 07:00"),
        4: ("2022-01-01", "2022-02-05 00:00"),
        -7: ("2022-02-17 07:00", "2022-02-17 07:00"),
        6: ("2022-02-17 12:00", "2022-02-16 12:00"),
        UNKNOWN_LINK: ("2022-01-01", "2022-02-10"),
    }
    return [
        (
            link_id,
            at(start),
            at(end),
            30.0,
            -0.001,
            changepoints[: link_id % 3],
            seasonalities[: link_id % 2],
            2.0,
            -9.0,
            float(link_id % 4),
        )
        for link_id, (start, end) in training_periods.items()
    ]


def _generate_archive_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for link_id in 1, 2, 4, 8, UNKNOWN_LINK:
        for issued_at in map(at, ("2022-01-25", "2022-01-26", "2021-03-14")):
            for horizon_hours in rng.sample(range(73), 60):
                yhat = float(rng.choice([25, 25, 30, 35]))
                lower = rng.choice([None, yhat - 5, yhat])
                upper = rng.choice([None, yhat + 5, yhat])
                rows.append(
                    (
                        link_id,
                        issued_at,
                        issued_at + timedelta(hours=horizon_hours),
                        yhat,
                        lower,
                        upper,
                    )
                )
    return rows
