"""Test tables for a small road network with many data quality issues. All data, valid or not, is synthetic."""

import math
import random
from datetime import date, datetime, timedelta

from speedspan.functions.traffic import WEEK_SPEED_COLUMNS, WEEK_TIME_COLUMNS
from speedspan.sources.delimited import RELATION_FILE, REPORT_FILE, VOLUME_FILE
from speedspan.sources.schemas import MEASUREMENT, NUMERIC_COLUMNS
from tests.builders import NAN, clock_text, make_file_lines, numbered, make_reading

# The last two names sort differently by code point than by UTF-16 code unit.
SEGMENTS = [
    "Segmen 99",
    "Segmen 100",
    "segmen 100",
    'Jalan "A", km 1;2',
    "#7",
    "L" * 2000,
    "\uff21",
    "\U0001f697",
]
EDGE_CASE_NAMES = [None, "", "   ", "Segmen\u00a099", "\tSEGMEN 100", "Unlisted"]
EDGE_CASE_CLOCKS = [
    None,
    "",
    "a;b",
    "2/30/2024 10000 PM",
    "3/4/2024 1:00:00 PM",
    "3/4/2024 130000 PM",
    "1/1/2000 120000 am",
]
EDGE_CASE_SPEEDS = [None, NAN, -1.0, 255.0, 0.0, 200.0, math.inf, 33.35]
EDGE_CASE_PERCENTS = [None, NAN, 50.0, 49.999, 40.0, 39.9, -20.0, math.inf]
EDGE_CASE_NUMERIC_STRINGS = [
    None,
    "",
    "  ",
    " 61 ",
    "61,5",
    "n/a",
    "1e2",
    "+70",
    "70.",
    "-0",
    "NaN",
    "70\n",
    "\u0667\u0660",
]

# The polls cross midnight, a week boundary, a time block boundary and New York's daylight saving gap.
POLL_STARTS = [
    datetime(2024, 2, 25, 23, 20),
    datetime(2024, 3, 1, 2, 5),
    datetime(2024, 3, 3, 23, 20),
    datetime(2024, 3, 10, 1, 50),
    datetime(2024, 3, 10, 23, 20),
]
POLL_SLOTS = 16
# The first section's sequence numbers cross a position block boundary.
FIRST_NOMOR = 4093


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    readings = _make_readings(rng)
    return {
        "speed_readings": readings,
        "staged_readings": _make_staged_readings(rng, readings),
        "segment_sections": _make_relation(),
        "volume_counts": _counts(rng),
        "polling_schedule": _make_schedule(),
        "relation_lines": _make_relation_files(rng),
        "volume_lines": _make_volume_files(rng),
        "report_lines": _make_report_files(rng),
    }


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: list, probability: float = 0.06
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _make_readings(rng: random.Random) -> list[dict]:
    rows = []
    for poll_start in POLL_STARTS:
        for position, segment in enumerate(SEGMENTS):
            congested = rng.random() < 0.5
            sensor_stuck = rng.random() < 0.15
            for slot in range(POLL_SLOTS):
                congested ^= rng.random() < 0.25
                slot_start = poll_start + timedelta(minutes=5 * slot)
                for _ in range(_maybe_edge_case(rng, 1, [0, 2, 3], 0.25)):
                    speed = (
                        55.5
                        if sensor_stuck
                        else round(
                            rng.uniform(*((5, 40) if congested else (60, 100))), 2
                        )
                    )
                    rows.append(
                        _make_reading(
                            rng,
                            segment,
                            slot_start,
                            speed,
                            congested,
                            road_works=position % 3 == 0,
                        )
                    )
    rows = numbered(sorted(rows, key=lambda row: row["received_at"]), first_id=-100)
    rows[-1]["reading_id"] = 2**63 - 1
    rows += rng.choices(rows, k=40) + [rows[200]] * 60
    rng.shuffle(rows)
    return rows


def _make_reading(
    rng: random.Random,
    segment: str,
    slot_start: datetime,
    speed: float,
    congested: bool,
    road_works: bool,
) -> dict:
    event_time = slot_start + timedelta(
        seconds=_maybe_edge_case(rng, 0, [1, 150, 299], 0.2)
    )
    delay = _maybe_edge_case(
        rng,
        rng.uniform(0, 60),
        [-7200, -0.5, 300, 301, 3000, 7200, 7200.5, 200_000],
        0.2,
    )
    baselines = [50 if road_works and week < 5 else 80 for week in range(12)]
    row = make_reading(
        _maybe_edge_case(rng, rng.choice([segment, f"  {segment} "]), EDGE_CASE_NAMES),
        slot_start,
        percent=_maybe_edge_case(
            rng,
            rng.uniform(*((50, 90) if congested else (0, 48))),
            EDGE_CASE_PERCENTS,
            0.12,
        ),
        speed=_maybe_edge_case(rng, speed, EDGE_CASE_SPEEDS),
        weeks=[
            _maybe_edge_case(
                rng, baseline + rng.randint(-60, 60) / 20, EDGE_CASE_SPEEDS, 0.04
            )
            for baseline in baselines
        ],
        waktu_saat_ini=_maybe_edge_case(
            rng, rng.choice(["", "0"]) + clock_text(event_time), EDGE_CASE_CLOCKS
        ),
        received_at=event_time + timedelta(seconds=delay),
    )
    week_column = rng.choice(WEEK_TIME_COLUMNS)
    row[week_column] = _maybe_edge_case(
        rng,
        row[week_column],
        [*EDGE_CASE_CLOCKS, *[row[WEEK_TIME_COLUMNS[0]].lower()] * 4],
        0.3,
    )
    return row | _maybe_edge_case(rng, {}, [dict.fromkeys(WEEK_SPEED_COLUMNS)], 0.02)


def _make_staged_readings(rng: random.Random, readings: list[dict]) -> list[dict]:
    staged_rows = []
    for staged_id, reading in enumerate(rng.choices(readings, k=150)):
        row = {name: reading[name] for name in MEASUREMENT}
        row |= {
            name: _maybe_edge_case(rng, str(reading[name]), EDGE_CASE_NUMERIC_STRINGS)
            for name in NUMERIC_COLUMNS
        }
        row["waktu_saat_ini"] = _maybe_edge_case(
            rng, row["waktu_saat_ini"], ["3/6/2024 90000 AM"], 0.2
        )
        staged_rows.append({"staged_id": staged_id**3, **row})
    return staged_rows


def _make_relation() -> list[tuple]:
    return [
        *(
            (FIRST_NOMOR + position, segment, "Ruas A")
            for position, segment in enumerate(SEGMENTS[:6])
        ),
        *(
            (position - 1, segment, "Ruas é, B;")
            for position, segment in enumerate(SEGMENTS[4:])
        ),
        (FIRST_NOMOR, SEGMENTS[0], "Ruas A"),
        (FIRST_NOMOR + 1, SEGMENTS[7], "Ruas A"),
        (2**63 - 1, SEGMENTS[0], ""),
        (-(2**63), SEGMENTS[1], ""),
        (None, SEGMENTS[2], "Ruas C"),
        (50, SEGMENTS[3], None),
        (51, None, "Ruas A"),
        (52, "", "Ruas D"),
        (53, "Unlisted ", "Ruas D"),
        (None, None, None),
        (None, None, None),
    ]


def _make_schedule() -> list[tuple]:
    """Build a schedule in which only the first section has planned polls, the last of which is not yet due."""
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    return [
        *(
            ("Ruas A", start, start + hour, "poll")
            for start in [
                *POLL_STARTS,
                POLL_STARTS[0],
                POLL_STARTS[-1] + timedelta(days=9),
            ]
        ),
        (
            "Ruas A",
            POLL_STARTS[1] + hour / 2 + microsecond,
            POLL_STARTS[1] + 30 * hour + microsecond,
            "poll",
        ),
        ("Ruas A", POLL_STARTS[2] + microsecond, POLL_STARTS[2] + hour / 3, "pause"),
        ("Ruas A", POLL_STARTS[3] + hour, POLL_STARTS[3], "pause"),
        ("Ruas A", POLL_STARTS[3], None, "pause"),
        ("Ruas A", POLL_STARTS[3], POLL_STARTS[4], None),
        ("Ruas C", POLL_STARTS[0], POLL_STARTS[0], "poll"),
        ("RUAS D", POLL_STARTS[0], POLL_STARTS[1], "poll"),
        (None, POLL_STARTS[0], POLL_STARTS[1], "poll"),
    ]


def _counts(rng: random.Random) -> list[tuple]:
    counts = [
        (
            _maybe_edge_case(rng, segment, [*EDGE_CASE_NAMES, f"{segment} "]),
            _maybe_edge_case(
                rng,
                hour,
                [None, hour + timedelta(minutes=25), hour + timedelta(microseconds=1)],
                0.2,
            ),
            _maybe_edge_case(rng, vehicle_class, [None, "", "BUS"]),
            _maybe_edge_case(rng, rng.randrange(900), [None, 0, -1]),
        )
        for poll_start in POLL_STARTS
        for hour in (
            poll_start.replace(minute=0),
            poll_start.replace(minute=0) + timedelta(hours=1),
        )
        for segment in SEGMENTS[:6]
        for vehicle_class in ("car", "car", "bus", "truck")
    ]
    max_int_counts = [
        (SEGMENTS[7], POLL_STARTS[0], vehicle_class, 2**31 - 1)
        for vehicle_class in ("car", "bus")
    ]
    return [
        *counts,
        *rng.choices(counts, k=10),
        *max_int_counts,
        (SEGMENTS[6], POLL_STARTS[0], "car", 0),
    ]


def _make_line(rng: random.Random, separator: str, *fields: str) -> str:
    fields = [
        _maybe_edge_case(rng, field.replace('"', ""), ["", f" {field[:5]}", "\\"])
        for field in fields
    ]
    fields = [
        f'"{field}"' if separator in field or rng.random() < 0.1 else field
        for field in fields
    ]
    fields = _maybe_edge_case(
        rng,
        fields,
        [[], [" "], fields[:1], fields[:2], [*fields, ""], [*fields, "x"]],
        0.15,
    )
    return separator.join(fields) + rng.choice(["", "\r"])


def _make_relation_files(rng: random.Random) -> list[dict]:
    def make_data_line() -> str:
        nomor = _maybe_edge_case(
            rng, str(rng.randrange(99)), ["-1", "007", "9" * 19, "x"], 0.3
        )
        return _make_line(
            rng,
            ";",
            nomor,
            rng.choice([*SEGMENTS[1:], "New"]),
            rng.choice(["Ruas A", "B;C"]),
        )

    issue_dates = {
        "e.csv": date(2024, 2, 26),
        "b.csv": date(2024, 3, 3),
        "c.csv": date(2024, 3, 3),
        "a.csv": date(2024, 3, 11),
    }
    return [
        line
        for name, day in issue_dates.items()
        for line in make_file_lines(
            [RELATION_FILE.header, *(make_data_line() for _ in range(14))],
            file_name=name,
            issued_on=day,
        )
    ]


def _make_volume_files(rng: random.Random) -> list[dict]:
    def make_data_line() -> str:
        malformed_hours = [
            "2024-02-30 01:00:00",
            "2024-03-10 24:00:00",
            "2024-03-10T02:00:00",
            "2024-3-1 1:00:00",
        ]
        hour = _maybe_edge_case(
            rng,
            str(rng.choice(POLL_STARTS) + timedelta(minutes=40)),
            malformed_hours,
            0.2,
        )
        vehicles = _maybe_edge_case(
            rng, str(rng.randrange(1500)), ["-1", "1.0", "9" * 10, "000000012"], 0.2
        )
        return _make_line(
            rng, ";", rng.choice(SEGMENTS), hour, rng.choice(["car", "bus"]), vehicles
        )

    return make_file_lines(
        [VOLUME_FILE.header, *(make_data_line() for _ in range(120))],
        file_name="volumes.csv",
    )


def _make_report_files(rng: random.Random) -> list[dict]:
    def make_data_line() -> str:
        minutes = rng.choice(
            ["5.0", "5", "0.5E1", " +.5 ", "0.0", "-0.0", "5.", "NaN", "5d", "1e999"]
        )
        return _make_line(
            rng, ",", rng.choice(SEGMENTS), rng.choice(["07:15", "07:20"]), minutes
        )

    timestamps = [
        f"2024-01-{day:02}_{hour:02}-00-00"
        for day in (1, 2, 3, 4, 6)
        for hour in (6, 18)
    ]
    timestamps += [
        "2024-03-10_02:30:00",
        "05-Jan-2024_10-00-00",
        "07-01-2024",
        "2024-02-30_00-00-00",
        "final",
    ]
    contents = [
        [REPORT_FILE.header, *(make_data_line() for _ in range(size))]
        for size in (0, 7, 8, 9, 10, 11, 12)
    ]
    lines = [
        line
        for folder in ("north", "North ")
        for timestamp in timestamps
        for line in make_file_lines(
            rng.choice(contents),
            folder=folder,
            file_name=f"50_percent_speed_{timestamp}.csv",
        )
    ]
    duplicate = make_file_lines(contents[1], folder="north", file_name="copy.csv")
    with_gaps = [
        {**line, "file_name": "gaps.csv", "line_no": line["line_no"] ** 6}
        for line in duplicate
    ]
    reordered = make_file_lines(
        [REPORT_FILE.header, *contents[1][:0:-1]],
        folder="north",
        file_name="reordered.csv",
    )
    return [*lines, *duplicate, *with_gaps, *reordered]
