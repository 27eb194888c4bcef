"""Generate a small dataset full of edge cases. All data, including the malformed text, is synthetic.

Keys are skewed: one user and one campaign each account for a third of the events. Timestamps tie and fall on or
just beside the cutoffs and gaps that jobs use. The data also has null and unknown ids, duplicate interest rows
and near-identical strings.
"""

import csv
import io
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from clickloom.sources.deliveries import CSV_FILES, CsvFile
from tests.builders import as_feed_row, campaign, event, user, write_tables

DEVICES = ["Mobile", "Mobile", "MOBILE", "Móbile", "Mobile ", "Desktop", "", "📺" * 20]
LOCATIONS = [
    "Peru",
    "Peru",
    "peru",
    "Perú",
    " Peru",
    "Kenya",
    "",
    " ",
    "Lima, Old",
    "Ωmega",
    "😀",
    "ｚ",
]
INTERESTS = [
    "Sports",
    "sports",
    " Sports ",
    "Sports ",
    "Cafés",
    "CAFÉS",
    "Cafes",
    "Music",
    "Pets",
    "",
    " ",
]
ADVERTISERS = [
    "Alder",
    "ALDER",
    "Álder",
    "Alder ",
    'Birch "B", Ltd',
    "",
    "😀",
    "ｚ",
    *(f"Firm {n}" for n in range(20)),
]
AMOUNTS = [
    Decimal(text) for text in ("0", "1", "1", "2", "0.0001", "0.3333", "-1", "4.5")
]
TIMESTAMPS = [
    datetime(2024, 10, 6, 2, 30),
    datetime(2024, 10, 30, 23, 47, 12),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 11, 23, 23, 47, 12),
    datetime(2024, 11, 30, 23, 47, 12),
    datetime(2024, 12, 30, 23, 47, 12),
    datetime(2024, 12, 31, 23, 47, 12),
    datetime(2025, 3, 9, 2, 30),
]
ONE_MICROSECOND = timedelta(microseconds=1)
TIME_DELTAS = [timedelta(seconds=seconds) for seconds in (0, 0, 2, 4, 600, 1800, 3600)]
EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "x",
    " 7 ",
    "+3",
    "007",
    "-0",
    "1.",
    ".5",
    "1e2",
    "1.00005",
    "NaN",
    "1e15",
    "\t1",
    "٣",
    "2147483648",
    "9223372036854775808",
    "2024-02-30",
    "2024-12-28",
    "2024-12-28 10:00+02:00",
    "2024-12-28T24:00",
    "2024-12-28T10:00:00.1234567",
    "true",
    "Non_Binary",
    "a|b",
    "é" * 20,
    "é" * 21,
    "é" * 51,
    "Age 1-2,a",
    "Age 40-20yrs,,",
    "Age 1-99999999999,a,b",
    "Age 1-2,sixteen letters!,b",
    "Campaign_Campaign_1",
]


def write(folder: Path, seed: int) -> str:
    rng = Random(seed)
    events = [
        _random_event(rng, event_number)
        for event_number in rng.sample(range(10_000), 1500)
    ] + _click_ring_events(rng)
    campaigns = [_random_campaign(rng, campaign_id) for campaign_id in range(40)]
    return write_tables(
        folder,
        ad_events=events,
        campaigns=campaigns,
        users=[_random_user(rng, user_id) for user_id in range(60)],
        user_interests=[
            {"user_id": user_id, "interest": interest}
            for user_id in range(70)
            for interest in rng.choices(INTERESTS, k=rng.randrange(8))
        ],
        delete_requests=[
            {
                "requested_at": TIMESTAMPS[0],
                "user_id": user_id,
                "campaign_id": campaign_id,
            }
            for user_id, campaign_id in [
                (3, None),
                (3, None),
                (None, 2),
                (5, 7),
                (None, None),
                (62, 999),
            ]
        ],
        raw_campaigns=_random_feed(
            rng,
            campaigns[:10]
            + [_random_campaign(rng, _skewed_id(rng, 50)) for _ in range(40)],
            150,
        ),
        raw_users=_random_feed(
            rng, [_random_user(rng, _skewed_id(rng, 90)) for _ in range(80)], 150
        ),
        raw_ad_events=_random_feed(
            rng, events[:30] + _event_versions(rng, events), 500
        ),
        csv_lines=[
            line
            for delivery_id in range(12)
            for line in _random_delivery(rng, delivery_id)
        ],
    )


def _skewed_id(rng: Random, upper_bound: int) -> int:
    return 1 if rng.random() < 1 / 3 else rng.randrange(upper_bound)


def _random_event(rng: Random, event_number: int) -> dict:
    day_offset = timedelta(days=rng.choice([0, 0, rng.randrange(20)]))
    event_ts = (
        rng.choice(TIMESTAMPS)
        + day_offset
        + rng.choice(TIME_DELTAS)
        + rng.choice([0, 0, 0, 1, -1]) * ONE_MICROSECOND
    )
    return event(
        event_number,
        user_id=None if rng.random() < 0.05 else _skewed_id(rng, 65),
        campaign_id=None if rng.random() < 0.05 else _skewed_id(rng, 44),
        event_ts=event_ts,
        device=rng.choice(DEVICES),
        bid_amount=rng.choice(AMOUNTS[:4]),
        ad_cost=rng.choice(AMOUNTS),
        was_clicked=rng.random() < 0.35,
        click_ts=rng.choice(
            [
                None,
                event_ts - ONE_MICROSECOND,
                event_ts + rng.choice(TIME_DELTAS),
                event_ts + rng.randrange(9) * ONE_MICROSECOND,
            ]
        ),
        ad_revenue=rng.choice(AMOUNTS),
    )


def _click_ring_events(rng: Random) -> list[dict]:
    """Generate coordinated clicks for click ring detection.

    The users form a chain, a clique of twelve connected to that chain, and a pair that is one shared
    campaign below the threshold.
    """
    groups = [([100 + n, 101 + n], (1, 2, 3)) for n in range(9)]
    groups += [([109, *range(120, 132)], (1, 50, 51, 52)), ([140, 141], (1, 2, 2))]
    clicks = [
        (
            user_id,
            campaign_id,
            datetime(2024, 11, 15, hour, minute, rng.choice([0, 59])),
        )
        for hour, (user_ids, campaign_ids) in enumerate(groups)
        for minute, campaign_id in enumerate(campaign_ids)
        for user_id in user_ids
    ]
    return [
        event(
            20_000 + index,
            user_id=user_id,
            campaign_id=campaign_id,
            event_ts=event_ts,
            was_clicked=True,
        )
        for index, (user_id, campaign_id, event_ts) in enumerate(clicks)
    ]


def _event_versions(rng: Random, existing_events: list[dict]) -> list[dict]:
    """Generate corrections to existing events, plus multiple versions of new events near the feed's arrival dates."""
    corrections = [
        _random_event(rng, 0) | {"event_id": row["event_id"]}
        for row in existing_events[20:60]
    ]
    new_events = [
        _random_event(rng, 30_000 + id_offset)
        | {
            "campaign_id": id_offset % 45,
            "event_ts": datetime(2025, 3, 8, 2, 30)
            + timedelta(hours=12 * (id_offset % 4)),
        }
        for id_offset in (_skewed_id(rng, 120) for _ in range(250))
    ]
    return corrections + new_events


def _random_campaign(rng: Random, campaign_id: int) -> dict:
    dates = [
        date(2024, 10, 1),
        date(2024, 11, 30),
        date(2024, 12, 30),
        date(2025, 3, 31),
    ]
    return campaign(
        campaign_id,
        advertiser_name=rng.choice(ADVERTISERS),
        campaign_start_date=rng.choice(dates[:3]),
        campaign_end_date=rng.choice(dates[1:]),
        ad_slot_size=rng.choice(["300x250", "300X250", ""]),
        budget=Decimal(rng.choice([0, 5, 10, 10, 20, 300])),
        target_age_min=rng.choice([18, 25, 35]),
        target_age_max=rng.choice([25, 34, 60]),
        target_interest=rng.choice(INTERESTS),
        target_location=rng.choice(LOCATIONS[:8]),
    )


def _random_user(rng: Random, user_id: int) -> dict:
    return user(
        user_id,
        age=rng.choice([-3, 0, 18, 24, 25, 30, 34, 35, 60]),
        gender=rng.choice(["Male", "Female", "Non-Binary"]),
        user_location=rng.choice(LOCATIONS),
        interests=",".join(rng.sample(INTERESTS, rng.randrange(4))),
    )


def _random_feed(rng: Random, versions: list[dict], num_rows: int) -> list[dict]:
    rows = []
    for row_id in range(num_rows):
        received_at = (
            datetime(2025, 3, 8, 2, 30)
            + timedelta(hours=12 * rng.randrange(8))
            + rng.randrange(2) * ONE_MICROSECOND
        )
        row = as_feed_row(row_id, rng.choice(versions), received_at)
        if "event_id" in row:
            event_uuid = uuid.UUID(row["event_id"])
            row["event_id"] = rng.choice(
                [
                    event_uuid.hex,
                    event_uuid.urn,
                    f"{{{event_uuid}}}",
                    str(event_uuid).upper(),
                ]
            )
            row["advertiser_name"] = rng.choice([None, *ADVERTISERS[:6]])
            row["ad_slot_size"] = rng.choice([None, "", "300x250"])
        if "interests" in row and rng.random() < 0.3:
            row["interests"] += rng.choice([",Music,Music", ",", "," + "x" * 21])
        rows.append(_corrupt_random_field(rng, row) if rng.random() < 0.3 else row)
    return rows


def _corrupt_random_field(rng: Random, row: dict) -> dict:
    return row | {rng.choice(list(row)[2:]): rng.choice(EDGE_CASE_VALUES)}


def _random_delivery(rng: Random, delivery_id: int) -> list[dict]:
    """Generate the CSV lines of one delivery.

    Deliveries 0 to 3 have malformed rows throughout, 4 to 9 each have one defect or edge case, and the rest are clean.
    """
    ids = range(delivery_id * 8, delivery_id * 8 + 10)
    campaigns = [_random_campaign(rng, campaign_id) for campaign_id in ids]
    users = [_random_user(rng, user_id) for user_id in ids]
    events = [
        _random_event(rng, delivery_id * 38 + index)
        | {"user_id": rng.choice(ids), "campaign_id": rng.choice(ids)}
        for index in range(40)
    ]
    if delivery_id == 4:
        events += [events[5]] * 30
    if delivery_id == 5:
        events[5]["user_id"] = 5
    if delivery_id == 6:
        users[3]["interests"] = "Pets,Pets"
    files = {
        csv_file.name: dict(
            enumerate(_csv_lines(rng, csv_file, rows, faulty=delivery_id < 4), start=1)
        )
        for csv_file, rows in zip(CSV_FILES, (campaigns, users, events))
    }
    if delivery_id == 7:
        del files["ad_events.csv"][1]
    if delivery_id == 8:
        files = {"notes.txt": {1: "UserID", 2: "1"}}
    if delivery_id == 9:
        files["users.csv"][1] = ""
    return [
        {
            "delivery_id": delivery_id,
            "file_name": file_name,
            "line_no": line_no,
            "line": line,
        }
        for file_name, lines in files.items()
        for line_no, line in lines.items()
    ]


def _csv_lines(
    rng: Random, csv_file: CsvFile, typed_rows: list[dict], faulty: bool
) -> list[str]:
    def format_line(fields: list[str]) -> str:
        if not csv_file.quoted:
            return rng.choice(["", " \t"]) + ",".join(fields)
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="",
        ).writerow(fields)
        return buffer.getvalue()

    headers = csv_file.headers | {"extra": "Extra"}
    columns = rng.sample(list(headers), len(headers))
    if rng.random() < 0.3:
        columns = [name for name in columns if name not in ("interests", "click_ts")]
    lines = [format_line([headers[name] for name in columns])]
    for typed_row in typed_rows:
        row = as_feed_row(0, typed_row)
        row = _corrupt_random_field(rng, row) if faulty and rng.random() < 0.25 else row
        lines.append(format_line([row.get(name) or "" for name in columns]))
    lines.insert(3, "")
    return lines + ([lines[0], lines[1], lines[2] + ",", "1,2", " "] if faulty else [])
