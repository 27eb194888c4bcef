"""End-to-end tests from CSV ingestion to reports. The deliveries are synthetic and include deliberate errors."""

import csv
import gzip
import io
import zlib
from datetime import datetime
from pathlib import Path

import pytest

from clickloom.plans import checks, inbox, load, reports, strict_load, tables
from clickloom.schema import AD_EVENTS, STORED_TABLES
from clickloom.session import setting
from clickloom.sources import deliveries
from clickloom.sources.store import Store
from tests.builders import write_delivery
from tests.compare import assert_same_rows, collect_sorted

CAMPAIGNS = """\
CampaignID,AdvertiserName,CampaignName,CampaignStartDate,CampaignEndDate,TargetingCriteria,AdSlotSize,Budget,\
RemainingBudget
1,Alder,Campaign_1,2024-10-01,2025-01-31,"Age 18-25,Sports,Peru",300x250,10.00,1.00
2,Alder,Campaign_2,2024-10-01,2025-01-31,"Age 26-40,Travel,Peru",728x90,5.00,1.00
3,Birch,Campaign_3,2024-11-01,2024-12-31,"Age 30-55,Music,Kenya",300x250,2.00,0.00
4,Cedar,Campaign_4,2024-11-01,2024-12-31,"Age 21-35, Books, Japan",160x600,50.00,50.00
"""
USERS = """\
UserID,Age,Gender,Location,Interests,SignupDate
1,22,Female,Peru,"Sports,Travel",2023-01-05
2,35,Male,Kenya,Music,2023-02-06
3,41,Non_Binary,Peru,,2023-03-07
"""
EVENT_ID_PREFIX = "00000000-0000-4000-8000-00000000000"
EVENTS = f"""\
EventID,AdvertiserName,CampaignName,UserID,Device,Timestamp,BidAmount,AdCost,WasClicked,ClickTimestamp,AdRevenue
{EVENT_ID_PREFIX}1,Alder,Campaign_1,1,Mobile,2024-11-30T23:47:11,101.00,100.00,True,2024-11-30T23:47:30,50.00
{EVENT_ID_PREFIX}2,Alder,Campaign_1,1,Mobile,2024-11-30T23:47:12,2.50,2.00,True,2024-11-30T23:47:40,5.00
{EVENT_ID_PREFIX}3,Alder,Campaign_1,2,Desktop,2024-12-05 08:00:00,3.50,3.00,False,,0.00
{EVENT_ID_PREFIX}4,Alder,Campaign_1,3,Mobile,2024-12-10T09:00:00,4.50,4.00,true,,0.00
{EVENT_ID_PREFIX}5,Alder,Campaign_2,1,Desktop,2024-12-15T10:00:00,1.50,1.00,True,2024-12-15T10:00:05,2.00
{EVENT_ID_PREFIX}6,Alder,Campaign_2,2,Mobile,2025-01-02T11:00:00,3.50,3.00,True,,4.00
{EVENT_ID_PREFIX}7,Birch,Campaign_3,3,TV|Box,2024-12-20T12:00:00,2.50,2.00,False,,0.00
"""
VALID_DELIVERY = {"campaigns": CAMPAIGNS, "users": USERS, "ad_events": EVENTS}
VALID_DELIVERY_COUNTS = [
    ("ad_events", 7, 7, 0, 0, 0),
    ("campaigns", 4, 4, 0, 0, 0),
    ("user_interests", 4, 4, 0, 0, 0),
    ("users", 3, 3, 0, 0, 0),
]
INVALID_USERS = """\
Interests,UserID,Location,Gender,Age
"Pets,Pets,Cars",4,Peru,Male,30
Pets,5,Peru,Unknown,30
Chess,3,Peru,Male,30
Pets,6,Peru
"""
INVALID_EVENTS = f"""\
UserID,CampaignName,EventID,Device,Timestamp,BidAmount,AdCost,AdRevenue
4,1,{EVENT_ID_PREFIX}8,Mobile,2024-12-01,1,1,0
5,1,{EVENT_ID_PREFIX}9,Mobile,2024-12-01,1,1,0
4,1,{EVENT_ID_PREFIX}7,Mobile,2024-12-01,1,1,0
4,1,{EVENT_ID_PREFIX}a,Mobile,2024-12-01,1,abc,
"""


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return the store and report rows from an uninterrupted load of the valid delivery."""
    base_dir = tmp_path_factory.mktemp("loaded")
    report_rows = load.load_and_report(
        spark, write_delivery(base_dir / "in", **VALID_DELIVERY), base_dir / "out"
    )
    return Store(spark, base_dir / "out"), report_rows


def test_reports_match_hand_computed_values_and_order(loaded):
    store, report_rows = loaded

    def read_report(name):
        return [tuple(row) for row in store.read(name).collect()]

    assert read_report("campaign_performance") == [(2, 100.0), (1, 33.3333)]
    assert read_report("advertiser_spending") == [("Alder", 13.0), ("Birch", 2.0)]
    assert read_report("cost_efficiency") == [("Peru", 5.5, 2500.0)]
    assert read_report("regional_analysis") == [("Peru", 7.0), ("Kenya", 4.0)]
    assert read_report("user_engagement") == [(1, 2), (2, 1)]
    assert sorted(read_report("budget_consumption")) == [(1, 9.0, 10.0), (3, 2.0, 2.0)]
    assert sorted(read_report("device_performance")) == [
        ("Desktop", 50.0),
        ("Mobile", 66.6667),
    ]
    assert report_rows.count() == 13


def test_tables_match_schema_and_events_are_partitioned_by_date(loaded):
    store, _ = loaded
    for table in STORED_TABLES:
        assert store.read(table.name).select(*table.columns).schema == table.schema
    assert (
        collect_sorted(store.read(load.LOAD_COUNTS).drop("load_no"))
        == VALID_DELIVERY_COUNTS
    )
    assert collect_sorted(store.read("user_interests")) == [
        (1, "Sports"),
        (1, "Travel"),
        (2, "Music"),
        (3, ""),
    ]
    assert collect_sorted(store.read("campaigns"), "campaign_id", "target_interest")[
        -1
    ] == (4, " Books")
    assert collect_sorted(store.read("ad_events"), "device")[-1] == ("TV;Box",)
    assert len(store.folders("ad_events")) == 6


def test_incremental_load_validates_against_existing_rows(spark, tmp_path):
    source = tmp_path / "in"
    destination = tmp_path / "out"
    write_delivery(source / "first", **VALID_DELIVERY)
    assert (
        collect_sorted(load.load_dataset(spark, source, destination))
        == VALID_DELIVERY_COUNTS
    )

    write_delivery(source / "second", users=INVALID_USERS, ad_events=INVALID_EVENTS)
    assert collect_sorted(load.load_dataset(spark, source, destination)) == [
        ("ad_events", 4, 1, 1, 1, 1),
        ("campaigns", 0, 0, 0, 0, 0),
        ("user_interests", 5, 2, 0, 2, 1),
        ("users", 4, 1, 2, 1, 0),
    ]
    quarantined = (
        Store(spark, destination)
        .read(load.QUARANTINE)
        .where("table_name = 'ad_events'")
    )
    lines = INVALID_EVENTS.splitlines()
    assert collect_sorted(
        quarantined, "line_no", "delivery_id", "reason", "faults", "line"
    ) == [
        (3, "second", "orphan", None, lines[2]),
        (4, "second", "duplicate", None, lines[3]),
        (
            5,
            "second",
            "unsound",
            {"ad_cost": "malformed", "ad_revenue": "missing"},
            lines[4],
        ),
    ]


def test_load_resumed_after_every_step_matches_uninterrupted_load(
    spark, tmp_path, loaded
):
    source = write_delivery(tmp_path / "in", **VALID_DELIVERY)
    destination = tmp_path / "out"
    event_counts, previous_mtimes = [], {}
    while (
        counts := load.load_dataset(
            spark, source, destination, event_batches=3, max_steps=1
        )
    ) is None:
        assert previous_mtimes.items() <= get_file_mtimes(destination).items()
        previous_mtimes = get_file_mtimes(destination)
        event_counts.append(Store(spark, destination).read(AD_EVENTS.name).count())

    assert any(0 < count < 7 for count in event_counts)
    assert collect_sorted(counts) == VALID_DELIVERY_COUNTS
    for table in STORED_TABLES:
        assert_same_rows(
            Store(spark, destination).read(table.name), loaded[0].read(table.name)
        )
    final_mtimes = get_file_mtimes(destination)
    assert (
        collect_sorted(load.load_dataset(spark, source, destination))
        == VALID_DELIVERY_COUNTS
    )
    assert get_file_mtimes(destination) == final_mtimes


def test_uncommitted_events_are_invisible_after_crash_and_not_duplicated_on_retry(
    spark, tmp_path, monkeypatch
):
    source = write_delivery(tmp_path / "in", **VALID_DELIVERY)
    destination = tmp_path / "out"
    original_publish = Store._publish

    def fail_after_event_write(store):
        if store.root == str(destination) and store.folders(AD_EVENTS.name):
            raise OSError("stopped by the test")
        original_publish(store)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Store, "_publish", fail_after_event_write)
        load.load_dataset(spark, source, destination)
    assert list((destination / "ad_events").rglob("*.parquet"))
    assert Store(spark, destination).read(AD_EVENTS.name).isEmpty()
    assert (
        collect_sorted(load.load_dataset(spark, source, destination))
        == VALID_DELIVERY_COUNTS
    )

    tables.drop_tables(spark, destination)
    assert Store(spark, destination).names == []
    assert Store(spark, destination).progress == {}


def test_resumed_load_reparses_source_if_staged_files_are_missing(spark, tmp_path):
    source = write_delivery(tmp_path / "in", **VALID_DELIVERY)
    destination = tmp_path / "out"
    load.load_dataset(spark, source, destination, max_steps=2)
    staging_dir = destination / Store(spark, destination).progress["load"]["staging"]
    for path in (staging_dir / "ad_events").rglob("*.parquet"):
        path.unlink()
    assert (
        collect_sorted(load.load_dataset(spark, source, destination))
        == VALID_DELIVERY_COUNTS
    )
    assert Store(spark, destination).unused_folders() == [str(staging_dir)]


def test_strict_load_stores_no_rows_from_rejected_deliveries(spark, tmp_path):
    file_overrides = {
        "clean": {},
        "same keys": {},
        "repeated": {"users": USERS + USERS.splitlines()[1]},
        "no parents": {"campaigns": ""},
        "bad + repeated": {"users": INVALID_USERS},
    }
    for name, files in file_overrides.items():
        write_delivery(tmp_path / "in" / name, **VALID_DELIVERY | files)
    write_delivery(tmp_path / "in" / "empty")

    assert collect_sorted(
        strict_load.load_dataset_strict(spark, tmp_path / "in", tmp_path / "out")
    ) == [
        ("bad + repeated", False, "unsound", 0, 0, 0, 0),
        ("clean", True, None, 4, 3, 4, 7),
        ("empty", True, None, 0, 0, 0, 0),
        ("no parents", False, "orphan", 0, 0, 0, 0),
        ("repeated", False, "duplicate", 0, 0, 0, 0),
        ("same keys", True, None, 4, 3, 4, 7),
    ]
    for table in STORED_TABLES:
        table_df = Store(spark, tmp_path / "out").read(table.name)
        assert set(collect_sorted(table_df, "delivery_id")) == {
            ("clean",),
            ("same keys",),
        }


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    source = tmp_path / "in"
    write_delivery(
        source / "a",
        users='﻿"Age",UserID,Other,Location\r\n30,1,x," Lima, ""Old"""\r\n\r\n1,2\r\n',
    )
    write_delivery(source / "a" / "_backup", users=USERS)
    write_delivery(
        source / "day=b" / "users.csv",
        one="UserID,Age\n2,\nUserID,Age",
        two="Age,UserID\n40,3\n",
    )
    write_delivery(source / "c", old_users=USERS)
    (source / "c" / "users.csv.gz").write_bytes(gzip.compress(b"UserID\n4\n"))

    users = load.scan_csv(spark, source, "users.csv", tmp_path / "out")
    assert collect_sorted(users, "delivery_id", "user_id", "age", "user_location") == [
        ("a", "1", "30", ' Lima, "Old"'),
        ("b", "2", "", None),
        ("b", "3", "40", None),
        ("b", "UserID", "Age", None),
        ("c", "4", None, None),
    ]
    assert collect_sorted(
        Store(spark, tmp_path / "out").read("users_set_aside"), "line_no", "line"
    ) == [(4, "1,2")]


def test_file_split_across_partitions_preserves_header_and_line_numbers(
    spark, tmp_path
):
    line_numbers = range(2, 3000)
    source = write_delivery(
        tmp_path, users="Age,UserID\n" + "".join(f"0,{n}\n" for n in line_numbers)
    )
    files = deliveries.find_files(spark, source)
    with setting(spark, "spark.sql.files.maxPartitionBytes", 1000):
        with deliveries.open_records(spark, files, deliveries.USERS_CSV) as records:
            assert records.rdd.getNumPartitions() > 1
            assert collect_sorted(records, "line_no", "user_id") == [
                (n, str(n)) for n in line_numbers
            ]


def test_check_deliveries_reports_malformed_lines(spark, tmp_path):
    source = write_delivery(tmp_path, users=INVALID_USERS, ad_events=INVALID_EVENTS)
    violations = checks.check_deliveries(spark, source)
    assert collect_sorted(violations, "line_no", "column_name", "fault") == [
        (5, "", "field_count"),
        (5, "AdCost", "malformed"),
    ]


def test_empty_source_produces_empty_reports_with_expected_columns(spark, tmp_path):
    result = load.load_and_report(
        spark, write_delivery(tmp_path / "in"), tmp_path / "out", datetime(2030, 1, 1)
    )
    assert result.isEmpty()
    [report_dir] = Store(spark, tmp_path / "out").folders("cost_efficiency")
    assert spark.read.parquet(report_dir).columns == [
        "target_location",
        "avg_cpc",
        "avg_cpm",
    ]


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load.load_dataset(spark, tmp_path / "nowhere", tmp_path / "out")


def test_multiline_preserves_quoted_newlines_across_partitions(
    spark, tmp_path, tiny_slices
):
    user_locations = [
        (str(n), ["Lima", 'Old\n"Town"', "\n\n,\n"][n % 3]) for n in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("UserID", "Location"), *user_locations])
    with setting(spark, "spark.sql.files.maxPartitionBytes", 500):
        users = load.scan_csv(
            spark,
            write_delivery(tmp_path, users=buffer.getvalue()),
            "users.csv",
            multiline=True,
        )
    assert collect_sorted(users, "user_id", "user_location") == sorted(user_locations)


def test_delivery_discovery_supports_nested_directories_and_spark_codecs(
    spark, tmp_path
):
    source = tmp_path / "in [1]"
    write_delivery(source / "month=12" / "day=01", users="UserID\n1\n")
    delivery_dir = Path(write_delivery(source / "month=12" / "50% + {more}"))
    (delivery_dir / "users.csv.deflate").write_bytes(zlib.compress(b"UserID\n2\n"))
    users = load.scan_csv(spark, source, "users.csv")
    assert collect_sorted(users, "delivery_id", "user_id") == [
        ("12/01", "1"),
        ("12/50% + {more}", "2"),
    ]


@pytest.mark.parametrize(
    ("stray", "problem"),
    [
        ("users.csv", "further deliveries"),
        ("a/users.csv.gz", "same file twice"),
        ("b/users.csv.zip", "cannot read"),
        ("day=a/users.csv", "both the delivery"),
    ],
)
def test_rejects_ambiguous_or_unsupported_source(spark, tmp_path, stray, problem):
    write_delivery(tmp_path / "in" / "a", **VALID_DELIVERY)
    (tmp_path / "in" / stray).parent.mkdir(exist_ok=True)
    (tmp_path / "in" / stray).write_text(USERS)
    with pytest.raises(ValueError, match=problem):
        load.load_dataset(spark, tmp_path / "in", tmp_path / "out")
    assert Store(spark, tmp_path / "out").names == []


def test_late_arriving_file_is_loaded_on_next_run(spark, tmp_path):
    source = write_delivery(tmp_path / "in", campaigns=CAMPAIGNS, users=USERS)
    load.load_dataset(spark, source, tmp_path / "out")
    write_delivery(tmp_path / "in", ad_events=EVENTS)
    counts = collect_sorted(load.load_dataset(spark, source, tmp_path / "out"))
    assert [row for row in counts if row[1]] == [("ad_events", 7, 7, 0, 0, 0)]


def test_strict_loads_append_and_reads_require_delivery_id(spark, tmp_path):
    for name in ("monday", "tuesday"):
        strict_load.load_dataset_strict(
            spark, write_delivery(tmp_path / name, **VALID_DELIVERY), tmp_path / "out"
        )
    assert Store(spark, tmp_path / "out").read(AD_EVENTS.name).count() == 14
    assert collect_sorted(
        reports.advertiser_spending(spark, f"{tmp_path}/out#monday")
    ) == [("Alder", 13.0), ("Birch", 2.0)]
    for invalid_path in ("out", "out#sunday"):
        with pytest.raises(ValueError, match="name one accepted delivery"):
            reports.advertiser_spending(spark, f"{tmp_path}/{invalid_path}")


def test_new_deliveries_are_validated_as_if_loaded_sequentially(spark, tmp_path):
    source = tmp_path / "in"
    destination = tmp_path / "out"
    write_delivery(
        source / "8",
        campaigns=CAMPAIGNS,
        users=USERS + USERS.splitlines()[1],
        ad_events=EVENTS,
    )
    write_delivery(source / "9", users=USERS.replace("Music", "Chess"))
    write_delivery(source / "10", ad_events=EVENTS)
    expected = [
        ("10", "ad_events", 7, 3, 0, 4, 0, 0),
        ("8", "ad_events", 7, 4, 0, 0, 0, 3),
        ("8", "campaigns", 4, 4, 0, 0, 0, 0),
        ("8", "user_interests", 6, 2, 0, 0, 4, 0),
        ("8", "users", 4, 2, 0, 0, 2, 0),
        ("9", "user_interests", 4, 3, 0, 1, 0, 0),
        ("9", "users", 3, 1, 0, 2, 0, 0),
    ]
    assert (
        collect_sorted(inbox.load_new_deliveries(spark, source, destination))
        == expected
    )
    store = Store(spark, destination)
    final_mtimes = get_file_mtimes(destination)
    assert [store.read(name).count() for name in (AD_EVENTS.name, load.QUARANTINE)] == [
        7,
        16,
    ]
    assert (
        collect_sorted(inbox.load_new_deliveries(spark, source, destination))
        == expected
    )
    assert get_file_mtimes(destination) == final_mtimes
