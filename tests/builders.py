"""Builders for small test tables and CSV deliveries. Unspecified columns get default values."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clickloom import schema
from clickloom.schema import Table

TABLES = {
    table.name: table for table in vars(schema).values() if isinstance(table, Table)
}
DEFAULT_TIMESTAMP = datetime(2024, 12, 15, 12)


def event(number: int, **columns) -> dict:
    return {
        "event_id": f"{number:032x}",
        "user_id": 1,
        "campaign_id": 1,
        "event_ts": DEFAULT_TIMESTAMP,
        "device": "Mobile",
        "bid_amount": Decimal(2),
        "ad_cost": Decimal(1),
        "was_clicked": False,
        "click_ts": None,
        "ad_revenue": Decimal(0),
    } | columns


def campaign(campaign_id: int, **columns) -> dict:
    return {
        "campaign_id": campaign_id,
        "advertiser_name": "Alder",
        "campaign_name": f"Campaign_{campaign_id}",
        "campaign_start_date": date(2024, 10, 1),
        "campaign_end_date": date(2025, 1, 31),
        "ad_slot_size": "300x250",
        "budget": Decimal(10),
        "remaining_budget": Decimal(5),
        "target_age_min": 18,
        "target_age_max": 40,
        "target_interest": "Sports",
        "target_location": "Peru",
    } | columns


def user(user_id: int, **columns) -> dict:
    return {
        "user_id": user_id,
        "age": 30,
        "gender": "Female",
        "user_location": "Peru",
    } | columns


def as_feed_row(
    row_id: int, typed_row: dict, received_at: datetime = DEFAULT_TIMESTAMP, **overrides
) -> dict:
    """Convert a typed table row to its raw feed format."""
    raw_fields = {
        name: "" if value is None else str(value) for name, value in typed_row.items()
    }
    if "event_id" in typed_row:
        raw_fields["campaign_name"] = f"Campaign_{typed_row['campaign_id']}"
    elif "budget" in typed_row:
        raw_fields["targeting_criteria"] = (
            "Age {target_age_min}-{target_age_max},{target_interest},{target_location}".format(
                **typed_row
            )
        )
    return {"row_id": row_id, "received_at": received_at} | raw_fields | overrides


def write_file(path: Path, table: Table, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write the given rows as Parquet tables in ``folder`` and return its path. Unspecified tables are empty."""
    for name, table in TABLES.items():
        write_file(folder / f"{name}.parquet", table, rows.pop(name, []))
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def write_delivery(folder: Path, **texts: str) -> str:
    """Write a delivery with one CSV file per keyword argument and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in texts.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder)
