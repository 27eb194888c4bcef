"""Table definitions: schemas, keys and value constraints."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
# Use exact decimals for money so that sums, ranks and threshold checks do not depend on row order.
MONEY = DecimalType(18, 4)

GENDERS = ("Male", "Female", "Non-Binary")

# All other columns in the stored tables must be non-null.
OPTIONAL_COLUMNS = ("click_ts",)

# Maximum length of each string column, in characters.
TEXT_LIMITS = {
    "advertiser_name": 50,
    "campaign_name": 30,
    "ad_slot_size": 11,
    "target_interest": 15,
    "target_location": 50,
    "user_location": 30,
    "interest": 20,
    "device": 20,
}


@dataclass(frozen=True)
class Table:
    """A table definition. Each of ``parents`` is referenced by a foreign key named after that parent's primary key."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def _raw_feed_table(name: str, field_names: str) -> Table:
    return Table(
        name,
        _build_schema(
            row_id=ID, received_at=TIME, **dict.fromkeys(field_names.split(), TEXT)
        ),
        ("row_id",),
    )


CAMPAIGNS = Table(
    "campaigns",
    _build_schema(
        campaign_id=ID,
        advertiser_name=TEXT,
        campaign_name=TEXT,
        campaign_start_date=DateType(),
        campaign_end_date=DateType(),
        ad_slot_size=TEXT,
        budget=MONEY,
        remaining_budget=MONEY,
        target_age_min=IntegerType(),
        target_age_max=IntegerType(),
        target_interest=TEXT,
        target_location=TEXT,
    ),
    key=("campaign_id",),
)
USERS = Table(
    "users",
    _build_schema(user_id=ID, age=IntegerType(), gender=TEXT, user_location=TEXT),
    key=("user_id",),
)
USER_INTERESTS = Table(
    "user_interests",
    _build_schema(user_id=ID, interest=TEXT),
    key=("user_id", "interest"),
    parents=(USERS,),
)
AD_EVENTS = Table(
    "ad_events",
    _build_schema(
        event_id=TEXT,
        user_id=ID,
        campaign_id=ID,
        event_ts=TIME,
        device=TEXT,
        bid_amount=MONEY,
        ad_cost=MONEY,
        was_clicked=BooleanType(),
        click_ts=TIME,
        ad_revenue=MONEY,
    ),
    key=("event_id",),
    parents=(USERS, CAMPAIGNS),
)
# In dependency order: parent tables come before their children.
STORED_TABLES = (CAMPAIGNS, USERS, USER_INTERESTS, AD_EVENTS)

RAW_CAMPAIGNS = _raw_feed_table(
    "raw_campaigns",
    "campaign_id advertiser_name campaign_name campaign_start_date campaign_end_date "
    "targeting_criteria ad_slot_size budget remaining_budget",
)
RAW_USERS = _raw_feed_table(
    "raw_users", "user_id age gender user_location interests signup_date"
)
RAW_AD_EVENTS = _raw_feed_table(
    "raw_ad_events",
    "event_id advertiser_name campaign_name targeting_criteria ad_slot_size user_id device "
    "event_ts bid_amount ad_cost was_clicked click_ts ad_revenue",
)

DELETE_REQUESTS = Table(
    "delete_requests", _build_schema(requested_at=TIME, user_id=ID, campaign_id=ID)
)
CSV_LINES = Table(
    "csv_lines",
    _build_schema(delivery_id=ID, file_name=TEXT, line_no=ID, line=TEXT),
    key=("delivery_id", "file_name", "line_no"),
)
