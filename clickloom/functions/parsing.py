"""Parse string fields into typed values. Malformed input returns null instead of raising an error.

Spark's casts accept more than the feeds allow (``2024`` as a timestamp, tabs around a number), so input
is validated with a regex first. Patterns end in ``\\z`` because ``$`` would accept a trailing newline.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.schema import GENDERS, MONEY

_INTEGER = r"[+-]?[0-9]+"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?"
_ZONE = r"Z|[+-][0-9]{2}:[0-9]{2}"
_TARGETING = r"^Age ([0-9]++)-([0-9]++)[^,]*+,([^,]*+),([^,]*+)\z"


def parse_id(text: Column) -> Column:
    """Parse a 64-bit integer from an optional sign and ASCII digits, allowing surrounding spaces."""
    return F.when(text.rlike(rf"^ *{_INTEGER} *\z"), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer using the same format as :func:`parse_id`."""
    return parse_id(text).try_cast("int")


def parse_money(text: Column) -> Column:
    """Parse a decimal with an optional exponent, rounding half away from zero to four decimal places."""
    # The decimal cast fully expands exponents, so it hangs or fails on values such as 1e-99999999.
    magnitude = F.abs(text.try_cast("double"))
    scientific = F.when(magnitude < 1e-5, F.lit(0).cast(MONEY)).when(
        magnitude < 1e15, text.try_cast(MONEY)
    )
    return F.when(text.rlike(rf"^ *{_NUMBER} *\z"), text.try_cast(MONEY)).when(
        text.rlike(rf"^ *{_NUMBER}[eE]{_INTEGER} *\z"), scientific
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(rf"^{_DATE}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date with an optional time. Any time zone suffix is dropped without conversion."""
    local_timestamp = F.when(
        text.rlike(rf"^{_DATE}(?:[T ]{_TIME})?\z"), text
    ).otherwise(F.regexp_extract(text, rf"^({_DATE}[T ]{_TIME})(?:{_ZONE})\z", 1))
    return local_timestamp.try_cast("timestamp_ntz")


def parse_flag(text: Column) -> Column:
    """Return true only for the exact string ``True``. Anything else is false, including ``true``, ``1`` and null."""
    return text.eqNullSafe("True")


def parse_event_id(text: Column) -> Column:
    """Normalize a UUID to 32 lowercase hex digits, stripping hyphens, braces and any ``urn:uuid:`` prefix."""
    is_wrapped = text.startswith("urn:") | text.startswith("{")
    unwrapped = F.when(
        is_wrapped, F.regexp_replace(text, r"^(?:urn:uuid:)?(?:\{(.*)\}\z)?", "$1")
    ).otherwise(text)
    return F.lower(
        F.regexp_substr(F.replace(unwrapped, F.lit("-")), F.lit(r"^[0-9a-fA-F]{32}\z"))
    )


def parse_campaign_name(text: Column) -> Column:
    """Extract the ID from an event's campaign name: ``Campaign_12`` and ``12`` both return 12."""
    prefix = "Campaign_"
    return parse_id(
        F.when(
            text.startswith(prefix), F.substr(text, F.lit(len(prefix) + 1))
        ).otherwise(text)
    )


def parse_device(text: Column) -> Column:
    """Normalize a device name by replacing each ``|`` with ``;``."""
    return F.replace(text, F.lit("|"), F.lit(";"))


def parse_gender(text: Column) -> Column:
    """Parse one of the ``GENDERS`` values, normalizing ``Non_Binary`` to ``Non-Binary``."""
    return F.when(text.isin(*GENDERS), text).when(text == "Non_Binary", "Non-Binary")


def parse_targeting(text: Column) -> Column:
    """Parse a string like ``Age 18-25,Sports,Peru`` into a struct of the four target columns, without trimming."""
    min_age, max_age, interest, location = (
        F.regexp_extract(text, _TARGETING, group) for group in (1, 2, 3, 4)
    )
    min_age = min_age.try_cast("int")
    max_age = max_age.try_cast("int")
    return F.when(
        min_age.isNotNull() & max_age.isNotNull(),
        F.struct(
            min_age.alias("target_age_min"),
            max_age.alias("target_age_max"),
            interest.alias("target_interest"),
            location.alias("target_location"),
        ),
    )


def parse_interests(text: Column) -> Column:
    """Split a comma-separated list without trimming. Empty or null input returns ``['']``."""
    return F.split(F.coalesce(text, F.lit("")), ",")
