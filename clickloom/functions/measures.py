"""Ad delivery metrics: four event aggregates and the ratios derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

TOTAL_COLUMNS = ("total_impressions", "total_clicks", "total_spending", "total_revenue")


def impressions() -> Column:
    """Count impressions, one per event."""
    return F.count("*").alias("total_impressions")


def clicks() -> Column:
    """Count events where ``was_clicked`` is true, regardless of the click timestamp."""
    return F.count_if("was_clicked").alias("total_clicks")


def spending() -> Column:
    """Sum the cost of all impressions, whether or not they were clicked."""
    return F.sum("ad_cost").alias("total_spending")


def revenue() -> Column:
    return F.sum("ad_revenue").alias("total_revenue")


def sum_columns(*names: str) -> list[Column]:
    """Sum pre-aggregated columns, preserving their names."""
    return [F.sum(name).alias(name) for name in names]


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null when the denominator is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    return safe_divide(numerator, denominator) * 100


def click_through_rate() -> Column:
    """Return ``total_clicks`` as a percentage of ``total_impressions``, rounded half up to four decimal places.

    Rounding uses integer division so that floating-point error cannot affect ties.
    """
    num_clicks = F.col("total_clicks").cast("decimal(20,0)")
    num_impressions = F.col("total_impressions")
    return (
        F.call_function(
            "div", num_clicks * 2_000_000 + num_impressions, num_impressions * 2
        )
        / 10_000
    )


def cost_per_click() -> Column:
    return safe_divide("total_spending", "total_clicks")


def cost_per_mille() -> Column:
    return safe_divide("total_spending", "total_impressions") * 1000


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Apply this last so monetary sums and comparisons stay exact."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
