"""Click-through rate confidence intervals and device-mix adjustment."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.measures import coalesce_zero, percent, safe_divide
from clickloom.functions.times import DEFAULT_ANCHOR
from clickloom.operators.graph import BipartiteGraph
from clickloom.operators.reports import totals_by_campaign, trailing_months
from clickloom.schema import AD_EVENTS
from clickloom.sources.scratch import materialize
from clickloom.sources.tables import read_table


def campaign_ctr_confidence(
    spark: SparkSession,
    data_dir: str,
    anchor: datetime = DEFAULT_ANCHOR,
    z: float = 1.96,
) -> DataFrame:
    """Report a confidence interval for each campaign's click-through rate in the trailing month."""
    return compute_wilson_intervals(
        trailing_months(read_table(spark, data_dir, AD_EVENTS), anchor), z
    )


def compute_wilson_intervals(events: DataFrame, z: float = 1.96) -> DataFrame:
    """Compute Wilson score intervals as percentages. They remain valid for a single impression or zero clicks."""
    impressions = F.col("total_impressions")
    clicks = F.col("total_clicks")
    centre = clicks + z**2 / 2
    margin = z * F.sqrt(clicks / impressions * (impressions - clicks) + z**2 / 4)
    return totals_by_campaign(events).select(
        "campaign_id",
        impressions,
        clicks,
        F.when(clicks == 0, 0.0)
        .otherwise(percent(centre - margin, impressions + z**2))
        .alias("ctr_low"),
        F.when(clicks == impressions, 100.0)
        .otherwise(percent(centre + margin, impressions + z**2))
        .alias("ctr_high"),
    )


def adjusted_campaign_ctr(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Adjust each campaign's click-through rate for its device mix."""
    return compute_device_adjusted_ctr(
        read_table(spark, data_dir, AD_EVENTS), iterations
    )


def compute_device_adjusted_ctr(events: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit click probability as campaign rate times device factor, using alternating updates.

    The adjusted rate is the campaign's expected click-through rate under the overall device mix.
    """
    campaign_device_totals = totals_by_campaign(events, "device").drop(
        "total_spending", "total_revenue"
    )
    graph = BipartiteGraph(campaign_device_totals, ("campaign_id", "device"))
    impressions = F.col("total_impressions")
    clicks = F.col("total_clicks")

    def fit_given(fixed_column: str) -> Column:
        return coalesce_zero(
            safe_divide(F.sum(clicks), F.sum(impressions * F.col(fixed_column)))
        )

    def update_factors(factors: DataFrame) -> DataFrame:
        rates = graph.send(factors, "device", rate=fit_given("factor"))
        return graph.send(rates, "campaign_id", factor=fit_given("rate"))

    factors = graph.iterate(
        graph.nodes["device"].withColumn("factor", F.lit(1.0)),
        update_factors,
        iterations - 1,
    )
    rates = materialize(
        graph.send(
            factors,
            "device",
            rate=fit_given("factor"),
            shown=F.sum(impressions),
            clicked=F.sum(clicks),
        )
    )
    factors = graph.send(
        rates.drop("shown", "clicked"),
        "campaign_id",
        factor=fit_given("rate"),
        shown=F.sum(impressions),
    )
    mean_factor = factors.agg(
        safe_divide(F.sum(F.col("factor") * F.col("shown")), F.sum("shown"))
    ).scalar()
    return rates.select(
        "campaign_id",
        F.col("shown").alias("total_impressions"),
        percent("clicked", "shown").alias("raw_ctr"),
        (F.col("rate") * mean_factor * 100).alias("adjusted_ctr"),
    )
