"""Match users against campaign targeting criteria. Strings are trimmed and lowercased before comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.text import normalize_for_matching
from clickloom.sources.scratch import materialize

MATCH_COLUMNS = ("age_match", "location_match", "interest_match")


def matchable_interests(user_interests: DataFrame) -> DataFrame:
    """Normalize and deduplicate each user's interests, dropping empty values."""
    return (
        user_interests.select(
            "user_id", normalize_for_matching("interest").alias("interest")
        )
        .dropna()
        .distinct()
    )


def with_match_flags(
    df: DataFrame,
    campaigns: DataFrame,
    users: DataFrame,
    user_interests: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to its campaigns and users, and add the three ``MATCH_COLUMNS`` flags.

    Rows with an unknown user or campaign are dropped, or kept as non-matches with ``how="left"``.
    """
    # Materialize first so that AQE can split a skewed user's rows in the join.
    interests = materialize(matchable_interests(user_interests)).withColumn(
        "held", F.lit(True)
    )
    joined = (
        df.join(
            campaigns.withColumn("interest", normalize_for_matching("target_interest")),
            "campaign_id",
            how,
        )
        .join(users, "user_id", how)
        .join(interests, ["user_id", "interest"], "left")
    )
    conditions = (
        F.col("age").between(F.col("target_age_min"), F.col("target_age_max")),
        normalize_for_matching("user_location")
        == normalize_for_matching("target_location"),
        F.col("held"),
    )
    flags = {
        name: F.coalesce(condition, F.lit(False))
        for name, condition in zip(MATCH_COLUMNS, conditions)
    }
    return joined.withColumns(flags).drop("interest", "held")
