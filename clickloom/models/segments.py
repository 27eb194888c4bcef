"""Cluster users by their interests."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.measures import safe_divide
from clickloom.operators.targeting import matchable_interests
from clickloom.schema import USER_INTERESTS
from clickloom.sources.scratch import materialize, temporary_tables
from clickloom.sources.store import Store
from clickloom.sources.tables import read_table

USER_SEGMENTS_TABLE = "user_segments"
SEGMENT_PROFILES_TABLE = "segment_profiles"


def user_segments(
    spark: SparkSession, data_dir: str, destination: str | None = None, k: int = 6
) -> DataFrame:
    """Cluster users with at least one interest into segments using k-means.

    Each user is encoded as a multi-hot interest vector. Publishes ``user_segments`` and
    ``segment_profiles``, which holds each segment's size and the share of its users with each interest.
    """
    store = Store(spark, destination)
    with temporary_tables(spark), store.transaction():
        interests = materialize(
            matchable_interests(read_table(spark, data_dir, USER_INTERESTS))
        )
        assignments = materialize(_assign_segments(interests, k))
        segmented_interests = interests.join(assignments, "user_id")
        profiles = store.replace(
            SEGMENT_PROFILES_TABLE,
            _build_segment_profiles(segmented_interests, assignments),
        )
        return store.replace(
            USER_SEGMENTS_TABLE, _with_centroid_distances(segmented_interests, profiles)
        )


def build_interest_vectors(interests: DataFrame) -> DataFrame:
    """Return each user's sorted ``interests`` and a sparse ``features`` vector with one dimension per interest."""
    users = materialize(
        interests.groupBy("user_id").agg(
            F.sort_array(F.collect_set("interest")).alias("interests")
        )
    )
    vocab_size = interests.select("interest").distinct().count()
    vectorizer = CountVectorizer(
        inputCol="interests", outputCol="features", binary=True, vocabSize=vocab_size
    )
    return vectorizer.fit(users).transform(users)


def _assign_segments(interests: DataFrame, k: int) -> DataFrame:
    """Assign users to segments, fitting k-means on the distinct interest sets weighted by user count."""
    if interests.isEmpty():
        return interests.select("user_id", F.lit(0).alias("segment_id"))
    users = build_interest_vectors(interests)
    aggregates = F.first("features").alias("features"), F.count("*").alias("count")
    distinct_vectors = materialize(users.groupBy("interests").agg(*aggregates))
    model = KMeans(k=k, weightCol="count", predictionCol="segment_id", seed=0).fit(
        distinct_vectors
    )
    return model.transform(users).select("user_id", "segment_id")


def _build_segment_profiles(
    segmented_interests: DataFrame, assignments: DataFrame
) -> DataFrame:
    sizes = _aggregate_per_segment(assignments, F.count("*").alias("segment_users"))
    interest_counts = (
        segmented_interests.groupBy("segment_id", "interest")
        .count()
        .join(sizes, "segment_id")
    )
    return interest_counts.select(
        "segment_id",
        "segment_users",
        "interest",
        safe_divide("count", "segment_users").alias("share"),
    )


def _with_centroid_distances(
    segmented_interests: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute the exact squared distance to the centroid as its squared norm plus a correction per user interest."""
    squared_distance = F.greatest(
        F.col("squared_length") + F.col("correction"), F.lit(0.0)
    )
    return (
        segmented_interests.join(profiles, ["segment_id", "interest"])
        .groupBy("user_id", "segment_id")
        .agg(
            F.count("*").alias("interest_count"),
            F.sum(1 - 2 * F.col("share")).alias("correction"),
        )
        .join(
            _aggregate_per_segment(
                profiles, F.sum(F.col("share") ** 2).alias("squared_length")
            ),
            "segment_id",
        )
        .select(
            "user_id",
            "interest_count",
            "segment_id",
            squared_distance.alias("squared_distance"),
        )
    )


def _aggregate_per_segment(df: DataFrame, aggregate: Column) -> DataFrame:
    """Aggregate by segment and broadcast the result, which has at most ``k`` rows."""
    return F.broadcast(df.groupBy("segment_id").agg(aggregate))
