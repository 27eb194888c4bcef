"""Predict click probability and cost for ad impressions.

Both models train on the events before the trailing month and score the events within it. Categorical
features are hashed, so no vocabulary is collected and unseen values need no special handling.
"""

import uuid
from datetime import datetime
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.functions import measures
from clickloom.functions.measures import (
    cast_decimals_to_double,
    coalesce_zero,
    safe_divide,
)
from clickloom.functions.times import DEFAULT_ANCHOR, subtract_months
from clickloom.operators.reports import events_before, events_since
from clickloom.operators.targeting import MATCH_COLUMNS, with_match_flags
from clickloom.schema import AD_EVENTS, CAMPAIGNS, USER_INTERESTS, USERS
from clickloom.session import run_concurrently
from clickloom.sources.scratch import materialize, temporary_tables
from clickloom.sources.store import Store
from clickloom.sources.tables import read_tables

CLICK_MODEL_NAME = "click_model"
COST_MODEL_NAME = "cost_model"

_CONTEXT_COLUMNS = ["device", "ad_slot_size", "hour"]
_NUM_HASHED_FEATURES = 2**14
_CLICK_RATE_KEYS = ("user_id", "campaign_id")
# Smoothing: at this many impressions, a user's or campaign's click rate has the same weight as the prior.
_PRIOR_IMPRESSIONS = 30
_NUM_SCORE_BINS = 10_000


def click_prediction(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    anchor: datetime = DEFAULT_ANCHOR,
) -> DataFrame:
    """Train the click probability model and score the trailing month.

    Publishes the model, ``click_scores`` and ``click_model_quality``.
    """
    events, *dimensions = read_tables(
        spark, data_dir, AD_EVENTS, CAMPAIGNS, USERS, USER_INTERESTS
    )
    store = Store(spark, destination)
    cutoff = subtract_months(anchor)
    with temporary_tables(spark), store.transaction():
        matched_events = with_match_flags(events, *dimensions, how="left")
        train_click_model(store, events_before(matched_events, cutoff))
        scored = score_clicks(store, events_since(matched_events, cutoff))
        scores = store.replace(
            "click_scores",
            scored.select("event_id", "was_clicked", "click_probability"),
        )
        store.replace("click_model_quality", evaluate_click_scores(scores))
    return scores


def train_click_model(store: Store, matched_events: DataFrame) -> None:
    """Fit a logistic regression on context, targeting matches and historical click rates.

    Saves both the model and the rates. Training uses leave-one-out rates to avoid target leakage, since
    an event's own label is not available at scoring time. Rates are rounded so that events collapse
    into a small set of weighted examples for the optimizer to iterate over.
    """
    events = materialize(
        _with_hour(matched_events).select(
            *_CLICK_RATE_KEYS, *_CONTEXT_COLUMNS, *MATCH_COLUMNS, "was_clicked"
        )
    )
    counts = (measures.impressions(), measures.clicks())
    histories = {
        f"{CLICK_MODEL_NAME}_by_{key}": events.groupBy(key).agg(*counts).dropna()
        for key in _CLICK_RATE_KEYS
    }
    with store.transaction():
        (impressions, clicks), *_ = run_concurrently(
            store.spark,
            events.agg(*counts).first,
            *(partial(store.replace, *item) for item in histories.items()),
        )
        if not impressions:
            raise ValueError("there are no events to learn from")
        store.progress[f"{CLICK_MODEL_NAME}_base_rate"] = (clicks + 0.5) / (
            impressions + 1
        )

        label = F.col("was_clicked").cast("int")
        feature_cols = [
            *_CONTEXT_COLUMNS,
            *MATCH_COLUMNS,
            *(f"{key}_lift" for key in _CLICK_RATE_KEYS),
        ]
        rounded_lifts = {
            f"{key}_lift": F.round(f"{key}_lift", 1) for key in _CLICK_RATE_KEYS
        }
        examples = _with_click_rates(store, events, label, F.lit(1)).withColumns(
            rounded_lifts | {"label": label}
        )
        weighted_examples = materialize(
            examples.groupBy(*feature_cols, "label").count()
        )
        regression = LogisticRegression(
            weightCol="count", maxIter=15, regParam=1e-4, tol=1e-4
        )
        _save(
            store,
            CLICK_MODEL_NAME,
            Pipeline(stages=[_build_feature_hasher(feature_cols), regression]).fit(
                weighted_examples
            ),
        )


def score_clicks(store: Store, matched_events: DataFrame) -> DataFrame:
    """Add ``click_probability`` using the saved model. The events' labels are not read."""
    examples = _with_hour(_with_click_rates(store, matched_events, F.lit(0), F.lit(0)))
    scored = PipelineModel.load(store.progress[CLICK_MODEL_NAME]).transform(examples)
    return scored.select(
        *matched_events.columns,
        vector_to_array("probability")[1].alias("click_probability"),
    )


def evaluate_click_scores(scores: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, mean predicted probability and observed click rate.

    Scores are grouped into a fixed number of bins, so only the bins need to be sorted.
    """
    bins = scores.groupBy(
        F.floor(F.col("click_probability") * _NUM_SCORE_BINS).alias("level")
    ).agg(
        F.count_if("was_clicked").alias("clicks"),
        F.count_if(~F.col("was_clicked")).alias("others"),
        F.sum("click_probability").alias("expected"),
    )
    negatives_below = (
        F.sum("others").over(Window.orderBy("level")) - F.col("others") / 2
    )
    positives = F.sum("clicks")
    negatives = F.sum("others")
    return bins.withColumn("outranked", negatives_below).agg(
        coalesce_zero(positives + negatives).alias("scored_events"),
        safe_divide(
            F.sum(F.col("clicks") * F.col("outranked")),
            positives.cast("double") * negatives,
        ).alias("area_under_roc"),
        safe_divide(F.sum("expected"), positives + negatives).alias("mean_probability"),
        safe_divide(positives, positives + negatives).alias("click_rate"),
    )


def ad_cost_prediction(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    anchor: datetime = DEFAULT_ANCHOR,
) -> DataFrame:
    """Train the impression cost model on bids and context, and predict costs for the trailing month.

    Publishes the model, ``cost_predictions`` and ``cost_model_quality``. The quality table compares the
    model with a baseline that predicts a constant cost-to-bid ratio.
    """
    events, campaigns = read_tables(spark, data_dir, AD_EVENTS, CAMPAIGNS)
    events = events.join(campaigns, "campaign_id", "left")
    store = Store(spark, destination)
    cutoff = subtract_months(anchor)
    training_events = events_before(events, cutoff)
    with temporary_tables(spark), store.transaction():
        train_cost_model(store, training_events)
        predictions = predict_costs(store, events_since(events, cutoff))
        predictions = store.replace(
            "cost_predictions",
            predictions.select("event_id", "bid_amount", "ad_cost", "predicted_cost"),
        )
        baseline_ratio = training_events.agg(
            coalesce_zero(safe_divide(F.sum("ad_cost"), F.sum("bid_amount")))
        ).first()[0]
        errors = predictions.agg(
            F.count("*").alias("scored_events"),
            F.avg(F.abs(F.col("predicted_cost") - F.col("ad_cost"))).alias(
                "model_mean_error"
            ),
            F.avg(F.abs(F.col("bid_amount") * baseline_ratio - F.col("ad_cost"))).alias(
                "baseline_mean_error"
            ),
        )
        store.replace("cost_model_quality", errors)
    return cast_decimals_to_double(predictions.drop("bid_amount"))


def train_cost_model(store: Store, events: DataFrame) -> None:
    """Fit and save a linear regression of the cost-to-bid ratio on device, slot size and hour.

    Costs are clipped to ``[0, bid_amount]`` to handle refunds and overcharges. Training uses one row per
    context, weighted by total bid amount, which gives the same coefficients as fitting every event.
    """
    clipped_cost = F.least(F.greatest("ad_cost", F.lit(0)), "bid_amount")
    contexts = materialize(
        _with_hour(events.where(F.col("bid_amount") > 0))
        .groupBy(*_CONTEXT_COLUMNS)
        .agg(
            safe_divide(F.sum(clipped_cost), F.sum("bid_amount")).alias("label"),
            F.sum("bid_amount").cast("double").alias("bids"),
        )
    )
    if contexts.isEmpty():
        raise ValueError("there are no bids to learn from")
    regression = LinearRegression(
        weightCol="bids", solver="l-bfgs", maxIter=25, regParam=1e-5, tol=1e-4
    )
    _save(
        store,
        COST_MODEL_NAME,
        Pipeline(stages=[_build_feature_hasher(_CONTEXT_COLUMNS), regression]).fit(
            contexts
        ),
    )


def predict_costs(store: Store, events: DataFrame) -> DataFrame:
    """Add ``predicted_cost`` using the saved model. Events must include their campaign's slot size."""
    predictions = PipelineModel.load(store.progress[COST_MODEL_NAME]).transform(
        _with_hour(events)
    )
    return predictions.select(
        *events.columns,
        (F.col("prediction") * F.col("bid_amount")).alias("predicted_cost"),
    )


def _with_click_rates(
    store: Store,
    events: DataFrame,
    excluded_clicks: Column,
    excluded_impressions: Column,
) -> DataFrame:
    """Add the log lift of the smoothed historical user and campaign click rates over the base rate."""
    base_rate = store.progress[f"{CLICK_MODEL_NAME}_base_rate"]
    clicks = (
        coalesce_zero(F.col("total_clicks") - excluded_clicks)
        + _PRIOR_IMPRESSIONS * base_rate
    )
    impressions = (
        coalesce_zero(F.col("total_impressions") - excluded_impressions)
        + _PRIOR_IMPRESSIONS
    )
    for key in _CLICK_RATE_KEYS:
        with_history = events.join(
            store.read(f"{CLICK_MODEL_NAME}_by_{key}"), key, "left"
        )
        events = with_history.select(
            *events.columns,
            F.log(clicks / impressions / base_rate).alias(f"{key}_lift"),
        )
    return events


def _with_hour(events: DataFrame) -> DataFrame:
    return events.withColumn("hour", F.hour("event_ts").cast("string"))


def _build_feature_hasher(feature_cols: list[str]) -> FeatureHasher:
    return FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )


def _save(store: Store, name: str, model: PipelineModel) -> None:
    """Write the model to a new directory and record its path under ``name`` in ``store.progress``."""
    with store.transaction():
        store.progress[name] = f"{store.root}/models/{name}-{uuid.uuid4().hex[:8]}"
        model.save(store.progress[name])
