"""Trip-level models that predict duration and tip probability.

Both models use only features known at pickup. Training trips with the same discretized features are
aggregated into one weighted row, so the MLlib training set stays small regardless of archive size.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    exp,
    explode,
    greatest,
    lit,
    log,
    rint,
    struct,
    when,
)

from farelake.functions.instants import (
    MINUTE,
    epoch_millis,
    epoch_millis_to_exact_timestamp,
    hour_of_day,
    utc_datetime,
    weekday,
)
from farelake.functions.measures import clamp, is_finite
from farelake.operators.totals import group_totals
from farelake.plans.trips import (
    AIRPORT_RATE,
    MAX_TRIP_DURATION,
    MAX_PASSENGERS,
    is_plausible_distance,
    is_typical_duration,
    reported_duration_minutes,
)
from farelake.sources.datasets import read_dataset
from farelake.storage.scratch import materialize

TEST_SPLIT_START = utc_datetime(2024, 1, 15)

# Fallback predictions for an empty training set.
DEFAULT_MINUTES, DEFAULT_TIP_CHANCE = 15.0, 0.5

_MIN_MILES = 0.1
_DISTANCE_STEPS = 32


def fit_duration_model(trips_df: DataFrame) -> LinearRegressionModel | None:
    """Fit a ridge regression of log `actual_minutes` on archived trips; return None if empty."""
    aggregated_df, trip_count = _aggregate_training_data(
        trips_df, {"label": avg(log("actual_minutes"))}
    )
    if not trip_count:
        return None
    regression = LinearRegression(
        solver="normal", regParam=0.5 / trip_count, standardization=False
    )
    return regression.setWeightCol("weight").fit(aggregated_df)


def predicted_minutes(
    trips_df: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Add `predicted_minutes`, the model's estimate of the median duration."""
    if model is None:
        return trips_df.withColumn("predicted_minutes", lit(DEFAULT_MINUTES))
    minutes = exp(clamp("prediction", 0.0, math.log(MAX_TRIP_DURATION / MINUTE)))
    return model.transform(_with_features(_with_categorical_features(trips_df))).select(
        *trips_df.columns, minutes.alias("predicted_minutes")
    )


def fit_tip_model(trips_df: DataFrame) -> LogisticRegressionModel | None:
    """Fit a ridge logistic regression of `tipped` on archived trips; return None if empty."""
    aggregated_df, trip_count = _aggregate_training_data(
        trips_df, {"tips": count_if("tipped")}
    )
    if not trip_count:
        return None
    # Additive smoothing of both classes in each group keeps the fit finite if all labels are equal.
    pseudocount = 0.5 / trip_count
    label_weights = create_map(
        lit(1.0),
        col("tips") + pseudocount,
        lit(0.0),
        col("weight") - col("tips") + pseudocount,
    )
    labelled_df = aggregated_df.select(
        "features", explode(label_weights).alias("label", "weight")
    )
    regression = LogisticRegression(
        regParam=3 / trip_count, standardization=False, tol=1e-5
    )
    return regression.setWeightCol("weight").fit(labelled_df)


def tip_probability(
    trips_df: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add `tip_probability`, the predicted probability that the passenger tips."""
    if model is None:
        return trips_df.withColumn("tip_probability", lit(DEFAULT_TIP_CHANCE))
    return model.transform(_with_features(_with_categorical_features(trips_df))).select(
        *trips_df.columns,
        vector_to_array(col("probability"))[1].alias("tip_probability"),
    )


def predict_trip_duration(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_SPLIT_START
) -> DataFrame:
    """Train on archived trips before `test_from` and predict durations for the rest."""
    trips_df = (
        read_dataset(spark, data_dir, "trip_archive")
        .withColumn("actual_minutes", reported_duration_minutes())
        .filter(
            is_typical_duration("actual_minutes")
            & is_plausible_distance("tripdistance")
        )
    )
    train_df, test_df = _train_test_split(trips_df, test_from)
    predictions_df = predicted_minutes(test_df, fit_duration_model(train_df))
    return predictions_df.select("trip_id", "actual_minutes", "predicted_minutes")


def predict_card_tipping(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_SPLIT_START
) -> DataFrame:
    """Train on archived card trips before `test_from` and predict tip probability for the rest."""
    tip = col("tipamount")
    trips_df = (
        read_dataset(spark, data_dir, "trip_archive")
        .filter((col("paymenttype") == "1") & col("tpeppickupdatetime").isNotNull())
        .filter(is_finite(tip) & (tip >= 0))
        .withColumn("tipped", tip > 0)
    )
    train_df, test_df = _train_test_split(trips_df, test_from)
    predictions_df = tip_probability(test_df, fit_tip_model(train_df))
    return predictions_df.select("trip_id", "tipped", "tip_probability")


def _train_test_split(
    trips_df: DataFrame, test_from: datetime
) -> tuple[DataFrame, DataFrame]:
    is_train = col("tpeppickupdatetime") < epoch_millis(test_from)
    return trips_df.filter(is_train), trips_df.filter(~is_train)


def _with_categorical_features(trips_df: DataFrame) -> DataFrame:
    """Add `traits`, a struct of low-cardinality features. Missing or invalid inputs become null."""
    pickup_time = epoch_millis_to_exact_timestamp("tpeppickupdatetime")
    miles = col("tripdistance")
    passenger_count = col("passengercount")
    distance_bucket = rint(log(greatest(miles, lit(_MIN_MILES))) * _DISTANCE_STEPS)
    log_miles = distance_bucket / _DISTANCE_STEPS
    feature_struct = struct(
        hour_of_day(pickup_time).alias("hour"),
        (weekday(pickup_time) > 5).alias("weekend"),
        (col("ratecodeid") == AIRPORT_RATE).alias("airport"),
        when(is_plausible_distance(miles), log_miles).alias("log_miles"),
        when(passenger_count.between(0, MAX_PASSENGERS), passenger_count).alias(
            "riders"
        ),
    )
    return trips_df.withColumn("traits", feature_struct)


def _with_features(df: DataFrame) -> DataFrame:
    feature_struct = col("traits")
    features = [
        feature_struct.log_miles,
        feature_struct.log_miles * feature_struct.log_miles,
        feature_struct.log_miles.isNull(),
        feature_struct.riders,
        feature_struct.riders.isNull(),
        feature_struct.weekend,
        feature_struct.airport,
        *(feature_struct.hour == hour for hour in range(24)),
    ]
    values = array(
        *(coalesce(feature.cast("double"), lit(0.0)) for feature in features)
    )
    return df.withColumn("features", array_to_vector(values))


def _aggregate_training_data(
    trips_df: DataFrame, aggregations: dict[str, Column]
) -> tuple[DataFrame, int]:
    """Aggregate trips by `traits` into weighted training rows.

    Return a DataFrame with `features`, `weight` and `aggregations`, and the total trip count.
    """
    totals_df = group_totals(
        _with_categorical_features(trips_df),
        ["traits"],
        {"weight": count("*"), **aggregations},
    )
    aggregated_df = materialize(totals_df)
    return (
        _with_features(aggregated_df),
        aggregated_df.agg(F.sum("weight")).first()[0] or 0,
    )
