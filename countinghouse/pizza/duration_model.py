"""Predict delivery durations.

The model multiplies three terms: a function of distance, a pickup-hour factor and a runner
factor. It is fitted in log space, which keeps predictions positive and limits upward bias from
outliers such as a timer that was left running.
"""

import datetime
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    get,
    hour,
    lit,
    log,
    log1p,
    regr_sxx,
    regr_sxy,
)

from countinghouse.operators.joins import lookup_join
from countinghouse.pizza.cleaning import is_completed_trip
from countinghouse.sources.scratch import materialize

FIRST_PREDICTED_DAY = datetime.date(2021, 4, 1)
# Shrink runner and hour factors toward 1, as if this many extra average deliveries were observed.
PRIOR_WEIGHT = 3


@dataclass(frozen=True)
class DurationModel:
    """A fitted model: an expression for the baseline log duration, plus per-runner offsets."""

    typical_log_minutes: Column
    runner_offsets: DataFrame

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_duration`` in minutes. Null and unseen runners get a zero offset."""
        log_minutes = self.typical_log_minutes + coalesce("runner_offset", lit(0.0))
        with_offsets = lookup_join(trips, self.runner_offsets, ["runner_id"], "left")
        return with_offsets.select(
            *trips.columns, exp(log_minutes).alias("predicted_duration")
        )


def fit_duration_model(trips: DataFrame) -> DurationModel:
    """Fit the model to completed trips in two aggregation passes."""
    baseline = _fit_distance_and_hour(trips)
    offset = F.sum(log("duration") - baseline) / (count("*") + PRIOR_WEIGHT)
    by_runner = trips.filter(col("runner_id").isNotNull()).groupBy("runner_id")
    offsets = materialize(
        by_runner.agg(offset.alias("runner_offset")), "runner-offsets"
    )
    return DurationModel(baseline, offsets)


def predict_durations(
    dispatch: DataFrame, cutoff_date: datetime.date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Train on pickups before ``cutoff_date``; return the rest's actual and predicted durations."""
    # Materialize the trips so that three passes over them parse the raw strings only once.
    required_cols = "order_id", "runner_id", "pickup_time", "distance", "duration"
    trips = materialize(
        dispatch.filter(is_completed_trip()).select(*required_cols), "trips"
    )
    is_train = col("pickup_time").cast("date") < cutoff_date
    model = fit_duration_model(trips.filter(is_train))
    return model.predict(trips.filter(~is_train)).select(
        "order_id", "duration", "predicted_duration"
    )


def _fit_distance_and_hour(trips: DataFrame) -> Column:
    """Fit a log-distance slope and per-hour intercepts by least squares on 24 rows of moments."""
    x, y = log1p("distance"), log("duration")
    hourly_stats = trips.groupBy(hour("pickup_time")).agg(
        count("*"), avg(x), avg(y), regr_sxx(y, x), regr_sxy(y, x)
    )
    hours, counts, mean_x, mean_y, sxx, sxy = (
        np.array(hourly_stats.collect()).reshape(-1, 6).T
    )
    # Regularize the slope toward 1 (duration proportional to distance) when data is sparse.
    slope = (sxy.sum() + 1) / (sxx.sum() + 1)
    raw_intercepts = mean_y - slope * mean_x
    mean_intercept = (counts * raw_intercepts).sum() / max(counts.sum(), 1)
    intercepts = np.full(24, mean_intercept)
    intercepts[hours.astype(int)] += (
        (raw_intercepts - mean_intercept) * counts / (counts + PRIOR_WEIGHT)
    )
    return get(lit(intercepts.tolist()), hour("pickup_time")) + float(slope) * x
