"""Infer machine status from sensor measures with a naive Bayes model per sensor.

The model consists of a few means and standard deviations, which Spark computes in two aggregations. Scoring is
a single expression, so it needs no shuffle.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from stagetrace.functions import named
from stagetrace.functions.clock import timestamp_literal
from stagetrace.learning.risk import TRAINING_CUTOFF
from stagetrace.model import DISTURBED, IDLE, RUNNING
from stagetrace.operators.frames import block_filter_pushdown
from stagetrace.reports import report
from stagetrace.sources.tables import PlantTables

KNOWN_STATUSES = (IDLE, RUNNING, DISTURBED)

_MEASURES = ("value_1", "value_2")
# Values more than this many standard deviations from their status's mean are spikes and excluded from training.
_SPIKE_THRESHOLD = 5
# Student's t with few degrees of freedom has heavy tails, so a spike in one measure cannot outweigh the other.
_DEGREES_OF_FREEDOM = 8
_MIN_SPREAD = 1e-6


def infer_statuses(readings: DataFrame, training_cutoff: date) -> DataFrame:
    """Predict the status of each complete reading that is on or after `training_cutoff` or has no known status."""
    complete = readings.where("value_1 IS NOT NULL AND value_2 IS NOT NULL")
    valid = block_filter_pushdown(complete, "sensor_time").where(
        "sensor_time IS NOT NULL"
    )
    is_training = f"(status IN {KNOWN_STATUSES} AND sensor_time < {timestamp_literal(training_cutoff)})"
    training = valid.where(is_training)
    profiles = _fit_status_profiles(
        training.where(_is_not_spike_sql(_fit_status_profiles(training)))
    )
    return valid.where(f"{is_training} IS NOT TRUE").selectExpr(
        "sensor_type",
        "msg_id",
        "status AS reported_status",
        f"{_most_likely_status_sql(profiles)} AS inferred_status",
    )


def _fit_status_profiles(training: DataFrame) -> list[Row]:
    """Return the reading count and each measure's mean and standard deviation per sensor and known status."""
    moments = {
        measure: f"struct(avg({measure}) AS mean, greatest(stddev_pop({measure}), {_MIN_SPREAD}D) AS spread)"
        for measure in _MEASURES
    }
    return (
        training.groupBy("sensor_type", "status")
        .agg(*named(readings="count(*)", **moments))
        .collect()
    )


def _z_score_sql(profile: Row, measure: str) -> str:
    return f"(({measure} - {profile[measure].mean}D) / {profile[measure].spread}D)"


def _is_not_spike_sql(profiles: Sequence[Row]) -> str:
    inlier_conditions = [
        f"sensor_type = '{profile.sensor_type}' AND status = '{profile.status}' AND "
        + " AND ".join(
            f"abs({_z_score_sql(profile, measure)}) <= {_SPIKE_THRESHOLD}"
            for measure in _MEASURES
        )
        for profile in profiles
    ]
    return " OR ".join(inlier_conditions) or "false"


def _log_likelihood_sql(profile: Row) -> str:
    log_weight = math.log(profile.readings) - sum(
        math.log(profile[measure].spread) for measure in _MEASURES
    )
    log_terms = (
        f"log1p(pow({_z_score_sql(profile, measure)}, 2) / {_DEGREES_OF_FREEDOM})"
        for measure in _MEASURES
    )
    return (
        f"{log_weight}D - {(_DEGREES_OF_FREEDOM + 1) / 2}D * ({' + '.join(log_terms)})"
    )


def _most_likely_status_sql(profiles: Sequence[Row]) -> str:
    """Build the SQL for a reading's most likely status. Sensors without a model default to running."""
    candidates = [f"named_struct('fit', double('-inf'), 'status', '{RUNNING}')"]
    for profile in profiles:
        candidate = f"named_struct('fit', {_log_likelihood_sql(profile)}, 'status', '{profile.status}')"
        candidates.append(
            f"IF(sensor_type = '{profile.sensor_type}', {candidate}, NULL)"
        )
    return f"array_max(array({', '.join(candidates)})).status"


@report
def status_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses inferred from the measures, to impute missing ones and validate those since September 2025."""
    return infer_statuses(PlantTables(spark, data_dir).readings(), TRAINING_CUTOFF)
