"""Anomaly scoring and similarity search on each product's process conditions (its four sensor averages)."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from stagetrace.learning.scaling import FeatureScaler, fit_scalers
from stagetrace.model import PRODUCT_KEY
from stagetrace.operators.neighbours import find_nearest_neighbours
from stagetrace.plans.products import product_summary
from stagetrace.plans.quality import with_verdicts
from stagetrace.reports import report
from stagetrace.sources.tables import PlantTables
from stagetrace.storage.scratch import checkpoint

CONDITION_FEATURES = (
    "avg_temp_a",
    "avg_vibration_a",
    "avg_pressure_b",
    "avg_current_b",
)

# A correlation matrix with an eigenvalue below this threshold is numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


def _select_complete_cases(summary: DataFrame) -> DataFrame:
    return summary.select(*PRODUCT_KEY, "has_disturbance", *CONDITION_FEATURES).dropna(
        subset=CONDITION_FEATURES
    )


def score_anomalies(summary: DataFrame) -> DataFrame:
    """Score products with no missing features by squared Mahalanobis distance from the undisturbed baseline."""
    products = checkpoint(_select_complete_cases(summary))
    score_expr = _squared_mahalanobis_sql(products.where("NOT has_disturbance"))
    return products.selectExpr(
        *PRODUCT_KEY, "has_disturbance", f"double({score_expr}) AS anomaly_score"
    )


def _squared_mahalanobis_sql(baseline: DataFrame) -> str:
    """Return SQL for the squared Mahalanobis distance from `baseline`, or NULL if its covariance is singular.

    The distance is expressed as a sum of squares along the principal axes, so it is never negative.
    """
    count, means, covariances = baseline.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({column})' for column in CONDITION_FEATURES)})",
        f"array({', '.join(f'covar_samp({row}, {column})' for row in CONDITION_FEATURES for column in CONDITION_FEATURES)})",
    ).first()
    if count <= len(CONDITION_FEATURES):
        return "NULL"
    covariance = np.reshape(
        covariances, (len(CONDITION_FEATURES), len(CONDITION_FEATURES))
    )
    stddevs = np.sqrt(covariance.diagonal())
    scalers = [FeatureScaler(*moments) for moments in zip(means, stddevs.tolist())]
    if any(scaler.is_constant for scaler in scalers):
        return "NULL"
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    if eigenvalues.min() < _SINGULARITY_TOLERANCE:
        return "NULL"
    standardized = [
        scaler.standardize(column)
        for scaler, column in zip(scalers, CONDITION_FEATURES)
    ]
    whitened_components = (
        " + ".join(
            f"{weight}D * {value}" for weight, value in zip(weights, standardized)
        )
        for weights in (eigenvectors / np.sqrt(eigenvalues)).T.tolist()
    )
    return " + ".join(f"pow({component}, 2)" for component in whitened_components)


def find_similar(summary: DataFrame, inspections: DataFrame, k: int = 5) -> DataFrame:
    """Find the exact `k` nearest neighbours of each defective product in standardized feature space."""
    products = checkpoint(
        with_verdicts(_select_complete_cases(summary), inspections, "left")
    )
    scalers = fit_scalers(products, CONDITION_FEATURES)
    standardized = products.selectExpr(
        *PRODUCT_KEY,
        "defective",
        *(
            f"{scaler.standardize(name)} AS {name}"
            for scaler, name in zip(scalers, CONDITION_FEATURES)
        ),
    )
    return find_nearest_neighbours(
        standardized, PRODUCT_KEY, CONDITION_FEATURES, "defective IS TRUE", k
    ).selectExpr(
        *PRODUCT_KEY,
        "row_no",
        *(f"neighbour.{key} AS similar_{key}" for key in PRODUCT_KEY),
        "distance",
    )


@report
def product_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's sensor averages for multivariate anomalies that the status flag misses."""
    return score_anomalies(product_summary(spark, data_dir))


@report
def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five products most similar to each defective one, as candidates for reinspection."""
    return find_similar(
        product_summary(spark, data_dir), PlantTables(spark, data_dir).inspections()
    )
