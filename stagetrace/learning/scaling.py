"""Feature standardization (z-score scaling)."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

# Means of identical readings can differ by floating-point error, so a standard deviation this small
# relative to the mean is treated as zero.
_EPSILON = 1e-12


class FeatureScaler(NamedTuple):
    mean: float
    deviation: float

    @property
    def is_constant(self) -> bool:
        return self.deviation <= _EPSILON * abs(self.mean)

    def standardize(self, feature: str) -> str:
        """Return SQL for the z-score of `feature`, or 0 if the feature is constant."""
        return (
            "0.0D"
            if self.is_constant
            else f"((({feature}) - {self.mean}D) / {self.deviation}D)"
        )


def fit_scalers(df: DataFrame, features: Sequence[str]) -> list[FeatureScaler]:
    """Compute the mean and population standard deviation of each SQL expression in a single pass."""
    moments = df.selectExpr(
        *(f"array(avg({feature}), stddev_pop({feature}))" for feature in features)
    ).first()
    return [FeatureScaler(mean or 0.0, stddev or 0.0) for mean, stddev in moments]
