"""Compare inspection results with production conditions."""

from pyspark.sql import DataFrame, SparkSession

from stagetrace.functions import named
from stagetrace.functions.statistics import correlation
from stagetrace.model import PRODUCT_KEY
from stagetrace.operators.quantiles import rank_values
from stagetrace.plans.products import product_summary
from stagetrace.reports import report
from stagetrace.sources.tables import PlantTables
from stagetrace.storage.scratch import checkpoint

SENSOR_FEATURES = (
    "avg_temp_a",
    "max_temp_a",
    "avg_vibration_a",
    "avg_pressure_b",
    "max_pressure_b",
    "avg_current_b",
)
PEAK_FEATURES = ("max_temp_a", "max_pressure_b")


def product_verdicts(inspections: DataFrame) -> DataFrame:
    """Return defect flags per product for any, the first and the last inspection, ignoring null verdicts."""
    valid_inspections = inspections.dropna(subset=[*PRODUCT_KEY, "is_defective"])
    return valid_inspections.groupBy(*PRODUCT_KEY).agg(
        *named(
            defective="max(is_defective)",
            first_defective="min_by(is_defective, struct(inspected_at, inspection_id))",
            last_defective="max_by(is_defective, struct(inspected_at, inspection_id))",
        )
    )


def with_verdicts(
    summary: DataFrame, inspections: DataFrame, how: str = "inner"
) -> DataFrame:
    return summary.join(product_verdicts(inspections), list(PRODUCT_KEY), how)


def compare_features_by_verdict(inspected_products: DataFrame) -> DataFrame:
    """Compare each sensor feature between good and defective products and compute its correlation with defects.

    Returns one row per feature, even for empty input.
    """

    def feature_stats_expr(feature: str) -> str:
        return f"""struct(
            '{feature}' AS feature,
            count({feature}) FILTER (WHERE NOT defective) AS good_products,
            count({feature}) FILTER (WHERE defective) AS defective_products,
            avg({feature}) FILTER (WHERE NOT defective) AS good_mean,
            avg({feature}) FILTER (WHERE defective) AS defective_mean,
            {correlation(feature, "int(defective)")} AS correlation
        )"""

    feature_stats = inspected_products.selectExpr(
        f"array({', '.join(map(feature_stats_expr, SENSOR_FEATURES))}) AS contrasts"
    )
    return feature_stats.selectExpr("inline(contrasts)")


def band_defect_rates(inspected_products: DataFrame, num_bands: int = 10) -> DataFrame:
    """Compute defect rates across `num_bands` quantile bands of each peak feature. Ties share a band."""
    values = inspected_products.unpivot(
        "defective", list(PEAK_FEATURES), "feature", "value"
    ).where("value IS NOT NULL")
    histogram = values.groupBy("feature", "value").agg(
        *named(copies="count(*)", defects="count_if(defective)")
    )
    ranked = rank_values(checkpoint(histogram), ["feature"], "value", weight="copies")
    return ranked.groupBy(
        "feature",
        *named(band=f"int(1 + {num_bands} * (last_rank - copies) div group_size)"),
    ).agg(
        *named(
            low_value="min(value)",
            high_value="max(value)",
            products="sum(copies)",
            defective_products="sum(defects)",
            defect_rate="sum(defects) / sum(copies)",
        )
    )


def measure_yield(summary: DataFrame, inspections: DataFrame) -> DataFrame:
    """Compute first and final inspection pass counts and first-pass yield per machine and disturbance flag."""
    return (
        with_verdicts(summary, inspections, "left")
        .groupBy("equipment_id", "has_disturbance")
        .agg(
            *named(
                products="count(*)",
                inspected="count(defective)",
                first_passed="count_if(NOT first_defective)",
                finally_passed="count_if(NOT last_defective)",
            )
        )
        .selectExpr("*", "try_divide(first_passed, inspected) AS first_pass_yield")
    )


def _load_inspected_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_verdicts(
        product_summary(spark, data_dir), PlantTables(spark, data_dir).inspections()
    )


@report
def defect_sensor_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare temperature, vibration, pressure and current between good and defective products."""
    return compare_features_by_verdict(_load_inspected_products(spark, data_dir))


@report
def defect_rate_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report defect rates by decile of peak temperature and peak pressure, to identify safe operating limits."""
    return band_defect_rates(_load_inspected_products(spark, data_dir))


@report
def yield_by_disturbance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first-pass and final yield per machine, for products with and without disturbances."""
    return measure_yield(
        product_summary(spark, data_dir), PlantTables(spark, data_dir).inspections()
    )
