"""Predict defect and line stop risk with logistic regression trained on historical data."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import expr, lead

from stagetrace.functions.clock import timestamp_literal
from stagetrace.learning.scaling import fit_scalers
from stagetrace.model import PRODUCT_KEY, STAGE_1
from stagetrace.operators.ordered import ROW_NUMBER, OrderedGroups, running_sum
from stagetrace.plans.products import first_stage_summaries, product_summary
from stagetrace.plans.quality import SENSOR_FEATURES, with_verdicts
from stagetrace.reports import report
from stagetrace.sources.tables import PlantTables
from stagetrace.storage.scratch import checkpoint

# Reports train on data before this date and score data from this date onward.
TRAINING_CUTOFF = date(2025, 9, 1)

# Features are clipped to this many standard deviations so that a sensor spike cannot dominate a prediction.
_FEATURE_CAP = 3
# L2 penalty, divided by the row count so that it stabilizes small samples and has little effect on large ones.
_REGULARIZATION_STRENGTH = 2.0

_DEFECT_FEATURES = (
    *SENSOR_FEATURES,
    "int(has_disturbance)",
    "int(process_2_start IS NULL)",
)


def fit_risk_model(
    training_data: DataFrame, features: Sequence[str], label_expr: str
) -> str:
    """Fit a logistic regression for the boolean `label_expr` and return the predicted probability as a SQL expression.

    Null features are imputed with the mean. If the training data has only one class, the prediction is a constant.
    """
    examples = checkpoint(training_data)
    total, positives = examples.selectExpr(
        "count(*)", f"count_if({label_expr})"
    ).first()
    if positives in (0, total):
        return f"{(positives + 1) / (total + 2)}D"
    scaled_features = [
        f"least(greatest(coalesce({scaler.standardize(feature)}, 0), -{_FEATURE_CAP}), {_FEATURE_CAP})"
        for feature, scaler in zip(features, fit_scalers(examples, features))
    ]
    vectors = examples.select(
        array_to_vector(expr(f"array({', '.join(scaled_features)})")).alias("features"),
        expr(f"double({label_expr}) AS label"),
    )
    model = LogisticRegression(regParam=_REGULARIZATION_STRENGTH / total).fit(vectors)
    terms = [
        f"{weight}D * {value}"
        for weight, value in zip(model.coefficients.toArray().tolist(), scaled_features)
    ]
    return f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))"


def predict_defects(
    summary: DataFrame, inspections: DataFrame, cutoff_date: date
) -> DataFrame:
    """Predict the defect risk of products started on or after `cutoff_date`, training on earlier products."""
    products = checkpoint(summary)
    before_cutoff = f"process_1_start < {timestamp_literal(cutoff_date)}"
    risk_expr = fit_risk_model(
        with_verdicts(products.where(before_cutoff), inspections),
        _DEFECT_FEATURES,
        "defective",
    )
    return products.where(f"NOT {before_cutoff}").selectExpr(
        *PRODUCT_KEY, "process_1_start", f"{risk_expr} AS defect_risk"
    )


def predict_stops(first_stages: DataFrame, cutoff_date: date) -> DataFrame:
    """For each first stage started on or after `cutoff_date`, predict the risk that the machine's next one stops.

    Temperature and vibration rise before a stop but are also high during one, so only values from stages without
    a stop are used, both raw and relative to the machine's running mean. No feature uses future data.
    """
    stages = first_stages.where("equipment_id IS NOT NULL").selectExpr(
        *PRODUCT_KEY,
        "process_start",
        "int(has_reason) AS stopped",
        *(
            f"IF(has_reason, NULL, avg_{measure}) AS clean_{measure}"
            for measure in STAGE_1.measures
        ),
    )
    running_totals = {"stages": ROW_NUMBER, "stops": running_sum("stopped")}
    # Smooth each machine's stop rate with a prior of one stop in ten stages.
    features = ["stopped", "(stops + 1) / (stages + 10)"]
    for measure in STAGE_1.measures:
        running_totals[f"sum_{measure}"] = running_sum(f"clean_{measure}")
        running_totals[f"count_{measure}"] = running_sum(
            f"int(clean_{measure} IS NOT NULL)"
        )
        features += [
            f"clean_{measure}",
            f"clean_{measure} - try_divide(sum_{measure}, count_{measure})",
        ]

    def build_label_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "next_stopped": lead("stopped").over(window),
            "next_start": lead("process_start").over(window),
        }

    ordered = OrderedGroups.of(
        checkpoint(stages), ["equipment_id"], ["process_start", "serial_no"]
    ).scan(**running_totals)
    labelled = ordered.slide(before=0, after=1, columns=build_label_columns)
    risk_expr = fit_risk_model(
        labelled.where(f"next_start < {timestamp_literal(cutoff_date)}"),
        features,
        "next_stopped = 1",
    )
    scoring_data = ordered.rows.where(
        f"process_start >= {timestamp_literal(cutoff_date)}"
    )
    return scoring_data.selectExpr(
        *PRODUCT_KEY, "process_start", f"{risk_expr} AS stop_risk"
    )


@report
def defect_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the defect risk of each product since September 2025, training on inspections of earlier products."""
    return predict_defects(
        product_summary(spark, data_dir),
        PlantTables(spark, data_dir).inspections(),
        TRAINING_CUTOFF,
    )


@report
def next_stop_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product since September 2025, predict the risk of a stage 1 stop on the machine's next product."""
    return predict_stops(first_stage_summaries(spark, data_dir), TRAINING_CUTOFF)
