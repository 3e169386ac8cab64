"""Toxicity scoring and filtering for documents."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from stagetrace.llm.sampling import Sample, fit_on_sample
from stagetrace.llm.toxicity_network import TRAINING_STEPS, ToxicityModel
from stagetrace.llm.workers import apply_text_model

THRESHOLD = 0.3
SAMPLE_DOCUMENTS = 8_000
SAMPLE_BYTES = 16 << 20

_BATCH_BYTES = 2 << 20
# Pseudocounts for a prior toxicity rate of 10%.
_ASSUMED_TOXIC, _ASSUMED_CLEAN = 1, 9


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = SAMPLE_DOCUMENTS,
    max_bytes: int = SAMPLE_BYTES,
    steps: int = TRAINING_STEPS,
) -> ToxicityModel:
    """Train a toxicity model on a sample of `docs` (`doc_id`, `text`) limited by `max_documents` and `max_bytes`.

    The sample is class-balanced when there are enough examples. `labels` has columns `doc_id` and `toxic`. Rows with
    a null id, text or label are not trained on, nor are labels with no matching document. Duplicates count once, and
    a document with conflicting labels is an example of both classes. If either class has no examples, every text is
    scored at the smoothed rate of toxic labels, or 0.1 if there are no labels.
    """

    def fit(sample: Sample) -> ToxicityModel:
        odds = (sample.population.get(True, 0) + _ASSUMED_TOXIC) / (
            sample.population.get(False, 0) + _ASSUMED_CLEAN
        )
        return ToxicityModel.fit(sample.texts, sample.labels, math.log(odds), steps)

    matched = labels.selectExpr("doc_id", "boolean(toxic) AS label").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    return fit_on_sample(fit, docs, matched.distinct(), max_documents, max_bytes)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, computed from overlapping windows over the full `text`.

    To explain why a text was flagged, `peak_word` gives the 1-based start position of the highest-scoring window
    in words (the earliest on a tie), and `peak_score` gives that window's score.

    Texts that are null, empty or contain no words get the model's baseline score. Rows are scored independently, so
    duplicates are preserved and empty input returns an empty result. Other columns pass through, including nulls,
    except that the three output columns overwrite columns of the same name.
    """
    return apply_text_model(
        docs, model, "score double, peak_score double, peak_word long", _BATCH_BYTES
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter `docs` to rows with a toxicity score below `threshold`, leaving all columns unchanged."""
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored.where(col("score") < threshold).select("row.*")
