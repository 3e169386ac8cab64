"""Build a training mix from raw documents: language ID, toxicity filtering, deduplication, decontamination, mixing.

Each stage consumes the full output of the previous one. The four filters preserve the input columns unchanged.
Every stage processes long texts without truncation, passes extra columns through regardless of their names, and
returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stagetrace.llm.decontamination import drop_contaminated
from stagetrace.llm.language import filter_by_language_score
from stagetrace.llm.mixing import mix_sources
from stagetrace.llm.recipes import (
    TRAINING_MIX,
    train_language_model,
    train_toxicity_model,
    with_domain,
)
from stagetrace.llm.simhash import drop_near_duplicates
from stagetrace.llm.tables import read_table
from stagetrace.llm.toxicity import drop_toxic
from stagetrace.session import build_session
from stagetrace.storage.scratch import checkpoint_to_parquet


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or in which no language known to the model has a majority.

    Null and empty texts are dropped. A null `lang` or `doc_id` only excludes a row from training. Duplicate rows are
    kept or dropped together. If the model cannot be trained on any language, all documents are dropped.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table in `sf_dir`.

    Scores depend only on the text, so duplicate rows are kept or dropped together. Null text is scored as empty text.
    Null labels are ignored. If there are no labels, all documents are kept.
    """
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of SimHash near duplicates.

    Duplicate rows are reduced to one. Null and blank texts form a single group, and a null `doc_id` sorts last.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table in `sf_dir`.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. An empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix, returning one row per document for each epoch in which it is selected.

    Null and empty texts are excluded. A null `lang` or `source` forms its own group, and duplicate rows are selected
    or skipped together. Adds `domain`, `epoch`, `n_tokens` and `leaf_budget`, overwriting columns of the same name.
    """
    return mix_sources(with_domain(docs), TRAINING_MIX)


STAGES = [
    ("language_id", filter_languages),
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new Parquet folder for the training mix")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
