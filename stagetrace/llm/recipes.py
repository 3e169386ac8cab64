"""Corpus-specific configuration: train/holdout splits for the classifiers and the target training mixture."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from stagetrace.llm.language import LanguageModel, fit_language_model
from stagetrace.llm.mixing import MixtureConfig
from stagetrace.llm.toxicity import fit_toxicity_model
from stagetrace.llm.toxicity_network import ToxicityModel

# The sources of each curated domain. All other sources are general web text.
CURATED_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "technical": ("src8", "src9"),
}

TRAINING_MIX = MixtureConfig(
    weights={
        "domain": {"web": 45, "books": 20, "news": 15, "technical": 20},
        "lang": {"en": 10, "de": 4, "fr": 3, "es": 3},
        "source": {},
    },
    corpus_share=0.8,
    max_epochs=2,
    seed=42,
)


def with_domain(docs: DataFrame) -> DataFrame:
    """Add a `domain` column derived from `source`, overwriting any existing column of that name."""
    domain_cases = [
        when(col("source").isin(*sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    ]
    return docs.withColumn("domain", coalesce(*domain_cases, lit("web")))


def is_language_holdout() -> Column:
    """Return a predicate for the third of documents held out to evaluate language identification."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def is_toxicity_holdout() -> Column:
    """Return a predicate for the quarter of documents held out to evaluate the toxicity model."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_language_model(docs: DataFrame) -> LanguageModel:
    return fit_language_model(docs.where(~is_language_holdout()))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit_toxicity_model(docs, labels.where(~is_toxicity_holdout()))
