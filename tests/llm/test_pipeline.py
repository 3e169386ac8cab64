import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stagetrace.llm.decontamination import find_contamination
from stagetrace.llm.tables import read_table
from stagetrace.operators.frames import create_literal_df, union_all
from stagetrace.storage.scratch import checkpoint_to_parquet
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_TEXTS, TABLES, with_extra_columns


@pytest.fixture(scope="module")
def stages(spark, corpus_dir):
    """Return the input and each stage's output for the corpus plus edge cases, duplicates and conflicting columns."""
    corpus_df = read_table(spark, corpus_dir, "documents")
    edge_cases_df = create_literal_df(
        spark,
        [*enumerate(EDGE_CASE_TEXTS, 10**6), (None, "the and of the")],
        DOCS_SCHEMA,
    )
    docs_df = with_extra_columns(
        union_all([corpus_df, corpus_df.where("doc_id < 20"), edge_cases_df]),
        "score",
        "fingerprint",
        "label",
        "path",
    )
    results = {"input": checkpoint_to_parquet(docs_df, "input")}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = checkpoint_to_parquet(
            stage(spark, list(results.values())[-1], corpus_dir), name
        )
    return results


def ids(df) -> set:
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_filters_preserve_schema_and_only_drop_rows(stages):
    stage_dfs = list(stages.values())[:-1]
    for input_df, output_df in zip(stage_dfs, stage_dfs[1:]):
        assert output_df.dtypes == input_df.dtypes and ids(output_df) < ids(input_df)


def test_language_id_drops_texts_without_letters_and_keeps_prose(stages):
    dropped_ids = ids(stages["input"]) - ids(stages["language_id"])
    assert (
        set(range(10**6, 10**6 + 5)) <= dropped_ids
        and len(dropped_ids) < len(EDGE_CASE_TEXTS) + 3
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_toxicity_filter_drops_toxic_and_keeps_clean_documents(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    docs_df, labels_df = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    retained_ids = ids(corpus_pipeline.filter_toxicity(spark, docs_df, data_dir))
    clean_ids, toxic_ids = (
        ids(labels_df.where(f"toxic = {label}")) for label in (0, 1)
    )
    assert len(toxic_ids & retained_ids) < 0.15 * len(toxic_ids) and len(
        clean_ids & retained_ids
    ) > 0.97 * len(clean_ids)


def test_removes_duplicates_and_benchmark_contamination(spark, corpus_dir, stages):
    deduped_df = stages["simhash_near_dedup"]
    benchmark_df = read_table(spark, corpus_dir, "benchmark")
    assert deduped_df.groupBy("text").count().agg(F.max("count")).first()[0] == 1
    assert ids(stages["decontamination"]) == ids(
        find_contamination(deduped_df, benchmark_df).where("n_hit = 0")
    )


def test_source_mixing_samples_only_retained_documents(stages):
    mixed_df = stages["source_mixing"]
    assert set() < ids(mixed_df) < ids(stages["decontamination"])
    assert mixed_df.count() == mixed_df.select("doc_id", "epoch").distinct().count()


def test_empty_corpus_produces_empty_mixture(spark, corpus_dir, tmp_path):
    for table in TABLES:
        read_table(spark, corpus_dir, table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
