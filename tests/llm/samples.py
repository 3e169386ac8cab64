"""Synthetic texts and shared helpers for testing the corpus operators."""

from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession

from stagetrace.crosscheck import build_duckdb_sql
from stagetrace.operators.frames import create_literal_df
from tests.compare import assert_same_rows

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings", "conversations")
DOCS_SCHEMA = "doc_id long, text string"

# Syllables for three synthetic languages, keyed by language code.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ta", "nu", "po", "ri"),
    "bb": ("sch", "ung", "ber", "zü", "ein", "pf", "ach"),
    "cc": ("qué", "oi", "eau", "vè", "dan", "ça", "ri"),
}
EDGE_CASE_TEXTS = [None, "", " \t\n", "7 ... !", "\0", "É İ ß Σ ǅ"]
EDGE_CASE_TEXTS += ["日本語 🙂 e\u0301", "a\u00a0b\u2028c\x1cd\x85e", "x" * 50_000]


def prose(random: Random, words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(random.choices(SYLLABLES[language], k=random.randint(1, 4)))
        for _ in range(words)
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns with edge-case names and types, plus a string column for each of `names` to test name collisions."""
    colliding_columns = [f"'theirs' AS {name}" for name in ("row", "_salt", *names)]
    return df.selectExpr(
        "*",
        "map('k', 1) AS `odd.name`",
        "CAST(NULL AS int) AS `a b`",
        *colliding_columns,
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_literal_df(spark, enumerate(texts), DOCS_SCHEMA)


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
    )


def assert_matches_statement(actual: DataFrame, query_name: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for table in TABLES:
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    expected = connection.sql(build_duckdb_sql(query_name))
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())
