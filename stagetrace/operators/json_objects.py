"""Strict parsing of text that should contain exactly one JSON object."""

from pyspark.sql import DataFrame

from stagetrace.operators.frames import block_filter_pushdown

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def with_json_object(
    df: DataFrame, output_column: str, json_expr: str, schema_ddl: str
) -> DataFrame:
    """Parse `json_expr` with `schema_ddl` into the struct `output_column`; null unless it is exactly one object.

    `from_json` stops after the first value and ignores trailing content. To detect this, the text is parsed
    as the first element of an array, followed by a sentinel containing the text's hash. The sentinel is the
    second and final element only if the text is a single complete value.
    """
    wrapped_sql = f"""concat('[', {json_expr}, ',{{"_seal":', CAST(xxhash64({json_expr}) AS string), '}}]')"""
    parsed_sql = f"from_json({wrapped_sql}, 'array<struct<{schema_ddl}, _seal bigint>>', {_STRICT_JSON_OPTIONS})"
    is_valid = f"size(_parsed) = 2 AND get(_parsed, 1)._seal = xxhash64({json_expr})"
    return block_filter_pushdown(
        df.selectExpr("*", f"{parsed_sql} AS _parsed"), "_parsed"
    ).selectExpr(
        "* EXCEPT (_parsed)",
        f"IF({is_valid}, get(_parsed, 0), NULL) AS {output_column}",
    )
