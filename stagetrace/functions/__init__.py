"""SQL expression builders based on Spark's built-in functions.

They take and return Spark SQL strings, so they work with `where`, `selectExpr`, `named` and `spark.sql`,
and each expression is sent to the JVM in a single call instead of one call per operator.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named(**expressions: str) -> list[Column]:
    """Build aliased columns for `select`, `groupBy` or `agg`, e.g. `named(products="count(*)")`."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]
