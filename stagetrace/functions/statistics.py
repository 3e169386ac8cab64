"""Statistical aggregates that are exact for constant input.

Spark merges partial variances in floating point, so identical values can produce a tiny nonzero variance.
"""


def deviation(value: str, aggregate: str = "stddev_samp") -> str:
    """Compute the standard deviation using `aggregate`, returning exactly 0 if all values are equal."""
    return f"({aggregate}({value}) * int(min({value}) < max({value})))"


def correlation(left: str, right: str) -> str:
    """Compute the Pearson correlation over rows where both values are non-null, or null if either is constant."""
    x, y = (
        f"IF({left} IS NULL OR {right} IS NULL, NULL, {value})"
        for value in (left, right)
    )
    return f"try_divide(covar_samp({x}, {y}), {deviation(x)} * {deviation(y)})"
