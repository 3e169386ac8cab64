"""URL allowlists and blocklists, applied as a sort-merge range join using only built-in Spark expressions.

Reversing a host's labels makes every parent domain a prefix of its key: `net.example.www.` starts with
`net.example.` and `net.`. Keys that share a prefix form an interval, and these intervals are nested or disjoint.
URLs and interval endpoints can therefore be sorted together and matched by a sweep line with a stack: a start
pushes its rule, an end pops it, and a URL matches the rules on the stack. The first sweep finds the listed hosts
that match each URL, and the second finds the longest matching path prefix for each of those hosts. The rules are
never broadcast, so a list can be of any size.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    encode,
    explode,
    explode_outer,
    expr,
    last,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from stagetrace.llm.columns import ascii_lower
from stagetrace.operators.frames import union_all
from stagetrace.operators.probes import sample_rows
from stagetrace.session import parallelism
from stagetrace.storage.scratch import checkpoint, checkpoint_to_parquet

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Neither byte occurs in UTF-8, so a terminated key sorts inside a prefix's interval iff it starts with that prefix.
_KEY_END, _INTERVAL_END = b"\xfe", b"\xff"
_MAX_RANGES = 4096
_SAMPLES_PER_RANGE = 16
_MAX_BOUNDARY_BYTES = 512


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Allow or block `pages` (`page_id`, `url`) according to `rules` (`host`, `path`, `verdict`).

    A URL's host runs from its first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased, and its path
    from there to `?` or `#`. A rule matches its host and all subdomains if its path is a prefix of the URL's path.
    The longest rule wins, with ties broken by the longer host, then by `block`. Returns `page_id`, `url`, `host`,
    `path`, the winning `rule` (host and path concatenated, or null) and its `verdict`, or `default` if none matches.

    A null URL or one without `://` has an empty host and path. URLs are never truncated for comparison. Rows are
    deduplicated by id and URL, with a null id treated as a regular value. A rule without a host or a valid verdict
    is ignored, and one without a path matches every path. Other columns are ignored. Empty `pages` returns no rows.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    rules = checkpoint(_normalize_rules(rules))
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("host", ascii_lower(col("host")))

    matches = _match_longest_path_prefix(
        checkpoint_to_parquet(_match_host_suffixes(urls, rules), "listed-hosts"), rules
    )
    best_matches = matches.groupBy(*urls.columns).agg(F.max("fit").alias("winner"))
    return best_matches.select(
        *urls.columns,
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.where((col("host") != "") & col("verdict").isin(*VERDICTS))
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    return valid_rules.groupBy(host.alias("host"), path.alias("path")).agg(
        F.max("verdict").alias("verdict")
    )


def _host_key() -> Column:
    return concat(array_join(reverse(split("host", r"\.")), "."), lit("."))


def _match_host_suffixes(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per URL and matching `listed_host` key (null if none). A host's level is its label count."""
    hosts = rules.select(
        _host_key().alias("key"), size(split("host", r"\.")).alias("level")
    ).distinct()
    levels = sorted(row.level for row in hosts.select("level").distinct().collect())
    events = _merge_urls_and_prefixes(urls.withColumn("key", _host_key()), hosts)
    active_key = when(col("step") > 0, col("key")).otherwise("")
    stack = [
        last(when(col("level") == level, active_key), True).over(_running_window())
        for level in levels
    ]
    url_events = events.withColumn("stack", array(*stack).cast("array<string>")).where(
        "step = 0"
    )
    return url_events.select(
        *urls.columns,
        explode_outer(F.filter("stack", lambda key: key != "")).alias("listed_host"),
    )


def _match_longest_path_prefix(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `fit`, the rule with the longest matching path prefix: the last one pushed at the URL's stack depth."""
    rule = concat("host", "path")
    ranked_rule = struct(length(rule), length("host"), rule.alias("rule"), "verdict")
    prefixes = rules.select(
        concat_ws("?", _host_key(), "path").alias("key"), ranked_rule.alias("ranked")
    )
    events = _merge_urls_and_prefixes(
        urls.withColumn(
            "key", concat_ws("?", coalesce("listed_host", lit("")), "path")
        ),
        prefixes,
    )
    events = events.withColumn("depth", F.sum("step").over(_running_window()))
    longest_match = last(when(col("step") > 0, col("ranked")), True).over(
        _running_window("depth")
    )
    return events.withColumn("fit", longest_match).where("step = 0")


def _running_window(*partition_cols: str) -> WindowSpec:
    return (
        Window.partitionBy("range_no", *partition_cols)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _merge_urls_and_prefixes(urls: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Union URLs (`step` 0) with prefix interval starts (1) and ends (-1), keyed by `range_no` and `position`.

    URL positions are salted with a hash of the page, so a skewed host is split across several range partitions.
    An interval is replicated to every range it overlaps, so that each range starts with the correct stack.
    """
    key = encode("key", "UTF-8")
    urls = urls.withColumn(
        "position", concat(key, lit(_KEY_END), unhex(F.hex(xxhash64("page_id", "url"))))
    )
    prefixes = prefixes.withColumns(
        {"start": key, "end": concat(key, lit(_INTERVAL_END))}
    )
    boundaries = _sample_range_boundaries(
        urls.select("position").union(prefixes.select("start"))
    )
    overlapping_ranges = sequence(
        _find_range_index(col("start"), boundaries),
        _find_range_index(col("end"), boundaries),
    )
    endpoints = prefixes.withColumn("range_no", explode(overlapping_ranges))
    endpoints = endpoints.selectExpr(
        "* EXCEPT (start, end)", "stack(2, start, 1, end, -1) AS (position, step)"
    )
    urls = urls.withColumns(
        {"range_no": _find_range_index(col("position"), boundaries), "step": lit(0)}
    )
    return union_all([urls.drop("key"), endpoints])


def _sample_range_boundaries(positions: DataFrame) -> list[bytes]:
    """Estimate balanced range partition boundaries from a bounded sample. They do not affect the results."""
    num_ranges = min(4 * parallelism(positions.sparkSession), _MAX_RANGES)
    sample_size = num_ranges * _SAMPLES_PER_RANGE
    sample = sample_rows(
        positions.select(substring("position", 1, _MAX_BOUNDARY_BYTES).alias("cut")),
        sample_size,
    )
    sorted_sample = sample.orderBy("cut").limit(2 * sample_size)
    return [
        bytes(row.cut) for row in sorted_sample.collect()[::_SAMPLES_PER_RANGE]
    ] or [b""]


def _find_range_index(position: Column, boundaries: list[bytes]) -> Column:
    """Count the boundaries less than or equal to `position`, using binary search."""
    boundary_array = expr(
        "array({})".format(", ".join(f"X'{boundary.hex()}'" for boundary in boundaries))
    )
    strides = lit(
        [2**power for power in range(int(math.log2(len(boundaries))), -1, -1)]
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(
            try_element_at(boundary_array, index + stride) <= position, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)
