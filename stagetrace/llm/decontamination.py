"""Detect benchmark passages in training documents by winnowing, using only native Spark expressions.

Both sides hash their word k-grams and keep only the minimum hash in each sliding window of words. Identical
windows select the same hash, so joining on these fingerprints finds every shared window even though most hashes
are discarded. Each hit is then expanded to its surrounding windows, which are compared word for word.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    format_string,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stagetrace.llm.columns import ascii_lower, one_based_indices
from stagetrace.llm.joins import salted_join
from stagetrace.operators.frames import (
    BROADCAST_LIMIT_BYTES,
    broadcast_if_small,
    join_null_safe,
    estimate_size_bytes,
    spread,
)
from stagetrace.storage.scratch import checkpoint, checkpoint_to_parquet

WINDOW_WORDS = 10
NGRAM_WORDS = 5

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_POSITION_MASK = 2**31 - 1
_BITMAP_FILTER_ROWS = 2**21
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    ngram_words: int = NGRAM_WORDS,
    broadcast_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Find every window of `benchmark` (`item_id`, `text`) in `docs` (`doc_id`, `text`), in one scan of the texts.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. Words are split on
    non-alphanumeric ASCII characters, with A to Z lower-cased. Returns `doc_id`, `text_hash`, `n_words`, the
    maximal `spans` of words covered by matching windows (1-based `first` and `last`), their word count `n_hit`,
    and the sorted `item_ids`. `ngram_words` and `broadcast_bytes` affect only the query plan.

    Null and empty texts have no words and match nothing; long texts are not truncated. Rows with the same id and
    text are deduplicated, and a null `doc_id` is treated as a regular id. Duplicate items count once. An item with
    a null id still matches but is omitted from `item_ids`. Other columns are ignored. An empty benchmark has no hits.
    """
    if min(window_words, ngram_words) < 1:
        raise ValueError("Windows and k-grams need at least one word.")
    items = benchmark.select("item_id", _split_words().alias("words")).where(
        "size(words) > 0"
    )
    items = checkpoint(
        items.withColumn("width", least(size("words"), lit(window_words)))
    )
    widths = sorted(
        row.width for row in items.select("width").distinct().collect()
    ) or [window_words]
    item_hashes = checkpoint(
        _winnow(_with_word_hashes(items), widths, ngram_words)
        .select("fingerprint")
        .distinct()
    )

    texts = spread(docs.select("doc_id", "text"))
    texts = texts.select(
        "doc_id", xxhash64("text").alias("text_hash"), _split_words().alias("words")
    )
    doc_hashes = _winnow(
        _with_word_hashes(texts).withColumn("width", explode(lit(widths))),
        widths,
        ngram_words,
    )
    hits = _join_fingerprints(_with_context(doc_hashes), item_hashes, broadcast_bytes)
    matches = _join_windows(
        _expand_hits_to_windows(hits),
        checkpoint(_benchmark_windows(items)),
        broadcast_bytes,
    )
    doc_matches = matches.groupBy(*_DOCUMENT_KEY, "n_words").agg(
        _sorted_union(
            expr("IF(item_ids IS NULL, NULL, sequence(first, first + width - 1))")
        ).alias("hit_words"),
        _sorted_union(col("item_ids")).alias("item_ids"),
    )
    spans = _runs(col("hit_words"))
    n_hit = size("hit_words").cast("long")
    return doc_matches.select(
        *_DOCUMENT_KEY,
        "n_words",
        spans.alias("spans"),
        n_hit.alias("n_hit"),
        "item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of `docs` that contain no benchmark window, preserving all columns and duplicate rows."""
    leaked = checkpoint(
        find_contamination(docs, benchmark, window_words)
        .where("n_hit > 0")
        .select(*_DOCUMENT_KEY)
    )
    keyed_docs = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    return join_null_safe(
        keyed_docs, broadcast_if_small(leaked), _DOCUMENT_KEY, "left_anti"
    ).select("row.*")


def _split_words() -> Column:
    """Split `text` into words, preserving case."""
    return array_remove(split(coalesce("text", lit("")), _SEPARATORS), "")


def _with_word_hashes(texts: DataFrame) -> DataFrame:
    return texts.withColumn(
        "word_hashes", transform("words", lambda word: xxhash64(ascii_lower(word)))
    )


def _benchmark_windows(items: DataFrame) -> DataFrame:
    """Return each distinct `window` with the `item_ids` that contain it."""
    windows = items.select(
        "item_id", explode(_sliding_windows(col("words"))).alias("window")
    )
    return windows.groupBy("window").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )


def _sliding_windows(words: Column) -> Column:
    starts = one_based_indices(size(words) - col("width") + 1)
    return transform(
        starts,
        lambda start: ascii_lower(array_join(F.slice(words, start, "width"), " ")),
    )


def _winnow(texts: DataFrame, widths: Sequence[int], ngram_words: int) -> DataFrame:
    """Return one row per k-gram selected by a window of `width` words, or one with a null `index` if there are none.

    Adds the k-gram's `index` in `words`, its `gram` length, its 0-based ordinal `kept_no` and its `fingerprint`.
    """

    def get_next(col_name: str, index: Column, count: int) -> list[Column]:
        return [get(col_name, index + offset) for offset in range(1, count + 1)]

    def hash_ngrams(width: int) -> Column:
        # Pack the index into the low bits, so the minimum encodes its position and ties go to the leftmost.
        def hash_with_index(word_hash: Column, index: Column) -> Column:
            ngram_hash = xxhash64(
                word_hash, *get_next("word_hashes", index, min(width, ngram_words) - 1)
            )
            return ngram_hash.bitwiseAND(~_POSITION_MASK) + index

        return transform("word_hashes", hash_with_index)

    def select_minima(width: int) -> Column:
        start_hashes = F.slice(
            "gram_hashes", 1, greatest(size("gram_hashes") - width + 1, lit(0))
        )
        if width <= ngram_words:
            return start_hashes
        minima = transform(
            start_hashes,
            lambda x, i: least(x, *get_next("gram_hashes", i, width - ngram_words)),
        )
        return array_distinct(minima)

    def by_width(build_expr: Callable[[int], Column]) -> Column:
        return coalesce(
            *(when(col("width") == width, build_expr(width)) for width in widths)
        )

    hashed = texts.withColumn("gram_hashes", by_width(hash_ngrams)).withColumn(
        "minima", by_width(select_minima)
    )
    return hashed.select(
        "*", posexplode_outer("minima").alias("kept_no", "minimum")
    ).selectExpr(
        *texts.columns,
        "kept_no",
        f"int(minimum & {_POSITION_MASK}) AS index",
        f"least(width, {ngram_words}) AS gram",
        "xxhash64(slice(word_hashes, index + 1, gram), width) AS fingerprint",
    )


def _with_context(doc_hashes: DataFrame) -> DataFrame:
    """Slice each fingerprint's words down to the `context` covered by its surrounding windows.

    Each document has at least one placeholder row (`stands_in`), which keeps it in the result if it has no hits.
    """
    return doc_hashes.selectExpr(
        *_DOCUMENT_KEY,
        "width",
        "bigint(size(words)) AS n_words",
        "coalesce(kept_no, 0) = 0 AS stands_in",
        "IF(index IS NULL, xxhash64(doc_id, text_hash), fingerprint) AS fingerprint",
        "greatest(index + gram - width, 0) + 1 AS context_start",
        "slice(words, context_start, index + width - context_start + 1) AS context",
    )


def _join_fingerprints(
    doc_hashes: DataFrame, item_hashes: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Keep the rows that match a benchmark fingerprint, plus unmatched placeholder rows with a null context.

    If the benchmark fingerprints are too large to broadcast, a fixed-size bitmap filter is broadcast instead.
    Only placeholders and fingerprints that pass the filter are shuffled, with hot keys salted.
    """
    flagged = item_hashes.withColumn("hit", lit(True))
    if estimate_size_bytes(item_hashes) <= broadcast_bytes:
        joined = doc_hashes.join(broadcast(flagged), "fingerprint", "left")
    else:
        slot = pmod(shiftright("fingerprint", 6), lit(_BITMAP_FILTER_ROWS)).alias(
            "slot"
        )
        bitmap = item_hashes.groupBy(slot).agg(
            expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits")
        )
        doc_hashes = doc_hashes.select("*", slot).join(
            broadcast(bitmap), "slot", "left"
        )
        filtered = doc_hashes.where(
            "stands_in OR getbit(bits, int(fingerprint & 63)) = 1"
        ).drop("slot", "bits")
        joined = salted_join(
            checkpoint_to_parquet(filtered, "sieved-fingerprints"),
            flagged,
            "fingerprint",
            "doc_id",
        )
    return joined.where("hit OR stands_in").withColumn(
        "context", when(col("hit"), col("context"))
    )


def _join_windows(
    candidates: DataFrame, item_windows: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Add the `item_ids` that contain each candidate window, using a salted join if too large to broadcast."""
    if estimate_size_bytes(item_windows) <= broadcast_bytes:
        return candidates.join(broadcast(item_windows), "window", "left")
    return salted_join(
        checkpoint_to_parquet(candidates, "candidate-windows"),
        item_windows,
        "window",
        "doc_id",
    )


def _expand_hits_to_windows(hits: DataFrame) -> DataFrame:
    """Return each `window` around a hit and its `first` position. Placeholders get a non-matching per-document key."""
    exploded = hits.select(
        "*", posexplode_outer(_sliding_windows(col("context"))).alias("shift", "window")
    )
    window = coalesce("window", format_string("#%x", xxhash64(*_DOCUMENT_KEY))).alias(
        "window"
    )
    return exploded.select(
        *_DOCUMENT_KEY,
        "n_words",
        "width",
        expr("context_start + shift AS first"),
        window,
    )


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))


def _runs(numbers: Column) -> Column:
    """Return the `first` and `last` value of each run of consecutive `numbers`, which must be sorted."""
    starts = F.filter(
        numbers, lambda number, i: ~get(numbers, i - 1).eqNullSafe(number - 1)
    )
    ends = F.filter(
        numbers, lambda number, i: ~get(numbers, i + 1).eqNullSafe(number + 1)
    )
    return arrays_zip(starts.alias("first"), ends.alias("last"))
