"""Format chat turns as training transcripts with a loss mask, using only native Spark expressions.

Consecutive turns with the same role share a block, delimited by a separator:

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>

Every special token starts with `<|`. Within a text, a `<` that precedes `|` or a backslash is escaped by adding a
backslash after it. This prevents a text from injecting a turn, and removing that backslash restores the text.
"""

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    length,
    lit,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from stagetrace.operators.frames import broadcast_if_small, join_null_safe
from stagetrace.operators.ordered import ROW_NUMBER, OrderedGroups
from stagetrace.storage.scratch import checkpoint, checkpoint_to_parquet

TURNS_PER_PART = 256

_TURN_ORDER = ("number", "role", "text")
_ESCAPED_NEWLINE = "<\\n"


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that open a block, separate its turns and close it."""

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"

    def __post_init__(self) -> None:
        tokens = set(astuple(self))
        if len(tokens) < 3 or not all(
            re.fullmatch(r"<\|\w+\|>", token) for token in tokens
        ):
            raise ValueError(
                "A template needs three different control strings of the form <|name|>."
            )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_part: int | None = TURNS_PER_PART,
) -> DataFrame:
    """Format `turns` (`conv_id`, `turn`, `role`, `text`) as `conv_id`, `part`, `transcript` and `loss_spans`.

    The spans (1-based `start` and `length`, in code points) cover each text of `trained_role`, without special tokens.

    To bound task memory, conversations are split into parts of at most `turns_per_part` turns. Most only have
    part 0; pass None to disable splitting. Each part holds complete blocks, and concatenating the parts in order
    gives the full transcript.

    Turns are ordered by number (nulls last), then by role and text; duplicate rows are kept. A null role or text is
    treated as empty, and texts are never truncated. Rows with a null `conv_id` form one conversation. Other columns
    are ignored, and empty input gives empty output.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    number = coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("number")
    parts = _with_parts(
        turns.select("conv_id", number, role, text), turns_per_part
    ).groupBy("conv_id", "part")
    ordered = parts.agg(sort_array(collect_list(struct(*_TURN_ORDER))).alias("turns"))
    blocks = ordered.withColumn("blocks", _merge_same_role(col("turns")))

    def render_block(block: Column) -> Column:
        texts = array_join(block.texts, template.separator)
        return concat(
            lit(template.start), block.role, lit("\n"), texts, lit(f"{template.end}\n")
        )

    return blocks.select(
        "conv_id",
        "part",
        array_join(transform("blocks", render_block), "").alias("transcript"),
        _loss_spans(col("blocks"), template, trained_role).alias("loss_spans"),
    )


def parse_transcript(
    transcript: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse a transcript back into its turns (`role`, `text`)."""

    def parse_block(block: Column) -> Column:
        role_and_texts = split(substring_index(block, template.start, -1), "\n", 2)
        texts = split(role_and_texts[1], re.escape(template.separator))
        roles = array_repeat(_unescape_role(role_and_texts[0]), size(texts))
        return zip_with(
            roles,
            texts,
            lambda role, text: struct(
                role.alias("role"), _unescape(text).alias("text")
            ),
        )

    blocks = array_remove(split(transcript, f"{re.escape(template.end)}\n"), "")
    return flatten(transform(blocks, parse_block))


def extract_masked_text(transcript: Column, loss_spans: Column) -> Column:
    """Unescape the text in each loss span and concatenate the results without a separator."""
    texts = transform(
        loss_spans,
        lambda span: _unescape(substring(transcript, span.start, span.length)),
    )
    return array_join(texts, "")


def digest_transcripts(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation from formatted parts, to reconcile with the source.

    `turns_sha256` covers each turn's role and text, both newline-terminated; `loss_sha256` covers the masked text.
    Parts are parsed without a shuffle. Digests cannot be merged, so the parsed parts of the few multi-part
    conversations, and only those, are grouped before hashing.
    """
    newline = lit("\n")
    serialised_turns = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    parts = formatted.withColumn(
        "turns", parse_transcript(col("transcript"), template)
    ).select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        length("transcript").cast("long").alias("formatted_chars"),
        array_join(serialised_turns, "").alias("listed"),
        extract_masked_text(col("transcript"), col("loss_spans")).alias("masked"),
    )
    long_conv_ids = broadcast_if_small(
        checkpoint(formatted.where("part != 0").select("conv_id").distinct())
    )
    sorted_parts = sort_array(collect_list(struct("part", "listed", "masked")))
    totals = [F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")]
    texts = [
        array_join(sorted_parts[name], "").alias(name) for name in ("listed", "masked")
    ]
    multi_part = (
        join_null_safe(parts, long_conv_ids, ["conv_id"], "left_semi")
        .groupBy("conv_id")
        .agg(*totals, *texts)
    )
    single_part = join_null_safe(parts, long_conv_ids, ["conv_id"], "left_anti").drop(
        "part"
    )
    return single_part.unionByName(multi_part).select(
        "conv_id",
        "n_turns",
        sha2("listed", 256).alias("turns_sha256"),
        length("masked").cast("long").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _with_parts(turns: DataFrame, turns_per_part: int | None) -> DataFrame:
    """Add each turn's `part`. Only the turns of long conversations need to be ranked."""
    unsplit = turns.selectExpr("*", "0L AS part")
    if turns_per_part is None:
        return unsplit
    long_ids = checkpoint(
        turns.groupBy("conv_id")
        .count()
        .where(col("count") > turns_per_part)
        .drop("count")
    )
    if long_ids.isEmpty():
        return unsplit
    long_ids = broadcast_if_small(long_ids)
    to_split = checkpoint_to_parquet(
        join_null_safe(turns, long_ids, ["conv_id"], "left_semi"), "long-conversations"
    )
    ranked = (
        OrderedGroups.of(to_split, ["conv_id"], _TURN_ORDER).scan(place=ROW_NUMBER).rows
    )
    split_turns = ranked.selectExpr(
        *turns.columns, f"(place - 1) DIV {turns_per_part} AS part"
    )
    return join_null_safe(unsplit, long_ids, ["conv_id"], "left_anti").unionByName(
        split_turns
    )


def _merge_same_role(turns: Column) -> Column:
    """Merge consecutive turns with the same role into blocks of an escaped `role` and its escaped `texts`."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        role = _escape_role(turn.role)
        text = _escape(turn.text)
        last = try_element_at(blocks, lit(-1))
        merged = last.withField("texts", array_append(last.texts, text))
        new_block = struct(role.alias("role"), array(text).alias("texts"))
        earlier = F.slice(blocks, 1, size(blocks) - 1)
        return when(last.role == role, array_append(earlier, merged)).otherwise(
            array_append(blocks, new_block)
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _loss_spans(blocks: Column, template: ChatTemplate, trained_role: str) -> Column:
    """Walk the texts, adding up their lengths and those of the control strings that lead up to each."""
    footer_length = len(template.end) + 1

    def measure_block(block: Column) -> Column:
        prefix_length = footer_length + len(template.start) + length(block.role) + 1
        return transform(
            block.texts,
            lambda text, index: struct(
                when(index == 0, prefix_length)
                .otherwise(len(template.separator))
                .alias("lead"),
                length(text).alias("length"),
                (block.role == _escape_role(lit(trained_role))).alias("trained"),
            ),
        )

    def accumulate(acc: Column, segment: Column) -> Column:
        start = acc.next + segment.lead
        appended = array_append(
            acc.spans, struct(start.alias("start"), segment.length.alias("length"))
        )
        spans = when(segment.trained, appended).otherwise(acc.spans)
        return struct((start + segment.length).alias("next"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    initial_state = struct(
        lit(1 - footer_length).alias("next"), empty_spans.alias("spans")
    )
    return aggregate(
        flatten(transform(blocks, measure_block)),
        initial_state,
        accumulate,
        lambda acc: acc.spans,
    )


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _escape(text: Column) -> Column:
    return _replace(_replace(text, "<\\", "<\\\\"), "<|", "<\\|")


def _unescape(text: Column) -> Column:
    return _replace(text, "<\\", "<")


def _escape_role(role: Column) -> Column:
    return _replace(_escape(role), "\n", _ESCAPED_NEWLINE)


def _unescape_role(role: Column) -> Column:
    return _unescape(_replace(role, _ESCAPED_NEWLINE, "\n"))
