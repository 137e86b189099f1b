"""Format conversations as training windows within a token budget, using only built-in Spark functions."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_min,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    when,
)

from tillwright.llm.frames import with_lookup_struct, to_valid_text
from tillwright.operators.ordering import with_position
from tillwright.session import checkpointed

SYSTEM, ASSISTANT = "system", "assistant"
_MARKERS_PER_TURN = 3


@dataclass(frozen=True)
class ChatTemplate:
    """Markers for rendering a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each marker or
    ``reserved`` string. This prevents text from being parsed as a turn, and unescaping restores the original.
    """

    turn_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<unk>")

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and a first one used nowhere later"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        text = replace(text, lit("\\"), lit("\\\\"))
        for control in self.controls:
            text = replace(text, lit(control), lit(f"{control[0]}\\{control[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


@dataclass(frozen=True)
class Budget:
    """Per-window limits on total tokens and on the turns and tokens repeated as history."""

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count as one per alphanumeric run plus one per other non-whitespace character."""
    return regexp_count(text, lit(r"[\p{L}\p{N}]+|\S"))


def format_chats(
    turns_df: DataFrame,
    *,
    template: ChatTemplate = ChatTemplate(),
    budget: Budget = Budget(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    turns_per_part: int = 256,
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) into training windows of whole turns.

    Each window is packed with as many new turns as fit, using prefix sums of token counts. Later windows start with
    the initial system turn, if any, and as much recent history as the budget allows. The output has ``conv_id``,
    ``first_turn`` (zero-based index of the first new turn), ``n_repeated`` (number of repeated turns before it),
    ``is_whole`` (whether this is the conversation's only window), ``text``, ``n_tokens``, ``over_budget`` and
    ``loss_spans``. Loss spans are half-open code point ranges over the new assistant texts, so repeated turns are
    masked and each assistant turn is a training target exactly once.

    A turn that exceeds the budget is never truncated; its window is flagged ``over_budget``. A new window also starts
    every ``turns_per_part`` turns, which bounds how much of a conversation a task holds. Null roles and texts become
    empty strings. Turns are ordered by number (nulls last), then role and text; duplicate rows count as separate
    turns. Rows with a null ``conv_id`` form one conversation. Empty input returns no rows.
    """
    if not 0 <= budget.history_turns < turns_per_part:
        raise ValueError("history_turns must be from 0 to below turns_per_part")

    def render_turn(turn: Column) -> Column:
        role = template.escape(turn["role"])
        body = template.escape(turn["text"])
        return struct(
            concat(lit(template.turn_start), role, lit(template.role_end)).alias(
                "head"
            ),
            body.alias("body"),
            (turn["role"] == ASSISTANT).alias("is_target"),
            (count_tokens(role) + count_tokens(body) + _MARKERS_PER_TURN).alias(
                "tokens"
            ),
        )

    df = turns_df.select(
        "conv_id",
        "turn",
        to_valid_text("role").alias("role"),
        to_valid_text("text").alias("text"),
    )
    parts_df = (
        _partition_turns(df, turns_per_part, budget.history_turns)
        .groupBy("conv_id", "part")
        .agg(
            sort_array(
                collect_list(struct(isnull("turn"), "turn", "role", "text"))
            ).alias("turns"),
            count_if("carried").cast("int").alias("n_carried"),
            bool_or("opens").alias("has_opening"),
        )
    )
    n_system = (
        ((col("part") == 0) | col("has_opening")) & (col("turns")[0]["role"] == SYSTEM)
    ).cast("int")
    parts_df = parts_df.withColumns(
        {"n_system": n_system, "turns": transform("turns", render_turn)}
    )
    parts_df = parts_df.withColumn(
        "sums", _prefix_sums(col("turns.tokens"))
    ).withColumn("spans", _compute_window_spans(budget))
    windows_df = parts_df.select(
        "conv_id",
        inline(
            transform("spans", lambda span, i: _build_window(span, i, turns_per_part))
        ),
    )
    return _render_windows(windows_df, template, budget)


def parse_windows(
    windows_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each window's ``text``, adding its new ``turns`` and the ``loss_text`` in its spans, both unescaped."""

    def parse_turn(rendered_turn: Column) -> Column:
        fields = split(
            substr(rendered_turn, lit(len(template.turn_start) + 1)),
            re.escape(template.role_end),
        )
        return struct(
            template.unescape(fields[0]).alias("role"),
            template.unescape(fields[1]).alias("text"),
        )

    def extract_span_text(span: Column) -> Column:
        return template.unescape(
            substr("text", span["start"] + 1, span["end"] - span["start"])
        )

    rendered_turns = split("text", re.escape(template.turn_end))
    new_turns = F.filter(
        rendered_turns, lambda turn, i: (i >= col("n_repeated")) & (turn != "")
    )
    loss_text = array_join(transform("loss_spans", extract_span_text), "")
    return windows_df.withColumns(
        {"turns": transform(new_turns, parse_turn), "loss_text": loss_text}
    )


def _partition_turns(
    df: DataFrame, turns_per_part: int, history_turns: int
) -> DataFrame:
    """Assign each turn to a ``part``, and copy it, flagged as ``carried``, to later parts that need it as context.

    Most conversations fit in one part and need no row numbering. Longer ones are numbered using range partitioning,
    and their first turn is flagged with ``opens``.
    """
    key = struct("conv_id")
    single_part_cols = {
        "part": lit(0).cast("long"),
        "carried": lit(False),
        "opens": lit(False),
    }
    long_convs_df = checkpointed(
        df.groupBy(key.alias("key")).count().where(col("count") > turns_per_part)
    )
    if not long_convs_df.count():
        return df.withColumns(single_part_cols)

    # Use the input partition ID as the final tiebreaker so that many identical rows do not skew the range partitions.
    keyed_df = with_lookup_struct(
        df, key, long_convs_df, "long", "left_semi"
    ).withColumns({"key": key, "split": spark_partition_id()})
    numbered_df = with_position(
        keyed_df, [asc_nulls_last("turn"), "role", "text", "split"], ["key"]
    )
    base_part = expr(f"(position - 1) DIV {turns_per_part}")
    context_end = f"if(position = 1 AND role = '{SYSTEM}', group_size, least(position + {history_turns}, group_size))"
    exploded_df = numbered_df.withColumn(
        "part",
        explode(sequence(base_part, expr(f"({context_end} - 1) DIV {turns_per_part}"))),
    )
    flags = (col("part") != base_part).alias("carried"), (col("position") == 1).alias(
        "opens"
    )
    single_part_df = with_lookup_struct(
        df, key, long_convs_df, "long", "left_anti"
    ).withColumns(single_part_cols)
    return single_part_df.unionByName(exploded_df.select(*df.columns, "part", *flags))


def _prefix_sums(values: Column) -> Column:
    """Return an array whose element ``i`` is the sum of the first ``i`` values."""
    zero = array(lit(0).cast("long"))
    return aggregate(
        values, zero, lambda acc, x: array_append(acc, element_at(acc, -1) + x)
    )


def _compute_window_spans(budget: Budget) -> Column:
    """Return the index of the first history turn (``since``) and first new turn (``start``) per window of a part."""
    token_sums = col("sums")
    n_system = col("n_system")

    def fits_budget(history_start: Column, last_turn: Column) -> Column:
        return (
            token_sums[n_system]
            + get(token_sums, last_turn + 1)
            - token_sums[history_start]
            <= budget.tokens
        )

    def build_span(start: Column) -> Column:
        candidates = sequence(greatest(n_system, start - budget.history_turns), start)
        valid_starts = F.filter(
            candidates,
            lambda i: (token_sums[start] - token_sums[i] <= budget.history_tokens)
            & fits_budget(i, start),
        )
        return struct(
            coalesce(array_min(valid_starts), start).alias("since"),
            start.alias("start"),
        )

    def append_span_if_full(spans: Column, turn_index: Column) -> Column:
        last_span = element_at(spans, -1)
        is_full = (turn_index > last_span["start"]) & ~fits_budget(
            last_span["since"], turn_index
        )
        return when(is_full, array_append(spans, build_span(turn_index))).otherwise(
            spans
        )

    first_turn = greatest("n_carried", n_system)
    return aggregate(
        sequence(first_turn, size("turns")),
        array(build_span(first_turn)),
        append_span_if_full,
    )


def _build_window(span: Column, span_index: Column, turns_per_part: int) -> Column:
    history_start = span["since"]
    start = span["start"]
    stop = coalesce(get("spans", span_index + 1)["start"], size("turns"))
    is_continuation = (col("part") > 0) | (span_index > 0)
    return struct(
        when(is_continuation, col("part") * turns_per_part + start - col("n_carried"))
        .otherwise(0)
        .alias("first_turn"),
        when(is_continuation, col("n_system") + start - history_start)
        .otherwise(0)
        .alias("n_repeated"),
        (~is_continuation & ~col("has_opening") & (size("spans") == 1)).alias(
            "is_whole"
        ),
        concat(
            F.slice("turns", 1, col("n_system")),
            F.slice("turns", history_start + 1, stop - history_start),
        ).alias("shown"),
    )


def _render_windows(
    windows_df: DataFrame, template: ChatTemplate, budget: Budget
) -> DataFrame:
    def build_loss_span(turn: Column, i: Column) -> Column:
        start = col("offsets")[i] + length(turn["head"])
        end = col("offsets")[i + 1] - len(template.turn_end)
        return when(
            turn["is_target"] & (i >= col("n_repeated")),
            struct(start.alias("start"), end.alias("end")),
        )

    rendered_turns = transform(
        "shown", lambda turn: concat(turn["head"], turn["body"], lit(template.turn_end))
    )
    rendered_df = windows_df.withColumn("marked", rendered_turns).select(
        "*",
        _prefix_sums(transform("marked", lambda turn: length(turn))).alias("offsets"),
        aggregate(
            "shown.tokens", lit(0).cast("long"), lambda total, tokens: total + tokens
        ).alias("n_tokens"),
    )
    return rendered_df.select(
        "conv_id",
        "first_turn",
        "n_repeated",
        "is_whole",
        array_join("marked", "").alias("text"),
        "n_tokens",
        (col("n_tokens") > budget.tokens).alias("over_budget"),
        array_compact(transform("shown", build_loss_span)).alias("loss_spans"),
    )
