"""Convert a chat service's event log into training text with a loss mask, using Spark SQL.

An event has `conv_id`, `turn`, `message_id`, `seq`, `kind`, `role` and `text`. The first three form the
message key, `turn` orders the conversation, and `seq` orders the events of a message. The event kinds are:

- `message` and `edit` set the message text, and `delta` appends a streamed chunk;
- `regenerate` discards the existing text and restarts from its own text, which is usually empty;
- `delete` removes the message until a later event sets its text again.

A turn is rendered as `<turn><role>user</role>\\ntext</turn>\\n`. If a role or text contains one of these
tags, or a special token such as `<|endoftext|>`, it is escaped with a backslash after the `<`; an already
escaped tag gets one more backslash. Escaping is reversible and leaves all other text unchanged.

The log is partitioned by conversation and part (a range of consecutive turn numbers) to avoid skew, so
even a conversation that makes up much of the log is spread over many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lag,
    last,
    length,
    lit,
    lower,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    unhex,
    when,
)

MESSAGE_KEY = ["conv_id", "turn", "message_id"]
TURNS_PER_PART = 64

# Listed in tie-break order for events with the same sequence number.
_EVENT_KINDS = ["message", "regenerate", "edit", "delta", "delete"]

_OPENING = "<turn><role>"
_AFTER_ROLE = "</role>\n"
_CLOSING = "</turn>\n"
_TAG_LOOKAHEAD_PATTERN = r"(?=\\*+(?:/?(?:turn|role)>|\|\w++\|>))"


def format_chat_log(
    events_df: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply `resolve_messages` and then `render_conversations` with a single shuffle."""
    return _render_parts(
        _resolve_messages(_assign_parts(events_df, turns_per_part)), loss_roles
    )


def resolve_messages(events_df: DataFrame) -> DataFrame:
    """Return the final state of each message: `conv_id`, `turn`, `message_id`, `role` and `text`.

    Events are deduplicated on all seven columns to handle redelivery. Extra columns and events with a null
    or unknown kind are ignored. A null `seq` sorts first, and ties are broken by kind and then by text.
    Null keys are grouped like any other value, and null text is treated as empty. The role is the last
    non-null one, or empty if there is none. Empty input produces no rows.
    """
    return _resolve_messages(_assign_parts(events_df, TURNS_PER_PART)).drop("part")


def render_conversations(
    messages_df: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return `conv_id`, `part`, `formatted` and `loss_spans` for each range of `turns_per_part` turn numbers.

    Concatenating the parts in order gives the full conversation. Each span holds the zero-based `start` and
    the `length`, in code points, of a text included in the training loss. Messages with a null turn sort
    last; messages that share a turn are all kept, ordered by role and escaped text. Null roles and texts
    are treated as empty, and text is never truncated.
    """
    return _render_parts(_assign_parts(messages_df, turns_per_part), loss_roles)


def find_single_part_conversations(
    df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return `conv_id` and `part` for conversations with exactly one part, without reading `text`."""
    return (
        _assign_parts(df.select("conv_id", "turn"), turns_per_part)
        .groupBy("conv_id")
        .agg(F.min("part").alias("part"), F.max("part").alias("last_part"))
        .filter(col("part") == col("last_part"))
        .drop("last_part")
    )


def _assign_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    part = coalesce(floor(col("turn") / turns_per_part), lit(2**63 - 1))
    return df.withColumn("part", part)


def _resolve_messages(events_df: DataFrame) -> DataFrame:
    kind = col("kind")
    key_cols = ["part", *MESSAGE_KEY]
    kind_order = array_position(lit(_EVENT_KINDS), kind)
    events_df = (
        events_df.filter(kind.isin(_EVENT_KINDS))
        .select(
            *key_cols, "seq", "kind", "role", coalesce("text", lit("")).alias("text")
        )
        .repartition("conv_id", "part")
    )
    window = Window.partitionBy(key_cols).orderBy("seq", kind_order, "text", "role")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_reset = F.max(when(kind != "delta", col("place")).otherwise(0)).over(
        full_window
    )
    dedup_cols = ["seq", "kind", "role", "text"]
    is_duplicate = struct(
        *(lag(name).over(window).alias(name) for name in dedup_cols)
    ) == struct(*dedup_cols)
    effective_events_df = (
        events_df.withColumns(
            {"place": row_number().over(window), "is_resent": is_duplicate}
        )
        .withColumns(
            {
                "last_reset": last_reset,
                "last_role": last("role", ignorenulls=True).over(full_window),
            }
        )
        .filter(
            (col("place") >= col("last_reset"))
            & ~(col("is_resent") & (kind == "delta"))
        )
    )
    return (
        effective_events_df.groupBy(key_cols)
        .agg(
            coalesce(F.max("last_role"), lit("")).alias("role"),
            concat_in_order("place", "text").alias("text"),
            bool_or(kind == "delete").alias("deleted"),
        )
        .filter(~col("deleted"))
        .drop("deleted")
    )


def _render_parts(messages_df: DataFrame, loss_roles: Sequence[str]) -> DataFrame:
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    turns_df = messages_df.select(
        "conv_id",
        "part",
        "turn",
        role.alias("role"),
        concat(lit(_OPENING), escape(role), lit(_AFTER_ROLE)).alias("head"),
        escape(text).alias("body"),
    )
    window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "body")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turn_end = F.sum(length("head") + length("body") + len(_CLOSING)).over(
        cumulative_window
    )
    body_start = col("end") - len(_CLOSING) - length("body")
    span = struct(body_start.cast("int").alias("start"), length("body").alias("length"))
    return (
        turns_df.withColumn("end", turn_end)
        .groupBy("conv_id", "part")
        .agg(
            concat_in_order("end", concat("head", "body", lit(_CLOSING))).alias(
                "formatted"
            ),
            sort_array(collect_list(when(col("role").isin(*loss_roles), span))).alias(
                "loss_spans"
            ),
        )
    )


def escape(text: Column) -> Column:
    return regexp_replace(text, f"<{_TAG_LOOKAHEAD_PATTERN}", r"<\\")


def unescape_tags(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_TAG_LOOKAHEAD_PATTERN}", "<")


def parse_turns(formatted: Column) -> Column:
    """Parse rendered text into an array of turns with their original `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, _AFTER_ROLE, 1), lit(len(_OPENING) + 1))
        text = substring_index(turn, _AFTER_ROLE, -1)
        return struct(
            unescape_tags(role).alias("role"), unescape_tags(text).alias("text")
        )

    return transform(array_remove(split(formatted, _CLOSING), ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each loss span."""
    return transform(
        loss_spans,
        lambda span: unescape_tags(formatted.substr(span.start + 1, span.length)),
    )


def concat_in_order(order_col: str, text: Column | str) -> Column:
    """Aggregate a group's texts by concatenating them in `order_col` order."""
    entry = struct(
        order_col, (col(text) if isinstance(text, str) else text).alias("piece")
    )
    return array_join(sort_array(collect_list(entry)).piece, "")


def compute_conversation_digests(
    parts_df: DataFrame, single_part_df: DataFrame | None = None
) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of the content parsed from the rendered parts.

    Parts listed in `single_part_df`, the result of `find_single_part_conversations`, are hashed in place so
    that only the text of multi-part conversations is shuffled. Hashing requires the whole conversation in a
    single value, which is limited to 2 GB.
    """
    is_single_part = lit(False)
    parts_df = parts_df.select("conv_id", "part", "formatted", "loss_spans")
    if single_part_df is not None:
        flags_df = single_part_df.select(
            "conv_id", "part", lit(True).alias("mark")
        ).hint("shuffle_hash")
        parts_df, is_single_part = (
            parts_df.join(flags_df, ["conv_id", "part"], "left"),
            col("mark").isNotNull(),
        )

    def compute_digest(text: Column) -> Column:
        single_part_digest = F.max(when(is_single_part, unhex(sha2(text, 256))))
        multi_part_text = concat_in_order("part", when(~is_single_part, text))
        return coalesce(lower(F.hex(single_part_digest)), sha2(multi_part_text, 256))

    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    loss_text = array_join(extract_loss_texts(col("formatted"), col("loss_spans")), "")
    return (
        parts_df.withColumns(
            {"turns": parse_turns(col("formatted")), "learned": loss_text}
        )
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            compute_digest(array_join(lines, "")).alias("turns_sha256"),
            F.sum(length("learned")).alias("loss_chars"),
            compute_digest(col("learned")).alias("loss_sha256"),
            F.sum(length("formatted")).alias("formatted_chars"),
        )
    )
