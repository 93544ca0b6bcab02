"""Format reply-tree branches as ChatML training text with a loss mask, and parse that text back.

A turn consists of `<|im_start|>`, the role, a newline, the text, `<|im_end|>` and a newline. To prevent special-token
injection from roles or text, a backslash is inserted wherever `<` and `|` are separated by zero or more backslashes.
In roles, `%` and newlines are also percent-encoded as `%25` and `%0A`. Only Spark SQL functions are used.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from wattloom.llm.reply_trees import best_branches
from wattloom.llm.tables import bind_once

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_ROLE_ESCAPES = (("%", "%25"), ("\n", "%0A"))


def format_conversations(
    messages_df: DataFrame,
    n_branches: int | None = 1,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format each branch selected by `best_branches` as one row. See that function for tie and duplicate handling.

    Returns `conv_id`, `branch`, `leaf_id`, `branch_score`, `formatted` and `loss_spans`. Each span holds the 0-based
    `start` and the `length`, in code points of `formatted`, of a message text whose role is in `loss_roles`. Null roles
    and texts become empty strings, nothing is truncated, and other input columns are ignored.
    """
    role, text = (
        _escape_special_tokens(coalesce(name, lit(""))) for name in ("role", "text")
    )
    for raw, escaped in _ROLE_ESCAPES:
        role = replace(role, lit(raw), lit(escaped))
    branch_cols = ["conv_id", "branch", "leaf_id", "branch_score"]
    turns_df = best_branches(messages_df, n_branches).select(
        *branch_cols,
        "position",
        concat(lit(TURN_START), role, lit("\n"), text, lit(TURN_END)).alias("turn"),
        when(col("role").isin(*loss_roles), length(text)).alias("length"),
    )
    end = F.sum(length("turn")).over(
        Window.partitionBy("conv_id", "branch").orderBy("position")
    ) - len(TURN_END)
    turns_df = turns_df.withColumn("start", (end - col("length")).cast("int"))
    span = when(col("length").isNotNull(), struct("start", "length"))
    return turns_df.groupBy(*branch_cols).agg(
        array_join(
            sort_array(collect_list(struct("position", "turn")))["turn"], ""
        ).alias("formatted"),
        sort_array(collect_list(span)).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        text = substr(turn, length(role) + 2)
        for raw, escaped in reversed(_ROLE_ESCAPES):
            role = replace(role, lit(escaped), lit(raw))
        return struct(
            _unescape_special_tokens(role).alias("role"),
            _unescape_special_tokens(text).alias("text"),
        )

    pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
    return transform(regexp_extract_all(formatted, lit(pattern)), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the original text covered by each span of the loss mask.

    Spans are sliced from a fixed-width UTF-32 copy. With UTF-8, each slice would rescan the string from the start.
    """

    def extract_span(span: Column, utf32: Column) -> Column:
        span_bytes = substring(utf32, 4 * span["start"] + 1, 4 * span["length"])
        # Decoding strips one leading byte order mark, so prepend one to preserve any BOM in the text itself.
        return _unescape_special_tokens(
            decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")
        )

    return bind_once(
        encode(formatted, "UTF-32"),
        lambda utf32: transform(loss_spans, lambda span: extract_span(span, utf32)),
    )


def compute_round_trip_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse each formatted row back and return counts and SHA-256 digests of its turns and loss text.

    Each turn is hashed as role, newline, text and newline. Loss texts are concatenated without a separator.
    """
    parsed_df = formatted_df.select(
        "conv_id",
        "formatted",
        parse_turns(col("formatted")).alias("turns"),
        array_join(extract_loss_texts(col("formatted"), col("loss_spans")), "").alias(
            "loss"
        ),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def _escape_special_tokens(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def _unescape_special_tokens(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*\|)", "<$1")
