"""Format conversations as sliding training windows within a token budget, using only Spark SQL.

Each turn is rendered as `<turn role>text</turn>` plus a newline and positioned by its cumulative token
count. Window w starts at offset w * stride, spans the budget left after the system turn, and overlaps
the previous window by the history budget. A turn is new in the window where it ends, and is repeated
as history in the next if it falls entirely within the overlap. A turn too long to fit this way gets
its own window. The loss mask covers only new assistant text, so every response is trained on exactly
once.

Turns are assigned to windows by their prefix sums, so no task needs a whole conversation.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.llm.columns import sanitize_text
from onefold.operators.windows import first_in_group, build_ordered_groups, running_sum

_OPEN = "<turn "
_OPENED = ">"
_CLOSE = "</turn>\n"

# Per-turn token overhead: the opening marker, the closing marker and the role.
_MARKER_TOKENS = 3


@dataclass(frozen=True)
class TokenBudget:
    """The token limit per window, and the maximum number of those tokens used for history."""

    tokens: int = 1024
    history: int = 256

    def __post_init__(self):
        if not 0 <= 2 * self.history < self.tokens:
            raise ValueError("The history must take less than half of a window.")


def estimate_token_count(text: Column) -> Column:
    """Estimate the token count as one per alphanumeric run and one per other non-whitespace character."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}\p{N}]+|\S"))


def escape(text: Column) -> Column:
    """Escape turn markers. Text without markers or escape sequences is unchanged."""
    return F.regexp_replace(
        F.regexp_replace(text, "&(?=amp;|lt;|gt;)", "&amp;"), "<(?=/?turn)", "&lt;"
    )


def unescape(text: Column) -> Column:
    for escaped, plain in (("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def format_windows(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    text_tokens: Column | None = None,
) -> DataFrame:
    """Return one row per training window of each conversation.

    - `conv_id` and `first_turn`, the 1-based position of the first new turn, which orders the windows.
    - `text`, whose first `context_turns` turns are the repeated system turn and history.
    - `loss_spans`: 0-based `start` and `length`, in code points, of each new assistant response in `text`.
    - `n_tokens` and `over_budget`. Turns are never truncated, so a window can exceed the budget if one
      turn plus the system turn does, or if the system turn leaves less than a quarter of the budget.

    `text_tokens` optionally supplies each row's actual token count. Rows are ordered by `turn`, nulls last,
    then by role and text, and duplicates count as separate turns. A null role or text is treated as empty,
    and rows with a null `conv_id` form one conversation. The system turn is the first, if its role is `system`.
    """
    token_count = (
        estimate_token_count(sanitize_text())
        if text_tokens is None
        else F.greatest(text_tokens, F.lit(0))
    )
    normalized_turns = turns.select(
        "conv_id",
        F.struct(
            F.isnull("turn").alias("last"), "turn", F.isnull("role").alias("nameless")
        ).alias("place"),
        sanitize_text("role").alias("role"),
        F.isnull("text").alias("silent"),
        sanitize_text().alias("text"),
        (token_count.cast("long") + _MARKER_TOKENS).alias("tokens"),
    )
    ordered_groups = build_ordered_groups(
        normalized_turns, ["conv_id"], ["place", "role", "silent", "text", "tokens"]
    )
    system_turn = F.when(F.col("role") == "system", F.struct("role", "text", "tokens"))
    turns_with_totals = ordered_groups.with_columns(
        position=running_sum(F.lit(1)),
        tokens_so_far=running_sum(F.col("tokens")),
        opening=first_in_group(F.struct(system_turn.alias("system"))),
    ).rows

    windowed_turns = turns_with_totals.select("*", F.inline(_assign_windows(budget)))
    turn = F.struct("position", "is_new", "role", "text", "tokens")
    windows = windowed_turns.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(turn)).alias("turns"),
        F.first("opening.system").alias("system"),
        F.min(F.when(F.col("is_new"), F.col("position"))).alias("first_turn"),
    )
    return _render_windows(windows.filter(F.isnotnull("first_turn")), budget)


def parse_turns(text: Column) -> Column:
    """Parse a formatted window back into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(_OPEN) + 1)), _OPENED, 2)
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(F.array_remove(F.split(text, _CLOSE), ""), parse_turn)


def extract_loss_texts(text: Column, spans: Column) -> Column:
    """Return the unescaped text of each span in a window's loss mask."""
    return F.transform(
        spans, lambda span: unescape(F.substr(text, span["start"] + 1, span["length"]))
    )


def compute_audit_digests(windows: DataFrame) -> DataFrame:
    """Compute content digests per `conv_id` for reconciling a formatted dataset with its source.

    `n_turns` and `turns_sha256` cover the new turns, each serialized as role, newline, text, newline.
    `loss_chars` and `loss_sha256` cover all text in the loss mask, and `formatted_chars` covers all windows.
    SHA-256 is sequential, so unlike formatting, this audit collects each conversation into one row.
    """
    new_turns = F.filter(
        parse_turns(F.col("text")), lambda turn, index: index >= F.col("context_turns")
    )
    lines = F.transform(
        new_turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    window_content = F.struct(
        "first_turn",
        lines.alias("lines"),
        extract_loss_texts(F.col("text"), F.col("loss_spans")).alias("loss"),
    )
    conversations = windows.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(window_content)).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    all_lines = F.flatten("parts.lines")
    loss_text = F.array_join(F.flatten("parts.loss"), "")
    return conversations.select(
        "conv_id",
        F.size(all_lines).cast("long").alias("n_turns"),
        F.sha2(F.array_join(all_lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _assign_windows(budget: TokenBudget) -> Column:
    """Assign a turn to one or two windows. Odd ids are regular windows; even ids hold a single long turn."""
    system_tokens = F.coalesce("opening.system.tokens", F.lit(0))
    window_size = F.greatest(
        budget.tokens - system_tokens, F.lit(max(budget.tokens // 4, 1))
    )
    overlap = F.least(F.lit(budget.history), F.floor(window_size / 2))
    stride = window_size - overlap

    end = F.col("tokens_so_far") - system_tokens
    start = F.greatest(end - F.col("tokens"), F.lit(0))
    window_index = F.greatest(F.floor((end - 1 - overlap) / stride), F.lit(0))
    primary_window = F.struct(
        (2 * window_index + (start >= window_index * stride).cast("int")).alias(
            "window"
        ),
        F.lit(True).alias("is_new"),
    )
    history_window = F.struct(
        (2 * window_index + 3).alias("window"), F.lit(False).alias("is_new")
    )
    return F.when(
        start >= (window_index + 1) * stride, F.array(primary_window, history_window)
    ).otherwise(F.array(primary_window))


def _render_windows(windows: DataFrame, budget: TokenBudget) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(_OPEN),
            F.replace(escape(turn["role"]), F.lit(">"), F.lit("&gt;")),
            F.lit(_OPENED),
        )
        is_target = turn["is_new"] & (turn["role"] == "assistant")
        return F.struct(
            header.alias("header"),
            escape(turn["text"]).alias("body"),
            is_target.alias("is_target"),
        )

    def add_span(acc: Column, part: Column) -> Column:
        start = acc["chars"] + F.length(part["header"])
        length = F.length(part["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), length.alias("length"))
        )
        spans = F.when(part["is_target"], extended_spans).otherwise(acc["spans"])
        return F.struct(
            (start + length + len(_CLOSE)).alias("chars"), spans.alias("spans")
        )

    system_turn = F.struct(
        F.lit(1).cast("long").alias("position"),
        F.lit(False).alias("is_new"),
        "system.*",
    )
    needs_system_turn = F.isnotnull("system") & (F.col("first_turn") > 1)
    turns = F.when(needs_system_turn, F.array_prepend("turns", system_turn)).otherwise(
        F.col("turns")
    )
    rendered_windows = windows.withColumn("turns", turns).withColumns(
        {
            "parts": F.transform("turns", render_turn),
            "n_tokens": F.aggregate(
                "turns.tokens",
                F.lit(0).cast("long"),
                lambda total, tokens: total + tokens,
            ),
        }
    )
    lines = F.transform(
        "parts", lambda part: F.concat(part["header"], part["body"], F.lit(_CLOSE))
    )
    initial_acc = F.struct(
        F.lit(0).alias("chars"),
        F.array().cast("array<struct<start:int,length:int>>").alias("spans"),
    )
    return rendered_windows.select(
        "conv_id",
        "first_turn",
        F.array_join(lines, "").alias("text"),
        F.size(F.array_remove("turns.is_new", True)).alias("context_turns"),
        F.aggregate("parts", initial_acc, add_span)["spans"].alias("loss_spans"),
        "n_tokens",
        (F.col("n_tokens") > budget.tokens).alias("over_budget"),
    )
