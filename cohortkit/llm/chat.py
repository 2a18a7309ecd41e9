"""Format conversations as training windows that fit a token budget, using only Spark SQL.

Each turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. In text and roles,
``&`` is escaped as ``&amp;`` and ``<|`` as ``&lt;|``. This is reversible and keeps content from being read as a marker.

Window boundaries come from prefix sums rather than a sequential scan. Let *capacity* be the budget minus the system
turn. Turns that end within the first *capacity* tokens form the first *span*. Each later span holds the turns that end
in the next *capacity - overlap* tokens, leaving *overlap* tokens to repeat earlier turns as context. If a span's first
turn starts too early for the span to fit, that turn gets its own window.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    exists,
    explode,
    first,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from cohortkit.functions.columns import ColumnOrName, as_column
from cohortkit.operators.ranking import exclusive_prefix_sum

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
SYSTEM, ASSISTANT = "system", "assistant"
MARKER_TOKENS = 4

# Escape sequences for turn text, applied in order. Newlines are also escaped in roles.
_TEXT_ESCAPES = {"&": "&amp;", "<|": "&lt;|"}
_ROLE_ESCAPES = {**_TEXT_ESCAPES, "\n": "&#10;"}


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count as one token per four bytes, a common heuristic for subword vocabularies."""
    return ceil(octet_length(text) / 4)


def format_chats(
    turns_df: DataFrame,
    max_tokens: int = 1024,
    history_tokens: int = 256,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    block_turns: int = 4096,
) -> DataFrame:
    """Return one row per training window from rows of ``conv_id``, an integer ``turn``, ``role`` and ``text``.

    Output columns are ``conv_id``, ``first_token`` (the token offset of the window's first new turn, which orders the
    windows), ``is_whole`` (true for a conversation's only window), ``text``, ``n_tokens``, ``n_context_turns`` and
    ``loss_spans``. Context turns come first: the leading system turn, then up to ``history_tokens`` of repeated turns.
    Loss spans (0-based ``start`` and ``length``, in code points) cover only the text of new assistant turns, so each
    is a target exactly once. A turn's size is ``count_tokens`` of its escaped text, plus 4 for its markers and role.

    Turns are never truncated: one that exceeds ``max_tokens`` together with the system turn gets its own oversized
    window. Null text and roles become empty strings, null turn numbers sort last, and rows with a null ``conv_id`` form
    one conversation. Ties on turn number are broken by role and text, and duplicate rows are kept as separate turns.
    Empty input produces no rows. Extra columns are ignored regardless of their names.

    Prefix sums are computed in blocks of ``block_turns`` turn numbers to spread very long conversations across tasks.
    The block size does not affect the result.
    """
    if not 0 <= history_tokens < max_tokens:
        raise ValueError(
            f"expected 0 <= history_tokens < max_tokens, got {history_tokens} and {max_tokens}"
        )
    capacity = greatest(max_tokens - col("system_tokens"), lit(1))
    overlap = least(lit(history_tokens), floor(capacity / 2))
    offsets_df = _with_prefix_sums(
        _with_token_counts(turns_df, count_tokens, block_turns)
    )
    return _render_windows(
        _select_window_turns(
            _group_turns_by_span(offsets_df, capacity, overlap), capacity, overlap
        )
    )


def parse_turns(text: ColumnOrName) -> Column:
    """Parse formatted chat text into an array of structs with unescaped ``role`` and ``text`` fields."""

    def parse_turn(turn: Column) -> Column:
        role, content = (F.split(turn, "\n", 2)[index] for index in (0, 1))
        role = substr(role, lit(len(TURN_START) + 1))
        return struct(
            _unescape(role, _ROLE_ESCAPES).alias("role"),
            _unescape(content, _TEXT_ESCAPES).alias("text"),
        )

    return transform(array_remove(F.split(text, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_loss_texts(text: ColumnOrName, loss_spans: ColumnOrName) -> Column:
    """Extract and unescape the substrings of formatted chat text covered by ``loss_spans``."""
    formatted = as_column(text)
    return transform(
        loss_spans,
        lambda s: _unescape(
            formatted.substr(s["start"] + 1, s["length"]), _TEXT_ESCAPES
        ),
    )


def _with_token_counts(
    turns_df: DataFrame, count_tokens: Callable[[Column], Column], block_turns: int
) -> DataFrame:
    """Add ``block`` and ``tokens`` to each turn. ``chat`` wraps the ID in a struct to make a null-safe join key."""
    text = coalesce("text", lit(""))
    turn = col("turn").cast("long")
    return turns_df.select(
        struct("conv_id").alias("chat"),
        coalesce(call_function("div", turn, lit(block_turns)), lit(2**63 - 1)).alias(
            "block"
        ),
        struct(turn.isNull().alias("unnumbered"), turn.alias("number")).alias("turn"),
        coalesce("role", lit("")).alias("role"),
        text.alias("text"),
        (
            greatest(count_tokens(_escape(text, _TEXT_ESCAPES)), lit(0)).cast("long")
            + MARKER_TOKENS
        ).alias("tokens"),
    )


def _with_prefix_sums(turns_df: DataFrame) -> DataFrame:
    """Add the conversation's ``system`` turn and ``end``, the inclusive running token count after the system turn."""
    is_system = col("role") == SYSTEM
    turn_key = struct(
        "turn", "role", when(is_system, struct("text", "tokens")).alias("system")
    )
    totals_df = turns_df.groupBy("chat", "block").agg(
        F.sum("tokens").alias("tokens"), F.min(turn_key).alias("opening")
    )
    chat_window = Window.partitionBy("chat").orderBy("block")
    unbounded_window = chat_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    system_turn = first("opening.system").over(unbounded_window)
    blocks_df = totals_df.select(
        "chat",
        "block",
        system_turn["text"].alias("system"),
        zeroifnull(system_turn["tokens"]).alias("system_tokens"),
        exclusive_prefix_sum("tokens", chat_window).alias("before"),
        F.sum("tokens").over(unbounded_window).alias("chat_tokens"),
        (count("*").over(unbounded_window) == 1).alias("in_one_block"),
    )
    local_offset = exclusive_prefix_sum(
        "tokens", Window.partitionBy("chat", "block").orderBy("turn", "role", "text")
    )
    end_offset = col("before") + local_offset + col("tokens") - col("system_tokens")
    return turns_df.join(blocks_df.hint("merge"), ["chat", "block"]).withColumn(
        "end", end_offset
    )


def _group_turns_by_span(
    turns_df: DataFrame, capacity: Column, overlap: Column
) -> DataFrame:
    """Return one row per span with sorted ``turns``: context from the previous span, then its own, flagged ``new``."""

    def get_span_id(end_offset: Column) -> Column:
        return greatest(
            call_function("div", end_offset - overlap - 1, capacity - overlap), lit(0)
        )

    span_id = get_span_id(col("end"))
    last_span_id = get_span_id(col("chat_tokens") - col("system_tokens"))
    may_repeat = (
        (span_id < last_span_id) & (col("end") > 0) & (col("tokens") <= overlap)
    )
    exploded_df = turns_df.withColumn(
        "span", explode(sequence(span_id, span_id + may_repeat.cast("int")))
    )

    turn = struct(
        "end", "tokens", (col("span") == span_id).alias("new"), "role", "text"
    )
    keys = ["chat", "span", "system_tokens", "chat_tokens"]
    system_text = first(when(col("span") > 0, col("system"))).alias("system")
    parts_df = exploded_df.groupBy(*keys, "block", "in_one_block").agg(
        system_text, collect_list(turn).alias("turns")
    )
    # Only multi-block conversations can have partial spans to merge, so all other text is shuffled just once.
    merged_df = (
        parts_df.where(~col("in_one_block"))
        .groupBy(*keys)
        .agg(system_text, flatten(collect_list("turns")))
    )
    spans_df = (
        parts_df.where("in_one_block").select(*keys, "system", "turns").union(merged_df)
    )
    return spans_df.withColumn("turns", sort_array("turns")).where(
        exists("turns", lambda t: t["new"])
    )


def _select_window_turns(
    spans_df: DataFrame, capacity: Column, overlap: Column
) -> DataFrame:
    """Return one row per window with its ``turns``. Turns that end after ``start`` are new; the rest are context."""
    new_turns = F.filter("turns", lambda turn: turn["new"])
    bounds_df = spans_df.withColumns(
        {"first": new_turns[0], "last_end": element_at("turns", -1)["end"]}
    )
    first_end = col("first.end")
    last_end = col("last_end")
    first_start = first_end - col("first.tokens")

    def make_range(start: Column, stop: Column) -> Column:
        return struct(start.alias("start"), stop.alias("stop"))

    fits = (
        (col("span") == 0)
        | (last_end - first_start <= capacity)
        | (first_end == last_end)
    )
    split = array(make_range(first_start, first_end), make_range(first_end, last_end))
    windows_df = bounds_df.select(
        "*",
        inline(when(fits, array(make_range(first_start, last_end))).otherwise(split)),
    )

    start, stop = col("start"), col("stop")
    min_offset = least(start, greatest(start - overlap, stop - capacity))
    window_turns = F.filter(
        "turns",
        lambda turn: (turn["end"] - turn["tokens"] >= min_offset)
        & (turn["end"] <= stop),
    )
    return windows_df.withColumn("turns", window_turns)


def _render_windows(windows_df: DataFrame) -> DataFrame:
    def render_turn(
        role: Column, text: Column, tokens: Column, is_new: Column
    ) -> Column:
        header = concat(lit(TURN_START), _escape(role, _ROLE_ESCAPES), lit("\n"))
        flags = is_new.alias("new"), (is_new & (role == ASSISTANT)).alias("target")
        return struct(
            header.alias("head"),
            _escape(text, _TEXT_ESCAPES).alias("body"),
            tokens.alias("tokens"),
            *flags,
        )

    def accumulate_loss_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(turn["head"])
        length = F.length(turn["body"])
        appended_spans = array_append(
            acc["spans"], struct(start.alias("start"), length.alias("length"))
        )
        spans = when(turn["target"], appended_spans).otherwise(acc["spans"])
        return struct(
            (start + length + len(TURN_END)).alias("at"), spans.alias("spans")
        )

    turns = transform(
        "turns",
        lambda t: render_turn(
            t["role"], t["text"], t["tokens"], t["end"] > col("start")
        ),
    )
    system_turn = render_turn(
        lit(SYSTEM), col("system"), col("system_tokens"), lit(False)
    )
    all_turns = when(col("system").isNull(), turns).otherwise(
        concat(array(system_turn), turns)
    )
    initial_acc = struct(lit(0), array()).cast(
        "struct<at int, spans array<struct<start int, length int>>>"
    )
    return windows_df.withColumn("parts", all_turns).select(
        "chat.conv_id",
        (col("start") + col("system_tokens")).alias("first_token"),
        (col("stop") - col("start") == col("chat_tokens")).alias("is_whole"),
        array_join(
            transform("parts", lambda p: concat(p["head"], p["body"], lit(TURN_END))),
            "",
        ).alias("text"),
        aggregate(
            "parts.tokens", lit(0).cast("long"), lambda total, n: total + n
        ).alias("n_tokens"),
        size(array_remove("parts.new", True)).alias("n_context_turns"),
        aggregate("parts", initial_acc, accumulate_loss_spans)["spans"].alias(
            "loss_spans"
        ),
    )


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    for raw, escaped in escapes.items():
        text = replace(text, lit(raw), lit(escaped))
    return text


def _unescape(text: Column, escapes: dict[str, str]) -> Column:
    return _escape(text, {escaped: raw for raw, escaped in reversed(escapes.items())})
