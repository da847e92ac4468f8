"""Format conversations for fine-tuning and parse them back, using only native Spark expressions.

A message is `<|im_start|>role<|im_sep|>text<|im_end|>`. Consecutive turns with the same role are merged into one
message, delimited by `<|im_part|>` so that the original turns can be recovered.

A control token inside a role or text is escaped by inserting a backslash after its first character. A token that
already has backslashes there gets one more, which makes escaping reversible and leaves all other text unchanged.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from roadflow.llm.columns import (
    add_struct_fields,
    let,
    null_to_empty,
    prefix_scan,
    span,
    extract_substrings,
)
from roadflow.scaling.lookup import Lookup
from roadflow.scaling.ranking import rank_in_groups
from roadflow.sources.scratch import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
PART = "<|im_part|>"
END = "<|im_end|>"
TRAINED_ROLE = "assistant"

# Matches the first character of a control token from this or another common chat template.
_CONTROL_TOKEN_START_PATTERN = r"(<(?=\\*+(?:\||/?s>|</?SYS>>))|\[(?=\\*+/?INST\]))"


def format_conversations(
    turns: DataFrame, segment_turns: int | None = 1000
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into segments of at most `segment_turns` turns.

    Segmenting spreads very long conversations across tasks. With None, each conversation is one row. Output columns:

    - `conv_id`, the zero-based `segment`, and the conversation's `n_segments`;
    - `text`; concatenating a conversation's segments gives the same result for any segment size;
    - `open_role`, the role of the message continued from the previous segment, or null if there is none;
    - `n_messages` that start in the segment, and `loss_spans`, one per assistant turn, excluding control tokens.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept. Rows with a null `conv_id` form one conversation. Other columns are ignored, and empty
    input returns no rows.
    """
    if segment_turns is not None and segment_turns < 1:
        raise ValueError("a segment needs at least one turn")
    turn = struct(
        isnull("turn"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    segmented_turns = _assign_segments(
        turns.select("conv_id", turn.alias("turn")), segment_turns
    )
    grouped = segmented_turns.groupBy("conv_id", "segment", "n_segments").agg(
        sort_array(collect_list("turn")).alias("turns"),
        F.max("role_before").alias("role_before"),
        F.max("role_after").alias("role_after"),
    )
    segments = grouped.selectExpr(
        "* EXCEPT (role_before, role_after)",
        "if(turns[0].role = role_before, role_before, NULL) AS open_role",
        "element_at(turns, -1).role <=> role_after AS stays_open",
    )
    escaped = transform(
        "turns",
        lambda t: struct(
            escape_control_tokens(t.role).alias("role"),
            escape_control_tokens(t.text).alias("text"),
        ),
    )
    render = partial(
        _render_messages,
        is_continued=isnotnull("open_role"),
        stays_open=col("stays_open"),
    )
    return add_struct_fields(
        segments, let(let(escaped, _merge_adjacent_turns), render)
    ).drop("turns", "stays_open")


def parse_turns(formatted: Column, open_role: Column | None = None) -> Column:
    """Parse a formatted conversation or segment into the original `role` and `text` of each turn."""

    def parse_message(fields: Column) -> Column:
        # Every turn ends with a delimiter, so drop the empty trailing element.
        texts = let(
            _split(fields[1], PART), lambda parts: F.slice(parts, 1, size(parts) - 1)
        )
        role = unescape(fields[0]).alias("role")
        return transform(texts, lambda text: struct(role, unescape(text).alias("text")))

    if open_role is not None:
        formatted = concat(
            null_to_empty(_build_role_header(escape_control_tokens(open_role))),
            formatted,
        )
    messages = F.filter(
        _split(replace(formatted, lit(END), lit(PART)), START), lambda _, i: i > 0
    )
    return flatten(
        transform(
            messages, lambda message: let(_split(message, SEPARATOR), parse_message)
        )
    )


def extract_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text in each loss span, then concatenate it without a separator."""
    return array_join(
        transform(extract_substrings(formatted, loss_spans), unescape), ""
    )


def escape_control_tokens(text: Column) -> Column:
    """Escape each control token by inserting a backslash after its first character."""
    return regexp_replace(text, _CONTROL_TOKEN_START_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse `escape_control_tokens`."""
    return regexp_replace(text, _CONTROL_TOKEN_START_PATTERN + r"\\", "$1")


def _assign_segments(turns: DataFrame, max_turns: int | None) -> DataFrame:
    """Assign each turn a `segment`, and add null-turn boundary rows with each segment's `role_before` and `role_after`.

    Turns are counted first so that only oversized conversations need ranking.
    """
    null_boundary_roles = "string(NULL) AS role_before", "string(NULL) AS role_after"
    unsplit_exprs = (
        "conv_id",
        "1L AS n_segments",
        "0L AS segment",
        "turn",
        *null_boundary_roles,
    )
    if max_turns is None:
        return turns.selectExpr(*unsplit_exprs)
    keyed_turns = turns.withColumn("name", expr("coalesce('#' || string(conv_id), '')"))
    sizes = materialize(
        keyed_turns.groupBy("name")
        .agg(count("*").alias("n"))
        .filter(col("n") > max_turns)
    )
    if sizes.isEmpty():
        return turns.selectExpr(*unsplit_exprs)

    oversized = Lookup(sizes, ["name"])
    # Use a unique row ID as a tiebreaker so that even a large number of identical turns can be split.
    turns_to_split = oversized.join(keyed_turns, "semi").withColumn(
        "place", monotonically_increasing_id()
    )
    segment_sql = f"(rank - 1) div {max_turns}"
    segmented = rank_in_groups(
        turns_to_split, ["name"], ["turn", "place"], sizes=sizes
    ).selectExpr(
        "conv_id",
        f"(group_size - 1) div {max_turns} + 1 AS n_segments",
        f"""stack(
            3,
            {segment_sql}, turn, NULL, NULL,
            if(rank % {max_turns} = 0 AND rank < group_size, {segment_sql} + 1, NULL), NULL, turn.role, NULL,
            if((rank - 1) % {max_turns} = 0 AND rank > 1, {segment_sql} - 1, NULL), NULL, NULL, turn.role
        ) AS (segment, turn, role_before, role_after)""",
    )
    return (
        oversized.join(keyed_turns, "anti")
        .selectExpr(*unsplit_exprs)
        .union(segmented.filter("segment IS NOT NULL"))
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into a message with `role` and `texts`."""
    indices = transform(turns, lambda _, i: i)
    run_starts = F.filter(
        indices, lambda i: ~get(turns, i - 1).role.eqNullSafe(turns[i].role)
    )

    def build_messages(starts: Column) -> Column:
        def build_message(start: Column, i: Column) -> Column:
            end = coalesce(get(starts, i + 1), size(turns))
            return struct(
                turns[start].role.alias("role"),
                F.slice(turns, start + 1, end - start).text.alias("texts"),
            )

        return transform(starts, build_message)

    return let(run_starts, build_messages)


def _render_messages(
    messages: Column, is_continued: Column, stays_open: Column
) -> Column:
    """Render messages by concatenating text fragments, deriving loss spans from their cumulative lengths."""

    def make_fragment(text: Column, is_trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(is_trained).alias("is_trained"))

    def render_message(message: Column, msg_idx: Column) -> Column:
        def render_turn(text: Column, turn_idx: Column) -> Column:
            has_next_turn = (turn_idx + 1 < size(message.texts)) | stays_open & (
                msg_idx + 1 == size(messages)
            )
            delimiter = when(has_next_turn, PART).otherwise(END)
            return array(
                make_fragment(text, message.role == TRAINED_ROLE),
                make_fragment(delimiter),
            )

        header = make_fragment(
            when(is_continued & (msg_idx == 0), "").otherwise(
                _build_role_header(message.role)
            )
        )
        return array_prepend(flatten(transform(message.texts, render_turn)), header)

    def assemble_segment(fragments: Column) -> Column:
        ends = prefix_scan(transform(fragments, lambda x: length(x.text)))
        spans = zip_with(
            fragments,
            ends,
            lambda x, end: when(x.is_trained, span(end - length(x.text), end)),
        )
        return struct(
            array_join(fragments.text, "").alias("text"),
            (size(messages) - is_continued.cast("int")).alias("n_messages"),
            F.filter(spans, lambda x: x.isNotNull()).alias("loss_spans"),
        )

    return let(flatten(transform(messages, render_message)), assemble_segment)


def _build_role_header(escaped_role: Column) -> Column:
    return concat(lit(START), escaped_role, lit(SEPARATOR))


def _split(text: Column, delimiter: str) -> Column:
    return split(text, rf"\Q{delimiter}\E")
