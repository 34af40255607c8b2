r"""Format conversations for training and parse them back, using only built-in Spark functions.

The template merges consecutive messages from the same role into one turn:

    <turn>user<text>Hello<text>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

A marker inside a role or text is escaped with a backslash after its ``<``, even if it is already
escaped: ``</turn>`` becomes ``<\/turn>``, and that becomes ``<\\/turn>``. Nothing else is changed,
and message content cannot inject a turn.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    lag,
    lead,
    lit,
    regexp_replace,
    row_number,
    sha2,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from lumaframe.llm.columns import text_or_empty
from lumaframe.operators.ordering import with_prefix_sum
from lumaframe.runtime import materialize

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
SEGMENT_TURNS = 512

_MARKER_LOOKAHEAD = r"(?=\\*+(?:turn|text|/turn)>)"
_MESSAGE_COLUMNS = ["turn", "role", "text"]
_MAX_TURN = 2**63 - 1
_RUNS_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"


def escape(text: Column) -> Column:
    return regexp_replace(text, "<" + _MARKER_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\" + _MARKER_LOOKAHEAD, "<")


def format_chats(
    turns_df: DataFrame,
    trained_role: str = "assistant",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as transcripts with a loss mask.

    Returns ``conv_id``, ``segment`` (0-based), ``n_segments``, ``text`` and ``loss_spans``: the
    ``start`` (0-based) and ``length``, in code points, of every message from ``trained_role``.

    Each output row covers ``segment_turns`` consecutive turn numbers, so most conversations fit in
    one row. A very long one is split across tasks, even if it has duplicate turn numbers.
    Concatenating its segments in order gives the exact transcript.

    A null text or role is treated as empty, and null turns sort last. Rows with the same turn are
    ordered by role and text, and duplicate rows are kept. Rows with a null ``conv_id`` form one
    conversation. Text is never truncated, other columns are ignored, and empty input gives no rows.
    """
    turn = coalesce(col("turn").cast("bigint"), lit(_MAX_TURN)).alias("turn")
    text_cols = [text_or_empty(name).alias(name) for name in ("role", "text")]
    # A struct join key matches null ids and lets the join below avoid an extra shuffle.
    segment_key = expr(
        f"struct(conv_id, turn DIV {segment_turns} AS stretch, 0L AS slice)"
    )
    messages_df = turns_df.select("conv_id", turn, *text_cols).select(
        segment_key.alias("part"), *_MESSAGE_COLUMNS
    )
    messages_df = _split_oversized_parts(messages_df, segment_turns)
    sorted_messages = sort_array(collect_list(struct(*_MESSAGE_COLUMNS)))
    segments_df = messages_df.groupBy("part").agg(
        _merge_runs(sorted_messages).alias("runs")
    )
    rendered_df = segments_df.join(
        _get_segment_context(messages_df), "part", "left"
    ).select(
        "part.conv_id",
        zeroifnull("segment").alias("segment"),
        coalesce("n_segments", lit(1)).alias("n_segments"),
        _render_pieces(trained_role).alias("pieces"),
    )
    return rendered_df.withColumns(
        {
            "text": array_join("pieces.text", ""),
            "loss_spans": _compute_loss_spans(col("pieces")),
        }
    ).drop("pieces")


def parse_transcript(transcript: Column) -> Column:
    """Parse a full transcript into its original messages, as structs of ``role`` and ``text``."""

    def parse_turn(fields: Column) -> Column:
        role = unescape(fields[0]).alias("role")
        texts = F.slice(fields, 2, F.size(fields))
        return transform(texts, lambda text: struct(role, unescape(text).alias("text")))

    bodies = array_remove(split(transcript, f"{TURN_START}|{TURN_END}"), "")
    turns = transform(bodies, lambda body: split(body, TEXT_START))
    return flatten(transform(turns, parse_turn))


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by a segment's loss mask, unescaped and concatenated."""
    span_texts = transform(
        loss_spans,
        lambda span: unescape(substring(text, span["start"] + 1, span["length"])),
    )
    return array_join(span_texts, "")


def audit_chats(formatted_df: DataFrame) -> DataFrame:
    """Parse the output of ``format_chats`` and compute checksums to compare with the source data.

    Returns, per conversation: ``n_turns`` and ``turns_sha256``, over each message's role and text,
    both newline-terminated; ``loss_chars`` and ``loss_sha256`` of the text covered by the loss
    mask; and ``formatted_chars``. SHA-256 needs its whole input in one value, so the few
    multi-segment conversations are reassembled here.
    """
    segments_df = formatted_df.withColumn(
        "masked", extract_loss_text(col("text"), col("loss_spans"))
    )
    sorted_segments = sort_array(collect_list(struct("segment", "text", "masked")))
    concat_cols = [
        array_join(sorted_segments[name], "").alias(name) for name in ("text", "masked")
    ]
    single_segment_df = segments_df.filter("n_segments = 1").select(
        "conv_id", "text", "masked"
    )
    multi_segment_df = (
        segments_df.filter("n_segments > 1").groupBy("conv_id").agg(*concat_cols)
    )

    parsed_df = single_segment_df.union(multi_segment_df).withColumn(
        "messages", parse_transcript(col("text"))
    )
    lines = transform(
        "messages", lambda m: concat_ws("\n", m["role"], m["text"], lit(""))
    )
    return parsed_df.select(
        "conv_id",
        F.size("messages").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("masked").cast("bigint").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )


def _split_oversized_parts(messages_df: DataFrame, size: int) -> DataFrame:
    """Split ``part`` groups skewed by duplicate turn numbers into slices of ``size`` messages.

    Identical messages are counted, assigned offsets by a prefix sum over range partitions, and
    exploded back into rows.
    """
    skewed_keys_df = messages_df.groupBy("part").count().filter(col("count") > 2 * size)
    if skewed_keys_df.isEmpty():
        return messages_df
    skewed_keys_df = materialize(skewed_keys_df)
    counts_df = (
        messages_df.join(skewed_keys_df, "part", "left_semi")
        .groupBy("part", *_MESSAGE_COLUMNS)
        .count()
    )
    partitioned_df = counts_df.repartitionByRange("part", *_MESSAGE_COLUMNS)
    partitioned_df = materialize(
        partitioned_df.withColumn("range", spark_partition_id())
    )
    slices_expr = (
        f"explode(sequence(first DIV {size}, (first + count - 1) DIV {size})) AS slice"
    )
    copies_expr = (
        f"least(first + count, (slice + 1) * {size}) - greatest(first, slice * {size})"
    )
    sliced_df = (
        with_prefix_sum(
            partitioned_df,
            col("count"),
            _MESSAGE_COLUMNS,
            ["part"],
            "first",
            col("range"),
        )
        .selectExpr("*", slices_expr)
        .selectExpr("*", f"explode(sequence(1, {copies_expr}))")
        .select(struct("part.conv_id", "part.stretch", "slice"), *_MESSAGE_COLUMNS)
    )
    return messages_df.join(skewed_keys_df, "part", "left_anti").union(sliced_df)


def _get_segment_context(messages_df: DataFrame) -> DataFrame:
    """Return the segment index, segment count and adjacent roles for multi-segment conversations."""
    turn_and_role = struct("turn", "role")
    boundary_roles_df = messages_df.groupBy("part").agg(
        F.min(turn_and_role)["role"].alias("first_role"),
        F.max(turn_and_role)["role"].alias("last_role"),
    )
    conversation_window = Window.partitionBy("part.conv_id")
    ordered_window = conversation_window.orderBy("part")
    return boundary_roles_df.select(
        "part",
        (row_number().over(ordered_window) - 1).alias("segment"),
        count("*").over(conversation_window).cast("int").alias("n_segments"),
        lag("last_role").over(ordered_window).alias("role_before"),
        lead("first_role").over(ordered_window).alias("role_after"),
    ).filter("n_segments > 1")


def _merge_runs(messages: Column) -> Column:
    """Group sorted messages into runs, each with a ``role`` and its consecutive ``texts``."""

    def append_message(runs: Column, message: Column) -> Column:
        def make_run(texts: Column) -> Column:
            return struct(message["role"].alias("role"), texts.alias("texts"))

        last_run = try_element_at(runs, lit(-1))
        earlier_runs = F.slice(runs, 1, F.size(runs) - 1)
        with_extended_run = array_append(
            earlier_runs, make_run(array_append(last_run["texts"], message["text"]))
        )
        with_new_run = array_append(runs, make_run(array(message["text"])))
        return when(last_run["role"] == message["role"], with_extended_run).otherwise(
            with_new_run
        )

    return aggregate(messages, array().cast(_RUNS_TYPE), append_message)


def _render_pieces(trained_role: str) -> Column:
    """Return a segment's markers and escaped texts in order, each with a ``trained`` flag."""

    def make_piece(text: Column | str, trained: Column | bool = False) -> Column:
        return array(struct(lit(text).alias("text"), lit(trained).alias("trained")))

    def render_run(run: Column, index: Column) -> Column:
        role = run["role"]
        continues_previous = (index == 0) & (role == col("role_before"))
        continues_in_next = (index == F.size("runs") - 1) & (role == col("role_after"))
        prefix = when(continues_previous, "").otherwise(
            concat(lit(TURN_START), escape(role))
        )
        texts = transform(
            run["texts"],
            lambda text: concat(
                make_piece(TEXT_START), make_piece(escape(text), role == trained_role)
            ),
        )
        suffix = when(continues_in_next, "").otherwise(TURN_END)
        return concat(make_piece(prefix), flatten(texts), make_piece(suffix))

    return flatten(transform("runs", render_run))


def _compute_loss_spans(pieces: Column) -> Column:
    def accumulate_spans(acc: Column, piece: Column) -> Column:
        length = F.length(piece["text"])
        span = struct(acc["position"].alias("start"), length.alias("length"))
        spans = when(piece["trained"], array_append(acc["spans"], span))
        return struct(
            (acc["position"] + length).alias("position"),
            spans.otherwise(acc["spans"]).alias("spans"),
        )

    initial = struct(lit(0).alias("position"), array().cast(_SPANS_TYPE).alias("spans"))
    return aggregate(pieces, initial, accumulate_spans, lambda acc: acc["spans"])
