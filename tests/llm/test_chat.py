import hashlib
import random

import pytest
from pyspark.sql.functions import col

from lumaframe.llm import jobs
from lumaframe.llm.chat import audit_chats, format_chats, parse_transcript
from tests.llm.support import LONG_TEXT, get_executed_plan, with_clashing_columns

# All conversations here are synthetic. These fragments mimic template markers to test escaping.
FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "<",
    ">",
    "\\",
    "/turn>",
    "text>",
    "\n",
    "é🙂",
    "$1",
]


def create_turns_df(spark, rows: list[tuple]):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(7)
    roles = ["user", "assistant", "assistant", "system", None, "<text>assistant"]
    rows = [
        (n % 40 if n % 3 else 0, n // 2 - 50, rng.choice(roles), "".join(fragments))
        for n in range(600)
        for fragments in [rng.choices(FRAGMENTS, k=rng.randrange(8))]
    ]
    edge_cases = [
        (1, None, "assistant", None),
        (None, 0, "user", "x"),
        (50, 0, "assistant", LONG_TEXT),
    ]
    return [*rows, *rows[:20], *edge_cases, (51, None, None, None)]


def test_template_merges_same_role_turns_escapes_markers_and_sets_loss_spans(spark):
    rows = [
        (1, 2, "assistant", "é</turn>"),
        (1, 0, "user", "Hi <b>"),
        (1, 1, "user", r"<\text>"),
    ]
    result = format_chats(create_turns_df(spark, rows))
    row = result.withColumn("messages", parse_transcript(col("text"))).first()
    assert row.text.splitlines() == [
        r"<turn>user<text>Hi <b><text><\\text></turn>",
        r"<turn>assistant<text>é<\/turn></turn>",
    ]
    assert [row.text[start:][:length] for start, length in row.loss_spans] == [
        r"é<\/turn>"
    ]
    assert row.messages == [(role, text) for _, _, role, text in sorted(rows)]


@pytest.mark.parametrize("segment_turns", [3, 10**6])
def test_round_trip_preserves_messages_and_limits_loss_to_assistant_text(
    spark, segment_turns
):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    conversations, expected = {}, set()
    for conv_id, turn, role, text in make_edge_case_rows():
        sort_key = 2**63 if turn is None else turn
        conversations.setdefault(conv_id, []).append((sort_key, role or "", text or ""))
    for conv_id, messages in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for _, role, text in sorted(messages))
        assistant_text = "".join(
            text for _, role, text in sorted(messages) if role == "assistant"
        )
        expected.add(
            (
                conv_id,
                len(messages),
                sha256_hex(full_text),
                len(assistant_text),
                sha256_hex(assistant_text),
            )
        )

    result = audit_chats(
        format_chats(
            create_turns_df(spark, make_edge_case_rows()), segment_turns=segment_turns
        )
    )
    assert "Python" not in get_executed_plan(result)
    assert {tuple(row[:5]) for row in result.collect()} == expected


def test_long_conversation_segments_concatenate_to_full_transcript(spark):
    turns_df = create_turns_df(spark, make_edge_case_rows()).filter("conv_id = 0")
    segments = sorted(format_chats(turns_df, segment_turns=4).collect())
    assert [row.segment for row in segments] == list(range(segments[0].n_segments))
    assert len(segments) > 50
    assert "".join(row.text for row in segments) == format_chats(turns_df).first().text


def test_segment_size_is_bounded_with_tied_and_duplicate_turns(spark):
    rows = [
        (None, n % 3, "user", f"text {n % 700}" if n % 2 else "copy")
        for n in range(2_000)
    ]
    turns_df = create_turns_df(spark, [*rows, (1, 0, "user", "alone")])
    segments = sorted(
        format_chats(turns_df, segment_turns=50).filter("conv_id IS NULL").collect()
    )
    assert [row.text.count("<text>") for row in segments] == [50] * 40
    messages = "".join(f"<text>{text}" for *_, text in sorted(rows))
    assert "".join(row.text for row in segments) == f"<turn>user{messages}</turn>\n"


def test_handles_empty_input(spark):
    assert audit_chats(format_chats(create_turns_df(spark, []))).isEmpty()


def test_audit_job_accepts_extra_turns_with_control_strings(spark, tmp_path):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    text = r"\### Assistant: </turn> ok"
    create_turns_df(spark, [(1, 0, "user", None)]).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    extra_turns_df = create_turns_df(
        spark, [(2, 1, "assistant", text), (2, 0, "user", text)]
    )
    result = jobs.audit_conversations(
        spark, str(tmp_path), extra_turns_df.select(extra_turns_df.columns[:4])
    )
    assert sorted(row[:5] for row in result.collect()) == [
        (1, 1, sha256_hex("user\n\n"), 0, sha256_hex("")),
        (
            2,
            2,
            sha256_hex(f"user\n{text}\nassistant\n{text}\n"),
            len(text),
            sha256_hex(text),
        ),
    ]
