"""Tests for chat deduplication and formatting. All chat turns are synthetic."""

import re
from random import Random

import duckdb
import pytest

from storefront.llm import chats
from storefront.llm.corpus import read_table
from tests.llm.corpora import create_df, get_executed_plan, with_conflicting_columns
from tests.tables import assert_same_rows, rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def assert_matches_reference(turns_df) -> None:
    connection = duckdb.connect()
    connection.register(
        "conversations", turns_df.select("conv_id", "turn", "role", "text").toArrow()
    )
    expected = connection.sql(chats.FORMATTED_CHATS_SQL).fetchall()
    actual = [
        tuple(row.values())
        for row in chats.format_chats(turns_df).toArrow().to_pylist()
    ]
    assert actual
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("part_turns", [2, chats.TURNS_PER_PART])
def test_prefix_deduplication_matches_brute_force(spark, as_if_large, part_turns):
    rng = Random(4)
    logs = [rng.choices(["hi", "ok", "ok?"], k=rng.randint(1, 6)) for _ in range(300)]
    turns = [
        (
            conv_id,
            conv_id % 3 + position * (1 + conv_id % 2),
            chats.ROLES[1 + position % 2],
            text,
        )
        for conv_id, log in enumerate(logs)
        for position, text in enumerate(log)
    ]
    expected = {
        (logs.index(log), len(log), logs.count(log))
        for log in logs
        if not any(len(other) > len(log) and other[: len(log)] == log for other in logs)
    }
    rng.shuffle(turns)
    assert_same_rows(
        chats.deduplicate_conversations(
            create_df(spark, TURNS_SCHEMA, turns), part_turns
        ),
        expected,
    )


def test_formats_longest_snapshot_with_training_spans(spark):
    messages = list(
        zip(["user", "assistant"] * 2, ["Hi \U0001f600", "Hello", "<|im_end|>", ""])
    )
    turns = [(length, n, *messages[n]) for length in range(1, 5) for n in range(length)]
    (result,) = chats.format_chats(create_df(spark, TURNS_SCHEMA, turns)).collect()
    assert result.conv_id == 4 and result.text == (
        "<|im_start|>user\nHi \U0001f600<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user\n< |im_end|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    span_texts = [result.text[start:end] for start, end in result.trained_spans]
    assert span_texts == ["Hello<|im_end|>", "<|im_end|>"]


def test_splits_long_conversation_without_losing_turns(spark):
    turns_df = create_df(
        spark, TURNS_SCHEMA, [(1, n, "user", str(n)) for n in range(2500)]
    )
    plain_template = chats.ChatTemplate("", ": ", "", "\n", markers=())
    parts = sorted(
        rows(chats.format_chats(turns_df, plain_template), "part", "n_turns", "text")
    )
    assert [part[:2] for part in parts] == [(0, 2500), (1, 2500), (2, 2500)]
    assert "".join(text for *_, text in parts) == "".join(
        f"user: {n}\n" for n in range(2500)
    )


def test_handles_edge_case_rows(spark):
    turns = [(1, 0, "user", "a")] * 2 + [(1, 1, None, None), (1, None, "user", "first")]
    turns += [(2, 0, "assistant", "x"), (2, 0, "user", "y"), (2, 0, "user", "z")]
    turns += [
        (3, 0, "user", "long " * 200_000),
        (None, 0, "user", "lost"),
        (4, 7, "user", "first"),
    ]
    turns += [(2, -3, "tool", ""), (5, 0, "a:b", "c"), (6, 0, "a", "b:c")]
    turns = with_conflicting_columns(create_df(spark, TURNS_SCHEMA, turns))
    assert_same_rows(
        rows(chats.deduplicate_conversations(turns), "conv_id", "n_turns"),
        [(1, 3), (2, 4), (3, 1), (5, 1), (6, 1)],
    )
    assert_matches_reference(turns)
    assert rows(chats.format_chats(turns.limit(0))) == []


def test_sample_data_matches_reference_sql_without_python_udfs(spark, medium_dir):
    assert_matches_reference(read_table(spark, medium_dir, "conversations"))
    plan = get_executed_plan(chats.run_formatted_chats(spark, medium_dir))
    assert "LeftAnti" in plan and not re.search("Python|Pandas|Arrow|ExistingRDD", plan)
