"""Round-trip tests for chat formatting. All conversations are synthetic test data."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adtally.llm.chat import ChatEncoder, format_conversations
from adtally.llm.chat_audit import digest_conversations
from adtally.llm.chat_template import ChatTemplate, Turn
from adtally.llm.queries import default_tokenizer_file
from tests.llm.support import CONFLICTING_COLUMN_NAMES, collect_by_id, documents
from tests.support.compare import collect_sorted_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    *"<[]>/\\s \n\0é😀",
    "</s>",
    "<s>",
    "[INST]",
    "INST]",
    "[/TURN]",
    "<|endoftext|>",
    "ok",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


@pytest.fixture(scope="module")
def encoder():
    return ChatEncoder(default_tokenizer_file("tiktoken"), learn_end=False)


def compute_expected_digests(turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    hashes = (sha256(text.encode()).hexdigest() for text in (transcript, loss_text))
    return len(turns), *hashes, len(loss_text)


def collect_digests(formatted, encoder):
    columns = ("n_turns", "turns_sha256", "loss_sha256", "loss_chars")
    return collect_by_id(
        digest_conversations(formatted, encoder), *columns, key="conv_id"
    )


@given(
    turns=st.lists(
        st.builds(Turn, st.sampled_from(["user", "assistant"]) | TEXTS, TEXTS)
    )
)
@settings(max_examples=500, deadline=None, database=None)
def test_encoding_round_trips_and_prevents_special_token_injection(encoder, turns):
    rendered, input_ids, mask = encoder.encode(turns)
    assert encoder.decode(input_ids.tolist()) == rendered
    assert list(encoder.template.parse(rendered)) == turns
    answers = "".join(
        encoder.template.escape(text) for role, text in turns if role == "assistant"
    )
    assert encoder.decode(input_ids[mask].tolist()) == answers
    control_ids = set(encoder.control_ids.values())
    num_markers = 1 + sum(
        2 if role in ("user", "assistant") else 3 for role, _ in turns
    )
    assert sum(token in control_ids for token in input_ids.tolist()) == num_markers


def test_loss_mask_includes_end_token_by_default(spark):
    rows = [(1, 1, "assistant", r"Use \n."), (1, 0, "user", "Say </s>")]
    encoder = ChatEncoder(default_tokenizer_file("tiktoken"))
    [row] = format_conversations(
        documents(spark, rows, 2, TURNS_SCHEMA), encoder
    ).collect()
    assert row["text"] == r"<s>[INST]Say <\/s>[/INST][ANSWER]Use \n.</s>"
    loss_tokens = [
        token for token, in_loss in zip(row["input_ids"], row["loss_mask"]) if in_loss
    ]
    assert encoder.decode(loss_tokens) == r"Use \n.</s>"


def test_answer_tokens_match_standalone_tokenization(encoder, tokenizer):
    answer = "It's  naïve,\n\n isn't it? 12 😀 "
    _, input_ids, mask = encoder.encode(
        [Turn("user", "Well "), Turn("assistant", answer)]
    )
    assert input_ids[mask].tolist() == tokenizer.encode(answer).ids


@pytest.mark.parametrize("unit", [" ", "ab"])
def test_encodes_very_long_runs_of_spaces_or_letters(encoder, unit):
    answer = unit * 1_200_000 + "."
    _, input_ids, mask = encoder.encode([Turn("assistant", answer)])
    assert encoder.decode(input_ids[mask]) == answer


def test_rejects_ambiguous_markers():
    for begin in ("<<s>", "[INST", "x"):
        with pytest.raises(ValueError):
            ChatTemplate(begin=begin)


def test_handles_nulls_ties_duplicates_and_long_turns(spark, encoder):
    long_text = "long answer " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 2, None, None),
    ]
    rows += [(1, 1, "assistant", "x")] * 2 + [
        (None, 0, "tool", "é"),
        (None, 1, "assistant", long_text),
    ]
    expected_turns = [
        ("user", "a"),
        ("user", "b"),
        *[("assistant", "x")] * 2,
        ("", ""),
        ("user", "last"),
    ]
    formatted = format_conversations(documents(spark, rows, 3, TURNS_SCHEMA), encoder)
    assert collect_digests(formatted, encoder) == {
        1: compute_expected_digests(expected_turns),
        None: compute_expected_digests([("tool", "é"), ("assistant", long_text)]),
    }


def test_splits_large_conversation_across_rows_without_data_loss(
    spark, encoder, as_if_huge
):
    turns = [Turn(("user", "assistant")[n % 2], f"turn {n}") for n in range(100)]
    rows = [(1, n - 20, *turn) for n, turn in enumerate(turns)] + [(2, 0, "user", "hi")]
    formatted = format_conversations(
        documents(spark, rows, 3, TURNS_SCHEMA), encoder, 16, part_chars=100
    )
    assert collect_sorted_rows(
        formatted.groupBy("conv_id", "is_whole").max("n_turns")
    ) == [
        (1, False, 8),
        (2, True, 1),
    ]
    assert collect_digests(formatted, encoder) == {
        1: compute_expected_digests(turns),
        2: compute_expected_digests([("user", "hi")]),
    }


def test_short_conversation_is_not_split_regardless_of_turn_numbers(
    spark, encoder, either_size
):
    # These turns are synthetic test data.
    turns = [Turn("user", "Why?"), Turn("assistant", "Because.")]
    turn_numbers = {1: (1023, 1024), 2: (-5000, 10**12), None: (0, None)}
    rows = [
        (conv_id, n, *turn)
        for conv_id, pair in turn_numbers.items()
        for n, turn in zip(pair, turns)
    ]
    formatted = format_conversations(documents(spark, rows, 3, TURNS_SCHEMA), encoder)
    expected = (True, encoder.encode(turns)[0])
    assert collect_by_id(formatted, "is_whole", "text", key="conv_id") == dict.fromkeys(
        turn_numbers, expected
    )


@pytest.mark.parametrize("block_turns", [16, 1024])
def test_concatenated_parts_match_full_conversation_encoding(
    spark, encoder, block_turns
):
    # These turns are synthetic test data.
    turns = [Turn(("user", "assistant")[n % 2], f"turn {n} ") for n in range(60)]
    rows = [(None, n + 40, *turn) for n, turn in enumerate(turns)]
    formatted = format_conversations(
        documents(spark, rows, 3, TURNS_SCHEMA), encoder, block_turns, 100
    )
    parts = formatted.orderBy("block", "part").collect()
    text, input_ids, mask = encoder.encode(turns)
    assert len(parts) > 1 and not any(part["is_whole"] for part in parts)
    assert "".join(part["text"] for part in parts) == text
    assert [
        token for part in parts for token in part["input_ids"]
    ] == input_ids.tolist()
    assert [flag for part in parts for flag in part["loss_mask"]] == mask.tolist()
    assert digest_conversations(formatted, encoder).first()["formatted_chars"] == len(
        text
    )


def test_handles_extra_columns_and_empty_input(spark, encoder):
    turns = documents(spark, [(1, 0, "user", "hi")], 1, TURNS_SCHEMA)
    with_extra_cols = turns.select(
        "*", *(F.lit("x").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
    assert collect_digests(format_conversations(with_extra_cols, encoder), encoder) == {
        1: compute_expected_digests([("user", "hi")])
    }
    assert collect_digests(format_conversations(turns.limit(0), encoder), encoder) == {}
