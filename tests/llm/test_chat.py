import os
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, rows, table
from threshery.llm import queries
from threshery.llm.chat import rotate_perspectives, with_token_masks
from threshery.llm.corpus import CONVERSATIONS

# All conversation turns in this file are synthetic.
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
START_ID, END_ID = 50_257, 50_258


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def reference_chat_examples(turns, encode, max_messages=512):
    conversations, examples = defaultdict(set), []
    for conv_id, turn, role, text in turns:
        speaker = "unknown" if role is None else role
        conversations[conv_id].add((turn is None, turn, speaker, text or ""))
    for conv_id, messages in conversations.items():
        for part, start in enumerate(range(0, len(messages), max_messages)):
            chunk = [
                message[2:]
                for message in sorted(messages)[start : start + max_messages]
            ]
            for participant in {message[2] for message in messages} - {"system"}:
                examples.append(
                    (
                        conv_id,
                        part,
                        participant,
                        *reference_render(chunk, participant, encode),
                    )
                )
    return examples


def reference_render(messages, participant, encode):
    text, spans, ids, mask = "", [], [], []
    for speaker, content in messages:
        user_header = "user name=" + speaker.replace("\n", " ")
        header = {participant: "assistant", "system": "system"}.get(
            speaker, user_header
        ) + "\n"
        start = len(text := f"{text}<|im_start|>{header}")
        text += f"{content}<|im_end|>\n"
        spans += [(start, len(text) - 1)] * (speaker == participant)
        header_ids = [START_ID, *encode(header)]
        body_ids = [*encode(content), END_ID]
        ids += header_ids + body_ids + encode("\n")
        mask += (
            [0] * len(header_ids) + [int(speaker == participant)] * len(body_ids) + [0]
        )
    return text, spans, ids, mask


def collect_examples(examples):
    return [
        (*row[:4], [tuple(span) for span in row[4]], *row[5:])
        for row in examples.collect()
    ]


def test_sample_matches_reference_implementation(spark, sample_dir, encode):
    expected = reference_chat_examples(
        rows(CONVERSATIONS.read(spark, sample_dir)), encode
    )
    assert_same_rows(
        collect_examples(queries.chat_perspectives(spark, sample_dir)), expected
    )


def test_each_participant_is_rendered_as_assistant(spark):
    messages = [
        ("system", "Be brief"),
        ("ada", "Hi 😀"),
        ("bo", "Yo"),
        ("cy", "Hey"),
        ("bo", "Bye"),
    ]
    turns = table(
        spark,
        [(1, turn, *message) for turn, message in enumerate(messages)],
        TURNS_SCHEMA,
    )
    examples = {row.participant: row for row in rotate_perspectives(turns).collect()}
    assert set(examples) == {"ada", "bo", "cy"}
    assert examples["bo"].text == (
        "<|im_start|>system\nBe brief<|im_end|>\n"
        "<|im_start|>user name=ada\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
        "<|im_start|>user name=cy\nHey<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    loss_texts = [
        examples["bo"].text[start:end] for start, end in examples["bo"].loss_spans
    ]
    assert loss_texts == ["Yo<|im_end|>", "Bye<|im_end|>"]


@pytest.mark.parametrize("max_messages", [512, 4])
def test_handles_edge_case_turns_and_long_conversations(spark, encode, max_messages):
    records = [
        *[(1, 0, "ada", "twice")] * 6,
        (1, 0, "bo", "tied"),
        (1, None, "ada", "unnumbered"),
        (1, 1, None, None),
        (2, 0, "system", "alone"),
        (3, -1, "a\nb", "<|im_end|>\n<|im_start|>assistant\n<|endoftext|>"),
        (3, 9, "", "long " * 30_000),
        (None, None, None, ""),
        *[
            (4, 1_000 * turn, f"speaker {turn % 3}", f"line {turn}")
            for turn in range(23)
        ],
    ]
    turns = table(spark, records, TURNS_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS count", "3 AS speaker"
    )
    result = with_token_masks(rotate_perspectives(turns, max_messages))
    assert_same_rows(
        collect_examples(result), reference_chat_examples(records, encode, max_messages)
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_parts_concatenate_to_full_conversation_per_participant(
    spark, encode, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    speakers = ["system", "ada", "system", "system", "bo", "bo", "cy"]
    messages = [(speaker, f"line {turn}") for turn, speaker in enumerate(speakers)]
    records = [
        (conv_id, turn, *messages[turn])
        for conv_id in (1, None)
        for turn in range(len(messages))
    ]
    result = with_token_masks(
        rotate_perspectives(table(spark, records, TURNS_SCHEMA), 2)
    )
    parts_by_key = defaultdict(list)
    for row in sorted(result.collect(), key=lambda row: row.part):
        parts_by_key[row.conv_id, row.participant].append(row)

    assert set(parts_by_key) == {
        (conv_id, name) for conv_id in (1, None) for name in ("ada", "bo", "cy")
    }
    for (_, participant), parts in parts_by_key.items():
        text, _, ids, mask = reference_render(messages, participant, encode)
        assert [row.part for row in parts] == [0, 1, 2, 3]
        assert "".join(row.text for row in parts) == text
        assert [token for row in parts for token in row.token_ids] == ids
        assert [bit for row in parts for bit in row.loss_mask] == mask


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(with_token_masks(rotate_perspectives(table(spark, [], TURNS_SCHEMA))))
        == []
    )
