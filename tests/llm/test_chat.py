"""Tests for chat formatting. All conversations and attachment URIs are synthetic."""

import hashlib
import os
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reachline.llm import jobs
from reachline.llm.chat import (
    TokenCounter,
    format_conversations,
    summarize_formatted_conversations,
    text_to_parts,
)
from reachline.llm.chat_template import Text, TokenRates, TurnWriter, parse_turns
from tests.llm.corpus import sort_rows, generate_text

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PARTS_SCHEMA = """conv_id long, turn long, role string, parts array<struct<
    type string, text string, uri string, width int, height int, seconds double, pages int>>"""
EDGE_CASE_FRAGMENTS = [
    "<",
    "\\",
    "/",
    "turn",
    "</turn>\n",
    "<turn user>\n",
    "<image/>",
    ">",
    "\n",
    "%41",
    "é😀",
]


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_sha, loss_sha = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        yield conv_id, len(turns), full_sha, len(loss_text), loss_sha


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(EDGE_CASE_FRAGMENTS),
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)),
        )
    )
)
def test_roles_and_text_cannot_inject_template_markers(turns):
    writers = [
        TurnWriter(role, len, TokenRates()).write(map(Text, parts))
        for role, parts in turns
    ]
    formatted = "".join(writer.formatted for writer in writers)
    assert list(parse_turns(formatted)) == [
        (role, "".join(parts)) for role, parts in turns
    ]
    assert "<image/>" not in formatted


def test_formats_attachments_as_ordered_placeholders(spark):
    question = [
        {"type": "text", "text": "a<b "},
        {"type": "image", "uri": "i.png", "width": 513, "height": 512},
        None,
        {"type": "audio", "uri": "a.wav", "seconds": 1.01},
    ]
    answer = [
        {"text": "😀"},
        {"type": "document", "pages": 3},
        {"type": "image"},
        {"text": "<audio/>"},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    (chat,) = format_conversations(
        spark.createDataFrame(rows, PARTS_SCHEMA), len
    ).collect()
    assert chat.formatted == (
        "<turn user>\na<b <image/><audio/></turn>\n"
        "<turn assistant>\n😀<document/><image/><\\audio/></turn>\n"
        "<turn user>\n</turn>\n"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        "😀",
        "<\\audio/>",
    ]
    assert all(
        chat.formatted.startswith(f"<{attachment.kind}/>", attachment.position)
        for attachment in chat.attachments
    )
    attachment_tokens = [
        (attachment.uri, attachment.n_tokens) for attachment in chat.attachments
    ]
    assert attachment_tokens == [
        ("i.png", 512),
        ("a.wav", 26),
        (None, 1536),
        (None, 256),
    ]
    assert (
        chat.n_tokens
        == 3 * 2 + len("userassistantusera<b 😀<\\audio/>") + 512 + 26 + 1536 + 256
    )


@pytest.mark.parametrize("section_turns", [None, 16])
def test_edge_case_and_long_conversations_round_trip(spark, section_turns):
    rng = random.Random(14)
    roles = ["user", "assistant"]
    rows = [
        (1, n - 20, roles[n % 2], "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=9)))
        for n in range(300)
    ]
    rows += [
        (2, 0, None, None),
        (2, None, "assistant", "last"),
        (2, 5, "assistant", generate_text(rng, 50_000)),
    ]
    rows += [
        (3, 0, "assistant", "b"),
        (3, 0, "assistant", "a"),
        (3, 0, "assistant", "a"),
    ]
    rows += [(None, 1, "user", ""), (None, 0, "system", "x")]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).withColumn(
        "parts", text_to_parts("text")
    )
    turns = turns.selectExpr("*", "1 AS own", "2 AS section", "3 AS formatted")
    segments = format_conversations(
        turns, len, segment_chars=500, section_turns=section_turns
    )
    assert (
        segments.where("conv_id = 1").selectExpr("max(length(formatted))").first()[0]
        < 700
    )
    assert sort_rows(
        row[:5] for row in summarize_formatted_conversations(segments).collect()
    ) == sort_rows(expected_digests(rows))
    assert (
        summarize_formatted_conversations(
            format_conversations(turns.limit(0), len)
        ).collect()
        == []
    )


def test_sample_conversations_round_trip(spark, medium_dir):
    rows = spark.read.parquet(f"{medium_dir}/conversations.parquet").collect()
    digests = jobs.chat_digests(spark, medium_dir).collect()
    assert sort_rows(row[:5] for row in digests) == sort_rows(expected_digests(rows))


def test_token_counts_match_hugging_face_tokenizer():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    text = generate_text(random.Random(15), 5_000).replace("a ", "a.\n  ")
    count_tokens = TokenCounter(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    assert count_tokens(text) == len(
        Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json").encode(text)
    )
    assert count_tokens("") == 0 < count_tokens(" " * 300_000)
