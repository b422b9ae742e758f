"""Tests for chat formatting. All conversations and attachments are synthetic."""

import hashlib
import random

from tests.helpers import (
    assert_rows_equal,
    collect_dicts,
    get_physical_plan,
    collect_tuples,
)
from tests.llm.corpora import documents
from viatico.llm.chat import (
    PART_FIELDS,
    PartVisitor,
    conversation_digests,
    format_conversations,
)

PART_SCHEMA = ", ".join(f"{name}: {type_}" for name, type_ in PART_FIELDS.items())
TURNS_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)


def text_part(text: str | None) -> dict:
    return {"type": "text", "text": text}


def expected_digests(turns: list[tuple[str | None, str | None]]) -> tuple:
    """Return the expected turn count, transcript digest, and loss text length and digest for (role, text) turns."""
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    return (
        len(turns),
        hashlib.sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )


def test_formats_attachments_as_ordered_placeholders_with_token_counts(spark):
    image = {"type": "image", "uri": "a.png", "width": 57, "height": 28}
    rows = [
        (
            1,
            2,
            "assistant",
            [
                text_part("Hi 🙂"),
                {"type": "document", "uri": "c.pdf", "pages": 3},
                text_part("!"),
            ],
        ),
        (
            1,
            1,
            "user",
            [
                image,
                text_part("and"),
                {"type": "audio", "uri": "b.wav", "seconds": 1.5},
                {"type": "video"},
            ],
        ),
        (1, 0, "system", [text_part("Be brief")]),
    ]
    formatted_df = format_conversations(
        documents(spark, rows, TURNS_SCHEMA), PartVisitor(tokens_per_page=100)
    )
    (result,) = collect_dicts(formatted_df)
    text = result["text"]
    assert text == (
        "<s>[SYS]Be brief[/SYS][INST]<|image_1|>and<|audio_2|><|file_3|>[/INST][REPLY]Hi 🙂<|document_4|>!</s>"
    )
    assert [text[span["start"] : span["end"]] for span in result["loss_spans"]] == [
        "Hi 🙂",
        "!",
    ]
    assert [
        (
            text[attachment["start"] : attachment["end"]],
            attachment["uri"],
            attachment["n_tokens"],
        )
        for attachment in result["attachments"]
    ] == [
        ("<|image_1|>", "a.png", 3),
        ("<|audio_2|>", "b.wav", 38),
        ("<|file_3|>", None, 1),
        ("<|document_4|>", "c.pdf", 300),
    ]
    assert result["expanded_tokens"] == 7 + (2 + 1 + 2 + 1) + (3 + 38 + 1 + 300)
    assert get_physical_plan(formatted_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_physical_plan(formatted_df)


def test_special_tokens_in_text_or_role_cannot_inject_turns(spark):
    rng = random.Random(12)
    fragments = [
        *"<[]>\\/|s\n$é",
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[/ROLE]",
        "[END]",
        "INST]",
    ]
    fragments += [
        "<|image_1|>",
        "|image_1|>",
        "[/INST",
        "</",
        "s>",
        "[\\INST]",
        "[/SYS]",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 4)))

    rows, expected = [], []
    for conv_id in range(300):
        roles = [
            rng.choice(["user", "assistant", "system", None, generate_fuzz_text()])
            for _ in range(rng.randint(1, 7))
        ]
        turns = [
            (role, [generate_fuzz_text() for _ in range(rng.randint(0, 4))])
            for role in roles
        ]
        rows += [
            (conv_id, turn, role, [text_part(text) for text in texts])
            for turn, (role, texts) in enumerate(turns)
        ]
        expected.append(
            (
                conv_id,
                *expected_digests([(role, "".join(texts)) for role, texts in turns]),
            )
        )
    rng.shuffle(rows)
    digests_df = conversation_digests(
        format_conversations(documents(spark, rows, TURNS_SCHEMA), turns_per_segment=3)
    )
    assert_rows_equal(digests_df.select(digests_df.columns[:5]), expected)


def test_handles_edge_case_rows(spark):
    long_text = "[" * 300_000
    invalid_part = {"type": "audio", "seconds": float("inf"), "width": -1}
    rows = [
        *[
            (1, 0, "user", [text_part("b")]),
            (1, 0, "assistant", [text_part("a")]),
            (1, 0, "assistant", [text_part("a")]),
        ],
        *[
            (1, None, "user", [text_part(None), None]),
            (1, -4, None, None),
            (None, 0, "assistant", [text_part(long_text), invalid_part]),
        ],
    ]
    digests_df = conversation_digests(
        format_conversations(documents(spark, rows, TURNS_SCHEMA))
    )
    expected_turns = [
        (None, ""),
        ("assistant", "a"),
        ("assistant", "a"),
        ("user", "b"),
        ("user", ""),
    ]
    expected = [
        (1, *expected_digests(expected_turns)),
        (None, *expected_digests([("assistant", long_text)])),
    ]
    assert_rows_equal(digests_df.select(digests_df.columns[:5]), expected)
    assert not collect_tuples(
        conversation_digests(format_conversations(documents(spark, [], TURNS_SCHEMA)))
    )
