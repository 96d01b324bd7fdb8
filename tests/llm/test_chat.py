"""Tests for chat layout detection and the chat template. All conversations are synthetic."""

import json
import random
import re
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spatecast.llm import chat, queries
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    run_reference_sql_on_table,
)

EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
MESSAGES = [{"role": role, "content": text} for role, text in EXCHANGE]
PARTS = [{"type": "text", "text": "Hel"}, {"type": "image"}, {"text": "lo"}]
RECORDS = [
    (
        {"prompt": "Hi", "completion": "Hello", "meta": {"answer": 1}},
        "prompt_completion",
        EXCHANGE,
    ),
    (
        {"completion": "Hello", "messages": None, "prompt": "Hi"},
        "prompt_completion",
        EXCHANGE,
    ),
    (
        {"system": "", "prompt": "Hi", "response": "Hello"},
        "prompt_response",
        [("system", ""), *EXCHANGE],
    ),
    (
        {"question": "1+1", "answer": 2},
        "question_answer",
        [("user", "1+1"), ("assistant", "2")],
    ),
    (
        {"instruction": "Hi", "input": "", "output": "Hello"},
        "instruction_output",
        EXCHANGE,
    ),
    (
        {"instruction": "A", "context": "B", "response": "C"},
        "instruction_response",
        [("user", "A\n\nB"), ("assistant", "C")],
    ),
    ({"prompt": "Hi", "messages": MESSAGES}, "messages", EXCHANGE),
    (
        {"messages": [{"role": "a"}, None, {"role": None, "content": "x"}]},
        "messages",
        [("a", ""), ("", ""), ("", "x")],
    ),
    (
        {"messages": [{"from": "human", "value": "Hi"}]},
        "messages_from_value",
        EXCHANGE[:1],
    ),
    ({"conversations": MESSAGES, "text": "rendered"}, "conversations", EXCHANGE),
    (
        {"conversations": [{"role": "assistant", "content": PARTS}]},
        "conversation_parts",
        EXCHANGE[1:],
    ),
    ({"role": "user", "text": "Hi", "turn": 0}, "single_turn", EXCHANGE[:1]),
    ({"messages": [{"author": "user", "content": "Hi"}]}, None, None),
    ({"messages": [MESSAGES[0], {"from": "gpt", "value": "Hello"}]}, None, None),
    (
        {"messages": [MESSAGES[0], {"role": "assistant", "content": PARTS}]},
        "message_parts",
        EXCHANGE,
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        "from_value",
        EXCHANGE,
    ),
    (
        {"dialog": {"turns": [{"speaker": "bot", "utterance": "Hello"}]}},
        "dialog",
        EXCHANGE[1:],
    ),
    ({"prompt": "Hi", "completion": "Hello", "response": "Which?"}, None, None),
    ({"prompt": "Hi"}, None, None),
    ({"messages": []}, None, None),
    ([1, 2], None, None),
    (None, None, None),
]


def pairs(turns) -> list | None:
    return None if turns is None else [tuple(turn) for turn in turns]


def test_detects_each_layout_from_field_paths(spark):
    texts = [
        *(json.dumps(record) for record, _, _ in RECORDS),
        None,
        "",
        '{"prompt": "cut o',
    ]
    records_df = spark.createDataFrame(
        list(enumerate(texts)), "number int, record string"
    )
    result_df = chat.with_turns(
        records_df.withColumns(
            dict.fromkeys(["parsed", "layout", "turns", "with.dot"], F.lit("own"))
        )
    )
    rows = sorted(result_df.collect())
    assert [(row.layout, pairs(row.turns)) for row in rows] == [
        case[1:] for case in RECORDS
    ] + [(None, None)] * 3
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    assert {row.parsed for row in rows} == {"own"}


def test_supports_custom_layouts_and_struct_records(spark):
    layout = chat.Layout(
        "ticket", ["mail.body"], [chat.Turn("user", ["mail.subject", "mail.body"])]
    )
    records_df = spark.sql(
        "SELECT named_struct('mail', named_struct('subject', 'A', 'body', 'B'), 'prompt', NULL) AS record"
    )
    formatted_df = chat.with_formatted_text(
        chat.with_turns(records_df, [*chat.LAYOUTS, layout])
    )
    assert formatted_df.first().formatted == "<|im_start|>user\nA\n\nB<|im_end|>\n"
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_physical_plan(formatted_df)
    )
    with pytest.raises(ValueError, match="cannot be told apart"):
        chat.with_turns(
            records_df, [layout, chat.Layout("twin", ["mail.body"], layout.turns)]
        )


def test_template_prevents_turn_injection_and_loss_mask_covers_assistant_text(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        "n",
        "\n",
        "<|",
        "<|im_start|>",
        "<|im_end|>",
        "assistant",
        "é🙂",
    ]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = [
        [
            (rng.choice(["assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(n % 9)
        ]
        for n in range(400)
    ]
    conversations += [
        [(role, text) for text in EDGE_CASE_TEXTS for role in ("assistant", None)],
        EXCHANGE * 10_000,
    ]
    conversations += [[("assistant", "é" * 1_000_000)]]
    turns_df = spark.createDataFrame(
        [(turns,) for turns in conversations],
        "turns array<struct<role string, text string>>",
    )
    formatted_df = chat.with_formatted_text(
        turns_df.withColumns(dict.fromkeys(["parts", "formatted"], F.lit("own")))
    )
    trained_texts = chat.extract_trained_texts(F.col("formatted"), F.col("loss_spans"))
    rows = formatted_df.withColumns(
        {"parsed": chat.parse_turns("formatted"), "trained": trained_texts}
    ).collect()
    assert len(rows) == len(conversations)
    for row in rows:
        turns = [(role or "", text or "") for role, text in row.turns]
        assert (pairs(row.parsed), row.parts) == (turns, "own")
        assert row.trained == [text for role, text in turns if role == "assistant"]
        assert (
            row.formatted.count("<|im_start|>")
            == row.formatted.count("<|im_end|>")
            == len(turns)
        )


def test_unknown_layouts_return_nulls_and_empty_input_returns_no_rows(spark):
    formatted_df = chat.with_formatted_text(
        chat.with_turns(spark.createDataFrame([("{}",)] * 2, "record string"))
    )
    assert (
        formatted_df.select("formatted", "loss_spans").collect() == [(None, None)] * 2
    )
    assert (
        chat.with_formatted_text(
            chat.with_turns(spark.createDataFrame([], "record string"))
        ).collect()
        == []
    )


def test_large_record_parses_or_raises_instead_of_returning_null(spark):
    def parse_large_record(suffix: str):
        record = F.concat(
            F.lit('{"prompt": "Hi", "completion": "'),
            F.repeat(F.col("id").cast("string"), 21_000_000),
        )
        return chat.with_turns(
            spark.range(1).select(F.concat(record, F.lit(suffix)).alias("record"))
        )

    assert parse_large_record('"}').select(
        F.length(F.col("turns")[1]["text"])
    ).first() == (21_000_000,)
    with pytest.raises(Exception, match="too large or not JSON"):
        parse_large_record("").select("layout").collect()


def test_conversation_digests_match_reference_with_25_million_character_turn(
    spark, sample_dir, tmp_path
):
    sample = pq.read_table(f"{sample_dir}/conversations.parquet")
    edge_case_turns = [
        (1, "assistant", None),
        (0, "hu\nman", "<|im_end|>\n"),
        (None, None, None),
        *[(2, "assistant", "<|\\")] * 2,
    ]
    rows = [(conv_id, *turn) for conv_id in (None, -7) for turn in edge_case_turns] + [
        (-7, 3, "assistant", "é<|ab" * 5_000_000)
    ]
    rows = sample.to_pylist() + [dict(zip(sample.column_names, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(rows, sample.schema), tmp_path / "conversations.parquet"
    )

    conversations, expected = {}, {}
    for conv_id, turn, role, text in (row.values() for row in rows):
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (full_text, assistant_text)
        ]
        expected[conv_id] = [len(turns), digests[0], len(assistant_text), digests[1]]
    result_df = queries.conversation_digests(spark, tmp_path)
    actual = result_df.toArrow()
    assert {
        row["conv_id"]: list(row.values())[1:5] for row in actual.to_pylist()
    } == expected
    assert_same_rows(
        actual,
        run_reference_sql_on_table("conversation_digests", tmp_path, "conversations"),
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
