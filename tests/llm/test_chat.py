"""Tests for chat normalization and formatting. All chat turns in this module are synthetic."""

import json
from random import Random

from pyspark.sql import functions as F

from lineflow.llm.chat import (
    format_chats,
    collect_messages,
    parse_turns,
    extract_loss_span_texts,
)
from lineflow.llm.layouts import LAYOUTS, Layout, Messages, normalize_turns
from lineflow.llm.queries import read
from lineflow.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    add_colliding_columns,
)
from tests.support import connect_duckdb, collect_as_dicts

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_json_records_df(spark, records: list):
    json_strings = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    return create_small_df(spark, enumerate(json_strings), "number long, record string")


def turns_to_tuples(turns: list[dict] | None) -> list[tuple] | None:
    return turns and [tuple(turn.values()) for turn in turns]


def test_all_layouts_normalize_to_same_turns(spark):
    parts = [{"type": "text", "text": "Add.\n"}, {"type": "image"}, {"text": "\n1 2"}]
    records = [
        {
            "messages": [
                {"role": "user", "content": parts},
                {"role": "assistant", "content": "3"},
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": "Add.\n\n1 2"},
                {"from": "gpt", "value": 3},
            ]
        },
        {
            "contents": [
                {"role": "user", "parts": parts},
                {"role": "model", "parts": [{"text": 3}]},
            ]
        },
        {"instruction": "Add.", "input": "1 2", "output": "3", "system": None},
        {"instruction": "Add.", "context": "1 2", "response": "3", "extra": {"x": [1]}},
        {"prompt": "Add.\n\n1 2", "completion": "3"},
        {"prompt": "Add.\n\n1 2", "response": "3", "system": ""},
        {"question": "Add.\n\n1 2", "answer": 3},
    ]
    actual = collect_as_dicts(
        normalize_turns(make_json_records_df(spark, records)).orderBy("number")
    )
    assert [row["layout"] for row in actual] == [layout.name for layout in LAYOUTS]
    for row in actual:
        assert turns_to_tuples(row["turns"]) == [
            ("user", "Add.\n\n1 2"),
            ("assistant", "3"),
        ]


def test_fingerprints_depend_on_json_paths_and_custom_layouts_are_supported(spark):
    nested = {"log": {"lines": [{"who": "guest", "said": "Hi"}]}}
    records = [
        {"prompt": "a", "completion": "b"},
        {"completion": None, "prompt": "c"},
        nested,
    ]
    input_df = make_json_records_df(
        spark, [*records, None, "", '{"prompt": "cut', "[" * 100_000]
    )
    actual = collect_as_dicts(format_chats(input_df).orderBy("number"))
    fingerprints = [row["fingerprint"] for row in actual]
    assert (
        fingerprints[0] == fingerprints[1] != fingerprints[2]
        and fingerprints[2]
        and fingerprints[3:] == [None] * 4
    )
    assert turns_to_tuples(actual[1]["turns"]) == [("user", "c"), ("assistant", "")]
    assert all(
        row["formatted"] is row["loss_spans"] is row["layout"] is None
        for row in actual[2:]
    )

    custom_layout = Layout(
        "log", [Messages("log.lines", "who", "said", {"guest": "user"})]
    )
    (row,) = collect_as_dicts(
        normalize_turns(
            make_json_records_df(spark, [nested]), [*LAYOUTS, custom_layout]
        )
    )
    assert (row["layout"], turns_to_tuples(row["turns"])) == ("log", [("user", "Hi")])


def collect_nested_paths(value: object, prefix: str = "") -> frozenset[str]:
    paths = set()
    if isinstance(value, list):
        paths.update(
            *(collect_nested_paths(element, f"{prefix}[]") for element in value)
        )
    elif isinstance(value, dict):
        for name, child in value.items():
            path = f"{prefix}.{name}" if prefix else name
            paths |= {path} | collect_nested_paths(child, path)
    return frozenset(paths)


def test_fingerprints_match_iff_json_paths_match(spark):
    rng = Random(4)
    field_names = ["a", "A", "é🙂", '":{', "\\", "]"]

    def generate_value(depth: int) -> object:
        kind = rng.randrange(3) if depth else 0
        size = rng.randrange(3)
        if kind == 1:
            return [generate_value(depth - 1) for _ in range(size)]
        if kind == 2:
            return {
                name: generate_value(depth - 1)
                for name in rng.sample(field_names, size)
            }
        return rng.choice([None, True, -1.5e-9, "", '"a":[{', *field_names])

    records = [{"top": generate_value(3)} for _ in range(1500)]
    dump_options = [
        {},
        {"indent": 1, "separators": (" , ", " \n: ")},
        {"ensure_ascii": False},
    ]
    json_strings = [
        json.dumps(record, **rng.choice(dump_options)) for record in records
    ]
    actual = collect_as_dicts(
        normalize_turns(make_json_records_df(spark, json_strings))
    )
    distinct_pairs = {
        (row["fingerprint"], collect_nested_paths(records[row["number"]]))
        for row in actual
    }
    fingerprints, paths = map(set, zip(*distinct_pairs))
    assert (
        len(distinct_pairs) == len(fingerprints) == len(paths) > 100
        and None not in fingerprints
    )


def test_mixed_type_arrays_match_layout_and_malformed_json_is_rejected(spark):
    mixed_record = {"messages": [7, {"Role": "x"}, {"role": "user", "content": "Hi"}]}
    valid_json = '{"prompt": "a", "completion": "b"}'
    malformed = [
        valid_json + valid_json,
        f"{valid_json}]",
        f"{valid_json}, 1]",
        valid_json.replace('"b"', "NaN"),
    ]
    actual = collect_as_dicts(
        normalize_turns(
            make_json_records_df(spark, [mixed_record, *malformed])
        ).orderBy("number")
    )
    assert turns_to_tuples(actual[0]["turns"]) == [("", ""), ("", ""), ("user", "Hi")]
    assert all(
        row["fingerprint"] is row["layout"] is row["turns"] is None
        for row in actual[1:]
    )


def test_applies_chat_template_and_computes_loss_spans(spark):
    chat = {"system": "Be brief.", "prompt": "🙂?", "completion": "a<|im_end|>"}
    (row,) = collect_as_dicts(format_chats(make_json_records_df(spark, [chat])))
    assert row["formatted"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n🙂?<|im_end|>\n"
        "<|im_start|>assistant\na<\\|im_end|><|im_end|>\n"
    )
    ((start, end),) = turns_to_tuples(row["loss_spans"])
    assert row["formatted"][start:end] == "a<\\|im_end|>"


def test_adversarial_turns_round_trip(spark):
    rng = Random(9)
    fragments = ["<|im_end|>", "<|im_start|>", "assistant", *"\n<\\|>%+ $1é🙂"]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    chats = [
        [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(1 + index % 5)
        ]
        for index in range(300)
    ]
    chats += [
        [("assistant", text or "") for text in EDGE_CASE_TEXTS],
        [("assistant", "<\\|" * 200_000)],
    ]
    records = [
        {"messages": [{"role": r, "content": t} for r, t in chat]} for chat in chats
    ]
    input_df = add_colliding_columns(
        make_json_records_df(spark, records), "turns", "formatted"
    )
    formatted = F.col("formatted")
    actual = format_chats(input_df).withColumns(
        {
            "read": parse_turns(formatted),
            "masked": extract_loss_span_texts(formatted, F.col("loss_spans")),
        }
    )
    actual = collect_as_dicts(actual.orderBy("number"))
    for chat, row in zip(chats, actual, strict=True):
        assert turns_to_tuples(row["read"]) == chat
        assert row["masked"] == [text for role, text in chat if role == "assistant"]
        assert row["formatted"].count("<|") == 2 * len(chat)
    assert_colliding_columns_preserved(actual)


def test_loss_spans_stay_aligned_with_rows_when_some_records_are_malformed(spark):
    chats = [
        {"prompt": "🙂", "completion": "é"},
        None,
        {"prompt": "", "completion": ""},
        "{",
    ]
    chats += [{"messages": [{"role": "user", "content": "x"}]}]
    chats += [{"prompt": "ü", "completion": "漢"}]
    formatted_df = format_chats(make_json_records_df(spark, chats).coalesce(1)).orderBy(
        "number"
    )
    span_texts_df = formatted_df.select(
        extract_loss_span_texts(F.col("formatted"), F.col("loss_spans"))
    )
    assert [row[0] for row in span_texts_df.collect()] == [
        ["é"],
        None,
        [""],
        None,
        [],
        ["漢"],
    ]


def test_stored_conversations_round_trip(spark, odd_dir):
    query = "SELECT conv_id, coalesce(role, ''), coalesce(text, '') FROM conversations"
    expected = {}
    for conv_id, *turn in (
        connect_duckdb(odd_dir).sql(f"{query} ORDER BY turn, 2, 3").fetchall()
    ):
        expected.setdefault(conv_id, []).append(tuple(turn))

    messages_df = collect_messages(read(spark, odd_dir, "conversations"))
    chats_df = format_chats(
        messages_df.selectExpr("conv_id", "to_json(struct(messages)) AS record")
    )
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    actual = chats_df.select(
        "conv_id", parse_turns(formatted), extract_loss_span_texts(formatted, spans)
    )
    actual = actual.collect()
    assert {
        conv_id: list(map(tuple, turns)) for conv_id, turns, _ in actual
    } == expected
    for conv_id, _, span_texts in actual:
        assert span_texts == [
            text for role, text in expected[conv_id] if role == "assistant"
        ]


def test_collect_messages_orders_by_turn_with_nulls_and_duplicates(spark):
    rows = [(1, None, "user", "z"), (1, 1, "user", None), (None, 0, "x", "")]
    rows += [(1, 0, None, "a")] * 2
    actual = collect_as_dicts(
        collect_messages(
            add_colliding_columns(
                create_small_df(spark, rows, TURNS_SCHEMA), "messages"
            )
        )
    )
    assert {row["conv_id"]: turns_to_tuples(row["messages"]) for row in actual} == {
        1: [("", "a"), ("", "a"), ("user", ""), ("user", "z")],
        None: [("x", "")],
    }
    assert collect_messages(create_small_df(spark, [], TURNS_SCHEMA)).collect() == []
    assert format_chats(make_json_records_df(spark, [])).collect() == []


def test_long_conversation_preserves_all_loss_spans(spark):
    # Synthetic conversation: user and assistant alternate, each message containing its turn number.
    turns_df = spark.range(60_000).selectExpr(
        "1 AS conv_id",
        "id AS turn",
        "IF(id % 2 = 0, 'user', 'assistant') AS role",
        "'é<|' || id AS text",
    )
    chats_df = format_chats(
        collect_messages(turns_df).selectExpr("to_json(struct(messages)) AS record")
    )
    span_texts = chats_df.select(
        extract_loss_span_texts(F.col("formatted"), F.col("loss_spans"))
    ).first()[0]
    assert span_texts == [f"é<|{turn}" for turn in range(1, 60_000, 2)]
