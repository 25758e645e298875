"""Tests for chat log formatting. All conversations are synthetic."""

from hashlib import sha256
from random import Random

from pyspark.sql.functions import col, lit, rand

from clubflow.llm.chat import (
    compute_conversation_digests,
    resolve_messages,
    format_chat_log,
    find_single_part_conversations,
    parse_turns,
    render_conversations,
    extract_loss_texts,
)
from clubflow.session import session_settings
from tests.helpers import bag, make_df, get_query_plan
from tests.llm.texts import records

EVENTS_SCHEMA = "conv_id bigint, turn bigint, message_id int, seq int, kind string, role string, text string"
MESSAGES_SCHEMA = (
    "conv_id bigint, turn bigint, message_id int, role string, text string"
)


def test_resolves_events_into_final_messages(spark):
    events = [
        (1, 0, 1, 1, "message", "user", "Helo"),
        (1, 0, 1, 9, "edit", None, "Hello"),
        (1, 1, 1, 2, "delta", "assistant", "Go "),
        (1, 1, 1, 3, "delta", None, "away"),
        (1, 1, 1, 10, "regenerate", None, None),
        (1, 1, 1, 11, "delta", None, "Hi"),
        (1, 1, 1, 11, "delta", None, "Hi"),
        (1, 1, 1, 12, "delta", None, "!"),
        (1, 1, 1, 13, "delta", None, "!"),
        (1, 1, 1, 14, "typing", "user", "ignored"),
        (1, 1, 1, 15, None, "user", "ignored"),
        (1, 2, 1, 4, "message", "user", "deleted"),
        (1, 2, 1, 5, "delete", None, None),
        (1, 2, 1, 6, "delta", None, "too late"),
        (1, 3, 1, 7, "delete", None, None),
        (1, 3, 1, 8, "edit", "user", "back"),
        (None, None, None, 1, "delta", None, "c"),
        (None, None, None, 1, "delta", None, "b"),
        (None, None, None, 1, "message", None, "a"),
        (None, None, None, None, "delta", None, "before"),
    ]
    Random(0).shuffle(events)
    assert bag(
        resolve_messages(
            make_df(spark, EVENTS_SCHEMA, events).withColumn("place", rand())
        )
    ) == bag(
        [
            (1, 0, 1, "user", "Hello"),
            (1, 1, 1, "assistant", "Hi!!"),
            (1, 3, 1, "user", "back"),
            (None, None, None, "", "abc"),
        ]
    )


def test_template_and_loss_mask(spark):
    messages = [
        (1, None, 1, None, None),
        (1, 1, 1, "assistant", "😀 </turn>"),
        (1, 0, 1, "user", "a < b\\"),
    ]
    first, last = records(
        render_conversations(
            make_df(spark, MESSAGES_SCHEMA, messages).withColumn("part", lit(5))
        ).orderBy("part")
    )
    assert first["formatted"] == (
        "<turn><role>user</role>\na < b\\</turn>\n<turn><role>assistant</role>\n😀 <\\/turn></turn>\n"
    )
    assert first["loss_spans"] == [
        {"start": first["formatted"].index("😀"), "length": 10}
    ]
    assert (last["formatted"], last["loss_spans"]) == (
        "<turn><role></role>\n</turn>\n",
        [],
    )


def test_control_strings_round_trip(spark):
    rng = Random(1)
    fragments = [
        "<turn>",
        "</turn>",
        "<role>",
        "</role>",
        "<|endoftext|>",
        "<",
        "\\",
        "/turn>",
        "\n",
        "$1",
        "😀",
        " ",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(5)
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, turn, 1, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    formatted = col("formatted")
    result_df = render_conversations(make_df(spark, MESSAGES_SCHEMA, rows)).orderBy(
        "conv_id"
    )
    result_df = result_df.select(
        formatted,
        parse_turns(formatted),
        extract_loss_texts(formatted, col("loss_spans")),
    )
    for chat, (text, turns, loss_texts) in zip(chats, result_df.collect(), strict=True):
        assert list(map(tuple, turns)) == chat
        assert loss_texts == [content for role, content in chat if role == "assistant"]
        assert (
            text.count("<turn>") == text.count("</turn>") == 5
            and "<|endoftext|>" not in text
        )


def test_renders_long_conversation_in_parts(spark):
    texts = [str(turn) for turn in range(1000)] + ["x" * 2_000_000]
    rows = [(1, turn, 1, "assistant", text) for turn, text in enumerate(texts)]
    parts_df, texts = render_conversations(
        make_df(spark, MESSAGES_SCHEMA, [*rows, rows[0]])
    ), ["0", *texts]
    assert parts_df.count() == 16
    full_text = "".join(f"assistant\n{text}\n" for text in texts)
    loss_text = "".join(texts)
    digests = (
        sha256(full_text.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )
    assert bag(compute_conversation_digests(parts_df)) == bag(
        [(1, 1002, *digests, len(loss_text) + 1002 * 37)]
    )


def test_format_chat_log_uses_one_shuffle_and_no_python_udfs(spark, capsys):
    events = make_df(
        spark,
        EVENTS_SCHEMA,
        [(1, turn, 1, 1, "message", "assistant", "Hi") for turn in (0, 1, 64)],
    )
    plan = get_query_plan(format_chat_log(events), capsys)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert sorted(format_chat_log(events).collect()) == sorted(
        render_conversations(resolve_messages(events)).collect()
    )
    assert compute_conversation_digests(format_chat_log(events.limit(0))).count() == 0


def test_deduplicates_resent_events(spark):
    unique_events = [
        (1, 0, 1, None, "message", None, "a"),
        (1, 0, 1, None, "delta", None, "b"),
    ]
    unique_events += [
        (1, 0, 1, 2, "delta", None, "c"),
        (1, 0, 1, 3, "delta", None, "c"),
    ]
    unique_events += [(1, 0, 2, 3, "delta", None, "c")]
    messages_df = resolve_messages(make_df(spark, EVENTS_SCHEMA, unique_events * 3))
    assert bag(messages_df) == bag([(1, 0, 1, "", "abcc"), (1, 0, 2, "", "c")])


def test_orders_messages_within_a_turn_by_role_and_text(spark):
    messages = [
        (1, 0, 1, "user", "b"),
        (1, 0, 2, "user", "a"),
        (1, 0, 3, "assistant", "z"),
    ]
    turns = (
        render_conversations(make_df(spark, MESSAGES_SCHEMA, messages))
        .select(parse_turns(col("formatted")))
        .first()[0]
    )
    assert [turn.text for turn in turns] == ["z", "a", "b"]


def test_single_part_conversations_are_digested_without_reshuffling(spark, capsys):
    turns = {1: [0, 1], 2: [0, 63, 64, None], 3: [70], 4: [None], None: [0, 1]}
    rows = [
        (conv_id, turn, 1, 1, "message", "assistant", f"é{turn}")
        for conv_id in turns
        for turn in turns[conv_id]
    ]
    events = make_df(
        spark, EVENTS_SCHEMA, [*rows, (5, 0, 1, 1, "message", "user", None)]
    )
    parts_df = format_chat_log(events)
    single_part_df = find_single_part_conversations(events)
    assert bag(single_part_df.select("conv_id")) == bag(
        [(1,), (3,), (4,), (5,), (None,)]
    )
    assert bag(compute_conversation_digests(parts_df, single_part_df)) == bag(
        compute_conversation_digests(parts_df)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(
            compute_conversation_digests(parts_df, single_part_df), capsys
        )
    # One shuffle for the events, two for the narrow single-part marker rows, and one for the digests.
    assert plan.count("Exchange") == 4
