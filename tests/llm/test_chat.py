import random

from hypothesis import given
from hypothesis import strategies as st

from orderlake.llm.chat import (
    ChatTemplate,
    format_reply_trees,
    format_threads,
    parse_formatted_turns,
)

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"

# Fragments for synthetic turns that could be mistaken for the template's delimiters.
FRAGMENTS = [
    *"<>[]/\\s\n😀",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<</SYS>>",
    "SYS>>",
    "[/ROLE]",
]
texts = st.lists(st.sampled_from(FRAGMENTS)).map("".join)
roles = st.sampled_from(["system", "user", "assistant"]) | texts


@given(st.lists(st.tuples(roles, texts)))
def test_conversation_round_trips_and_loss_spans_cover_only_assistant_turns(turns):
    template = ChatTemplate()
    formatted, spans = template.render(turns)
    assert template.read(formatted) == turns
    loss_texts = [template.unescape(formatted[start:end]) for start, end in spans]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_render_returns_expected_text_and_loss_spans():
    assert ChatTemplate().render([("user", "</s>?"), ("assistant", "No.")]) == (
        r"<s>[INST]<\/s>?[/INST][REPLY]No.</s>",
        [(29, 32)],
    )


def test_top_branches_match_brute_force_path_ranking(spark):
    rng, rows, expected = random.Random(9), [], {}
    for tree in range(12):
        paths, scores = {}, {}
        for message in rng.sample(range(100), rng.randint(1, 25)):
            parent = rng.choice(list(paths)[-3:] or [None, 999])
            paths[message] = [*paths.get(parent, []), message]
            scores[message] = rng.choice([None, 0.0, 1.0, 2.0])
            rows.append((tree, message, parent, "user", str(message), scores[message]))
        internal_nodes = {message for path in paths.values() for message in path[:-1]}
        ranked = sorted(
            (-sum(scores[m] or 0 for m in path) / len(path), -len(path), leaf, path)
            for leaf, path in paths.items()
            if leaf not in internal_nodes
        )
        expected |= {
            (tree, i + 1): (-best[0], best[3]) for i, best in enumerate(ranked[:2])
        }
    cycle = [
        (0, a, b, "user", "lost", 9.0) for a, b in [(200, 201), (201, 200), (202, 201)]
    ]
    null_id_rows = [
        (None, 1, None, "user", "lost", 9.0),
        (0, None, None, "user", "lost", 9.0),
    ]
    messages = spark.createDataFrame(
        [*rows, *rows[:5], *cycle, *null_id_rows], MESSAGE_SCHEMA
    )
    chats = parse_formatted_turns(
        format_reply_trees(messages.selectExpr("*", "1 up", "2 turn"), per_tree=2)
    )
    assert {
        (chat.tree_id, chat.branch): (
            chat.path_score,
            [int(turn.text) for turn in chat.turns],
        )
        for chat in chats.collect()
    } == expected


def test_format_threads_preserves_all_turns_in_order(spark):
    long_text = "long " * 200_000
    edge_cases = [
        (1, 0, "user", None),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, 5, None, long_text),
    ]
    rows = [*edge_cases, (1, None, "assistant", "z"), (None, 0, "tool", "t")]
    rows += [(2, turn, "assistant", f"{turn},") for turn in range(9)]
    turns_df = spark.createDataFrame(
        rows[::-1], "conv_id long, turn long, role string, text string"
    )
    chats = {
        row.tree_id: row
        for row in parse_formatted_turns(format_threads(turns_df)).collect()
    }
    assert {tree_id: chat.turns for tree_id, chat in chats.items()} == {
        tree_id: [
            (role or "", text or "")
            for conv_id, _, role, text in rows
            if conv_id == tree_id
        ]
        for tree_id in (1, 2)
    }
    assert chats[2].loss_text == "0,1,2,3,4,5,6,7,8,"


def test_empty_input_returns_no_conversations(spark):
    assert format_reply_trees(spark.createDataFrame([], MESSAGE_SCHEMA)).collect() == []


def test_duplicate_message_uses_parent_and_text_of_highest_scoring_row(spark):
    # Synthetic turns: message 3 appears twice, with different parents.
    rows = [(1, 1, None, "user", "ask", 0.0), (1, 2, 1, "assistant", "reply", 0.0)]
    duplicates = [(1, 3, 1, "user", "draft", 1.0), (1, 3, 2, "user", "thanks", 3.0)]
    messages = spark.createDataFrame([*rows, *duplicates], MESSAGE_SCHEMA)
    (chat,) = parse_formatted_turns(format_reply_trees(messages, per_tree=5)).collect()
    assert (chat.path_score, [turn.text for turn in chat.turns]) == (
        1,
        ["ask", "reply", "thanks"],
    )
