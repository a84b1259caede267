"""Test that preference pairs share a prompt and their masks cover exactly the assistant responses.

All conversations in this file are synthetic test data.
"""

import os
import random

from pyspark.sql.functions import lit

from namesieve.llm.preferences import ChatTemplate, format_preferences
from tests.llm.corpus import sort_rows, collect_sorted
from tests.support import final_plan

TEMPLATE = ChatTemplate("<", ">", "$", "\n")


def make_conversations(spark, turns):
    df = spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    )
    conflicting_columns = (
        "pair",
        "side",
        "part",
        "ordinal",
        "prompt",
        "chosen",
        "start",
        "status",
    )
    return df.coalesce(2).withColumns({name: lit(name) for name in conflicting_columns})


def render_turns(turns) -> tuple[str, list]:
    rendered, mask = "", []
    for role, text in turns:
        rendered += f"<{role}>"
        if role == "assistant":
            mask.append((len(rendered), len(rendered) + len(text) + 1))
        rendered += f"{text}$\n"
    return rendered, mask


def brute_force(chosen, rejected) -> list[tuple]:
    def get_turns(rows, conv_id) -> list[tuple]:
        turns = (row[1:] for row in rows if row[0] == conv_id)
        distinct = {
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in turns
        }
        return [turn[2:] for turn in sorted(distinct)]

    result = []
    for conv_id in {row[0] for row in chosen + rejected}:
        pair = [get_turns(chosen, conv_id), get_turns(rejected, conv_id)]
        prompt = os.path.commonprefix(pair)
        completions, masks = zip(
            *(render_turns(conversation[len(prompt) :]) for conversation in pair)
        )
        status = (
            "ok" if all(masks) else "no_response" if any(completions) else "identical"
        )
        result.append(
            (
                conv_id,
                len(prompt),
                render_turns(prompt)[0],
                *completions,
                *masks,
                status,
            )
        )
    return sort_rows(result)


def test_formats_pair_with_one_shuffle_and_no_python_udfs(spark):
    shared_turns = [(1, 0, "user", "Hi"), (1, 2, "user", "Bye")]
    chosen = make_conversations(spark, [*shared_turns, (1, 1, "assistant", "Hello")])
    rejected = make_conversations(spark, [*shared_turns, (1, 1, "assistant", "No$")])
    pairs = format_preferences(chosen, rejected, TEMPLATE)
    completions = "<assistant>Hello$\n<user>Bye$\n", "<assistant>No$$\n<user>Bye$\n"
    assert collect_sorted(pairs) == [
        (1, 1, "<user>Hi$\n", *completions, ((11, 17),), ((11, 15),), "ok")
    ]
    plan = final_plan(pairs)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    rng = random.Random(9)

    def make_turn(conv_id) -> tuple:
        role = rng.choice(["user", "assistant", "assistant", None])
        text = rng.choice(["a", "é🙂", "", None, "long " * 2_000])
        return conv_id, rng.choice([0, 1, 2, 3, 4, None]), role, text

    chosen = [
        make_turn(conv_id)
        for conv_id in [None, *range(60)]
        for _ in range(rng.randint(0, 6))
    ]
    rejected = [make_turn(row[0]) if rng.random() < 0.3 else row for row in chosen[4:]]
    chosen, rejected = chosen + chosen[:30], [*rejected, make_turn(99)]
    input_dfs = make_conversations(spark, chosen), make_conversations(spark, rejected)
    expected = brute_force(chosen, rejected)
    assert collect_sorted(format_preferences(*input_dfs, TEMPLATE)) == expected
    assert {row[-1] for row in expected} == {"ok", "no_response", "identical"}


def test_empty_input_returns_no_pairs(spark):
    assert format_preferences(
        make_conversations(spark, []), make_conversations(spark, [])
    ).isEmpty()
