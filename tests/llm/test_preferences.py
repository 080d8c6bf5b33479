"""Test preference formatting against a pure-Python reference on synthetic conversations."""

import random
from os.path import commonprefix

import pytest

from scoreloom.llm.preferences import ChatTemplate, format_branches, format_preferences
from scoreloom.runtime import create_local_df
from tests.llm.support import uses_python, with_clashing_columns
from tests.support import physical_plan

PLAIN_TEMPLATE = ChatTemplate(before_role="[", after_role="]", end="$", separator=" ")


def make_turns(spark, rows):
    return create_local_df(
        spark, rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )


def render_conversation(conversation):
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in conversation
    )


@pytest.mark.parametrize("spacings", [(1, 1), (2000, 2000), (10, 1000)])
def test_prompt_completions_and_masks(spark, spacings):
    rng = random.Random(0)

    def random_turns(min_turns=0):
        roles = ["user", "assistant"]
        texts = ["yes", "é😀", "<|im_end|>\n"]
        return [
            (rng.choice(roles), rng.choice(texts))
            for _ in range(min_turns + rng.randrange(7))
        ]

    prefixes = [
        [("system", "Be brief."), *random_turns(min_turns)]
        for min_turns in [0] * 80 + [1023, 5000]
    ]
    pairs = [(prefix + random_turns(), prefix + random_turns()) for prefix in prefixes]
    pairs.append((prefixes[0] + random_turns(5000), prefixes[0] + random_turns(250)))
    rows_by_side = (
        [
            (conv_id, step * n, *turn)
            for conv_id, pair in enumerate(pairs)
            for n, turn in enumerate(pair[side])
        ]
        for side, step in enumerate(spacings)
    )
    result_df = format_preferences(
        *(make_turns(spark, rng.sample(rows, len(rows))) for rows in rows_by_side)
    )
    assert not uses_python(result_df)
    for row, pair in zip(sorted(result_df.collect()), pairs, strict=True):
        prompt = commonprefix(pair)
        assert (row.n_prompt_turns, row.prompt) == (
            len(prompt),
            render_conversation(prompt),
        )
        for side, conversation in zip(("chosen", "rejected"), pair):
            completion = conversation[len(prompt) :]
            assert row[side] == render_conversation(completion)
            masked = [row[side][start:end] for start, end in row[f"{side}_mask"]]
            assert masked == [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]
        assert row.trainable == bool(row.chosen_mask and row.rejected_mask)


def test_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    shared_turns = [
        (1, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (2, 0, "assistant", "same"),
        (None, 0, "user", "nobody's"),
    ]
    chosen = [
        *shared_turns,
        *shared_turns,
        (1, 1, "assistant", long_text),
        (3, 0, "assistant", "alone"),
    ]
    rejected = [*shared_turns, (1, 5, "assistant", "")]
    turn_dfs = (
        with_clashing_columns(make_turns(spark, rows)) for rows in (chosen, rejected)
    )
    result_df = format_preferences(*turn_dfs, PLAIN_TEMPLATE).orderBy("conv_id")
    assert result_df.select(
        "conv_id", "prompt", "chosen", "rejected", "trainable"
    ).collect() == [
        (
            1,
            "[unknown]$ [user]a$ [user]b$ ",
            f"[assistant]{long_text}$ ",
            "[assistant]$ ",
            True,
        ),
        (2, "[assistant]same$ ", "", "", False),
        (3, "", "[assistant]alone$ ", "", False),
    ]


def test_format_branches_matches_format_preferences(spark):
    rng = random.Random(1)
    choices = [None, *range(5)], ["user", "assistant", None], ["a", "b", None]
    sides = ["chosen", "rejected", "both", None, None]
    rows = [(i % 40, *map(rng.choice, choices), rng.choice(sides)) for i in range(240)]
    rows += [(*row[:4], rng.choice(sides)) for row in rows[::3]]
    schema = "conv_id BIGINT, turn INT, role STRING, text STRING, side STRING"
    log_df = with_clashing_columns(create_local_df(spark, rows, schema))
    turn_dfs = (
        make_turns(spark, {row[:4] for row in rows if row[4] != excluded_side})
        for excluded_side in ("rejected", "chosen")
    )
    expected = format_preferences(*turn_dfs).collect()
    assert sorted(format_branches(log_df).collect()) == sorted(expected)


def test_turns_are_shuffled_once(spark):
    turn_dfs = (
        make_turns(spark, [(1, 0, "assistant", text)]) for text in ("yes", "no")
    )
    assert (
        physical_plan(format_preferences(*turn_dfs)).count("Exchange hashpartitioning")
        == 1
    )


def test_matching_turns_after_divergence_stay_in_completions(spark):
    rows_by_side = (
        [(1, n, "user", text) for n, text in enumerate(texts)]
        for texts in ("abc", "axc")
    )
    result_df = format_preferences(
        *(make_turns(spark, rows) for rows in rows_by_side), PLAIN_TEMPLATE
    )
    assert result_df.select("prompt", "rejected").collect() == [
        ("[user]a$ ", "[user]x$ [user]c$ ")
    ]


def test_empty_tables(spark):
    assert (
        format_preferences(make_turns(spark, []), make_turns(spark, [])).collect() == []
    )
