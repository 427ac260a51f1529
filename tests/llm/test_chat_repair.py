"""Test conversation repair against an exhaustive search over edit sequences. All turns are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest

from tallybook.llm.chat_repair import repair_conversations, get_repaired_turns
from tallybook.llm.edit_lattice import FINAL_LAYER, find_shortest_path, get_row_layer
from tallybook.llm.queries import build_repair_report
from tests.llm.corpus import prose, to_multiset, with_conflicting_columns

WELL_FORMED = re.compile("(s?(ua)+)?")
UNFINISHED = re.compile("s?(ua)*u?")
ROLES = [
    "user",
    "user",
    "assistant",
    "assistant",
    "system",
    "agent",
    "tool",
    "User",
    "",
    None,
]
TEXTS = [
    "Hi.",
    "Why?",
    "Ok! \n\x0b\x0c",
    "Fine.",
    "Well.",
    "cut off",
    "a.b",
    "end.\xa0",
    "",
    " \t\r",
    None,
]


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def reference_repair(rows: list[tuple[str, str, str | None]]) -> tuple[int, str, tuple]:
    """Return ``(cost, edits, result)`` for ``(role, text, defect)`` rows, keeping the best path per role sequence."""

    def extend_paths(paths: dict, transitions: list[tuple]) -> dict:
        candidates = defaultdict(list)
        for (role_seq, (cost, edits, result)), (edit, edit_cost, turn) in product(
            paths.items(), transitions
        ):
            next_role_seq = role_seq + "".join(role[:1] or "?" for role, _ in turn)
            if UNFINISHED.fullmatch(next_role_seq):
                candidates[next_role_seq].append(
                    (cost + edit_cost, edits + edit, result + turn)
                )
        return {role_seq: min(options) for role_seq, options in candidates.items()}

    inserts = [("", 0, ()), ("I", 2, (("user", ""),)), ("I", 2, (("assistant", ""),))]
    paths = extend_paths(extend_paths({"": (0, "", ())}, inserts), inserts)
    for role, text, defect in rows:
        transitions = [("D", 3, ())]
        if defect in (None, "truncated"):
            transitions += [
                ("R", 2 + bool(defect), ((new_role, text),))
                for new_role in ("user", "assistant")
            ]
            transitions += [("K", int(bool(defect)), ((role, text),))]
        paths = extend_paths(
            extend_paths(extend_paths(paths, transitions), inserts), inserts
        )
    return min(
        path for role_seq, path in paths.items() if WELL_FORMED.fullmatch(role_seq)
    )


def reference_report(rows: list[tuple], expected_conv_ids=()) -> Counter:
    conversations = {
        conv_id: [] for conv_id in (*expected_conv_ids, *(row[0] for row in rows))
    }
    for conv_id, turn, *fields in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, *(" " if x is None else x for x in fields))
        )
    report = []
    for conv_id, turns in conversations.items():
        classified, turn_numbers = [], {
            turn for is_numbered, turn, _, _ in turns if is_numbered
        }
        for _, _, role, text in sorted(turns):
            last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
            is_duplicate = any((role, text) == previous[:2] for previous in classified)
            defect = (
                "blank"
                if not last_char
                else (
                    "duplicate"
                    if is_duplicate
                    else None if last_char in ".!?" else "truncated"
                )
            )
            classified.append((role, text, defect))
        defects = Counter(defect for _, _, defect in classified)
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        invalid_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(classified)
        )
        cost, edits, result = reference_repair(classified)
        digest = hashlib.sha256("\n".join(map(":".join, result)).encode()).hexdigest()
        counts = (
            gaps,
            defects["blank"],
            defects["duplicate"],
            defects["truncated"],
            invalid_transitions,
            cost,
        )
        report.append((conv_id, *counts, edits, digest))
    return to_multiset(report)


def generate_malformed_turns(
    seed: int, num_conversations: int, max_turns: int
) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            conv_id,
            rng.choice([None, *range(-2, max_turns)]),
            rng.choice(ROLES),
            rng.choice([*TEXTS, f"{i}."]),
        )
        for conv_id in (None, *range(num_conversations))
        for i in range(rng.randint(1, max_turns))
    ]


def test_shortest_path_matches_reference_for_all_short_conversations():
    variants = [
        (role, "", defect)
        for role in ("system", "user", "assistant", "tool")
        for defect in (None, "truncated")
    ]
    for length in range(5):
        for rows in product([*variants, ("user", "", "blank")], repeat=length):
            path = find_shortest_path(
                [
                    *(get_row_layer(role, defect) for role, _, defect in rows),
                    FINAL_LAYER,
                ]
            )
            assert (
                sum(edge.cost for edge in path),
                "".join(edge.label for edge in path),
            ) == reference_repair(rows)[:2]


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 1, "user", "Why?"),
        (1, 2, "user", "Because"),
        (1, 5, "assistant", ""),
        (1, 6, "user", "Thanks!"),
        (1, 7, "assistant", "Welcome."),
        (1, 8, "user", "Bye."),
    ]
    (report,) = build_repair_report(make_turns_df(spark, rows)).collect()
    assert report[1:8] == (2, 1, 1, 1, 2, 11, "KKDRDKKKI")
    assert sorted(
        map(
            tuple,
            get_repaired_turns(
                repair_conversations(make_turns_df(spark, rows))
            ).collect(),
        )
    ) == [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 2, "assistant", "Because"),
        (1, 3, "user", "Thanks!"),
        (1, 4, "assistant", "Welcome."),
        (1, 5, "user", "Bye."),
        (1, 6, "assistant", ""),
    ]


def test_report_handles_nulls_ties_duplicates_long_texts_and_missing_conversations(
    spark,
):
    rows = (
        generate_malformed_turns(0, 400, 12) + [(-1, 0, "user", prose(0, 200_000))] * 2
    )
    expected_df = make_turns_df(spark, [*rows, (-2, 0, "user", "Lost.")])
    assert to_multiset(
        build_repair_report(make_turns_df(spark, rows), expected_df)
    ) == reference_report(rows, [-2])


@pytest.mark.parametrize("block_turns", [1, 5])
def test_blockwise_repair_matches_single_block_repair(spark, block_turns):
    def collect_sorted(edits_df) -> list[tuple]:
        return (
            edits_df.orderBy("conv_id", "block", "step")
            .drop("block", "step", "is_spread")
            .collect()
        )

    turns_df = make_turns_df(
        spark, generate_malformed_turns(1, 60, 40) + [(7, 3, "user", "Again.")] * 50
    )
    blockwise_df = repair_conversations(turns_df, block_turns)
    assert collect_sorted(blockwise_df) == collect_sorted(
        repair_conversations(turns_df)
    )
    assert (
        max(
            to_multiset(
                blockwise_df.where("edit != 'I'").select("conv_id", "block")
            ).values()
        )
        == block_turns
    )


def test_report_handles_conversation_split_across_tasks(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"{turn}.")
        for turn in range(3000)
        if turn != 1501
    ]
    (report,) = build_repair_report(make_turns_df(spark, rows)).collect()
    assert report[1:8] == (1, 0, 0, 0, 1, 2, "K" * 1501 + "I" + "K" * 1498)


def test_empty_input_returns_no_rows(spark):
    assert build_repair_report(make_turns_df(spark, [])).collect() == []
