"""Test conversation repair against exhaustive search. All chat turns are synthetic."""

import heapq
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import pyarrow as pa
import pytest

from nightledger.llm import repair_search
from nightledger.llm.conversation_repair import (
    renumber_turns,
    repair_conversations,
    build_repair_report,
)
from nightledger.llm.repair_search import EditCosts
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id


def brute_force_repair(roles, faults, costs=EditCosts(), merge=False):
    """Return the optimal repair's cost, audit and roles, searching edits in (cost, audit) order.

    With ``merge``, expand only one prefix for each (turns consumed, last role) state.
    """
    frontier, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, consumed, output_roles = heapq.heappop(frontier)
        initials = "".join(role[:1] or "?" for role in output_roles)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (consumed, initials[-1:]) in visited
        ):
            continue
        if consumed == len(roles) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, output_roles
        visited.update([(consumed, initials[-1:])] * merge)
        edits = [("I", costs.insert, 0, (role,)) for role in ("user", "assistant")]
        if consumed < len(roles):
            edits.append(("D", costs.delete, 1, ()))
            if faults[consumed] in (None, "truncated"):
                penalty = costs.truncated if faults[consumed] else 0
                edits.append(("K", penalty, 1, (roles[consumed],)))
                edits += [
                    ("R", costs.rerole + penalty, 1, (r,))
                    for r in ("user", "assistant")
                ]
        for op, edit_cost, step, added in edits:
            heapq.heappush(
                frontier,
                (cost + edit_cost, audit + op, consumed + step, output_roles + added),
            )


def repair_conversation_reference(turns):
    """Return the report and repaired (role, text) pairs for a list of (turn, role, text) rows."""
    turns = [(number, role or "", text or "") for number, role, text in turns]
    turns.sort(
        key=lambda turn: (turn[0] is not None, turn[0], *map(str.encode, turn[1:]))
    )
    roles, faults = [role for _, role, _ in turns], []
    for i, (_, role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            faults.append("blank")
        elif (role, text) in [turn[1:] for turn in turns[:i]]:
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
    turn_numbers = {number for number, _, _ in turns} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        a[:1] + b[:1] not in ("su", "ua", "au") for a, b in pairwise(roles)
    )
    cost, audit, output_roles = brute_force_repair(roles, faults, merge=True)
    texts = (text for _, _, text in turns)
    edited = [(edit, "" if edit == "I" else next(texts)) for edit in audit]
    fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
    repaired = list(zip(output_roles, (text for edit, text in edited if edit != "D")))
    return (n_gaps, *fault_counts, n_invalid_transitions, cost, audit), repaired


def run_repair_search(roles, faults, costs):
    steps = [repair_search.turn_step(*turn, costs) for turn in zip(roles, faults)]
    final_step = repair_search.closing_step(costs)
    ((best,),) = repair_search.compose_steps(
        [*steps, final_step], [repair_search.EMPTY]
    )
    return best.cost, best.audit


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(9, 9, 1, 0), EditCosts(1, 1, 1, 1)]
)
def test_repair_is_optimal_for_all_short_conversations(costs):
    turn_types = list(product("suat", [None, "blank", "truncated"]))
    for turns in (
        turns for size in range(4) for turns in product(turn_types, repeat=size)
    ):
        roles = [turn[0] for turn in turns]
        faults = [turn[1] for turn in turns]
        assert (
            run_repair_search(roles, faults, costs)
            == brute_force_repair(roles, faults, costs)[:2]
        )


@pytest.mark.parametrize("size", [5, 8, 16, 17, 40, 300])
def test_composed_steps_match_brute_force_and_bounds_are_admissible(size):
    rng, costs = random.Random(size), EditCosts()
    for _ in range(600 // size):
        roles = rng.choices("suuuaaat", k=size)
        faults = rng.choices([None, None, None, "duplicate", "truncated"], k=size)
        cost, audit, _ = brute_force_repair(roles, faults, merge=True)
        assert run_repair_search(roles, faults, costs) == (cost, audit)
        steps = [repair_search.turn_step(*turn, costs) for turn in zip(roles, faults)]
        assert repair_search.suffix_bounds(steps)[0] <= cost


def make_messy_turns():
    rng, rows = random.Random(2), []
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    for conv_id, size in [(None, 9), (-1, 400), *((n, 1 + n % 12) for n in range(80))]:
        for number in range(size):
            text = rng.choice(
                [f"Turn {number}.", f"Turn {number}? \n", "Yes!", "and then"]
            )
            text = rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.1 else text
            turn = rng.choice([number, number, number, 2 * number, 3, None])
            rows += [(conv_id, turn, rng.choice(roles), text)] * rng.choice(
                [1, 1, 1, 2]
            )
    return rows + [(100, None, "user", "The same, again.")] * 30


def make_turns_df(spark, rows, **columns):
    dtypes = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(dtypes, row)) for row in rows], pa.schema(dtypes)
    )
    for name, value in columns.items():
        table = table.append_column(name, pa.array([value] * len(rows)))
    return spark.createDataFrame(table).repartition(3)


@pytest.mark.parametrize("part_turns", [1024, 7])
def test_reports_and_repaired_turns_match_brute_force(spark, part_turns):
    rows = make_messy_turns()
    conversations = defaultdict(list)
    actual_turns = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    turns_df = make_turns_df(spark, rows, part="mine", seen="mine", count="mine")
    repaired_df = repair_conversations(turns_df, part_turns=part_turns)
    reports = collect_by_id(build_repair_report(repaired_df), "conv_id")
    for row in repaired_df.sort("part").collect():
        assert len(row.audit.replace("I", "")) <= part_turns
        actual_turns[row.conv_id] += [(turn.role, turn.text) for turn in row.turns]
    actual = {
        conv_id: (report[1:], actual_turns[conv_id])
        for conv_id, report in reports.items()
    }
    assert actual == {
        conv_id: repair_conversation_reference(turns)
        for conv_id, turns in conversations.items()
    }


def test_renumbered_turns_are_contiguous_across_conversation_parts(spark):
    rows = make_messy_turns()
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    expected = [
        (conv_id, number, *turn)
        for conv_id, turns in conversations.items()
        for number, turn in enumerate(repair_conversation_reference(turns)[1])
    ]
    actual = renumber_turns(
        repair_conversations(make_turns_df(spark, rows), part_turns=7)
    ).collect()
    assert Counter(row[:4] for row in actual) == Counter(expected)
    input_turns = {(conv_id, turn, text) for conv_id, turn, _, text in rows}
    assert all(
        (row.conv_id, row.old_turn, row.text) in input_turns
        for row in actual
        if row.edit != "I"
    )


def test_empty_input_returns_no_rows_and_zero_edit_cost_raises(spark):
    assert (
        build_repair_report(repair_conversations(make_turns_df(spark, []))).collect()
        == []
    )
    with pytest.raises(ValueError, match="must cost"):
        repair_conversations(make_turns_df(spark, []), EditCosts(insert=0))
