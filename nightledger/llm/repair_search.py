"""Find the minimum-cost edits that make turns alternate, using depth-first branch and bound.

A well-formed conversation is empty, or an optional system turn followed by user/assistant pairs. A
state machine tracks which role may come next. Each turn is a *step* that defines a few *moves*
(transitions) from every state, and a repair picks one move per step. Its *edit script*
(``Move.audit``) has one letter per edit: Delete, Insert, Keep or Rerole. Cost ties are broken by
the lexicographically smallest script.

Consecutive steps can be composed into one whose moves are the optimal repairs between any two
states. This preserves optimality, keeps every search small, and lets the repair of a long
conversation be split across tasks.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# (expected role, next state), indexed by the current state.
EXPECTED_TRANSITIONS = (
    ("user", AFTER_USER),
    ("user", AFTER_USER),
    ("assistant", AFTER_ASSISTANT),
    ("user", AFTER_USER),
)

BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"

# Maximum number of steps per search. Longer sequences are first composed in chunks.
MAX_STEPS = 16


class EditCosts(NamedTuple):
    """Cost of each edit, plus the penalty for retaining a ``truncated`` turn. Keep costs 0."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Move(NamedTuple):
    """A transition to ``state``, with its edit script (``audit``) and cost."""

    audit: str
    cost: int
    state: int


# The moves from each state, sorted by edit script. Each state's scripts are prefix-free.
Step = tuple[tuple[Move, ...], ...]


def _state_after_keep(state: int, initial: str) -> int | None:
    expected_role, next_state = EXPECTED_TRANSITIONS[state]
    if initial == expected_role[0]:
        return next_state
    return AFTER_SYSTEM if (state, initial) == (EMPTY, "s") else None


def turn_step(initial: str, fault: str | None, costs: EditCosts) -> Step:
    """Build the step for a turn whose role starts with the letter ``initial``.

    A second insertion before a turn, or an insertion before a deletion, is never generated: it can
    always be omitted, or deferred at no extra cost with an edit script that sorts earlier.
    """
    truncation_penalty = costs.truncated * (fault == TRUNCATED)

    def generate_moves(state: int) -> Iterator[Move]:
        yield Move("D", costs.delete, state)
        if fault not in (BLANK, DUPLICATE):
            for prefix, prefix_cost, from_state in ("", 0, state), (
                "I",
                costs.insert,
                EXPECTED_TRANSITIONS[state][1],
            ):
                if (keep_state := _state_after_keep(from_state, initial)) is not None:
                    yield Move(
                        f"{prefix}K", prefix_cost + truncation_penalty, keep_state
                    )
                if keep_state != EXPECTED_TRANSITIONS[from_state][1]:
                    yield Move(
                        f"{prefix}R",
                        prefix_cost + truncation_penalty + costs.rerole,
                        EXPECTED_TRANSITIONS[from_state][1],
                    )

    return tuple(tuple(sorted(generate_moves(state))) for state in STATES)


def closing_step(costs: EditCosts) -> Step:
    """Build the final step, which inserts any turns needed to complete the conversation."""
    n_missing = {EMPTY: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
    return tuple(
        (Move("I" * n_missing[state], costs.insert * n_missing[state], EMPTY),)
        for state in STATES
    )


def suffix_bounds(steps: Sequence[Step]) -> list[int]:
    """Compute a lower bound on the cost of each suffix of ``steps``.

    A step costs at least its cheapest move, and two adjacent steps cost at least their cheapest
    pair of compatible moves. Adjacent steps are paired so as to maximize the bound.
    """
    bounds, next_min_costs = [0] * (len(steps) + 2), [0] * len(STATES)
    for index in reversed(range(len(steps))):
        min_costs = [min(move.cost for move in moves) for moves in steps[index]]
        min_pair_cost = min(
            m.cost + next_min_costs[m.state] for moves in steps[index] for m in moves
        )
        bounds[index] = max(
            min(min_costs) + bounds[index + 1], min_pair_cost + bounds[index + 2]
        )
        next_min_costs = min_costs
    return bounds


def branch_and_bound(
    steps: Sequence[Step], bounds: Sequence[int], start_state: int
) -> tuple[Move, ...]:
    """Find the minimum-cost path through ``steps`` from ``start_state`` to each reachable state.

    Prefixes are popped in edit script order, so a prefix can be pruned if an earlier one reached
    the same node at no greater cost, or if its lower bound cannot improve on any incumbent. Once
    the stack is empty, the incumbents are optimal.
    """
    end_states = {start_state}
    for step in steps:
        end_states = {move.state for state in end_states for move in step[state]}
    incumbents = dict.fromkeys(end_states, (math.inf, ""))
    upper_bound = math.inf
    best_costs: dict[tuple[int, int], int] = {}
    stack = [(0, start_state, 0, "")]
    while stack:
        depth, state, cost, edit_script = stack.pop()
        if cost + bounds[depth] >= upper_bound or cost >= best_costs.get(
            (depth, state), math.inf
        ):
            continue
        best_costs[depth, state] = cost
        if depth == len(steps):
            incumbents[state] = cost, edit_script
            upper_bound, _ = max(incumbents.values())
            continue
        for move in reversed(steps[depth][state]):
            stack.append(
                (depth + 1, move.state, cost + move.cost, edit_script + move.audit)
            )
    return tuple(
        sorted(
            Move(edit_script, cost, end_state)
            for end_state, (cost, edit_script) in incumbents.items()
        )
    )


def compose_steps(steps: Sequence[Step], start_states: Sequence[int] = STATES) -> Step:
    """Compose ``steps`` into one equivalent step with moves from each of ``start_states``."""
    while len(steps) > MAX_STEPS:
        steps = [
            compose_steps(steps[i : i + MAX_STEPS])
            for i in range(0, len(steps), MAX_STEPS)
        ]
    bounds = suffix_bounds(steps)
    return tuple(
        branch_and_bound(steps, bounds, start_state) for start_state in start_states
    )


def replay(
    edit_script: str, role_initials: Sequence[str], state: int
) -> Iterator[tuple[str, int | None, str | None]]:
    """Apply an edit script, yielding ``(edit, original index, new role)`` for each output turn.

    The index is None for inserted turns, and the role is None if it is unchanged.
    """
    turn_indices = iter(range(len(role_initials)))
    for edit in edit_script:
        turn_index = None if edit == "I" else next(turn_indices)
        if edit == "K":
            state = _state_after_keep(state, role_initials[turn_index])
            yield edit, turn_index, None
        elif edit != "D":
            role, state = EXPECTED_TRANSITIONS[state]
            yield edit, turn_index, role
